"""Values and tables that break simple rules: quotes, line ends, blanks, nothing at all."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from rollcall.functions import attendance as A
from rollcall.functions.csvline import parse_fields, without_cr
from rollcall.operators.join import join_dimension, measured_bytes
from rollcall.operators.positions import ordinal_positions
from rollcall.plans import attendance, files


def test_quotes_and_backslashes_in_csv_fields(spark):
    lines = spark.createDataFrame([('"A ""B"" C",x',), ('"Dock\\",present',)], "line string")
    rows = [tuple(r[0]) for r in lines.select(parse_fields("line", "a string, b string")).collect()]
    assert rows == [('A "B" C', "x"), ("Dock\\", "present")]


def test_one_carriage_return_is_dropped(spark):
    row = spark.createDataFrame([("a\r\r",)], "line string").select(without_cr("line")).first()
    assert row[0] == "a\r"


def test_line_breaks_and_long_years_are_not_values(spark):
    df = spark.createDataFrame([("12345\r", "09:30\r", "+12025-01-02", "\tNorth \t"), ("12345", "09:30", "2025-01-02", "North")],
                               "emp string, clock string, day string, site string")
    rows = df.select(A.employee_number("emp"), A.clock_seconds("clock"), A.calendar_day("day"), A.site_key("site")).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, "north"), (12345, 34200, datetime.date(2025, 1, 2), "north")]


def test_positions_of_many_rows(spark):
    df = spark.range(0, 300_000).select((F.col("id") * 7).alias("n"), F.hex("id").alias("other"))
    placed = ordinal_positions(df, "n", partitions=8)
    assert placed.where("pos <> n / 7 + 1").count() == 0 and placed.count() == 300_000


def test_wide_lists_are_measured_and_rows_without_key_stay(spark):
    lists = spark.range(10).select("id", F.sequence(F.lit(1), F.lit(100_000)).alias("many"))
    assert measured_bytes(lists) > 4_000_000
    fact = spark.createDataFrame([(None,), (1,), (None,)], "k long")
    joined = join_dimension(fact, spark.range(3).withColumn("v", F.lit("x")), "k", "id", broadcast_limit=0)
    assert sorted(r["v"] or "" for r in joined.collect()) == ["", "", "x"]


@pytest.fixture
def empty_tables(spark, sf0001, tmp_path):
    for name in ("attendance", "attendance_files", "roster"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_empty_tables_give_no_rows(spark, empty_tables):
    assert attendance.attendance_quarantine(spark, empty_tables).count() == 0
    assert files.malformed_csv_lines(spark, empty_tables).count() == 0
