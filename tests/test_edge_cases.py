"""Small hand-built inputs, including odd rows, for the building blocks.

All names, ids and times here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rollcall.functions import attendance as A
from rollcall.functions.csvline import field_count, parse_fields
from rollcall.operators import aggregate, basic
from rollcall.operators.join import join_dimension
from rollcall.operators.runs import day_runs
from rollcall.sources.csv import read_csv_declared, read_csv_inferred


@pytest.fixture
def ages(spark):
    return spark.createDataFrame([(1, 30), (2, 31), (None, 31), (4, None), (None, 40)], "id long, age long")


def test_filter_count_and_complete_counts(ages):
    assert basic.filter_rows(ages, F.col("age") > 30).count() == 3
    counts = {r.age: r["count"] for r in aggregate.count_by(ages, "age").collect()}
    assert counts == {30: 1, 31: 2, 40: 1, None: 1}
    complete = [tuple(r) for r in aggregate.count_complete_by(ages, "age", "id").collect()]
    assert complete == [(30, 1), (31, 1)]


def test_category_totals_net_sum(spark):
    df = spark.createDataFrame([("x", 5), ("x", -2), ("x", None), ("y", None)], "c string, v long")
    assert {r.c: r.total for r in aggregate.category_totals(df, "c", "v").collect()} == {"x": 3, "y": None}


def test_rename_and_cast(spark):
    df = spark.createDataFrame([(1, "a", -7), (2, None, None)], "id long, name string, age long")
    assert basic.rename_column(df, 2, "full_name").columns == ["id", "full_name", "age"]
    with pytest.raises(IndexError):
        basic.rename_column(df, 4, "x")
    assert [tuple(r) for r in basic.cast_to_string(df).orderBy("id").collect()] == [("1", "a", "-7"), ("2", None, None)]


def test_normalisation(spark):
    rows = [(" 0000012345", "2025-02-28", "09:15", "08:00:00"), ("12345678901", "30/02/2025", "24:00", "23:59:59"),
            ("12a", "29/02/2024", "--:--", ""), (None, "N/A", None, "9:00")]
    df = spark.createDataFrame(rows, "e string, d string, t1 string, t2 string")
    got = df.select(A.employee_number("e"), A.calendar_day("d").cast("string"),
                    A.clock_seconds("t1"), A.clock_seconds("t2")).collect()
    assert [tuple(r) for r in got] == [(12345, "2025-02-28", 33300, 28800), (None, None, None, 86399),
                                       (None, "2024-02-29", None, None), (None, None, None, None)]


def test_wrapped_difference(spark):
    df = spark.createDataFrame([(79200, 21600), (21600, 79200), (43200, 0), (0, 43200), (100, 100)], "a int, b int")
    got = [r.d for r in df.select(A.wrapped_difference(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [-28800, 28800, 43200, 43200, 0]


def test_csv_line_shapes(spark):
    df = spark.createDataFrame([("1,,z",), ("3,q",), ("4,q,r,s",), ('a,"m,n",c',), ('"x,y',)], "t string")
    got = df.select(parse_fields("t", "a string, b string, c string").alias("p"), field_count("t").alias("n")).collect()
    assert [(tuple(r.p), r.n) for r in got] == [
        (("1", None, "z"), 3), (("3", "q", None), 2), (("4", "q", "r"), 4), (("a", "m,n", "c"), 3), (("x,y", None, None), 1)]


def test_declared_csv_binds_by_position_and_inference_changes_values(spark, tmp_path):
    p = tmp_path / "f.csv"
    p.write_bytes(b"b,a\r\n007,x\r\n\r\n3,y\r\n")
    declared = [tuple(r) for r in read_csv_declared(spark, str(p), "a string, b string").collect()]
    assert declared == [("007", "x"), ("3", "y")]
    inferred = read_csv_inferred(spark, str(p))
    assert inferred.columns == ["b", "a"] and [r.b for r in inferred.collect()] == [7, 3]


def test_day_runs(spark):
    import datetime as dt
    days = [(1, dt.date(2025, 1, d)) for d in (1, 2, 3, 5, 6, 9)] + [(2, dt.date(2025, 2, 28)), (2, dt.date(2025, 3, 1))]
    df = spark.createDataFrame(days, "k long, d date")
    got = sorted((r.k, str(r.run_start), r.run_days) for r in day_runs(df, "k", "d").collect())
    assert got == [(1, "2025-01-01", 3), (1, "2025-01-05", 2), (1, "2025-01-09", 1), (2, "2025-02-28", 2)]


@pytest.mark.parametrize("limit", [1 << 30, 0])
def test_join_dimension_broadcast_and_salted_agree(spark, limit):
    facts = spark.createDataFrame([(1,)] * 50 + [(2,), (3,), (None,)], "e long")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "id long, name string")
    spark.conf.set("rollcall.join.hotKeyRows", "10")
    try:
        joined = join_dimension(facts, dim, "e", "id", "left", broadcast_limit=limit, salt_buckets=4)
        got = sorted(((r.e, r.name) for r in joined.collect()), key=repr)
    finally:
        spark.conf.unset("rollcall.join.hotKeyRows")
    assert got == sorted([(1, "one")] * 50 + [(2, "two"), (3, None), (None, None)], key=repr)
    anti = join_dimension(facts, dim, "e", "id", "left_anti", broadcast_limit=limit, salt_buckets=4)
    assert sorted((r.e for r in anti.collect()), key=repr) == sorted([3, None], key=repr)


def test_ordinal_positions_span_partitions(spark):
    from rollcall.operators.positions import ordinal_positions
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = ordinal_positions(df, "k", partitions=7).collect()
    assert sorted((r.k, r.pos) for r in got) == [(k, k + 1) for k in range(1000)]
