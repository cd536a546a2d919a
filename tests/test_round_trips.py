"""Generated tables through CSV, landed lines, Excel and JDBC and back."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.config import fresh_dir
from rollcall.sources.csv import parse_declared, read_csv_declared

FIELDS = ["emp_id", "att_date", "actual_intime", "actual_outtime", "regular_intime",
          "regular_outtime", "location", "attendance"]
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.text(alphabet="abcXYZ019 .-:/é,\"", min_size=1, max_size=12)
plain = st.text(alphabet="abcXYZ019 .-:/é", min_size=1, max_size=12)
row = st.lists(st.one_of(st.none(), text), min_size=8, max_size=8)
plain_row = st.lists(st.one_of(st.none(), plain), min_size=8, max_size=8)


@SLOW
@given(st.lists(row, min_size=1, max_size=20))
def test_csv_written_by_spark_reads_back(spark, rows):
    schema = ", ".join(f"{c} string" for c in FIELDS)
    out = fresh_dir(spark, "csv_round_trip")
    # Spark's CSV writer trims values and escapes quotes by a backslash unless told not
    # to; the reader never trims and takes doubled quotes.
    (spark.createDataFrame(rows, schema).write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_csv_declared(spark, out).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, rows), key=repr)


@SLOW
@given(st.lists(plain_row, min_size=1, max_size=20), st.booleans())
def test_landed_lines_parse_back(spark, rows, crlf):
    end = "\r" if crlf else ""
    lines = [("/f.csv", 1, ",".join(FIELDS) + end)]
    lines += [("/f.csv", i + 2, ",".join(v or "" for v in r) + end) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "path string, line_no long, line string").withColumn(
        "modified_at", F.lit(datetime.datetime(2025, 1, 1)))
    back = parse_declared(df, keep=()).collect()
    non_blank = [tuple(r) for r, line in zip(rows, lines[1:]) if line[2].rstrip("\r") != ""]
    assert sorted(map(tuple, back), key=repr) == sorted(non_blank, key=repr)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 86399), st.integers(0, 86399)), min_size=1, max_size=200))
def test_shift_arithmetic_matches_python(spark, pairs):
    from rollcall.functions.attendance import elapsed_seconds, wrapped_difference
    df = spark.createDataFrame(pairs, "a int, b int")
    got = df.select(wrapped_difference(F.col("a"), F.col("b")).alias("w"),
                    elapsed_seconds(F.col("b"), F.col("a")).alias("e")).collect()
    for (a, b), r in zip(pairs, got):
        w = (a - b) % 86400
        w = w - 86400 if w > 43200 else w
        assert r.w == w and -43200 < r.w <= 43200
        assert r.e == (a - b) % 86400
