"""Comparing the attendance table with landed files. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from rollcall.functions.attendance import ATTENDANCE_COLUMNS
from rollcall.functions.csvline import ATTENDANCE_HEADER
from rollcall.plans import feeds

SCHEMA = ", ".join(f"{c} string" for c in ATTENDANCE_COLUMNS)
DAY = "2025-03-04"


def test_records_are_compared_field_by_field(spark, tmp_path):
    table = [
        ("1", DAY, "08:00", None, "", "17:00", "Site A", "Present"),
        ("1", DAY, "08:00", None, "", "17:00", "Site A", "Present"),
        ("2", DAY, "08:00", None, None, None, None, None),
        ("3", DAY, None, None, None, None, "axb", None),
        ("4", DAY, None, None, None, None, None, None),
        (None, DAY, "08:00", None, None, None, None, None),
        ("5", None, "08:00", None, None, None, None, None),
    ]
    lines = [
        ATTENDANCE_HEADER,
        f"1,{DAY},08:00,,,17:00, SITE A ,present",
        f"2,{DAY},,08:00,,,,",
        f"3,{DAY},,,,,a,b",
        f"4,{DAY},,,,,,",
        f"4,{DAY},,,,,,X",
    ]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/attendance.parquet")
    landed = [("/in/a.csv", i + 1, datetime.datetime(2025, 3, 5), line) for i, line in enumerate(lines)]
    spark.createDataFrame(landed, "path string, line_no bigint, modified_at timestamp_ntz, line string").write.parquet(
        f"{tmp_path}/attendance_files.parquet")
    found = feeds.attendance_feed_reconciliation(spark, str(tmp_path))
    day = datetime.date(2025, 3, 4)
    assert sorted(map(tuple, found.collect())) == [(2, day, 1, 1, 0), (3, day, 1, 1, 0), (4, day, 1, 0, 1)]


def test_records_are_shuffled_as_one_text(spark, sf0001):
    plan = feeds.attendance_feed_reconciliation(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(employee" in line]
    assert any("record#" in line for line in dealt) and not any("location#" in line for line in dealt)
