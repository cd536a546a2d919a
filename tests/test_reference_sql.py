"""Every job that has reference SQL returns what DuckDB returns for that SQL."""

from __future__ import annotations

import os

import pytest

from rollcall.plans import attendance, files, numbers, roster
from tests.conftest import duckdb_rows, rows_of


@pytest.mark.parametrize("job, sql", [
    pytest.param(attendance.attendance_with_roster, attendance.ATTENDANCE_WITH_ROSTER_SQL, id="with_roster"),
    pytest.param(attendance.attendance_by_age_band, attendance.ATTENDANCE_BY_AGE_BAND_SQL, id="age_band"),
    pytest.param(attendance.attendance_quarantine, attendance.ATTENDANCE_QUARANTINE_SQL, id="quarantine"),
    pytest.param(files.read_csv_by_header, files.READ_CSV_BY_HEADER_SQL, id="by_header"),
    pytest.param(files.resent_file_detection, files.RESENT_FILE_DETECTION_SQL, id="resent"),
    pytest.param(files.curated_attendance_history, files.CURATED_ATTENDANCE_HISTORY_SQL, id="history"),
    pytest.param(numbers.person_messages, numbers.PERSON_MESSAGES_SQL, id="messages"),
])
def test_salted_joins_give_the_same_rows(spark, sf001, job, sql):
    """With broadcasting switched off, roster lookups take the shuffle path that
    splits hot keys (here any employee with over 100 rows) across salt buckets."""
    baseline = rows_of(job(spark, sf001))
    spark.conf.set("rollcall.join.broadcastLimitBytes", "0")
    spark.conf.set("rollcall.join.saltBuckets", "5")
    spark.conf.set("rollcall.join.hotKeyRows", "100")
    try:
        df = job(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        # The quarantine job returns its written tables read back.
        assert "_salt" in plan or job is attendance.attendance_quarantine
        assert rows_of(df) == baseline
        if sql is not None:
            assert rows_of(df) == duckdb_rows(sf001, sql)[1]
    finally:
        spark.conf.unset("rollcall.join.broadcastLimitBytes")
        spark.conf.unset("rollcall.join.saltBuckets")
        spark.conf.unset("rollcall.join.hotKeyRows")


def test_history_join_splits_hot_keys_the_same(spark, sf001):
    baseline = rows_of(files.curated_attendance_history(spark, sf001))
    spark.conf.set("rollcall.join.broadcastLimitBytes", "0")
    spark.conf.set("rollcall.join.hotKeyRows", "3")
    try:
        assert rows_of(files.curated_attendance_history(spark, sf001)) == baseline
    finally:
        spark.conf.unset("rollcall.join.broadcastLimitBytes")
        spark.conf.unset("rollcall.join.hotKeyRows")
