"""Who is on site at the same moment. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from rollcall.functions.attendance import ATTENDANCE_COLUMNS
from rollcall.plans import presence

SCHEMA = ", ".join(f"{c} string" for c in ATTENDANCE_COLUMNS)


def stay(employee, start, end, site="Yard", day="2025-03-04"):
    return (employee, day, start, end, None, None, site, None)


def peaks(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/attendance.parquet")
    found = presence.site_peak_occupancy(spark, str(folder)).collect()
    return {(r.site, str(r.calendar_day)): (r.peak, str(r.peak_at)) for r in found}


def test_a_peak_counts_those_who_came_in_earlier_quarters(spark, tmp_path):
    rows = [
        stay("1", "08:00", "12:00"), stay("1", "08:00", "12:00"), stay("1", "09:00", "10:00"),
        stay("2", "08:14:59", "08:30"), stay("3", "08:30", "09:00"), stay("4", "08:45", "09:00"),
        # As many again later: the first moment counts.
        stay("5", "10:00", "11:00"), stay("6", "10:00", "11:00"),
        # Past midnight, at a site without a name.
        stay("7", "22:00", "02:00", None), stay("8", "00:15", "01:00", None, "2025-03-05"),
        stay("9", "09:00", "09:00", "Gate"), stay(None, "09:00", "10:00", "Gate"), stay("9", None, "10:00", "Gate"),
    ]
    assert peaks(spark, tmp_path, rows) == {
        ("yard", "2025-03-04"): (3, "2025-03-04 08:45:00"),
        (None, "2025-03-04"): (1, "2025-03-04 22:00:00"),
        (None, "2025-03-05"): (2, "2025-03-05 00:15:00"),
    }


def test_only_sums_of_quarters_are_brought_together_by_day(spark, sf0001):
    plan = presence.site_peak_occupancy(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(" in line]
    assert len(shuffles) == 4
    assert "Aggregate(key" in plan[shuffles[0] + 1] and "quarter#" in plan[shuffles[0] + 1].split("functions")[0]
    assert "second#" not in plan[shuffles[0] + 1].split("functions")[0]
