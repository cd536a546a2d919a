"""The small people tables the original scripts use, with the results worked
out by hand. Names are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from rollcall.operators import aggregate, basic
from rollcall.plans.roster import explore_table
from rollcall.sources.rows import from_rows

PEOPLE = [(1, "Avo", 29), (2, "Bel", 31), (3, "Cem", 25), (4, "Dov", 35)]


def test_explore_views(spark):
    df = from_rows(spark, PEOPLE, ["ID", "Name", "Age"])
    views = explore_table(df, ["Name", "Age"], F.col("Age") > 30, "Age")
    assert views["selected"].columns == ["Name", "Age"] and views["selected"].count() == 4
    assert sorted(r.ID for r in views["filtered"].collect()) == [2, 4]
    assert sorted(tuple(r) for r in views["counts"].collect()) == [(25, 1), (29, 1), (31, 1), (35, 1)]


def test_r_report_steps(spark):
    df = spark.createDataFrame([(i, n, float(a)) for i, n, a in PEOPLE], "ID int, Name string, Age double")
    counts = basic.rename_column(aggregate.count_complete_by(df, "Age", "ID"), 2, "Count")
    assert [tuple(r) for r in counts.collect()] == [(25.0, 1), (29.0, 1), (31.0, 1), (35.0, 1)]
    totals = {r.Name: r.total for r in aggregate.category_totals(df, "Name", "Age").collect()}
    assert totals == {"Avo": 29.0, "Bel": 31.0, "Cem": 25.0, "Dov": 35.0}
