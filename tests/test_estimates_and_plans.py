"""Approximate jobs against exact answers, and the shape of key plans."""

from __future__ import annotations

import math

from rollcall.plans import attendance, roster
from rollcall.plans.oracle import elapsed_sql, normalized_cte
from tests.conftest import duckdb_rows


def test_approx_distinct_employees_within_error(spark, sf001):
    exact_sql = (f"WITH {normalized_cte()} SELECT day, site, count(DISTINCT employee) FROM n "
                 "WHERE employee IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2")
    _, exact = duckdb_rows(sf001, exact_sql)
    exact = {(d, s): c for d, s, c in exact}
    got = {(str(r.day), r.site): r.employees for r in attendance.approx_distinct_employees_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_error(spark, sf001):
    sql = (f"WITH {normalized_cte()} SELECT site, {elapsed_sql('t_in', 't_out')} AS w FROM n "
           "WHERE t_in IS NOT NULL AND t_out IS NOT NULL")
    _, rows = duckdb_rows(sf001, sql)
    by_site = {}
    for site, w in rows:
        by_site.setdefault(site, []).append(w)
    got = {r.site: r for r in attendance.approx_worked_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_site)
    for site, values in by_site.items():
        values.sort()
        n = len(values)
        r = got[site]
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan_and_count_has_one_exchange(spark, sf001):
    plan = _plan(roster.age_counts_over_30(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,30)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<age:bigint>" in plan


def test_delimited_lines_stay_in_the_jvm(spark, sf001):
    plan = _plan(attendance.attendance_lines(spark, sf001))
    assert "Python" not in plan and "Exchange" not in plan


def test_rollup_expands_the_aggregate_not_the_rows(spark, sf001):
    plan = _plan(attendance.status_rollup(spark, sf001))
    assert plan.index("Expand") < plan.rindex("HashAggregate")


def test_roster_join_is_a_broadcast_when_small(spark, sf001):
    plan = _plan(attendance.attendance_with_roster(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_landed_line_parse_is_narrow_and_jvm_only(spark, sf001):
    from rollcall.plans import files
    plan = _plan(files.read_csv_declared(spark, sf001))
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan
