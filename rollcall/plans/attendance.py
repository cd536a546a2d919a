"""Jobs over the attendance export: dashboards, payroll figures, data quality.

All of them start from the raw all-text table and normalise it with
``rollcall.functions.attendance``. Jobs whose rule is "exact repeated rows
count once" filter first and de-duplicate the surviving raw rows, so only
useful rows are shuffled. Aggregations that need distinct days are written as
two plain aggregations (per day, then per month) instead of a DISTINCT
aggregate, which keeps every stage a partial-then-final hash aggregate; the
hot shared badge therefore collapses map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import fresh_dir, load_table
from rollcall.functions import attendance as A
from rollcall.functions.text import delimited_line
from rollcall.operators import aggregate, dedup
from rollcall.operators.join import join_dimension
from rollcall.operators.runs import day_runs
from rollcall.plans.oracle import RAW_COLUMNS, elapsed_sql, normalized_cte, wrapped_sql
from rollcall.sources.text import read_text_by, with_open_folders, write_text_by

RAW = list(A.ATTENDANCE_COLUMNS)


def attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw attendance export: eight text columns, one row per exported record."""
    return load_table(spark, tables_dir, "attendance")


def _norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.normalized(attendance(spark, tables_dir))


def _distinct_where(spark: SparkSession, tables_dir: str, keep) -> DataFrame:
    """Distinct raw rows satisfying ``keep(normalised)``, normalised again."""
    n = _norm(spark, tables_dir)
    return A.normalized(dedup.distinct_rows(n.where(keep(n)).select(*RAW), attendance(spark, tables_dir).count()))


def _stored(n, *cols) -> Column:
    """Raw columns that must be non-NULL for a derived value to exist.

    Stated as plain IsNotNull conjuncts so Parquet can use them (row-group null
    counts) before any normalisation runs.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & n[c].isNotNull()
    return cond


def _late(n) -> Column:
    return A.wrapped_difference(n["t_in"], n["r_in"])


def _has_late(n) -> Column:
    return (_stored(n, "emp_id", "att_date", "actual_intime", "regular_intime")
            & n["employee"].isNotNull() & n["day"].isNotNull() & n["t_in"].isNotNull()
            & n["r_in"].isNotNull() & (_late(n) > 0))


def _worked(n) -> Column:
    return A.elapsed_seconds(n["t_in"], n["t_out"])


def _usable_shift(n) -> Column:
    return (_stored(n, "emp_id", "att_date", "actual_intime", "actual_outtime")
            & n["employee"].isNotNull() & n["day"].isNotNull() & n["t_in"].isNotNull()
            & n["t_out"].isNotNull())


# --- raw-value reports -------------------------------------------------------

def count_by_status_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw attendance value; NULL is its own group, no folding."""
    return aggregate.count_by(attendance(spark, tables_dir).select("attendance"), "attendance")


COUNT_BY_STATUS_TEXT_SQL = "SELECT attendance, count(*) AS count FROM attendance GROUP BY attendance"


def complete_rows_by_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a date and an out-time, counted per raw date, ordered by date."""
    return aggregate.count_complete_by(attendance(spark, tables_dir), "att_date", "actual_outtime")


COMPLETE_ROWS_BY_DATE_TEXT_SQL = (
    "SELECT att_date, count(*) AS count FROM attendance "
    "WHERE att_date IS NOT NULL AND actual_outtime IS NOT NULL GROUP BY att_date ORDER BY att_date"
)


def attendance_lines(spark: SparkSession, tables_dir: str, null_value: str | None = "") -> DataFrame:
    """Each row as one comma-joined unquoted line, NULL written as ``null_value``."""
    return attendance(spark, tables_dir).select(delimited_line(RAW, ",", null_value).alias("line"))


ATTENDANCE_LINES_SQL = (
    "SELECT concat_ws(',', " + ", ".join(f"coalesce({c}, '')" for c in A.ATTENDANCE_COLUMNS)
    + ") AS line FROM attendance"
)


# --- daily dashboard and lateness ---------------------------------------------

def daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (day, site, status) for the daily dashboard; rows without a
    readable day are left out, NULL site and status are groups of their own."""
    n = _norm(spark, tables_dir)
    return n.where(_stored(n, "att_date") & n["day"].isNotNull()).groupBy("day", "site", "status").agg(
        F.count(F.lit(1)).alias("n"))


DAILY_STATUS_COUNTS_SQL = (
    f"WITH {normalized_cte()} SELECT day, site, status, count(*) AS n FROM n "
    "WHERE day IS NOT NULL GROUP BY day, site, status"
)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose punch-in is after the shift start, seconds late."""
    d = _distinct_where(spark, tables_dir, _has_late)
    return d.select("employee", "day", "site", _late(d).cast("int").alias("late_seconds"))


LATE_ARRIVALS_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT employee, day, site, "
    f"CAST({wrapped_sql('t_in', 'r_in')} AS INT) AS late_seconds FROM n "
    f"WHERE employee IS NOT NULL AND day IS NOT NULL AND t_in IS NOT NULL AND r_in IS NOT NULL "
    f"AND {wrapped_sql('t_in', 'r_in')} > 0"
)


def monthly_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month: days with a late arrival and the seconds late,
    counting each distinct record once."""
    d = _distinct_where(spark, tables_dir, _has_late)
    per_day = d.groupBy("employee", "day").agg(F.sum(_late(d)).alias("late"))
    return per_day.groupBy("employee", A.month_text(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_days"), F.sum("late").cast("bigint").alias("late_seconds"))


MONTHLY_LATENESS_SQL = (
    f"WITH {normalized_cte(distinct=True)}, l AS (SELECT employee, day, {wrapped_sql('t_in', 'r_in')} AS late "
    "FROM n WHERE employee IS NOT NULL AND day IS NOT NULL AND t_in IS NOT NULL AND r_in IS NOT NULL) "
    "SELECT employee, strftime(day, '%Y-%m') AS month, count(DISTINCT day) AS late_days, "
    "CAST(sum(late) AS BIGINT) AS late_seconds FROM l WHERE late > 0 GROUP BY 1, 2"
)


def top_late_employees(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` employees by total seconds late, ranked; ties by employee.

    The ranking is a top-n (TakeOrderedAndProject); the window that numbers the
    ranks only sees those ``top`` rows.
    """
    def keep(n):
        return (_stored(n, "emp_id", "actual_intime", "regular_intime") & n["employee"].isNotNull()
                & n["t_in"].isNotNull() & n["r_in"].isNotNull() & (_late(n) > 0))
    d = _distinct_where(spark, tables_dir, keep)
    totals = d.groupBy("employee").agg(F.sum(_late(d)).cast("bigint").alias("late_seconds"))
    best = totals.orderBy(F.desc("late_seconds"), F.asc("employee")).limit(top)
    ranked = best.select(
        F.row_number().over(Window.orderBy(F.desc("late_seconds"), F.asc("employee"))).cast("int").alias("rank"),
        "employee", "late_seconds")
    return ranked


TOP_LATE_EMPLOYEES_SQL = (
    f"WITH {normalized_cte(distinct=True)}, t AS (SELECT employee, CAST(sum({wrapped_sql('t_in', 'r_in')}) AS BIGINT) "
    "AS late_seconds FROM n WHERE employee IS NOT NULL AND t_in IS NOT NULL AND r_in IS NOT NULL "
    f"AND {wrapped_sql('t_in', 'r_in')} > 0 GROUP BY employee) "
    "SELECT CAST(row_number() OVER (ORDER BY late_seconds DESC, employee) AS INT) AS rank, employee, late_seconds "
    "FROM t ORDER BY late_seconds DESC, employee LIMIT 10"
)


def early_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose punch-out is before the shift end (half days
    excluded), with the seconds left early."""
    def early(n):
        return A.wrapped_difference(n["r_out"], n["t_out"])

    def keep(n):
        return (_stored(n, "emp_id", "att_date", "actual_outtime", "regular_outtime")
                & n["employee"].isNotNull() & n["day"].isNotNull() & n["t_out"].isNotNull()
                & n["r_out"].isNotNull() & ~F.coalesce(n["status"] == "half-day", F.lit(False))
                & (early(n) > 0))
    d = _distinct_where(spark, tables_dir, keep)
    return d.select("employee", "day", "site", early(d).cast("int").alias("early_seconds"))


EARLY_DEPARTURES_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT employee, day, site, "
    f"CAST({wrapped_sql('r_out', 't_out')} AS INT) AS early_seconds FROM n "
    "WHERE employee IS NOT NULL AND day IS NOT NULL AND t_out IS NOT NULL AND r_out IS NOT NULL "
    f"AND status IS DISTINCT FROM 'half-day' AND {wrapped_sql('r_out', 't_out')} > 0"
)


def missing_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with a usable punch-in and no usable punch-out."""
    n = _norm(spark, tables_dir)
    missing = n.where(_stored(n, "actual_intime") & n["t_in"].isNotNull() & n["t_out"].isNull())
    return dedup.distinct_rows(missing.select(*RAW), attendance(spark, tables_dir).count())


MISSING_PUNCHES_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT {RAW_COLUMNS} FROM n "
    "WHERE t_in IS NOT NULL AND t_out IS NULL"
)


# --- hours worked -------------------------------------------------------------

def hours_worked_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and day: seconds worked (shifts may end after midnight)
    and the number of distinct usable records."""
    d = _distinct_where(spark, tables_dir, _usable_shift)
    return d.groupBy("employee", "day").agg(
        F.sum(_worked(d)).cast("bigint").alias("worked_seconds"), F.count(F.lit(1)).alias("records"))


HOURS_WORKED_DAILY_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT employee, day, "
    f"CAST(sum({elapsed_sql('t_in', 't_out')}) AS BIGINT) AS worked_seconds, count(*) AS records FROM n "
    "WHERE employee IS NOT NULL AND day IS NOT NULL AND t_in IS NOT NULL AND t_out IS NOT NULL GROUP BY 1, 2"
)


def monthly_hours_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month, for payroll: seconds worked and days worked."""
    d = _distinct_where(spark, tables_dir, _usable_shift)
    per_day = d.groupBy("employee", "day").agg(F.sum(_worked(d)).alias("worked"))
    return per_day.groupBy("employee", A.month_text(F.col("day")).alias("month")).agg(
        F.sum("worked").cast("bigint").alias("worked_seconds"), F.count(F.lit(1)).alias("days_worked"))


MONTHLY_HOURS_BY_EMPLOYEE_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT employee, strftime(day, '%Y-%m') AS month, "
    f"CAST(sum({elapsed_sql('t_in', 't_out')}) AS BIGINT) AS worked_seconds, count(DISTINCT day) AS days_worked "
    "FROM n WHERE employee IS NOT NULL AND day IS NOT NULL AND t_in IS NOT NULL AND t_out IS NOT NULL GROUP BY 1, 2"
)


def overtime_by_location_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and week (starting Monday): seconds worked beyond the
    scheduled shift length, and the number of usable records."""
    def keep(n):
        return (_stored(n, "att_date", *A.TIME_COLUMNS) & n["day"].isNotNull() & n["t_in"].isNotNull()
                & n["t_out"].isNotNull() & n["r_in"].isNotNull() & n["r_out"].isNotNull())
    d = _distinct_where(spark, tables_dir, keep)
    overtime = F.greatest(F.lit(0), _worked(d) - A.elapsed_seconds(d["r_in"], d["r_out"]))
    return d.groupBy("site", A.week_start(F.col("day")).alias("week_start")).agg(
        F.sum(overtime).cast("bigint").alias("overtime_seconds"), F.count(F.lit(1)).alias("rows"))


OVERTIME_BY_LOCATION_WEEK_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT site, CAST(date_trunc('week', day) AS DATE) AS week_start, "
    f"CAST(sum(greatest(0, {elapsed_sql('t_in', 't_out')} - {elapsed_sql('r_in', 'r_out')})) AS BIGINT) "
    "AS overtime_seconds, count(*) AS rows FROM n WHERE day IS NOT NULL AND t_in IS NOT NULL AND "
    "t_out IS NOT NULL AND r_in IS NOT NULL AND r_out IS NOT NULL GROUP BY 1, 2"
)


def shift_compliance_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: records with all four times, how many started on time and
    ended no earlier than scheduled, and that share."""
    def keep(n):
        return (_stored(n, *A.TIME_COLUMNS) & n["t_in"].isNotNull() & n["t_out"].isNotNull()
                & n["r_in"].isNotNull() & n["r_out"].isNotNull())
    d = _distinct_where(spark, tables_dir, keep)
    complies = ((A.wrapped_difference(d["t_in"], d["r_in"]) <= 0)
                & (A.wrapped_difference(d["t_out"], d["r_out"]) >= 0))
    out = d.groupBy("site").agg(
        F.count(F.lit(1)).alias("eligible"), F.count(F.when(complies, 1)).alias("compliant"))
    return out.withColumn("rate", F.col("compliant").cast("double") / F.col("eligible"))


SHIFT_COMPLIANCE_BY_LOCATION_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT site, count(*) AS eligible, "
    f"count(*) FILTER (WHERE {wrapped_sql('t_in', 'r_in')} <= 0 AND {wrapped_sql('t_out', 'r_out')} >= 0) "
    "AS compliant, CAST(count(*) FILTER (WHERE "
    f"{wrapped_sql('t_in', 'r_in')} <= 0 AND {wrapped_sql('t_out', 'r_out')} >= 0) AS DOUBLE) / count(*) AS rate "
    "FROM n WHERE t_in IS NOT NULL AND t_out IS NOT NULL AND r_in IS NOT NULL AND r_out IS NOT NULL GROUP BY site"
)


def approx_worked_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of seconds worked per site.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; its rank
    error is about 1/accuracy of the group's rows.
    """
    n = _norm(spark, tables_dir)
    w = n.where(n["t_in"].isNotNull() & n["t_out"].isNotNull()).select("site", _worked(n).alias("worked"))
    q = w.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("worked", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("site", "rows", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"))


# --- data quality ------------------------------------------------------------

def attendance_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that occur more than once (all eight columns equal, NULL equal to
    NULL), with their number of copies."""
    return dedup.repeated_rows(attendance(spark, tables_dir).select(*RAW))


ATTENDANCE_DUPLICATES_SQL = (
    f"SELECT {RAW_COLUMNS}, count(*) AS copies FROM attendance GROUP BY ALL HAVING count(*) >= 2"
)


def attendance_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct row, values as stored."""
    return dedup.distinct_rows(attendance(spark, tables_dir).select(*RAW))


ATTENDANCE_DEDUP_SQL = f"SELECT DISTINCT {RAW_COLUMNS} FROM attendance"


def _quarantine_reason(n, known: Column) -> Column:
    time_ok = None
    for c in A.TIME_COLUMNS:
        ok = n[c].isNull() | (n[c] == "") | A.is_clock_time(n[c])
        time_ok = ok if time_ok is None else (time_ok & ok)
    return (
        F.when(n["employee"].isNull(), "bad_emp_id")
        .when(n["day"].isNull(), "bad_date")
        .when(~F.coalesce(n["status"].isin(*A.KNOWN_STATUSES), F.lit(False)), "bad_status")
        .when(~time_ok, "bad_time")
        .when(known.isNull(), "unknown_employee")
    )


def attendance_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every row clean or with the first rule it breaks, and write the clean
    rows and the quarantined rows (with their reason) as two tables.

    Both tables come out of one pass: the write is partitioned by outcome. The
    roster lookup is a size-checked join (see ``join_dimension``).
    """
    out_dir = out_dir or fresh_dir(spark, "attendance_quarantine")
    n = _norm(spark, tables_dir)
    ids = load_table(spark, tables_dir, "roster").select(F.col("id"), F.lit(True).alias("_known")).distinct()
    tagged = join_dimension(n, ids, "employee", "id", "left")
    result = tagged.select(*RAW, _quarantine_reason(tagged, tagged["_known"]).alias("reason"))
    result = result.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    with_open_folders(result).write.partitionBy("outcome").parquet(out_dir)
    back = spark.read.schema(result.schema).parquet(out_dir)
    return back.select(*RAW, "reason")


def attendance_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee numbers absent from the roster, with their row counts.

    Rows are counted per employee first, so the anti-join sees one row per
    employee rather than every attendance row.
    """
    n = _norm(spark, tables_dir)
    per_emp = n.where(n["employee"].isNotNull()).groupBy("employee").agg(F.count(F.lit(1)).alias("rows"))
    ids = load_table(spark, tables_dir, "roster").select("id")
    return per_emp.join(ids, per_emp["employee"] == ids["id"], "left_anti")


ATTENDANCE_ORPHANS_SQL = (
    f"WITH {normalized_cte()} SELECT employee, count(*) AS rows FROM n WHERE employee IS NOT NULL "
    "AND employee NOT IN (SELECT id FROM roster WHERE id IS NOT NULL) GROUP BY employee"
)


def emp_id_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose number is spelled more than one way (leading zeros,
    padding), with the spelling count, rows and the 10-digit canonical form."""
    n = _norm(spark, tables_dir)
    spellings = n.where(n["employee"].isNotNull()).groupBy("employee", "emp_id").agg(
        F.count(F.lit(1)).alias("rows"))
    out = spellings.groupBy("employee").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows"))
    return out.where(F.col("spellings") >= 2).withColumn(
        "canonical", F.lpad(F.col("employee").cast("string"), 10, "0"))


EMP_ID_SPELLING_VARIANTS_SQL = (
    f"WITH {normalized_cte()} SELECT employee, count(DISTINCT emp_id) AS spellings, count(*) AS rows, "
    "lpad(CAST(employee AS VARCHAR), 10, '0') AS canonical FROM n WHERE employee IS NOT NULL "
    "GROUP BY employee HAVING count(DISTINCT emp_id) >= 2"
)


def location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, its spellings, rows and most common spelling (ties: smallest)."""
    att = attendance(spark, tables_dir)
    spelled = att.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("c"))
    return spelled.groupBy(A.site_key(F.col("location")).alias("site")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("c").cast("bigint").alias("rows"),
        F.min_by("location", F.struct(F.negative("c"), F.col("location"))).alias("top_spelling"))


LOCATION_VARIANTS_SQL = """
WITH s AS (SELECT location, count(*) AS c FROM attendance WHERE location IS NOT NULL GROUP BY location)
SELECT lower(trim(location)) AS site, count(*) AS variants, CAST(sum(c) AS BIGINT) AS rows,
       arg_min(location, (-c, location)) AS top_spelling
FROM s GROUP BY 1
"""


# --- people and presence -------------------------------------------------------

def attendance_with_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record with an employee and a day, with the roster name and age."""
    d = _distinct_where(spark, tables_dir,
                        lambda n: _stored(n, "emp_id", "att_date") & n["employee"].isNotNull() & n["day"].isNotNull())
    people = load_table(spark, tables_dir, "roster").select("id", "name", "age")
    facts = d.select("employee", "day", "site", "status")
    return join_dimension(facts, people, "employee", "id", "left").select(
        "employee", "day", "site", "status", "name", "age")


ATTENDANCE_WITH_ROSTER_SQL = (
    f"WITH {normalized_cte(distinct=True)} SELECT n.employee, n.day, n.site, n.status, r.name, r.age "
    "FROM n LEFT JOIN roster r ON r.id = n.employee WHERE n.employee IS NOT NULL AND n.day IS NOT NULL"
)


def attendance_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per age decade and status. Rows are pre-counted per (employee,
    status) so the roster join sees one row per pair instead of every row."""
    n = _norm(spark, tables_dir)
    pre = n.groupBy("employee", "status").agg(F.count(F.lit(1)).alias("c"))
    people = load_table(spark, tables_dir, "roster").select("id", "age")
    joined = join_dimension(pre, people, "employee", "id", "left")
    band = F.when(F.col("age").between(0, 120), (F.floor(F.col("age") / 10) * 10).cast("int"))
    return joined.groupBy(band.alias("age_band"), "status").agg(F.sum("c").cast("bigint").alias("n"))


ATTENDANCE_BY_AGE_BAND_SQL = (
    f"WITH {normalized_cte()} SELECT CASE WHEN r.age BETWEEN 0 AND 120 THEN CAST(floor(r.age / 10) * 10 AS INT) END "
    "AS age_band, n.status, count(*) AS n FROM n LEFT JOIN roster r ON r.id = n.employee GROUP BY 1, 2"
)


def first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: first and last recorded day, distinct days and all rows."""
    n = _norm(spark, tables_dir)
    per_day = n.where(n["employee"].isNotNull()).groupBy("employee", "day").agg(F.count(F.lit(1)).alias("c"))
    return per_day.groupBy("employee").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count("day").alias("days"), F.sum("c").cast("bigint").alias("rows"))


FIRST_LAST_SEEN_SQL = (
    f"WITH {normalized_cte()} SELECT employee, min(day) AS first_day, max(day) AS last_day, "
    "count(DISTINCT day) AS days, count(*) AS rows FROM n WHERE employee IS NOT NULL GROUP BY employee"
)


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive absent days per employee, its start, run count."""
    n = _norm(spark, tables_dir)
    absent = n.where(n["employee"].isNotNull() & n["day"].isNotNull() & (n["status"] == "absent")) \
        .select("employee", "day").distinct()
    runs = day_runs(absent, "employee", "day")
    return runs.groupBy("employee").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("run_days").alias("longest_days"),
        F.min_by("run_start", F.struct(F.negative("run_days"), F.col("run_start"))).alias("longest_start"))


ABSENCE_STREAKS_SQL = f"""
WITH {normalized_cte()},
a AS (SELECT DISTINCT employee, day FROM n WHERE employee IS NOT NULL AND day IS NOT NULL AND status = 'absent'),
g AS (SELECT employee, day, day - CAST(row_number() OVER (PARTITION BY employee ORDER BY day) AS INT) AS anchor FROM a),
r AS (SELECT employee, min(day) AS run_start, CAST(count(*) AS INT) AS run_days FROM g GROUP BY employee, anchor)
SELECT employee, count(*) AS runs, max(run_days) AS longest_days, arg_min(run_start, (-run_days, run_start)) AS longest_start
FROM r GROUP BY employee
"""


def attendance_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month: recorded days, days turned up (present,
    half-day or incomplete) and their ratio."""
    n = _norm(spark, tables_dir)
    turned_up = F.coalesce(n["status"].isin(*A.TURNED_UP), F.lit(False))
    per_day = n.where(n["employee"].isNotNull() & n["day"].isNotNull()).groupBy("employee", "day").agg(
        F.max(turned_up.cast("int")).alias("up"))
    out = per_day.groupBy("employee", A.month_text(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("recorded_days"), F.sum("up").cast("bigint").alias("present_days"))
    return out.withColumn("rate", F.col("present_days").cast("double") / F.col("recorded_days"))


ATTENDANCE_RATE_MONTHLY_SQL = (
    f"WITH {normalized_cte()} SELECT employee, strftime(day, '%Y-%m') AS month, count(DISTINCT day) AS recorded_days, "
    "count(DISTINCT day) FILTER (WHERE status IN ('present', 'half-day', 'incomplete')) AS present_days, "
    "CAST(count(DISTINCT day) FILTER (WHERE status IN ('present', 'half-day', 'incomplete')) AS DOUBLE) "
    "/ count(DISTINCT day) AS rate FROM n WHERE employee IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2"
)


def weekly_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and week: distinct employees who turned up at least once."""
    n = _norm(spark, tables_dir)
    counting = n.where(n["employee"].isNotNull() & n["day"].isNotNull()
                       & F.coalesce(n["status"].isin(*A.TURNED_UP), F.lit(False)))
    per_emp = counting.groupBy("site", A.week_start(F.col("day")).alias("week_start"), "employee").agg(
        F.count(F.lit(1)).alias("c"))
    return per_emp.groupBy("site", "week_start").agg(F.count(F.lit(1)).alias("headcount"))


WEEKLY_HEADCOUNT_SQL = (
    f"WITH {normalized_cte()} SELECT site, CAST(date_trunc('week', day) AS DATE) AS week_start, "
    "count(DISTINCT employee) AS headcount FROM n WHERE employee IS NOT NULL AND day IS NOT NULL "
    "AND status IN ('present', 'half-day', 'incomplete') GROUP BY 1, 2"
)


def unrecorded_roster_days(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Per roster person, the calendar days of ``year`` with no attendance record.

    Recorded days are counted per employee from distinct (employee, day) pairs,
    then attached to the roster; no calendar is materialised.
    """
    n = _norm(spark, tables_dir)
    days_in_year = 366 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 365
    recorded = (n.where(n["employee"].isNotNull() & (F.year(n["day"]) == year))
                .groupBy("employee", "day").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("employee").agg(F.count(F.lit(1)).cast("int").alias("recorded_days")))
    people = load_table(spark, tables_dir, "roster").select("id")
    joined = people.join(recorded, people["id"] == recorded["employee"], "left")
    rec = F.coalesce(F.col("recorded_days"), F.lit(0))
    return joined.select("id", rec.alias("recorded_days"), (F.lit(days_in_year) - rec).cast("int").alias("missing_days"))


UNRECORDED_ROSTER_DAYS_SQL = (
    f"WITH {normalized_cte()}, rec AS (SELECT employee, CAST(count(DISTINCT day) AS INT) AS d FROM n "
    "WHERE employee IS NOT NULL AND year(day) = 2025 GROUP BY employee) "
    "SELECT r.id, CAST(coalesce(rec.d, 0) AS INT) AS recorded_days, CAST(365 - coalesce(rec.d, 0) AS INT) AS missing_days "
    "FROM roster r LEFT JOIN rec ON rec.employee = r.id"
)


def approx_distinct_employees_daily(spark: SparkSession, tables_dir: str, rsd: float | None = None) -> DataFrame:
    """Distinct employees per (day, site), within the allowed relative error.

    Day-site groups are small (a few to a few hundred people), and a
    HyperLogLog sketch misses its error bound on small groups whenever two
    employees share a register. The default is therefore an exact count by
    two plain aggregations (distinct (day, site, employee), then count), which
    shuffles one row per employee-day and has zero error. Passing ``rsd``
    switches to HyperLogLog++ with that relative standard deviation, for
    groups of millions where a fixed-size sketch pays off.
    """
    n = _norm(spark, tables_dir)
    rows = n.where(n["employee"].isNotNull() & n["day"].isNotNull())
    if rsd is not None:
        return rows.groupBy("day", "site").agg(
            F.approx_count_distinct("employee", rsd).cast("double").alias("employees"))
    per_emp = rows.groupBy("day", "site", "employee").agg(F.count(F.lit(1)).alias("c"))
    return per_emp.groupBy("day", "site").agg(F.count(F.lit(1)).cast("double").alias("employees"))


APPROX_DISTINCT_EMPLOYEES_DAILY_SQL = (
    f"WITH {normalized_cte()} SELECT day, site, CAST(count(DISTINCT employee) AS DOUBLE) AS employees FROM n "
    "WHERE employee IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2"
)


# --- site reports --------------------------------------------------------------

def monthly_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count column per status per (site, month), by conditional aggregation
    (one pass, no separate job to discover the pivot values)."""
    n = _norm(spark, tables_dir)
    n = n.where(n["day"].isNotNull())
    named = [("present", "present"), ("absent", "absent"), ("incomplete", "incomplete"),
             ("leave", "leave"), ("half-day", "half_day")]
    aggs = [F.count(F.when(n["status"] == v, 1)).alias(c) for v, c in named]
    out = n.groupBy("site", A.month_text(n["day"]).alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"), *aggs)
    other = F.col("_rows") - sum((F.col(c) for _, c in named), F.lit(0))
    return out.select("site", "month", *[c for _, c in named], other.alias("other"))


MONTHLY_STATUS_PIVOT_SQL = (
    f"WITH {normalized_cte()} SELECT site, strftime(day, '%Y-%m') AS month, "
    "count(*) FILTER (WHERE status = 'present') AS present, count(*) FILTER (WHERE status = 'absent') AS absent, "
    "count(*) FILTER (WHERE status = 'incomplete') AS incomplete, count(*) FILTER (WHERE status = 'leave') AS leave, "
    "count(*) FILTER (WHERE status = 'half-day') AS half_day, "
    "count(*) FILTER (WHERE status IS NULL OR status NOT IN ('present','absent','incomplete','leave','half-day')) AS other "
    "FROM n WHERE day IS NOT NULL GROUP BY 1, 2"
)


def status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by site, month and status with subtotals and a grand total.

    The rows are first counted at the finest level; the rollup's row expansion
    then runs over that aggregate instead of over every attendance row.
    """
    n = _norm(spark, tables_dir)
    fine = n.where(n["day"].isNotNull()).groupBy(
        "site", A.month_text(n["day"]).alias("month"), "status").agg(F.count(F.lit(1)).alias("c"))
    rolled = fine.rollup("site", "month", "status").agg(
        F.sum("c").cast("bigint").alias("n"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1)
             .otherwise(0).cast("int"))
    return rolled.select(level.alias("level"), "site", "month", "status", "n")


STATUS_ROLLUP_SQL = (
    f"WITH {normalized_cte()}, f AS (SELECT site, strftime(day, '%Y-%m') AS month, status FROM n WHERE day IS NOT NULL) "
    "SELECT CAST(3 - grouping(site) - grouping(month) - grouping(status) AS INT) AS level, site, month, status, "
    "count(*) AS n FROM f GROUP BY ROLLUP (site, month, status)"
)


def absence_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and ISO weekday: rows, absences and the absence share."""
    n = _norm(spark, tables_dir)
    n = n.where(n["day"].isNotNull())
    out = n.groupBy("site", A.iso_weekday(n["day"]).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(n["status"] == "absent", 1)).alias("absences"))
    return out.withColumn("absence_rate", F.col("absences").cast("double") / F.col("rows"))


ABSENCE_BY_WEEKDAY_SQL = (
    f"WITH {normalized_cte()} SELECT site, CAST(isodow(day) AS INT) AS weekday, count(*) AS rows, "
    "count(*) FILTER (WHERE status = 'absent') AS absences, "
    "CAST(count(*) FILTER (WHERE status = 'absent') AS DOUBLE) / count(*) AS absence_rate "
    "FROM n WHERE day IS NOT NULL GROUP BY 1, 2"
)


MISSING_SITE = "__missing__"


def attendance_text_by_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every row as a comma-joined line into one folder per site, then read
    the folders back with each line tagged by its folder's site.

    Fails when ``out_dir`` already exists.
    """
    out_dir = out_dir or fresh_dir(spark, "attendance_text_by_location")
    att = attendance(spark, tables_dir)
    site = F.coalesce(A.site_key(F.col("location")), F.lit(MISSING_SITE))
    lines = att.select(site.alias("site"), delimited_line(RAW, ",", "").alias("line"))
    write_text_by(lines, "site", "line", out_dir)
    return read_text_by(spark, out_dir, "site", "line")


ATTENDANCE_TEXT_BY_LOCATION_SQL = (
    "SELECT coalesce(lower(trim(location)), '__missing__') AS site, concat_ws(',', "
    + ", ".join(f"coalesce({c}, '')" for c in A.ATTENDANCE_COLUMNS) + ") AS line FROM attendance"
)


ATTENDANCE_QUARANTINE_SQL = (
    f"WITH {normalized_cte()} SELECT {RAW_COLUMNS}, CASE WHEN employee IS NULL THEN 'bad_emp_id' "
    "WHEN day IS NULL THEN 'bad_date' "
    "WHEN status IS NULL OR status NOT IN ('present', 'absent', 'incomplete', 'leave', 'half-day') THEN 'bad_status' "
    "WHEN NOT ((actual_intime IS NULL OR actual_intime = '' OR t_in IS NOT NULL) "
    "AND (actual_outtime IS NULL OR actual_outtime = '' OR t_out IS NOT NULL) "
    "AND (regular_intime IS NULL OR regular_intime = '' OR r_in IS NOT NULL) "
    "AND (regular_outtime IS NULL OR regular_outtime = '' OR r_out IS NOT NULL)) THEN 'bad_time' "
    "WHEN employee NOT IN (SELECT id FROM roster WHERE id IS NOT NULL) THEN 'unknown_employee' END AS reason FROM n"
)
