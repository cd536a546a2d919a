"""Who was where and when: jobs over the times between punch-in and punch-out.

Times are compared as seconds after the start of a day. Before any window the rows of a
badge or site are brought down to one for each second of a day, so the busiest of them
gives a task at most 86,400 rows a day, however many records it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import load_table
from rollcall.functions.attendance import DAY_SECONDS, moment, normalized
from rollcall.operators.parts import in_parts
from rollcall.plans.oracle import normalized_cte

LEAST_REST_SECONDS = 11 * 3600
QUARTER_SECONDS = 15 * 60


def stays(attendance: DataFrame) -> DataFrame:
    """``employee, day, site, start, end`` of every record with both times, in seconds after
    the start of ``day``. A stay that ends before it starts ends the next day."""
    rows = normalized(attendance).where(
        "employee IS NOT NULL AND day IS NOT NULL AND t_in IS NOT NULL AND t_out IS NOT NULL")
    end = F.col("t_out") + F.when(F.col("t_out") < F.col("t_in"), DAY_SECONDS).otherwise(0)
    return rows.select("employee", "day", "site", F.col("t_in").alias("start"), end.alias("end"))


def merged(intervals: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The intervals (``start``, ``end``) of each key that overlap or touch, joined into one.

    ``rows`` is about how many intervals there are. Returns the keys, ``start``, ``end`` and ``pairs``, the number of different intervals in it.
    """
    # Of intervals that start together only the longest matters.
    starts = (in_parts(intervals.select(*keys, "start", "end"), [*keys, "start"], rows).distinct()
              .groupBy(*keys, "start").agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("pairs")))
    in_order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = in_parts(starts, keys, rows).withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(in_order))
    return numbered.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("pairs").alias("pairs")).drop("number")


def attendance_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and day, the sessions that overlapping or touching punch pairs form,
    whatever their sites, so that repeated rows and a shared badge count no time twice."""
    attendance = load_table(spark, tables_dir, "attendance")
    sessions = merged(stays(attendance), ["employee", "day"], attendance.count())
    number = F.row_number().over(Window.partitionBy("employee", "day").orderBy("start"))
    return sessions.select("employee", "day", number.alias("session"), moment(F.col("day"), F.col("start")).alias("started"),
                           moment(F.col("day"), F.col("end")).alias("ended"), "pairs")


_STAYS = f"""{normalized_cte()},
stays AS (SELECT DISTINCT employee, day, site, t_in AS s, t_out + CASE WHEN t_out < t_in THEN 86400 ELSE 0 END AS e
  FROM n WHERE employee IS NOT NULL AND day IS NOT NULL AND t_in IS NOT NULL AND t_out IS NOT NULL)"""

ATTENDANCE_SESSIONS_SQL = f"""WITH {_STAYS},
p AS (SELECT DISTINCT employee, day, s, e FROM stays),
o AS (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY employee, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  THEN 0 ELSE 1 END AS opens FROM p),
g AS (SELECT *, sum(opens) OVER (PARTITION BY employee, day ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT employee, day, CAST(session AS INT) AS session, CAST(day AS TIMESTAMP) + to_seconds(min(s)) AS started,
  CAST(day AS TIMESTAMP) + to_seconds(max(e)) AS ended, count(*) AS pairs
FROM g GROUP BY employee, day, session
"""


def rest_period_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workdays that began less than eleven hours after the end of the employee's previous
    one, however many days before that was. The rest is negative where they overlap."""
    workdays = stays(load_table(spark, tables_dir, "attendance")).groupBy("employee", "day").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    # One row for each calendar day of an employee.
    before = Window.partitionBy("employee").orderBy("day")
    found = workdays.select("employee", "day", "start", F.lag("day").over(before).alias("previous_day"),
                            F.lag("end").over(before).alias("previous_end"))
    days = F.date_diff("day", "previous_day").cast("bigint")
    rest = days * DAY_SECONDS + F.col("start") - F.col("previous_end")
    return found.select("employee", "day", "previous_day", rest.alias("rest_seconds")).where(F.col("rest_seconds") < LEAST_REST_SECONDS)


REST_PERIOD_VIOLATIONS_SQL = f"""WITH {_STAYS},
w AS (SELECT employee, day, min(CAST(day AS TIMESTAMP) + to_seconds(s)) AS b, max(CAST(day AS TIMESTAMP) + to_seconds(e)) AS f
  FROM stays GROUP BY employee, day)
SELECT w.employee, w.day, p.day AS previous_day, CAST(epoch(w.b) - epoch(p.f) AS BIGINT) AS rest_seconds
FROM w JOIN w p ON p.employee = w.employee AND p.day = (SELECT max(q.day) FROM w q WHERE q.employee = w.employee AND q.day < w.day)
WHERE epoch(w.b) - epoch(p.f) < 39600
"""


def busiest_moments(events: DataFrame, rows: int) -> DataFrame:
    """``peak`` per site and calendar day: the largest running total of ``change`` as ``there``,
    and the first ``second`` with it as ``before``, negated.

    ``rows`` is about how many events there are. Each quarter of an hour is summed up on its
    own, and only the totals and peaks of the quarters of a day are brought together.
    """
    day, quarter = ["site", "calendar_day"], ["site", "calendar_day", "quarter"]
    quarter_number = F.floor(F.col("second") / QUARTER_SECONDS)
    changes = (in_parts(events, [*day, quarter_number], rows).withColumn("quarter", quarter_number)
               .groupBy(*quarter, "second").agg(F.sum("change").alias("change")))
    there = F.sum("change").over(Window.partitionBy(*quarter).orderBy("second"))
    quarters = changes.withColumn("there", there).groupBy(*quarter).agg(
        F.sum("change").alias("change"), F.max(F.struct("there", (-F.col("second")).alias("before"))).alias("peak"))
    earlier = Window.partitionBy(*day).orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    already = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peak = F.struct((already + F.col("peak.there")).alias("there"), "peak.before")
    return in_parts(quarters, day, rows).select(*day, peak.alias("peak")).groupBy(*day).agg(F.max("peak").alias("peak"))


def site_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and calendar day, the largest number of different employees on site at one
    moment, and the first moment with it. A stay past midnight counts on both days."""
    attendance = load_table(spark, tables_dir, "attendance")
    records = attendance.count()
    rows = stays(attendance).where(F.col("end") > F.col("start"))
    today = F.struct(F.col("day").alias("calendar_day"), "start", F.least("end", F.lit(DAY_SECONDS)).alias("end"))
    tomorrow = F.when(F.col("end") > DAY_SECONDS, F.struct(
        F.date_add("day", 1).alias("calendar_day"), F.lit(0).alias("start"), (F.col("end") - DAY_SECONDS).alias("end")))
    parts = (rows.select("site", "employee", F.explode(F.array(today, tomorrow)).alias("part"))
             .where("part IS NOT NULL").select("site", "employee", "part.*"))
    # Each employee counts once at a time; then arrivals and departures of all are summed up.
    present = merged(parts, ["site", "calendar_day", "employee"], records)
    events = present.select("site", "calendar_day", F.explode(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))).alias("event")).select("site", "calendar_day", "event.*")
    peaks = busiest_moments(events, 2 * records)
    return peaks.select("site", "calendar_day", F.col("peak.there").alias("peak"),
                        moment(F.col("calendar_day"), -F.col("peak.before")).alias("peak_at"))


# Counts who is there at every moment that someone arrives, and at midnight.
SITE_PEAK_OCCUPANCY_SQL = f"""WITH {_STAYS},
v AS (SELECT coalesce('=' || site, '') AS k, employee, CAST(day AS TIMESTAMP) + to_seconds(s) AS b, CAST(day AS TIMESTAMP) + to_seconds(e) AS f
  FROM stays WHERE e > s),
m AS (SELECT k, b AS t FROM v UNION SELECT k, date_trunc('day', f) FROM v WHERE date_trunc('day', f) > b AND date_trunc('day', f) < f),
c AS (SELECT m.k, m.t, count(DISTINCT v.employee) AS there FROM m JOIN v ON v.k = m.k AND v.b <= m.t AND m.t < v.f GROUP BY m.k, m.t),
r AS (SELECT *, row_number() OVER (PARTITION BY k, CAST(t AS DATE) ORDER BY there DESC, t) AS rank FROM c)
SELECT CASE WHEN k <> '' THEN substr(k, 2) END AS site, CAST(t AS DATE) AS calendar_day, there AS peak, t AS peak_at FROM r WHERE rank = 1
"""
