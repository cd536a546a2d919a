"""Comparing two feeds that should hold the same attendance records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import load_table
from rollcall.functions.attendance import ATTENDANCE_COLUMNS, WHITE_SPACE, calendar_day, employee_number
from rollcall.plans.files import READ_CSV_BY_HEADER_SQL, read_csv_by_header
from rollcall.plans.oracle import DAY_SQL, EMPLOYEE_SQL

KEYS = ("employee", "day")
COMPARED = tuple(c for c in ATTENDANCE_COLUMNS if c not in ("emp_id", "att_date"))
# A capital letter, as lower-cased fields hold none: different records never give the same text.
BETWEEN_FIELDS = "X"


def records(attendance: DataFrame) -> DataFrame:
    """``employee``, ``day`` and the other columns without spacing and case, empty ones as NULL.
    Rows without an employee or a real day are left out."""
    plain = (F.nullif(F.lower(F.trim(c, F.lit(WHITE_SPACE))), F.lit("")).alias(c) for c in COMPARED)
    return attendance.select(employee_number().alias("employee"), calendar_day().alias("day"), *plain).where(
        "employee IS NOT NULL AND day IS NOT NULL")


def in_one_text(records: DataFrame) -> DataFrame:
    """``employee``, ``day`` and ``record``, the other columns of ``records`` as one text:
    shuffled and compared, it takes less room than a column for each."""
    fields = (F.coalesce(c, F.lit("")) for c in COMPARED)
    return records.select(*KEYS, F.concat_ws(BETWEEN_FIELDS, *fields).alias("record"))


def compare_records(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = KEYS, names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """For every key with a record on one side only: ``only_<left>``, ``only_<right>`` and ``in_both``,
    the number of different records found there.

    Both sides have the same columns, and NULLs compare equal. Nothing is joined: each
    side marks its records, and equal ones are combined before they are shuffled.
    """
    marked = left.withColumns({"_left": F.lit(True), "_right": F.lit(False)}).unionByName(
        right.withColumns({"_left": F.lit(False), "_right": F.lit(True)}))
    found = marked.groupBy(*left.columns).agg(F.max("_left").alias("_left"), F.max("_right").alias("_right"))
    counted = found.groupBy(*keys).agg(
        F.count_if(~F.col("_right")).alias(f"only_{names[0]}"), F.count_if(~F.col("_left")).alias(f"only_{names[1]}"),
        F.count_if(F.col("_left") & F.col("_right")).alias("in_both"))
    return counted.where((F.col(f"only_{names[0]}") > 0) | (F.col(f"only_{names[1]}") > 0))


def attendance_feed_reconciliation(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Every employee and day on which the attendance table and the landed files differ.

    Files bind their fields by their own header; those without the declared names are
    left out and listed in ``rejected_dir``.
    """
    landed = read_csv_by_header(spark, tables_dir, rejected_dir)
    table = load_table(spark, tables_dir, "attendance")
    return compare_records(in_one_text(records(landed)), in_one_text(records(table)), names=("files", "table"))


_PLAIN_SQL = ", ".join(
    f"nullif(lower(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS {c}" for c in COMPARED)
_RECORDS_SQL = f"SELECT DISTINCT {EMPLOYEE_SQL} AS employee, {DAY_SQL} AS day, {_PLAIN_SQL} FROM"
ATTENDANCE_FEED_RECONCILIATION_SQL = f"""WITH
f AS (SELECT * FROM ({_RECORDS_SQL} ({READ_CSV_BY_HEADER_SQL})) WHERE employee IS NOT NULL AND day IS NOT NULL),
t AS (SELECT * FROM ({_RECORDS_SQL} attendance) WHERE employee IS NOT NULL AND day IS NOT NULL),
c AS (SELECT employee, day, 1 AS f, 0 AS t, 0 AS b FROM (SELECT * FROM f EXCEPT SELECT * FROM t)
  UNION ALL SELECT employee, day, 0, 1, 0 FROM (SELECT * FROM t EXCEPT SELECT * FROM f)
  UNION ALL SELECT employee, day, 0, 0, 1 FROM (SELECT * FROM t INTERSECT SELECT * FROM f))
SELECT employee, day, CAST(sum(f) AS BIGINT) AS only_files, CAST(sum(t) AS BIGINT) AS only_table, CAST(sum(b) AS BIGINT) AS in_both
FROM c GROUP BY employee, day HAVING sum(f) + sum(t) > 0
"""
