"""Normalisation of the raw attendance text columns into typed values.

The attendance export delivers every column as text. These expressions turn
that text into the values the jobs reason about; anything that does not match
the expected shape becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An employee number is 1 to 10 digits once surrounding spaces are trimmed.
EMP_ID_PATTERN = r"\A[0-9]{1,10}\z"
# Clock times: HH:mm:ss or HH:mm with hours 00-23, minutes and seconds 00-59.
CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
# The two date layouts found in exports.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
DATE_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\z"
WHITE_SPACE = " \t\n\v\f\r"
# Status values a clean row may carry, after trimming and lower-casing.
KNOWN_STATUSES = ("present", "absent", "incomplete", "leave", "half-day")
# Statuses meaning the person turned up.
TURNED_UP = ("present", "half-day", "incomplete")

DAY_SECONDS = 86400
HALF_DAY_SECONDS = 43200

ATTENDANCE_COLUMNS = (
    "emp_id",
    "att_date",
    "actual_intime",
    "actual_outtime",
    "regular_intime",
    "regular_outtime",
    "location",
    "attendance",
)
TIME_COLUMNS = ("actual_intime", "actual_outtime", "regular_intime", "regular_outtime")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def employee_number(emp_id="emp_id") -> Column:
    """Integer value of an emp_id made of 1 to 10 digits after trimming spaces."""
    t = F.trim(_col(emp_id))
    return F.when(t.rlike(EMP_ID_PATTERN), t.try_cast("bigint"))


def calendar_day(att_date="att_date") -> Column:
    """A real calendar date written yyyy-MM-dd or dd/MM/yyyy, else NULL."""
    c = _col(att_date)
    return F.when(c.rlike(DATE_PATTERN), F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS]))


def is_clock_time(t) -> Column:
    """True when the text is a valid HH:mm:ss or HH:mm clock time."""
    return F.coalesce(_col(t).rlike(CLOCK_PATTERN), F.lit(False))


def clock_seconds(t) -> Column:
    """Seconds after midnight of an HH:mm:ss or HH:mm clock time, else NULL."""
    c = _col(t)
    hours = F.substring(c, 1, 2).try_cast("int")
    minutes = F.substring(c, 4, 2).try_cast("int")
    seconds = F.when(F.length(c) == 8, F.substring(c, 7, 2).try_cast("int")).otherwise(0)
    return F.when(c.rlike(CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)


def site_key(location="location") -> Column:
    """Location without white space around it and lower-cased: spelling variants of one site coincide."""
    return F.lower(F.trim(_col(location), F.lit(WHITE_SPACE)))


def status_key(attendance="attendance") -> Column:
    """Attendance status trimmed and lower-cased."""
    return F.lower(F.trim(_col(attendance)))


def wrapped_difference(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, moved into (-43200, 43200] across midnight."""
    return F.lit(HALF_DAY_SECONDS) - F.pmod(F.lit(HALF_DAY_SECONDS) - (later - earlier), F.lit(DAY_SECONDS))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, plus a day when ``end`` is earlier."""
    return F.pmod(end - start, F.lit(DAY_SECONDS))


def moment(day: Column, seconds: Column) -> Column:
    """The timestamp (without time zone) so many seconds after the start of ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def month_text(day: Column) -> Column:
    """The day's month as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def iso_weekday(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(day) + 1


def normalized(att):
    """Add typed columns next to the raw ones.

    employee, day, site, status and the four clock times in seconds
    (t_in, t_out, r_in, r_out). Unused columns cost nothing: Catalyst prunes them.
    """
    return att.select(
        *[F.col(c) for c in att.columns],
        employee_number().alias("employee"),
        calendar_day().alias("day"),
        site_key().alias("site"),
        status_key().alias("status"),
        clock_seconds("actual_intime").alias("t_in"),
        clock_seconds("actual_outtime").alias("t_out"),
        clock_seconds("regular_intime").alias("r_in"),
        clock_seconds("regular_outtime").alias("r_out"),
    )
