"""Reference SQL shared by the jobs' DuckDB checks: normalising attendance.

The expressions restate, in DuckDB's dialect, the normalisation rules of
``rollcall.functions.attendance``.
"""

from __future__ import annotations


def clock_seconds_sql(col: str) -> str:
    """DuckDB expression: seconds after midnight of a clock-time column."""
    return (
        f"CASE WHEN regexp_full_match({col}, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') "
        f"THEN CAST(substr({col},1,2) AS INT)*3600 + CAST(substr({col},4,2) AS INT)*60 "
        f"+ CASE WHEN length({col}) = 8 THEN CAST(substr({col},7,2) AS INT) ELSE 0 END END"
    )


def wrapped_sql(later: str, earlier: str) -> str:
    """DuckDB expression: later minus earlier, moved into (-43200, 43200]."""
    return f"(43200 - ((((43200 - ({later} - {earlier})) % 86400) + 86400) % 86400))"


def elapsed_sql(start: str, end: str) -> str:
    """DuckDB expression: seconds from start to end across midnight."""
    return f"(((({end} - {start}) % 86400) + 86400) % 86400)"


EMPLOYEE_SQL = (
    "CASE WHEN regexp_full_match(trim(emp_id), '[0-9]{1,10}') THEN CAST(trim(emp_id) AS BIGINT) END"
)
DAY_SQL = (
    "CASE WHEN regexp_full_match(att_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(att_date, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(att_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(att_date, '%d/%m/%Y') AS DATE) END"
)

RAW_COLUMNS = (
    "emp_id, att_date, actual_intime, actual_outtime, regular_intime, regular_outtime, location, attendance"
)


def normalized_cte(name: str = "n", distinct: bool = False) -> str:
    """A CTE over ``attendance`` adding employee, day, site, status and clock seconds."""
    source = f"(SELECT DISTINCT {RAW_COLUMNS} FROM attendance)" if distinct else "attendance"
    return (
        f"{name} AS (SELECT *, {EMPLOYEE_SQL} AS employee, {DAY_SQL} AS day, "
        "lower(trim(location)) AS site, lower(trim(attendance)) AS status, "
        f"{clock_seconds_sql('actual_intime')} AS t_in, {clock_seconds_sql('actual_outtime')} AS t_out, "
        f"{clock_seconds_sql('regular_intime')} AS r_in, {clock_seconds_sql('regular_outtime')} AS r_out "
        f"FROM {source} a)"
    )
