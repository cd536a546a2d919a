"""Plain-Python restatements of the jobs' rules, used as brute-force references."""

from __future__ import annotations

import csv
import datetime
import re

import pyarrow.parquet as pq

FIELDS = ["emp_id", "att_date", "actual_intime", "actual_outtime", "regular_intime",
          "regular_outtime", "location", "attendance"]


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def files_of(tables_dir: str) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for row in table(tables_dir, "attendance_files"):
        out.setdefault(row["path"], []).append(row)
    for rows in out.values():
        rows.sort(key=lambda r: r["line_no"])
    return out


def text_of(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split_fields(text: str) -> list[str]:
    return next(csv.reader([text]))


def fixed(fields: list[str], width: int = 8) -> list[str | None]:
    fields = (fields + [""] * width)[:width]
    return [f if f != "" else None for f in fields]


def employee(emp_id):
    if emp_id is None:
        return None
    t = emp_id.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]{1,10}", t) else None


def day(att_date):
    if att_date is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, att_date):
            try:
                return datetime.datetime.strptime(att_date, fmt).date()
            except ValueError:
                return None
    return None


def render_number(x: float) -> str:
    if x == int(x):
        return str(int(x))
    return repr(x)
