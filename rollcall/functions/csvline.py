"""Expressions over one raw CSV line (text without its line terminator)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header an attendance export declares, in its declared order.
ATTENDANCE_HEADER = "emp_id,att_date,actual_intime,actual_outtime,regular_intime,regular_outtime,location,attendance"
ATTENDANCE_FIELDS = tuple(ATTENDANCE_HEADER.split(","))
ATTENDANCE_SCHEMA = ", ".join(f"{c} string" for c in ATTENDANCE_FIELDS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_cr(line) -> Column:
    """The line's text without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def quote_count(text) -> Column:
    """Number of double-quote characters in the text."""
    t = _col(text)
    return F.length(t) - F.length(F.replace(t, F.lit('"'), F.lit("")))


def field_count(text) -> Column:
    """Commas outside double quotes, plus one.

    Quoted sections are removed pairwise from the left; an unpaired quote opens
    a section that runs to the end of the line.
    """
    t = _col(text)
    outside = F.regexp_replace(F.regexp_replace(t, '"[^"]*"', ""), r'"[^"]*\z', "")
    return (F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit("")))).cast("int") + 1


def parse_fields(text, schema: str = ATTENDANCE_SCHEMA) -> Column:
    """Parse a line by position into a struct with Spark's CSV rules.

    Commas separate fields, double quotes enclose a field and are removed, two
    of them inside one stand for one, a backslash is plain text, an empty field is NULL, missing trailing fields are NULL and extra fields are
    dropped.
    """
    return F.from_csv(_col(text), schema, {"mode": "PERMISSIVE", "escape": '"'})


# A field after a comma: quoted, with doubled quotes inside, or up to the next comma.
_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'


def fields(text) -> Column:
    """All fields of a line as an array of text, by the rules of ``parse_fields`` but for any number of them."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(_FIELD), F.lit(1))
    quoted = lambda x: F.replace(F.regexp_replace(x, r'(?s)\A"(.*)"\z', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda x: F.nullif(F.when(x.startswith('"'), quoted(x)).otherwise(x), F.lit("")))


def header_names(text) -> Column:
    """The comma-separated names of a header line, trimmed and lower-cased."""
    return F.transform(F.split(_col(text), ",", -1), lambda x: F.lower(F.trim(x)))
