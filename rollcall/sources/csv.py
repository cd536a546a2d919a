"""CSV readers: files in a folder, and landed CSV lines held as a table.

A landed-lines table has one row per physical line: ``path``, ``line_no``
(1-based), ``modified_at`` and ``line`` (without its ``\\n``). It is what
``read_landed_files`` produces from a folder, and it lets every file be parsed
line by line in parallel with no shuffle.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.csvline import ATTENDANCE_FIELDS, ATTENDANCE_SCHEMA, field_count, fields, parse_fields, without_cr
from rollcall.operators.join import join_dimension


def read_csv_declared(spark: SparkSession, path, schema: str = ATTENDANCE_SCHEMA, **options) -> DataFrame:
    """Scan CSV files with a header under a declared schema.

    Fields bind by position, whatever the header says. A doubled quote in a quoted
    field stands for one. Empty fields are NULL,
    short rows are padded with NULL, long rows are cut, blank lines are skipped.
    """
    return spark.read.csv(path, schema=schema, header=True, **{"escape": '"', **options})


def read_csv_inferred(spark: SparkSession, path, **options) -> DataFrame:
    """Scan CSV files taking names from the header and types from the data.

    Inference costs one extra pass over the files and rewrites values ('007'
    becomes 7), so prefer ``read_csv_declared`` for anything that matters.
    """
    return spark.read.csv(path, header=True, inferSchema=True, **options)


def with_inferred_types(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` of text written to ``folder`` once, compressed, and scanned with types taken from the data."""
    rows.write.csv(folder, header=True, escape='"', compression="gzip")
    return read_csv_inferred(rows.sparkSession, folder, escape='"')


def read_landed_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A folder of CSV files as a landed-lines table.

    Large files are read in splits by several tasks. Lines are numbered within their split,
    and each split goes on where the ones before it in its file end, so the numbers are
    those of the whole file. ``modified_at`` is the file's modification time. ``root``, when
    given, is removed from the front of each file path. An empty file has no line.
    """
    # Only a line feed ends a line; a carriage return before it stays.
    files = (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(folder))
    lines = files.select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"), F.col("value").alias("line"))
    # One row for each split. The scan deals the same splits to the same tasks both times.
    splits = lines.groupBy("split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("split.file_path").orderBy("split.file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    starts = splits.select(F.col("split").alias("own"), (before + 1 - F.col("first")).alias("shift"))
    numbered = join_dimension(lines, starts, "split", "own", "inner")
    return numbered.select(_below_root(F.col("split.file_path"), root).alias("path"), (F.col("row") + F.col("shift")).alias("line_no"),
                           "modified_at", "line")


def _below_root(path: Column, root: str | None) -> Column:
    return path if root is None else F.regexp_replace(path, "^(file:)?(//)?" + _regex_escape(root.rstrip("/")), "")


def lines_of_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """Split whole-file rows (``value`` plus the file metadata) into lines."""
    path = _below_root(F.col("_metadata.file_path"), root)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    numbered = files.select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    )
    return numbered.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "modified_at", "line")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 whose text (without a trailing CR) is not empty."""
    return lines.withColumn("text", without_cr(F.col("line"))).where(
        (F.col("line_no") > 1) & (F.col("text") != ""))


def parse_declared(lines: DataFrame, keep=("path", "line_no", "modified_at")) -> DataFrame:
    """Parse landed lines under the declared attendance schema, by position.

    Line 1 of every file is skipped as the header whatever it holds; blank
    lines give no row. Parsing follows Spark's CSV rules (see ``parse_fields``).
    """
    parsed = data_lines(lines).select(*keep, parse_fields(F.col("text")).alias("_r"))
    return parsed.select(*keep, *[F.col("_r")[c].alias(c) for c in ATTENDANCE_FIELDS])


def _column_names(header: str) -> list[str]:
    """Lower-case names of a header's fields; one that is empty or repeated gets its position."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header]), [])):
        name = name.strip().lower() or "_c"
        names.append(f"{name}{i}" if name == "_c" or name in names else name)
    return names


def _header_or_blanks(first_line: Column) -> Column:
    """The line, or as many empty names as it has fields if one of them is a number, date or clock time."""
    value = F.exists(fields(first_line), lambda x: F.coalesce(x.rlike(r"\A\s*[0-9][0-9:/.\s-]*\z"), F.lit(False)))
    return F.when(value, F.concat(F.lit('""'), F.repeat(F.lit(","), field_count(first_line) - 1))).otherwise(first_line)


def fields_by_header(lines: DataFrame) -> DataFrame | None:
    """The data of landed lines as text, with a column for every name in any file's header.

    Each file's fields go by its own header; a name it lacks is NULL. The fields of a file
    whose first line holds values go by position (``_c0``, ``_c1``, ...): values taken for names
    would add columns with every such file. None if no header has a name.
    """
    heads = lines.where("line_no = 1").select(
        F.col("path").alias("_file"), _header_or_blanks(without_cr(F.col("line"))).alias("header"))
    headers = {r["header"]: _column_names(r["header"]) for r in heads.select("header").distinct().collect()}
    names = list(dict.fromkeys(name for found in headers.values() for name in found))
    if not names:
        return None
    places = lines.sparkSession.createDataFrame(
        [(header, [found.index(n) + 1 if n in found else None for n in names]) for header, found in headers.items()],
        "header string, places array<int>")
    width = max(map(len, headers.values()))
    fields = parse_fields(F.col("text"), ", ".join(f"f{i} string" for i in range(width)))
    parsed = data_lines(lines).select("path", fields.alias("_r")).select(
        "path", F.array(*(F.col("_r")[f"f{i}"] for i in range(width))).alias("_f"))
    joined = join_dimension(parsed, heads.join(F.broadcast(places), "header").drop("header"), "path", "_file", "inner")
    return joined.select(*(F.get("_f", F.get("places", F.lit(i)) - 1).alias(n) for i, n in enumerate(names)))
