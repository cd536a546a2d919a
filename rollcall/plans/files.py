"""Jobs over landed attendance CSV files (the ``attendance_files`` lines table).

Every file is parsed line by line: a line is one record, so parsing is a
narrow, shuffle-free projection. Per-file facts (header, line counts, content
fingerprints) are aggregates keyed by path, combined map-side, so even the few
very large files never sit whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import fresh_dir, load_table
from rollcall.functions import attendance as A
from rollcall.functions.csvline import (
    ATTENDANCE_FIELDS,
    ATTENDANCE_HEADER,
    field_count,
    header_names,
    parse_fields,
    quote_count,
    without_cr,
)
from rollcall.functions.text import delimited_line
from rollcall.operators.join import join_dimension
from rollcall.operators.latest import latest_per_key
from rollcall.plans.oracle import DAY_SQL, EMPLOYEE_SQL
from rollcall.sources.csv import data_lines, parse_declared
from rollcall.sources.csv import read_csv_declared as scan_declared
from rollcall.sources.curated import upsert_latest
from rollcall.sources.text import write_text

FIELDS = list(ATTENDANCE_FIELDS)
_SORTED_NAMES = sorted(ATTENDANCE_FIELDS)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-lines table: one row per physical line of every landed file."""
    return load_table(spark, tables_dir, "attendance_files")


def read_csv_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files parsed under the declared eight-text-column schema, by position."""
    return parse_declared(landed_lines(spark, tables_dir), keep=()).select(*FIELDS)


def csv_to_text(lines: DataFrame, dest: str, null_value: str | None = None) -> None:
    """Parse landed lines by position and write each row as one delimited text line.

    Without ``null_value`` a NULL field fails the job. Fails when ``dest`` exists.
    """
    parsed = parse_declared(lines, keep=())
    write_text(parsed.select(delimited_line(FIELDS, ",", null_value).alias("line")), dest)


def attendance_csv_to_text(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Export the landed files as comma-joined text (NULL as '') and read it back."""
    dest = dest or fresh_dir(spark, "attendance_csv_to_text")
    csv_to_text(landed_lines(spark, tables_dir), dest, null_value="")
    return spark.read.text(dest).select(F.col("value").alias("line"))


def _with_shape(lines: DataFrame) -> DataFrame:
    d = data_lines(lines)
    fields = field_count(F.col("text"))
    reason = (F.when(quote_count(F.col("text")) % 2 == 1, "unbalanced_quote")
              .when(fields < 8, "too_few_fields").when(fields > 8, "too_many_fields"))
    return d.withColumn("fields", fields).withColumn("reason", reason)


def malformed_csv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split data lines into well-formed rows (parsed, for loading) and rejected
    lines with their reason (quarantine), written in one pass; return the
    quarantine read back."""
    out_dir = out_dir or fresh_dir(spark, "malformed_csv_lines")
    shaped = _with_shape(landed_lines(spark, tables_dir))
    parsed = shaped.select("path", "line_no", "fields", "reason", parse_fields(F.col("text")).alias("_r"))
    table = parsed.select("path", "line_no", "fields", "reason",
                          *[F.col("_r")[c].alias(c) for c in FIELDS],
                          F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("outcome"))
    table.write.partitionBy("outcome").parquet(out_dir)
    back = spark.read.schema(table.schema).parquet(out_dir).where(F.col("outcome") == "quarantine")
    return back.select("path", "line_no", "fields", "reason")


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("path", without_cr(F.col("line")).alias("header"))


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files grouped by the header line they carry, with how it compares to the
    declared header."""
    h = _headers(landed_lines(spark, tables_dir))
    counted = h.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    names = header_names(F.col("header"))
    same_names = F.array_sort(names) == F.array(*[F.lit(x) for x in _SORTED_NAMES])
    same_order = names == F.array(*[F.lit(x) for x in FIELDS])
    return counted.select(
        "header", "files", (F.col("header") == ATTENDANCE_HEADER).alias("exact"),
        same_names.alias("same_names"), (same_names & same_order).alias("same_order"))


def attendance_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: line counts, blank/short/long rows, CRLF endings and
    whether line 1 is exactly the declared header."""
    lines = landed_lines(spark, tables_dir)
    text = without_cr(F.col("line"))
    is_data = (F.col("line_no") > 1) & (text != "")
    fields = field_count(text)
    return lines.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & (text == ATTENDANCE_HEADER)), F.lit(False)).alias("header_ok"),
        F.count(F.when(text == "", 1)).alias("blank_lines"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.count(F.when(is_data & (fields < 8), 1)).alias("short_rows"),
        F.count(F.when(is_data & (fields > 8), 1)).alias("long_rows"),
    )


def read_csv_by_header(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Landed files parsed by the names in each file's own header.

    A file whose header is not the eight declared names (in any order, any case)
    is rejected and listed in ``rejected_dir``. Each accepted file's header
    becomes a small per-file row of field positions, joined to its lines.
    """
    rejected_dir = rejected_dir or fresh_dir(spark, "rejected_headers")
    lines = landed_lines(spark, tables_dir)
    heads = _headers(lines).withColumn("_names", header_names(F.col("header")))
    accepted = F.array_sort(F.col("_names")) == F.array(*[F.lit(x) for x in _SORTED_NAMES])
    # One row per file; it feeds the rejected list, a size check and the join,
    # so it is materialised once rather than rescanning every line for each.
    heads = heads.withColumn("accepted", accepted).checkpoint()
    heads.where(~F.col("accepted")).select("path", "header").write.parquet(rejected_dir)
    positions = heads.where(F.col("accepted")).select(
        F.col("path").alias("_file"),
        *[F.array_position(F.col("_names"), c).cast("int").alias(f"_pos_{c}") for c in FIELDS])
    raw_schema = ", ".join(f"f{i} string" for i in range(len(FIELDS)))
    parsed = data_lines(lines).select("path", parse_fields(F.col("text"), raw_schema).alias("_r"))
    parsed = parsed.select("path", F.array(*[F.col("_r")[f"f{i}"] for i in range(len(FIELDS))]).alias("_f"))
    joined = join_dimension(parsed, positions, "path", "_file", "inner")
    return joined.select("path", *[F.element_at(F.col("_f"), F.col(f"_pos_{c}")).alias(c) for c in FIELDS])


CURATED_KEYS = ("employee", "day")
CURATED_ORDER = ("modified_at", "path", "line_no")
CURATED_COLUMNS = ("employee", "day", "actual_intime", "actual_outtime", "regular_intime",
                   "regular_outtime", "location", "attendance", "path", "modified_at")


def curated_updates(lines: DataFrame) -> DataFrame:
    """Parsed landed rows keyed by (employee, day), ready for ``upsert_latest``."""
    parsed = parse_declared(lines)
    keyed = parsed.select(
        A.employee_number(F.col("emp_id")).alias("employee"), A.calendar_day(F.col("att_date")).alias("day"),
        *FIELDS[2:], "path", "modified_at", "line_no")
    keyed = keyed.where(F.col("employee").isNotNull() & F.col("day").isNotNull())
    return keyed.withColumn("month", A.month_text(F.col("day")))


def merge_into_curated(spark: SparkSession, table_path: str, lines: DataFrame) -> None:
    """Upsert landed lines into the curated (employee, day) table at ``table_path``."""
    upsert_latest(spark, table_path, curated_updates(lines), CURATED_KEYS, CURATED_ORDER, "month")


def read_curated(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated table's rows, without its partition and ordering columns."""
    return spark.read.parquet(table_path).select(*CURATED_COLUMNS)


def curated_attendance_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert every landed file into the curated (employee, day) table, where the
    latest landed version wins, and read the table back."""
    table_path = table_path or fresh_dir(spark, "curated_attendance")
    merge_into_curated(spark, table_path, landed_lines(spark, tables_dir))
    return read_curated(spark, table_path)


def resent_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content repeats an earlier landed file line for line.

    Each file gets an order-aware fingerprint (line count plus two sums of
    per-line hashes that include the line number), computed as a map-side
    combined aggregate. Files sharing a fingerprint are candidates; each
    candidate is then verified line by line against its group's original.
    """
    lines = landed_lines(spark, tables_dir)
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("rollcall")).cast("decimal(38,0)")
    files = lines.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    fp = ["lines", "_h1", "_h2"]
    originals = files.groupBy(*fp).agg(
        F.min_by("path", F.struct("modified_at", "path")).alias("original_path"),
        F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    # Candidates are few and feed three steps: materialise them once.
    candidates = files.join(originals, fp).where(F.col("path") != F.col("original_path")) \
        .select("path", "original_path", "lines").checkpoint()
    # Only the lines of candidates and of their originals take part in the
    # verification. One size-checked semi-join scan picks them out, and that
    # small set is checkpointed so both sides of the comparison read it.
    interest = candidates.select(F.col("path").alias("_path")).unionByName(
        candidates.select(F.col("original_path").alias("_path"))).distinct()
    relevant = join_dimension(lines.select("path", "line_no", "line"), interest, "path", "_path",
                              "left_semi").checkpoint()
    cand_lines = join_dimension(relevant, candidates.select("path", "original_path"), "path", "path", "inner")
    orig_lines = relevant.select(F.col("path").alias("original_path"), "line_no", F.col("line").alias("_orig"))
    matched = cand_lines.join(orig_lines, ["original_path", "line_no"]).where(F.col("line") == F.col("_orig")) \
        .groupBy("path").agg(F.count(F.lit(1)).alias("_matched"))
    return candidates.join(matched, "path").where(F.col("_matched") == F.col("lines")) \
        .select("path", "original_path", "lines")


def file_landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: the day most of its data lines describe (earliest on
    ties) and how many hours after that day's midnight the file landed."""
    lines = landed_lines(spark, tables_dir)
    d = data_lines(lines)
    second = parse_fields(F.col("text"), "f0 string, f1 string")["f1"]
    dated = d.select("path", "modified_at", A.calendar_day(second).alias("day")).where(F.col("day").isNotNull())
    per_day = dated.groupBy("path", "day").agg(F.count(F.lit(1)).alias("c"), F.max("modified_at").alias("modified_at"))
    per_file = per_day.groupBy("path").agg(
        F.min_by("day", F.struct(F.negative("c"), F.col("day"))).alias("data_day"),
        F.max("modified_at").alias("modified_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("data_day").cast("timestamp_ntz"), F.col("modified_at")) / 3.6e9
    return per_file.select("path", "data_day", delay.cast("double").alias("delay_hours"))


_TEXT_SQL = "regexp_replace(line, '\\r$', '')"
_OUTSIDE_QUOTES_SQL = "regexp_replace(regexp_replace(text, '\"[^\"]*\"', '', 'g'), '\"[^\"]*$', '')"
_LINES_SQL = (
    f"l AS (SELECT path, line_no, modified_at, line, {_TEXT_SQL} AS text FROM attendance_files), "
    f"f AS (SELECT *, length({_OUTSIDE_QUOTES_SQL}) - length(replace({_OUTSIDE_QUOTES_SQL}, ',', '')) + 1 AS fields, "
    "length(text) - length(replace(text, '\"', '')) AS quotes FROM l)"
)
_NAMES_SQL = "list_transform(string_split(header, ','), lambda x: lower(trim(x)))"

CSV_HEADER_DRIFT_SQL = (
    f"WITH h AS (SELECT path, {_TEXT_SQL} AS header FROM attendance_files WHERE line_no = 1) "
    f"SELECT header, count(*) AS files, header = '{ATTENDANCE_HEADER}' AS exact, "
    f"list_sort({_NAMES_SQL}) = {sorted(ATTENDANCE_FIELDS)!r} AS same_names, "
    f"list_sort({_NAMES_SQL}) = {sorted(ATTENDANCE_FIELDS)!r} AND {_NAMES_SQL} = {list(ATTENDANCE_FIELDS)!r} "
    "AS same_order FROM h GROUP BY header"
)

ATTENDANCE_FILE_PROFILE_SQL = (
    f"WITH {_LINES_SQL} SELECT path, max(modified_at) AS modified_at, count(*) AS lines, "
    "bool_and(ends_with(line, chr(13))) AS crlf, "
    f"coalesce(bool_or(line_no = 1 AND text = '{ATTENDANCE_HEADER}'), false) AS header_ok, "
    "count(*) FILTER (WHERE text = '') AS blank_lines, "
    "count(*) FILTER (WHERE line_no > 1 AND text <> '') AS data_lines, "
    "count(*) FILTER (WHERE line_no > 1 AND text <> '' AND fields < 8) AS short_rows, "
    "count(*) FILTER (WHERE line_no > 1 AND text <> '' AND fields > 8) AS long_rows FROM f GROUP BY path"
)

MALFORMED_CSV_LINES_SQL = (
    f"WITH {_LINES_SQL} SELECT path, line_no, CAST(fields AS INT) AS fields, "
    "CASE WHEN quotes % 2 = 1 THEN 'unbalanced_quote' WHEN fields < 8 THEN 'too_few_fields' "
    "WHEN fields > 8 THEN 'too_many_fields' END AS reason FROM f "
    "WHERE line_no > 1 AND text <> '' AND (quotes % 2 = 1 OR fields <> 8)"
)

RESENT_FILE_DETECTION_SQL = """
WITH c AS (SELECT path, max(modified_at) AS m, count(*) AS lines,
                  string_agg(line, chr(10) ORDER BY line_no) AS content FROM attendance_files GROUP BY path),
r AS (SELECT path, lines, first_value(path) OVER (PARTITION BY content ORDER BY m, path) AS original_path FROM c)
SELECT path, original_path, lines FROM r WHERE path <> original_path
"""


def csv_folder_to_text(spark: SparkSession, src: str, dest: str, null_value: str | None = None) -> None:
    """Export a folder of attendance CSV files (header line, declared all-text
    schema bound by position) as comma-joined text lines into ``dest``.

    Without ``null_value`` a NULL field fails the job; an existing ``dest`` is
    an error. The plan is a scan, a projection and a write: no shuffle and no
    Python.
    """
    rows = scan_declared(spark, src)
    write_text(rows.select(delimited_line(FIELDS, ",", null_value).alias("line")), dest)


def file_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its data lines, the rows that carry an employee and a
    day, and how many of those are the current version in the curated table
    (the rest were superseded by later-landed versions).

    The winners come from the same order-free latest-per-key merge as the
    curated table, so the counts reconcile with it exactly.
    """
    lines = landed_lines(spark, tables_dir)
    data = data_lines(lines).groupBy("path").agg(F.count(F.lit(1)).alias("data_lines"))
    # Parsed once into the shared checkpoint folder; two aggregates read it.
    updates = curated_updates(lines).checkpoint()
    keyed = updates.groupBy("path").agg(F.count(F.lit(1)).alias("keyed_rows"))
    winners = latest_per_key(updates.select(*CURATED_KEYS, *CURATED_ORDER), CURATED_KEYS, CURATED_ORDER)
    current = winners.groupBy("path").agg(F.count(F.lit(1)).alias("current_rows"))
    out = data.join(keyed, "path", "left").join(current, "path", "left")
    keyed_rows = F.coalesce(F.col("keyed_rows"), F.lit(0))
    current_rows = F.coalesce(F.col("current_rows"), F.lit(0))
    return out.select("path", "data_lines", keyed_rows.alias("keyed_rows"), current_rows.alias("current_rows"),
                      (keyed_rows - current_rows).alias("superseded_rows"))


def curated_attendance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed version of a curated (employee, day) record that a later
    landed version replaced, with the file and line that replaced it.

    The winners per key come from the same latest-per-key merge as the
    curated table. Versions meet their key's winner through ``join_dimension``
    on the (employee, day) pair, so a shared badge with many versions per day
    is split across tasks rather than landing in one.
    """
    # The parsed versions feed the winners, their measurement and the join:
    # parse once into the shared checkpoint folder instead of three times.
    updates = curated_updates(landed_lines(spark, tables_dir)).checkpoint()
    key = F.struct(*[F.col(c) for c in CURATED_KEYS])
    versions = updates.select(key.alias("_key"), *CURATED_KEYS, *CURATED_ORDER, *FIELDS[2:])
    winners = latest_per_key(updates.select(*CURATED_KEYS, *CURATED_ORDER), CURATED_KEYS, CURATED_ORDER).select(
        key.alias("_winner_key"), *[F.col(c).alias(f"replaced_by_{c}") for c in CURATED_ORDER])
    joined = join_dimension(versions, winners, "_key", "_winner_key", "inner")
    superseded = ~((F.col("path") == F.col("replaced_by_path")) & (F.col("line_no") == F.col("replaced_by_line_no")))
    return joined.where(superseded).select(
        *CURATED_KEYS, "path", "line_no", "modified_at", *FIELDS[2:],
        "replaced_by_path", "replaced_by_line_no", "replaced_by_modified_at")


FILE_LANDING_DELAY_SQL = f"""
WITH {_LINES_SQL.split(", f AS")[0]},
d AS (SELECT path, max(modified_at) OVER (PARTITION BY path) AS landed, split_part(text, ',', 2) AS f2
      FROM l WHERE line_no > 1 AND text <> ''),
p AS (SELECT path, landed,
        CASE WHEN regexp_full_match(f2, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(f2, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(f2, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(f2, '%d/%m/%Y') AS DATE)
        END AS day FROM d),
c AS (SELECT path, day, max(landed) AS landed, count(*) AS n FROM p WHERE day IS NOT NULL GROUP BY path, day)
SELECT path, arg_min(day, (-n, day)) AS data_day,
       epoch_us(max(landed) - CAST(arg_min(day, (-n, day)) AS TIMESTAMP)) / 3.6e9 AS delay_hours
FROM c GROUP BY path
"""


# DuckDB restatement of the data-line parse, for the checks below: fields are
# the comma-separated parts, a part wrapped in double quotes loses them, and an
# empty part is NULL. It assumes quotes enclose whole fields, as they do in
# these exports.
DATA_FIELDS_SQL = (
    f"l AS (SELECT path, line_no, modified_at, {_TEXT_SQL} AS text FROM attendance_files), "
    "p AS (SELECT path, line_no, modified_at, "
    "regexp_extract_all(',' || text, ',(\"[^\"]*\"|[^,\"]*)', 1) AS f FROM l WHERE line_no > 1 AND text <> '')"
)


def _field_sql(index: str) -> str:
    return f"nullif(regexp_replace(f[{index}], '^\"(.*)\"$', '\\1'), '')"


NAMED_FIELDS_SQL = ", ".join(f"{_field_sql(str(i + 1))} AS {c}" for i, c in enumerate(ATTENDANCE_FIELDS))
_RAW_LIST_SQL = ", ".join(ATTENDANCE_FIELDS)

READ_CSV_DECLARED_SQL = f"WITH {DATA_FIELDS_SQL} SELECT {NAMED_FIELDS_SQL} FROM p"

ATTENDANCE_CSV_TO_TEXT_SQL = (
    f"WITH {DATA_FIELDS_SQL}, r AS (SELECT {NAMED_FIELDS_SQL} FROM p) "
    "SELECT concat_ws(',', " + ", ".join(f"coalesce({c}, '')" for c in ATTENDANCE_FIELDS) + ") AS line FROM r"
)

READ_CSV_BY_HEADER_SQL = (
    f"WITH {DATA_FIELDS_SQL}, "
    f"h AS (SELECT path, list_transform(string_split({_TEXT_SQL}, ','), lambda x: lower(trim(x))) AS names "
    "FROM attendance_files WHERE line_no = 1) "
    "SELECT p.path, " + ", ".join(f"{_field_sql(f'list_position(h.names, {c!r})')} AS {c}" for c in ATTENDANCE_FIELDS)
    + f" FROM p JOIN h ON p.path = h.path WHERE list_sort(h.names) = {sorted(ATTENDANCE_FIELDS)!r}"
)

_KEYED_SQL = (
    f"{DATA_FIELDS_SQL}, r AS (SELECT path, line_no, modified_at, {NAMED_FIELDS_SQL} FROM p), "
    f"k AS (SELECT *, {EMPLOYEE_SQL} AS employee, {DAY_SQL} AS day FROM r), "
    "v AS (SELECT * FROM k WHERE employee IS NOT NULL AND day IS NOT NULL), "
    "w AS (SELECT *, row_number() OVER (PARTITION BY employee, day ORDER BY modified_at DESC, path DESC, "
    "line_no DESC) AS rn FROM v)"
)

CURATED_ATTENDANCE_MERGE_SQL = (
    f"WITH {_KEYED_SQL} SELECT employee, day, actual_intime, actual_outtime, regular_intime, regular_outtime, "
    "location, attendance, path, modified_at FROM w WHERE rn = 1"
)

CURATED_ATTENDANCE_HISTORY_SQL = (
    f"WITH {_KEYED_SQL} SELECT o.employee, o.day, o.path, o.line_no, o.modified_at, o.actual_intime, "
    "o.actual_outtime, o.regular_intime, o.regular_outtime, o.location, o.attendance, "
    "b.path AS replaced_by_path, b.line_no AS replaced_by_line_no, b.modified_at AS replaced_by_modified_at "
    "FROM w o JOIN w b ON o.employee = b.employee AND o.day = b.day AND b.rn = 1 WHERE o.rn > 1"
)

FILE_LOAD_RECONCILIATION_SQL = (
    f"WITH {_KEYED_SQL}, "
    "dl AS (SELECT path, count(*) AS data_lines FROM p GROUP BY path), "
    "kr AS (SELECT path, count(*) AS keyed_rows, count(*) FILTER (WHERE rn = 1) AS current_rows FROM w GROUP BY path) "
    "SELECT dl.path, dl.data_lines, coalesce(kr.keyed_rows, 0) AS keyed_rows, "
    "coalesce(kr.current_rows, 0) AS current_rows, "
    "coalesce(kr.keyed_rows, 0) - coalesce(kr.current_rows, 0) AS superseded_rows "
    "FROM dl LEFT JOIN kr ON dl.path = kr.path"
)
