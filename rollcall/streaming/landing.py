"""Streaming jobs over landing attendance CSV files.

The file stream source records every file it has handed to a batch in its
checkpoint, so a restarted query neither loses nor repeats files. Each landed
file is read whole (``wholetext``) and split into numbered lines, the same
landed-lines shape the batch jobs parse, so both share one parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions import attendance as A
from rollcall.functions.csvline import ATTENDANCE_FIELDS
from rollcall.functions.text import delimited_line
from rollcall.plans.files import CURATED_KEYS, CURATED_ORDER, curated_updates
from rollcall.sources.csv import lines_of_files, parse_declared
from rollcall.sources.curated import upsert_latest

FIELDS = list(ATTENDANCE_FIELDS)
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landed_lines_stream(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, uncompressed: bool = False) -> DataFrame:
    """A stream of landed lines (path, line_no, modified_at, line) from ``folder``.

    Files must be complete when they appear (write elsewhere, then move in).
    ``root`` is removed from the front of reported paths. With ``uncompressed``, files are
    taken as they are instead of being unpacked by their ending (such as ``.gz``), which is
    several times faster for many small files.

    From now on the session looks up the files of a batch in a few tasks for each
    core. By default it starts one for every file, which takes longer than reading it.
    It also reads hundreds of small files in one task instead of about 30.
    """
    spark.conf.set(LISTING_KEY, str(3 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.files.openCostInBytes", "256k")
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if uncompressed:
        files = (reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
                 .select(F.col("content").cast("string").alias("value"), "_metadata"))
    else:
        files = reader.format("text").option("wholetext", "true").load(folder)
    return lines_of_files(files, root)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def export_lines(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Turn each landed file's data lines into comma-joined text lines (NULL as
    ''), written by Spark's exactly-once file sink."""
    parsed = parse_declared(lines, keep=())
    text = parsed.select(delimited_line(FIELDS, ",", "").alias("value"))
    writer = (text.writeStream.format("text").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _start(writer, available_now)


def read_exported(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed lines of an export folder (the sink's log hides partial output)."""
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def daily_counts_by_lateness(lines: DataFrame) -> DataFrame:
    """Rows per (day, site), split into on-time rows and rows whose file landed
    at or after midnight starting day + 8."""
    parsed = parse_declared(lines, keep=("modified_at",))
    dated = parsed.select(A.calendar_day(F.col("att_date")).alias("day"),
                          A.site_key(F.col("location")).alias("site"), "modified_at")
    late = F.col("modified_at") >= F.date_add(F.col("day"), 8).cast("timestamp_ntz")
    counts = dated.groupBy("day", "site").agg(
        F.count(F.when(~late, 1)).alias("on_time"), F.count(F.when(late, 1)).alias("late"), F.count("day").alias("dated"))
    # Rows without a day are left out by their count: a filter on the day itself would parse every line again.
    return counts.where("dated > 0").drop("dated")


def publish_daily_counts(lines: DataFrame, table_path: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Publish (day, site) counts of each batch of landed files.

    Counts are additive, so every batch counts only its own files (an ordinary
    batch aggregation, planned with adaptive execution) and writes them into
    its own ``batch_id`` partition; readers sum the partitions. A replayed
    batch rewrites its partition instead of adding to it, and rows that land
    weeks late need no streaming state kept open for them.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = daily_counts_by_lateness(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(table_path))

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current counts: per (day, site), the sum over all published batches."""
    published = spark.read.parquet(table_path)
    return published.groupBy("day", "site").agg(
        F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late"))


def merge_stream(lines: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each batch of landed rows into the curated (employee, day) table;
    the latest landed version wins, and replays change nothing."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_latest(batch.sparkSession, table_path, curated_updates(batch), CURATED_KEYS, CURATED_ORDER, "month")
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)
