"""Streaming jobs over a landing folder the test fills, with restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rollcall.config import fresh_dir, local_path
from rollcall.plans import files
from rollcall.sources.csv import read_landed_files
from rollcall.streaming import landing
from tests.conftest import rows_of

HEADER = "emp_id,att_date,actual_intime,actual_outtime,regular_intime,regular_outtime,location,attendance"
# Made-up attendance exports: two days, a re-sent file and a late correction.
FILES = {
    "feed/a.csv": (1736035200, [HEADER, "0000000007,2025-01-02,09:00:00,17:00:00,09:00:00,17:00:00,Dock,present",
                                "0000000008,2025-01-02,,,09:00:00,17:00:00,Dock,absent", ""]),
    "feed/a_resend.csv": (1736121600, [HEADER, "0000000007,2025-01-02,09:00:00,17:00:00,09:00:00,17:00:00,Dock,present",
                                       "0000000008,2025-01-02,,,09:00:00,17:00:00,Dock,absent", ""]),
    "feed/b.csv": (1737000000, [HEADER + "\r", "7,02/01/2025,09:30,17:00:00,09:00:00,17:00:00, dock ,Present\r"]),
}


def _land(root: str, names) -> None:
    for name in names:
        mtime, lines = FILES[name]
        target = os.path.join(local_path(root), name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        tmp = target + ".tmp"
        with open(tmp, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(tmp, (mtime, mtime))
        os.replace(tmp, target)


def _run_in_waves(spark, start):
    root = fresh_dir(spark, "landing")
    checkpoint = fresh_dir(spark, "checkpoint")
    for wave in (["feed/a.csv"], ["feed/a_resend.csv", "feed/b.csv"], []):
        _land(root, wave)
        start(landing.landed_lines_stream(spark, root, root=root, max_files_per_trigger=1), checkpoint).awaitTermination()
    return root


def test_export_each_file_once_across_restarts(spark):
    out = fresh_dir(spark, "export")
    _run_in_waves(spark, lambda s, ck: landing.export_lines(s, out, ck))
    got = sorted(r.line for r in landing.read_exported(spark, out).collect())
    assert got == sorted(["0000000007,2025-01-02,09:00:00,17:00:00,09:00:00,17:00:00,Dock,present",
                          "0000000008,2025-01-02,,,09:00:00,17:00:00,Dock,absent"] * 2
                         + ["7,02/01/2025,09:30,17:00:00,09:00:00,17:00:00, dock ,Present"])


def test_daily_counts_split_late_rows(spark):
    table = fresh_dir(spark, "counts")
    _run_in_waves(spark, lambda s, ck: landing.publish_daily_counts(s, table, ck))
    got = [tuple(r) for r in landing.read_daily_counts(spark, table).collect()]
    assert [(str(d), s, o, late) for d, s, o, late in got] == [("2025-01-02", "dock", 4, 1)]


def test_stream_merge_matches_batch_merge(spark):
    table = fresh_dir(spark, "curated")
    root = _run_in_waves(spark, lambda s, ck: landing.merge_stream(s, table, ck))
    lines = read_landed_files(spark, root, root)
    once = fresh_dir(spark, "curated_batch")
    files.merge_into_curated(spark, once, lines)
    assert rows_of(files.read_curated(spark, table)) == rows_of(files.read_curated(spark, once))
    winner = {r.employee: r.path for r in files.read_curated(spark, table).collect()}
    assert winner == {7: "/feed/b.csv", 8: "/feed/a_resend.csv"}


def test_many_small_files_are_looked_up_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.csv").write_text(f"{HEADER}\n{i},2025-01-02,,,,,Dock,absent\n")
    out = fresh_dir(spark, "export")
    query = landing.export_lines(landing.landed_lines_stream(spark, str(tmp_path)), out, fresh_dir(spark, "checkpoint"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(job).stageIds]
    assert landing.read_exported(spark, out).count() == 60
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 3 * spark.sparkContext.defaultParallelism


def test_uncompressed_files_give_the_same_lines(spark):
    root = fresh_dir(spark, "landing")
    _land(root, FILES)
    with open(os.path.join(local_path(root), "feed/latin.csv"), "wb") as fh:  # made up: not valid UTF-8
        fh.write(HEADER.encode() + b"\n7,2025-01-02,,,,,Caf\xe9,present")

    def landed(**options):
        found = []
        lines = landing.landed_lines_stream(spark, root, root=root, **options).withColumn("line", F.hex("line"))
        (lines.writeStream.foreachBatch(lambda batch, _: found.extend(rows_of(batch)))
            .option("checkpointLocation", fresh_dir(spark, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
        return found

    assert len(landed()) == 10
    assert landed(uncompressed=True) == landed()


def test_daily_counts_parse_each_line_once(spark):
    lines = spark.createDataFrame([("a", 2, "7,2025-01-02,,,,,Dock,present"), ("a", 3, "7,n/a,,,,,Dock,present")],
                                  "path string, line_no long, line string").withColumn(
        "modified_at", F.lit("2025-01-03 00:00:00").cast("timestamp_ntz"))
    counts = landing.daily_counts_by_lateness(lines)
    assert rows_of(counts) == [("2025-01-02", "dock", 1, 0)]
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
