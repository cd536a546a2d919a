"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """Maximal runs of consecutive days per key: (key, run_start, run_days).

    ``days`` must be distinct per (key, day). A day minus its rank within the
    key is constant along a run. The window is partitioned by key, and a key
    holds at most one row per calendar day.
    """
    w = Window.partitionBy(key).orderBy(day)
    anchored = days.select(key, day, F.date_sub(F.col(day), F.row_number().over(w)).alias("_anchor"))
    return anchored.groupBy(key, "_anchor").agg(
        F.min(day).alias("run_start"), F.count(F.lit(1)).cast("int").alias("run_days")
    ).drop("_anchor")
