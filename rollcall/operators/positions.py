"""1-based positions in a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import stored


def ordinal_positions(df: DataFrame, order_col: str, alias: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order_col`` order.

    ``order_col`` must be unique and non-NULL. Rows are range-partitioned on it
    (partition i holds smaller values than partition i+1) and sorted within
    each partition, numbered in place, and shifted by the row counts of all
    earlier partitions.
    Only that per-partition count table, one row per partition, is ever
    gathered in one place, and it is broadcast.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    # The generated id holds the partition index in its upper bits and the
    # row's index within the (sorted) partition in its lower 33 bits.
    rid = F.monotonically_increasing_id()
    # Written once: range boundaries come from a sample and would differ if the
    # rows were partitioned again for the count.
    local = stored(ranged.select(*df.columns, F.shiftright(rid, 33).alias("_part"),
                                 (rid.bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local")), "positions")
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    placed = local.join(F.broadcast(offsets), "_part")
    return placed.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(alias))
