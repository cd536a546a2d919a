"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two columns of node numbers; order, repeats and loops don't
    matter. Links are rewritten in turns: first each node hands its larger
    neighbours to its smallest one, then its smaller ones. Paths shorten by half
    or more each time, and at the end every node is linked to the smallest
    alone. No step gathers a node's neighbours in one place.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    nodes = links.select("node").union(links.select("to")).distinct()
    links, before = links.where("node <> to"), None
    while True:
        both = links.union(links.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        outward = (both.where("to > node").join(smallest, "node").where("to <> least")
                   .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        smallest = outward.groupBy("node").agg(F.min("to").alias("least"))
        inward = outward.join(smallest, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                              F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("link"))
        links = stored(inward.select("link.*").where("node <> to").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links, "node", "left").select("node", F.coalesce("to", "node").alias("component"))
