"""Near copies among embedding vectors with equal labels.

Spherical k-means, fitted on a bounded sample, cuts the sphere into cells. Each
vector belongs to the cell of its nearest centre and also visits every other
cell whose border is near enough for a partner to lie beyond it, so no link is
lost. Cells are compared in blocks by cosine products, which bounds the work
and memory of one task, and a block returns only counts and one link for each
vector. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import components
from rollcall.config import stored

SIMILARITY = 0.98
SAMPLE = 20_000  # vectors that the centres are fitted on
PER_CENTRE = 20  # of the sample, at least
BLOCK = 1_024  # vectors on each side of one product
STEPS = 8


def fit_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means: unit centres of unit vectors, started from an even spread of them."""
    centres = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)]
    for _ in range(STEPS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (vectors @ centres.T).argmax(1), vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres


def cells(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and whether a partner of it may lie in each cell.

    A partner is at most ``reach`` away, and so is then the flat border between
    the two centres.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-9
    near = vectors @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))[own]
    return own, near.max(1, keepdims=True) - near <= reach * apart + 1e-12


def _assigned(vector: Column, centres: dict[int, np.ndarray], similarity: float) -> Column:
    """Cells of each vector as ``own`` and ``visits``, and the vector at length 1 as bytes."""

    @F.arrow_udf("struct<own:int,visits:array<int>,unit:binary>")
    def assign(vectors: pa.Array) -> pa.Array:
        out = []
        for value in vectors:
            unit = np.array(value.as_py(), np.float64)
            unit /= np.abs(unit).max()
            unit /= np.linalg.norm(unit)
            own, near = cells(unit[None], centres[len(unit)], similarity) if len(unit) in centres else ([0], np.ones((1, 1), bool))
            out.append({"own": int(own[0]), "visits": np.flatnonzero(near[0]).tolist(), "unit": unit.tobytes()})
        return pa.array(out, pa.struct([("own", pa.int32()), ("visits", pa.list_(pa.int32())), ("unit", pa.binary())]))

    return assign(vector)


def _linked(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between a block's visitors and its own vectors: their number for
    each visitor, and for every linked vector the smallest one it is joined to."""
    own, visiting = block[block["home"]], block[~block["home"]]
    matrix = lambda rows: np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
    if own.empty or visiting.empty:
        return pd.DataFrame({"node": [], "links": [], "to": []})
    close = matrix(visiting) @ matrix(own).T >= similarity
    here, there = visiting["node"].to_numpy(), own["node"].to_numpy()
    close &= here[:, None] != there[None, :]
    links = close @ own["copies"].to_numpy()
    rows, columns = close.any(1), close.any(0)
    close, here, there = close[np.ix_(rows, columns)], here[rows], there[columns]
    to_here, to_there = here.copy(), there.copy()
    while len(here):
        largest = np.iinfo(np.int64).max
        new_here = np.minimum(to_here, np.where(close, to_there[None, :], largest).min(1))
        new_there = np.minimum(to_there, np.where(close, new_here[:, None], largest).min(0))
        if (new_here == to_here).all() and (new_there == to_there).all():
            break
        to_here, to_there = new_here, new_there
    return pd.DataFrame({"node": np.concatenate((here, there)), "to": np.concatenate((to_here, to_there)),
                         "links": np.concatenate((links[rows], np.zeros(len(there), np.int64)))})


def near_copies(vectors: DataFrame, similarity: float = SIMILARITY, sample: int = SAMPLE, block: int = BLOCK,
                vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows are linked if their labels are equal and their cosine reaches
    ``similarity``. ``n_links`` counts other rows, ``component_id`` is the
    smallest ``vec_id`` that links lead to, and the row that has it is kept. A
    row without a label, or whose vector is NULL, zero or holds a NULL or a
    number that isn't finite, links with nothing.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"),
                          F.col(label).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Generated numbers are only used after they are written, and so stay the same.
    different = stored(rows.where(sound).groupBy("label", "embedding")
                       .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
                       .withColumn("node", F.monotonically_increasing_id()), "vectors")

    chosen = [np.array(r[0]) for r in different.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(sample).collect()]
    total, centres = different.count(), {}
    for size in {len(x) for x in chosen}:
        some = np.array([x / np.abs(x).max() for x in chosen if len(x) == size])
        some /= np.linalg.norm(some, axis=1, keepdims=True)
        count = max(1, min(len(some) // PER_CENTRE, int(total**0.5 / 4)))
        centres[size] = fit_centres(some, count)

    placed = stored(different.select("node", "copies", "label", F.size("embedding").alias("size"),
                                     _assigned(F.col("embedding"), centres, similarity).alias("at"))
                    .select("node", "copies", "label", "size", "at.*"), "cells")
    cell = ["label", "size", "cell"]
    home = placed.select("node", "copies", "label", "size", F.col("own").alias("cell"), "unit", F.lit(True).alias("home"))
    visits = placed.select("node", "copies", "label", "size", F.explode("visits").alias("cell"), "unit", F.lit(False).alias("home"))
    blocks = lambda n: F.ceil(n / block).cast("int")
    sizes = (home.drop("unit").union(visits.drop("unit")).groupBy(*cell)
             .agg(blocks(F.count_if("home")).alias("own_blocks"), blocks(F.count_if(~F.col("home"))).alias("other_blocks"))
             .where("own_blocks > 0"))
    # Every block of a cell's own vectors meets every block of its visitors.
    pick = lambda n: F.array(F.pmod(F.xxhash64("node"), n).cast("int"))
    every = lambda n: F.sequence(F.lit(0), n - 1)
    met = (home.union(visits).join(sizes, cell)
           .withColumn("i", F.explode(F.when(F.col("home"), pick(F.col("own_blocks"))).otherwise(every(F.col("own_blocks")))))
           .withColumn("j", F.explode(F.when(F.col("home"), every(F.col("other_blocks"))).otherwise(pick(F.col("other_blocks"))))))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        return _linked(batch, similarity)

    found = stored(met.select(*cell, "i", "j", "node", "copies", "unit", "home").groupBy(*cell, "i", "j")
                   .applyInPandas(compare, "node long, links long, to long"), "products")
    groups = components(found.select("node", "to"))
    least = (different.join(groups, "node").groupBy("component").agg(F.min("least").alias("component_id")))
    outcome = (different.select("node", "label", "embedding", "copies", "least")
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups.join(least, "component").select("node", "component_id"), "node", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "least").alias("component_id")))
    linked = rows.where(sound).join(outcome, ["label", "embedding"], "left").select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
