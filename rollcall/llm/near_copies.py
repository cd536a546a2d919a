"""Near copies among texts: weighted MinHash by thrown darts, bands, exact check.

A text is a weighted set: its runs of five words, each weighing as often as it
occurs. Hashed darts fall on the plane of weight and rank of every run; those
below the run's weight count, and each of the signature's coordinates keeps the
dart of lowest rank. Only darts up to a rank that leaves a fixed expected number
are looked at, however long the text is. Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity.

Texts that agree in a whole band of coordinates are candidates. One text of each
band is compared with the others exactly. A band whose texts are not all in one
class by then is compared in full, in blocks of bounded size that return at most
one link for each text. So every pair of a band is compared or joined through
others, and no pairs are written out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.components import components
from rollcall.config import stored
from rollcall.llm.words import mix, shingles
from rollcall.operators.join import join_dimension

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4  # misses 1 in 30,000 pairs of similarity 0.8, and fewer above
BLOCK = 512  # texts on each side of a comparison in full

_CELL, _DART, _SLOT, _HEIGHT = (np.uint64(x) for x in (
    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def _darts(cells: np.ndarray, below: float) -> tuple[np.ndarray, np.ndarray]:
    """Hash and rank of the darts that hit each cell at a rank under ``below``.

    Along the ranks of a cell of weight 1 darts arrive at random, one per unit.
    """
    first = -np.log(_unit(mix(cells + _DART)))
    cells = cells[first < below]
    start, step = np.zeros(len(cells)), int(below + 2 * below**0.5) + 2
    found, turn = [(cells[:0], start[:0])], 1
    while len(cells):
        darts = mix(cells[:, None] + _DART * np.arange(turn, turn + step, dtype=np.uint64))
        ranks = np.cumsum(-np.log(_unit(darts)), axis=1) + start[:, None]
        near = ranks < below
        found.append((darts[near], ranks[near]))
        more = near[:, -1]
        cells, start, turn = cells[more], ranks[more, -1], turn + step
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """DartMinHash of a weighted set of hashes: ``size`` numbers of 64 bits."""
    layers = np.ceil(weights).astype(np.int64)
    layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
    cells = mix(np.repeat(elements, layers) + _CELL * layer.astype(np.uint64))
    top = np.repeat(weights, layers) - layer  # under 1 where a weight ends inside its last cell
    below = (size * np.log(size) + 2 * size) / weights.sum()
    partial = top < 1
    while True:
        darts, ranks = _darts(cells[~partial], below)
        if partial.any():
            for cell, height in zip(cells[partial], top[partial]):
                more, at = _darts(cell[None], below)
                low = _unit(mix(more ^ _HEIGHT)) <= height
                darts, ranks = np.append(darts, more[low]), np.append(ranks, at[low])
        slots = mix(darts ^ _SLOT) % np.uint64(size)
        order = np.argsort(-ranks)
        out, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        out[slots[order]] = darts[order]  # the last one written has the lowest rank
        filled[slots] = True
        if filled.all():
            return out
        below *= 2


def weighted_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(shingles(text, WORDS), return_counts=True)
    return found, counts.astype(np.float64)


def band_keys(text: str) -> np.ndarray:
    """One number for each band of a text's signature."""
    bands = signature(*weighted_shingles(text), BANDS * ROWS).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return keys.view(np.int64)


def bands_of(text: Column) -> Column:
    """Band keys of each text; NULL for one without a word."""

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([band_keys(t) if t and t.strip(" \t\n\v\f\r") else None
                         for t in (x.as_py() for x in texts)], pa.list_(pa.int64()))

    return keys(text)


def _packed(text: str) -> bytes:
    """The weighted set as sorted hashes, one for each unit of weight."""
    found, counts = weighted_shingles(text)
    counts = counts.astype(np.int64)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mix(np.repeat(found, counts) + _CELL * nth.astype(np.uint64)) >> np.uint64(32)).astype("<u4").tobytes()


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed sets."""
    a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0  # too different in size to reach it
    both = np.sort(np.concatenate((a, b)), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(a) + len(b) - shared)


@F.arrow_udf(T.BinaryType())
def _packed_sets(texts: pa.Array) -> pa.Array:
    return pa.array([_packed(t.as_py()) for t in texts], pa.binary())


@F.arrow_udf(T.BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(x.as_py(), y.as_py()) >= SIMILARITY for x, y in zip(a, b)], pa.bool_())


def _joined(block: pd.DataFrame) -> pd.DataFrame:
    """Compares all sets of a block; for each that is like another, the smallest
    node that such steps lead to."""
    sets = [np.frombuffer(x, "<u4") for x in block["runs"]]
    sizes = np.array([len(x) for x in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], np.repeat(np.arange(len(sets)), sizes)[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(element[-1]) + 1, 4096):  # a product of so many columns at a time
        here = slice(*np.searchsorted(element, (start, start + 4096)))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[here], element[here] - start] = 1
        shared += holds @ holds.T
    alike = shared / (sizes[:, None] + sizes[None, :] - shared) >= SIMILARITY
    nodes = block["node"].to_numpy()
    least, before = nodes, None
    while before is None or (least != before).any():
        least, before = np.minimum(least, np.where(alike, least[None, :], np.iinfo(np.int64).max).min(1)), least
    linked = least != nodes
    return pd.DataFrame({"node": nodes[linked], "leader": least[linked]})


def node_of(doc_id: Column, text: Column) -> Column:
    """The number that stands for a document: a hash of its id and text, as texts may share an id."""
    return F.xxhash64(doc_id.cast("long"), text)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``node``, ``class_id`` and ``first`` of every row.

    A class is all texts linked by steps of at least 0.8 similarity, and named by
    the smallest id among them. ``node`` stands for the row's id and text, and
    ``first`` is the node of the document that names the class.

    Equal texts share a class; different ones that share an id do not, unless
    they are near copies. A text that is NULL or has no word is like no other. A
    class without any id is named by a negative number made from a text.
    """
    own = node_of(F.col("doc_id"), F.col("text"))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(texts.select("doc_id", own.alias("node"), F.unhex(F.md5("text")).alias("digest"),
                                 bands_of(F.col("text")).alias("bands")), "signatures")
    # One node for each different text.
    distinct = (signed.where("bands IS NOT NULL").groupBy("digest")
                .agg(F.min("node").alias("first"), F.first("bands").alias("bands")))
    copies = signed.where("bands IS NOT NULL").join(distinct.select("digest", "first"), "digest").select("node", "first")
    grouped = distinct.select(F.col("first").alias("node"), F.explode("bands").alias("band"))
    shared = grouped.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    rows = stored(grouped.join(shared.select("band"), "band").withColumn("class", F.col("node")), "bands")

    candidates = rows.select("node").distinct()
    sets = stored(texts.withColumn("node", own).join(candidates, "node").dropDuplicates(["node"])
                  .select("node", _packed_sets("text").alias("runs")), "sets")
    # One text of each band, a different one in each, is compared with the others.
    led = rows.groupBy("band").agg(F.min_by("node", F.xxhash64("band", "node")).alias("leader"))
    pairs = rows.join(led, "band").where("node <> leader").select("node", "leader").distinct()
    alike = (pairs.join(sets.withColumnRenamed("node", "leader").withColumnRenamed("runs", "leader_runs"), "leader")
             .join(sets, "node").where(_alike("runs", "leader_runs")).select("node", "leader"))
    links = stored(copies.where("node <> first").union(alike), "links")

    # Bands that still hold several classes are compared in full, block by block.
    classed = rows.join(components(links), "node", "left").select("band", "node", F.coalesce("component", "node").alias("class"))
    mixed = (classed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.count(F.lit(1)).alias("n"))
             .where("least < most AND n > 2").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own_block = F.pmod(F.xxhash64("node", "band"), F.col("blocks")).cast("int")
    blocks = (rows.join(mixed, "band").withColumn("own", own_block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node"))
    more = (blocks.join(sets, "node").groupBy("band", "i", "j").applyInPandas(_joined, "node long, leader long"))
    classes = components(links.union(more))
    linked = stored(signed.select("doc_id", "node").distinct().join(classes, "node"), "linked")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    firsts = linked.groupBy("component").agg(F.min(order).alias("least")).withColumnRenamed("component", "of")
    named = join_dimension(linked, stored(firsts, "firsts"), "component", "of").select("node", "least")
    least = F.coalesce("least", order)
    return (signed.join(named, "node", "left")
            .select("doc_id", "node", F.coalesce(least["doc_id"], -F.pmod(least["node"], F.lit(1 << 62)) - 1).alias("class_id"),
                    least["node"].alias("first")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies, the one with the smallest id."""
    classes = stored(near_copies(docs, doc_id, text), "classes")
    others = classes.where("node <> first").select("node").distinct()
    numbered = docs.withColumn("_node", node_of(F.col(doc_id), F.col(text)))
    first = join_dimension(numbered, others, "_node", "node", "left_anti")
    # Rows that share both id and text are rare, and only they are shuffled.
    repeated = classes.groupBy("node").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("node")
    once = join_dimension(first, repeated, "_node", "node", "left_anti")
    one_of_many = join_dimension(first, repeated, "_node", "node", "left_semi").dropDuplicates(["_node"])
    return once.unionByName(one_of_many).drop("_node")
