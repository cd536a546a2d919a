"""Passages of ``WINDOW`` or more words that stand anywhere else in a collection.

Every text is cut into blocks at places that its own words choose, so that equal
passages are cut alike, and all blocks are counted by their hash. A block that
occurs twice is repeated as a whole. Where a passage starts or ends, it shares
only a part of a block with other texts, so blocks that differ around the same
seed are compared window by window.
The covered words are exactly those of all windows that occur twice.

Only hashes are moved to find the blocks. A seed, block or window that very
many texts share is counted before it is shuffled, never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.config import stored
from rollcall.llm.batches import set_aside
from rollcall.llm.words import hashed_words, mix, run_hashes
from rollcall.operators.join import join_dimension

WINDOW = 35
SEED = 12  # words
_LOW = np.uint64(0xFFFFFFFF)


def windows_and_blocks(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows; for each block its first window, number of
    windows, seed and hash.

    A window's seed is its run of ``SEED`` words with the lowest hash. A block is
    all neighbouring windows with the same seed.
    """
    words = hashed_words(text)
    windows = run_hashes(words, WINDOW)
    if not len(windows):
        return windows, *(np.zeros(0, np.int64),) * 2, *(windows,) * 2
    seeds = run_hashes(words, SEED)
    # The lowest hash with its position in the lower half, over ranges that double.
    lowest = (seeds & ~_LOW) | np.arange(len(seeds), dtype=np.uint64)
    width, wanted = 1, WINDOW - SEED + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    at = (lowest & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    # The first and last windows overlap and so hold all words of the block.
    blocks = mix(windows[first] + mix(windows[first + count - 1] + count.astype(np.uint64)))
    return windows, first, count, seeds[at[first]], blocks


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            parts = [(np.zeros(0, np.int64),) * 4]
            for key, text in zip(batch.column(0)[i:i + 500], batch.column(1)[i:i + 500]):
                _, first, count, seeds, blocks = windows_and_blocks(text.as_py())
                parts.append((np.full(len(first), key.as_py()), first << 8 | count, seeds.view(np.int64), blocks.view(np.int64)))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["key", "at", "seed", "block"])


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the blocks listed with each text, and how often each block occurs (1 or 2)."""
    for batch in batches:
        for key, text, listed in zip(*(batch.column(i) for i in range(3))):
            windows = windows_and_blocks(text.as_py())[0]
            at = np.frombuffer(listed.as_py(), ">i8")
            often, first, count = (at & 1) + 1, at >> 9, at >> 1 & 255
            place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield pa.record_batch([pa.array(np.full(len(place), key.as_py())), pa.array(place),
                                   pa.array(windows[place].view(np.int64)), pa.array(np.repeat(often, count))],
                                  names=["key", "place", "window", "often"])


def _listed(numbers: Column) -> Column:
    """The numbers of one text packed into a binary value."""
    return F.unhex(F.array_join(F.transform(F.collect_list(numbers), lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``key`` and ``runs`` of the texts (``key``, ``text``) with a window that occurs elsewhere.

    ``runs`` packs where such windows start and how many follow one another, as
    ``start * 256 + count`` in 8 bytes each.
    """
    blocks = stored(texts.mapInArrow(_blocks, "key long, at long, seed long, block long"), "blocks")
    # A passage that a third of all texts share puts as many blocks behind each of its seeds.
    seeds = stored(blocks.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("seed").alias("own")), "seeds")
    shared = stored(join_dimension(blocks, seeds, "seed", "own", "left_semi"), "shared")
    index = stored(shared.groupBy("seed", "block")
                   .agg(F.count(F.lit(1)).alias("n"), F.first("key").alias("key"), F.first("at").alias("at")), "index")
    often = index.where("n > 1").select(F.col("block").alias("own"))
    whole = join_dimension(shared, often, "block", "own", "left_semi").select("key", "at")

    # Blocks that differ around the same seed may still share windows.
    differing = index.groupBy("seed").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1").select("seed")
    borders = (index.join(differing, "seed").withColumn("marked", F.shiftleft("at", 1) + (F.col("n") > 1).cast("long"))
               .groupBy("key").agg(_listed(F.col("marked")).alias("listed")))
    windows = stored(join_dimension(texts, stored(borders.withColumnRenamed("key", "own"), "borders"), "key", "own", "inner")
                     .select("key", "text", "listed")
                     .mapInArrow(_open_windows, "key long, place long, window long, often long"), "windows")
    repeated = windows.groupBy("window").agg(F.sum("often").alias("n")).where("n > 1").select("window")
    single = windows.where("often = 1").join(repeated, "window", "left_semi").select("key", (F.shiftleft("place", 8) + 1).alias("at"))
    return whole.union(single).distinct().groupBy("key").agg(_listed(F.col("at")).alias("runs"))


def kept_words(text: str, runs: bytes | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the words kept, joined by spaces."""
    words = text.encode("utf-8", "surrogatepass").split()
    if not runs:
        return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")
    at = np.frombuffer(runs, ">i8")
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at >> 8, 1)
    np.add.at(change, (at >> 8) + (at & 255) + WINDOW - 1, -1)
    keep = np.cumsum(change[:-1]) == 0
    return len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep)).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the words of any passage that occurs elsewhere, in the same
    text or another, and with ``n_words`` and ``n_removed``.

    What is left is joined by single spaces. All occurrences go, the first one,
    too. A NULL text counts as empty. Texts are told apart by 64-bit hashes.
    Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    plain, names = set_aside(docs, text)
    whole = plain.withColumn(text, F.coalesce(F.col(text), F.lit(""))).withColumn("_key", F.xxhash64(text))
    runs = stored(repeated_runs(whole.select(F.col("_key").alias("key"), F.col(text).alias("text"))), "runs")

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def keep(texts: pa.Array, listed: pa.Array) -> pa.Array:
        words, removed, kept = zip(*(kept_words(t.as_py(), r.as_py()) for t, r in zip(texts, listed)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          names=["n_words", "n_removed", "kept"])

    joined = join_dimension(whole, runs, "_key", "key").withColumn("_kept", keep(F.col(text), F.col("runs")))
    columns = {**{name: F.col(now) for name, now in names.items()}, text: F.col("_kept.kept"),
               "n_words": F.col("_kept.n_words"), "n_removed": F.col("_kept.n_removed")}
    return joined.select(*(value.alias(name) for name, value in columns.items()))
