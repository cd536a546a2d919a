"""Lines that many documents share, such as menus and legal notes.

One pass puts a hash of every line into two Bloom filters: one for lines seen in a
document, one for lines seen in a second. Only lines that the second filter holds
are suspected, and only their hashes are shuffled, counted exactly and, where the
first occurrence is to stay, asked for it. A filter never loses a line.

The filters grow with the number of lines up to ``MOST_BYTES`` each. In a larger
collection they fill up and suspect more lines, at the worst all; what is sent then
is 16 bytes for each line, and the result stays exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import stored
from rollcall.llm.batches import in_small_batches
from rollcall.operators.join import join_dimension

LEAST_DOCS = 10
LEAST_CHARS = 1
PROBES = 3  # bits of a filter for each line
BITS_A_LINE = 16
MOST_BYTES = 1 << 26
SLICE = 1 << 16  # bytes of a filter that travel together


def line_keys(text: str) -> list[bytes]:
    """What makes lines equal: their text without white space around it, A-Z lower-cased."""
    return [line.strip() for line in text.encode().lower().split(b"\n")]


def line_hashes(text: str | None, least_chars: int) -> set[bytes]:
    """A 128-bit hash of each different line that has enough characters."""
    return {xxhash.xxh3_128_digest(key) for key in line_keys(text or "")
            if len(key) >= least_chars and (least_chars < 2 or len(key.decode()) >= least_chars)}


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits that stand for each hash (two numbers of 64 bits) in a filter of ``size`` bytes."""
    first, step = hashes[:, :1], hashes[:, 1:] | np.uint64(1)
    return (first + step * np.arange(PROBES, dtype=np.uint64)) % np.uint64(8 * size)


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def _put(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _numbers(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


def note_lines(once: np.ndarray, twice: np.ndarray, hashes: list[bytes]) -> None:
    """Enter the hashes of some documents, one for each document that has the line."""
    numbers = _numbers(hashes)
    _, first, count = np.unique(numbers[:, 0], return_index=True, return_counts=True)
    places = _places(numbers[first], len(once))
    _put(twice, places[(count > 1) | _holds(once, places)])
    _put(once, places)


def _seen_twice(texts: DataFrame, size: int, least_chars: int) -> Broadcast:
    """The filter of lines that may stand in two documents or more."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            note_lines(once, twice, [h for text in batch.column(0) for h in line_hashes(text.as_py(), least_chars)])
        for start in range(0, size, SLICE):
            parts = once[start:start + SLICE], twice[start:start + SLICE]
            if parts[0].any():
                yield pa.record_batch([[start], *([zlib.compress(part, 1)] for part in parts)], names=["start", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by slice. What two tasks saw once each is seen twice."""
        current = once = twice = None
        for batch in batches:
            for start, *parts in zip(*(column.to_pylist() for column in batch.columns)):
                more_once, more_twice = (np.frombuffer(zlib.decompress(part), np.uint8) for part in parts)
                if start != current:
                    if current is not None:
                        yield pa.record_batch([[current], [twice.tobytes()]], names=["start", "twice"])
                    current, once, twice = start, more_once, more_twice
                else:
                    once, twice = once | more_once, twice | more_twice | (once & more_once)
        if current is not None:
            yield pa.record_batch([[current], [twice.tobytes()]], names=["start", "twice"])

    slices = texts.mapInArrow(note, "start long, once binary, twice binary").repartition("start").sortWithinPartitions("start")
    whole = bytearray(size)
    for row in slices.mapInArrow(merge, "start long, twice binary").toLocalIterator():
        whole[row["start"]:row["start"] + len(row["twice"])] = row["twice"]
    return texts.sparkSession.sparkContext.broadcast(bytes(whole))


def _suspects(rows: DataFrame, twice: Broadcast, least_chars: int) -> DataFrame:
    """``key`` of a row and ``line``, the hash of each of its lines that the filter holds."""

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(twice.value, np.uint8)
        for batch in batches:
            found = [(key, h) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     for h in line_hashes(text.as_py(), least_chars)]
            if found:
                keys, hashes = zip(*found)
                likely = pa.array(_holds(bits, _places(_numbers(hashes), len(bits))))
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(hashes, pa.binary())],
                                      names=["key", "line"]).filter(likely)

    return rows.mapInArrow(suspect, "key long, line binary")


def without_lines(text: str, dropped: list[bytes] | None, kept_once: list[bytes] | None) -> tuple[str, int, int]:
    """The text without the lines of these hashes, its number of lines and of dropped ones.

    Of a line in ``kept_once`` the first one stays.
    """
    lines = text.split("\n")
    if not dropped:
        return text, len(lines), 0
    gone, once, kept = set(dropped), set(kept_once), []
    for line, key in zip(lines, line_keys(text)):
        found = xxhash.xxh3_128_digest(key)
        if found not in gone or found in once:
            kept.append(line)
            once.discard(found)
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_common_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_docs: int = LEAST_DOCS,
                      least_chars: int = LEAST_CHARS, keep_first: bool = False) -> DataFrame:
    """``docs`` without lines found in ``least_docs`` rows or more, and with ``n_lines`` and ``n_dropped``.

    Lines are compared without white space around them and with A-Z lower-cased; those
    of fewer than ``least_chars`` characters stay. Each row counts as one document,
    repeated rows, too, and a line that it repeats counts once. With ``keep_first`` the
    first such line in the document of the smallest id stays (in all rows alike in id
    and text; a NULL id comes last). A NULL text becomes an empty one, which has one empty
    line. Other columns stay as they are; ones named ``n_lines`` or ``n_dropped`` are replaced.
    From this call on the session hands texts to Python in small batches.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = in_small_batches(docs).select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), whole.alias("_text"),
        F.col(f"`{doc_id}`").alias("_id"), F.xxhash64(F.col(f"`{doc_id}`").cast("string"), whole).alias("_key"))
    lines = rows.agg(F.sum(F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    size = min(MOST_BYTES, max(SLICE, 1 << (int(lines) * BITS_A_LINE // 8).bit_length()))
    twice = _seen_twice(rows.select("_text"), size, least_chars)
    suspects = stored(_suspects(rows.select("_key", "_text"), twice, least_chars), "suspects")
    common = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= least_docs)
    if keep_first:
        order = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_key")
        ids = rows.select("_key", order.alias("order")).groupBy("_key").agg(F.min("order").alias("order"))
        first = (suspects.join(common.select("line"), "line").join(ids, F.col("key") == F.col("_key"))
                 .groupBy("line").agg(F.min("order").alias("first")))
        common = first.select(F.col("line").alias("own"), F.col("first._key").alias("first"))
    else:
        common = common.select(F.col("line").alias("own"), F.lit(None).cast("long").alias("first"))
    dropped = (join_dimension(suspects, stored(common, "common"), "line", "own", "inner").groupBy(F.col("key").alias("_of"))
               .agg(F.collect_set("line").alias("_dropped"),
                    F.collect_set(F.when(F.col("first") == F.col("key"), F.col("line"))).alias("_once")))

    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def keep(texts: pa.Array, gone: pa.Array, once: pa.Array) -> pa.Array:
        found = [without_lines(t.as_py(), g.as_py(), o.as_py()) for t, g, o in zip(texts, gone, once)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in
                                           enumerate((pa.string(), pa.int64(), pa.int64()))], names=["text", "n_lines", "n_dropped"])

    kept = join_dimension(rows, stored(dropped, "dropped"), "_key", "_of").select(
        "_row", keep("_text", "_dropped", "_once").alias("_kept"))
    columns = {**{c: F.col("_row")[c] for c in docs.columns}, text: F.col("_kept.text"),
               "n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")}
    return kept.select(*(value.alias(name) for name, value in columns.items()))
