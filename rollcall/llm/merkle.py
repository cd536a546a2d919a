"""Document fingerprints that tell equality and locate edits.

A text is a tree: sections (ended by an empty line) of paragraphs (lines). The
hash of a node covers the hashes of its children, so equal roots mean equal
texts, and the branches that differ are found without the texts. Each paragraph
also carries a short mark for every phrase, which tells how much of two differing
branches is the same. Phrases end at words chosen by their own hash, about every
eighth, so they are the same again soon after an inserted or deleted word.

A fingerprint reads ``root section/paragraph:marks/paragraph:marks section/...``
in hexadecimal.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import mix, word_bounds, word_hashes

PHRASE = 8  # words on average
MARK = 8  # hexadecimal digits of a phrase's mark
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _marks(text: bytes) -> list[str]:
    """The marks of each line's phrases."""
    data = np.frombuffer(text, np.uint8)
    breaks = np.flatnonzero(data == 10)
    starts, ends = word_bounds(data)
    if not len(starts):
        return [""] * (len(breaks) + 1)
    words, lines = word_hashes(data, starts, ends), np.searchsorted(breaks, starts)
    last = words % np.uint64(PHRASE) == 0
    last[:-1] |= lines[1:] != lines[:-1]
    first = np.flatnonzero(np.append(True, last[:-1]))
    place = np.arange(len(words)) - np.repeat(first, np.diff(first, append=len(words)))
    phrases = np.add.reduceat(mix(words + _PLACE * place.astype(np.uint64)), first)
    digits = (phrases >> np.uint64(32)).astype(">u4").tobytes().hex()
    at = np.searchsorted(lines[first], np.arange(len(breaks) + 2)) * MARK
    return [digits[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]


def fingerprint(text: str) -> str:
    """The fingerprint of one text; the empty text has one, too."""
    data = text.encode("utf-8", "surrogatepass")
    sections, hashes, leaves = [], [], []

    def close() -> None:
        sections.append((_hash(b"".join(hashes)), "/".join(leaves)))
        hashes.clear()
        leaves.clear()

    for paragraph, marks in zip(data.split(b"\n"), _marks(data)):
        hashes.append(_hash(paragraph))
        leaves.append(f"{hashes[-1].hex()[:16]}:{marks}")
        if not paragraph:
            close()
    if hashes:
        close()
    root = _hash(b"".join(h for h, _ in sections))
    return " ".join([root.hex(), *(f"{h.hex()[:16]}/{below}" for h, below in sections)])


def _leaves(print_: str) -> list[str]:
    return [leaf for section in print_.split(" ")[1:] for leaf in section.split("/")[1:]]


def likeness(a: str, b: str) -> float:
    """Share of phrases that two texts have in common, from their fingerprints.

    1 if the roots are equal, else what is in both over what is in the longer,
    and below 1. Paragraphs with equal hashes count without a look at their marks.
    """
    if a.split(" ", 1)[0] == b.split(" ", 1)[0]:
        return 1.0
    left, right = Counter(_leaves(a)), Counter(_leaves(b))
    marks = lambda leaves: sum(n * ((len(s) - 17) // MARK) for s, n in leaves.items())
    longest = max(marks(left), marks(right))
    same = left & right
    shared = marks(same)
    rest = [Counter(s[i:i + MARK] for s in (side - same).elements() for i in range(17, len(s), MARK))
            for side in (left, right)]
    shared += (rest[0] & rest[1]).total()
    return min(shared / longest, 0.999) if longest else 0.0


def _unequal(a: list[str], b: list[str]) -> Iterator[tuple[int, int, int, int]]:
    return (at for kind, *at in SequenceMatcher(None, a, b, autojunk=False).get_opcodes() if kind != "equal")


def differences(a: str, b: str) -> list[tuple[range, range]]:
    """The paragraphs (by number, from 0) in which two texts differ, from their fingerprints.

    Each pair has what stands in the first text and what stands there in the
    second; one of them is empty where paragraphs were only added or removed.
    Only sections with different hashes are looked into.
    """
    if a.split(" ", 1)[0] == b.split(" ", 1)[0]:
        return []
    left, right = ([s.split("/") for s in x.split(" ")[1:]] for x in (a, b))
    before = [np.cumsum([0, *(len(s) - 1 for s in side)]).tolist() for side in (left, right)]
    found = []
    for i, j, k, m in _unequal([s[0] for s in left], [s[0] for s in right]):
        below = [[leaf for s in part for leaf in s[1:]] for part in (left[i:j], right[k:m])]
        found += [(range(before[0][i] + p, before[0][i] + q), range(before[1][k] + v, before[1][k] + w))
                  for p, q, v, w in _unequal(*below)]
    return found


def splice(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of another."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def compare_with_next(docs: DataFrame, buckets: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, and of that text with its last third replaced
    by the start of the next one.

    "Next" is by descending ``doc_id`` (NULL last, then by text), and the first
    follows the last. A NULL text counts as empty. Ids are cut into ``buckets``
    ranges (by default one for each shuffle partition) that start at ids of the
    table. Each range is read in order by one task and holds a copy of the next
    range's first document, so that each text is moved once.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"))
    row = ids.agg(F.max("doc_id").alias("top"), F.percentile_approx("doc_id", shares, 10_000).alias("cuts")).first()
    # The largest id of each range, ascending; at most one for each bucket.
    heads = np.array(sorted({row["top"], *row["cuts"]}) if row["top"] is not None else [], np.int64)
    if buckets == 1:
        heads = heads[-1:]

    @F.arrow_udf("array<int>")
    def ranges(ids: pa.Array) -> pa.Array:
        """The range of a row, and for the head of one also the range before it, marked by a minus."""
        values = np.asarray(ids.fill_null(-2**63))
        own = np.searchsorted(heads, values)
        is_head = heads[np.minimum(own, len(heads) - 1)] == values if len(heads) > 1 else np.zeros(len(values), bool)
        before = (own + 1) % max(1, len(heads))
        return pa.array([[o, -b - 1] if h else [o] for o, b, h in zip(own.tolist(), before.tolist(), is_head.tolist())],
                        pa.list_(pa.int32()))

    copies = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .withColumn("at", F.explode(ranges("doc_id")))
              .select(F.when(F.col("at") < 0, -F.col("at") - 1).otherwise(F.col("at")).alias("range"),
                      (F.col("at") < 0).alias("copy"), "doc_id", "text"))
    ordered = copies.repartition(buckets, "range").sortWithinPartitions(
        "range", "copy", F.col("doc_id").desc_nulls_last(), "text")
    return ordered.mapInArrow(
        _compare_neighbours,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str, str, str]]:
    """Each document's id, text and fingerprint, with the next one's text and fingerprint."""
    first = last = None
    at, closed = None, False
    for batch in batches:
        ranges, copies, ids = (batch.column(i).to_pylist() for i in range(3))
        for i, (where, copy, doc_id) in enumerate(zip(ranges, copies, ids)):
            if where != at:
                if last and not closed:  # the only range: its first document follows its last
                    yield *last, *first[1:]
                first = last = None
                at, closed = where, False
            if closed:
                continue
            text = batch.column(3)[i].as_py()
            here = (doc_id, text, fingerprint(text))
            if last:
                yield *last, *here[1:]
            first, last, closed = first or here, here, copy
    if last and not closed:
        yield *last, *first[1:]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    rows = []

    def packed() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for doc_id, text, own, following, next_print in _pairs(batches):
        edited = splice(text, following)
        changed = fingerprint(edited)
        rows.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
                     likeness(own, changed), likeness(own, next_print)))
        if len(rows) == 2_000:
            yield packed()
            rows.clear()
    yield packed()
