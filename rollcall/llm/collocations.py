"""Phrases whose words stand together more often than chance explains.

Phrases grow by one word at a time. One of ``k`` words can only be frequent if its first
and its last ``k - 1`` words are, so a double-array trie of the frequent phrases so far goes
to every task. There all places of many texts advance through it together, word by word;
a place is a candidate where it and the next one end in a known phrase. Tasks count the
pairs of such states, and Spark adds up the counts.

The trie holds only phrases that are frequent in a language: at most
``words / least`` of each length, and in natural text far fewer. Raise ``least`` with the
size of a collection to keep it small.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import stored
from rollcall.llm import tries
from rollcall.llm.batches import in_small_batches
from rollcall.llm.words import mix, word_bounds, word_hashes

LEAST = 100
LONGEST = 5  # words
TOP = 2000
COVERED = 100  # percent of a phrase's occurrences inside one longer phrase that make it a part of that
UNKNOWN = "und"
TEXTS_BYTES = 1 << 20  # texts coded together
# Between words: blanks, and marks that no phrase crosses.
BLANKS, BREAKS = " \t", ".,;:!?\n\v\f\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS.encode())], _KIND[list(BREAKS.encode())] = 1, 2


def _lang_hash(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _vocabulary(langs: list[str], words: list[str]) -> np.ndarray:
    """A hash of each word in its language."""
    data = np.frombuffer("\n".join(words).encode(), np.uint8)
    of = {lang: _lang_hash(lang) for lang in set(langs)}
    return mix(word_hashes(data, *word_bounds(data)) ^ np.array([of[lang] for lang in langs], np.uint64))


def coded(texts: list[str], langs: list[str], hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The code of each word in order; 0 stands for breaks and for words without a code.

    ``hashes`` are the sorted hashes of the words that have one of ``codes``.
    """
    whole = [text.encode().lower() + b"\n" for text in texts]
    data = np.frombuffer(b"".join(whole), np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) for text in whole])
    own = np.array([_lang_hash(lang) for lang in langs], np.uint64)[np.searchsorted(text_ends, starts, "right")]
    found = mix(word_hashes(data, starts, ends) ^ own)
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    breaks = np.cumsum(kind == 2)
    out = np.zeros(len(starts) + int(breaks[-1]) + 1, np.int32)
    out[np.arange(len(starts)) + breaks[starts]] = np.where(hashes[at] == found, codes[at], 0)
    return out[(out > 0) | (np.append(0, out[:-1]) > 0)]  # one 0 in a row is enough


def _code_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, codes = vocabulary.value
        for batch in batches:
            texts, langs, size = [], [], 0
            for i, (text, lang) in enumerate(zip(*batch.columns), 1):
                texts.append(text.as_py())
                langs.append(lang.as_py())
                size += len(texts[-1])
                if size > TEXTS_BYTES or i == batch.num_rows:
                    yield pa.record_batch([pa.array([coded(texts, langs, hashes, codes).tobytes()], pa.binary())], names=["codes"])
                    texts, langs, size = [], [], 0

    return docs.mapInArrow(code, "codes binary")


def _count_longer(codes: DataFrame, trie: Broadcast, length: int, digits: int, least: int) -> pa.Table:
    """``head``, ``tail`` and ``n`` of the frequent phrases of ``length`` words: the states
    of all their words but the last and but the first, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.column(0)):
            words = np.frombuffer(part.as_py(), np.int32).astype(np.int64)
            states = tries.walk(trie.value, words, length - 1, digits)
            both = (states[:-1] > 0) & (states[1:] > 0)
            pairs, counts = np.unique(states[:-1][both] << 32 | states[1:][both], return_counts=True)
            yield pa.record_batch([pairs >> 32, pairs & 0xFFFFFFFF, counts], names=["head", "tail", "n"])

    return (codes.mapInArrow(count, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).toArrow())


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                     longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``least`` occurrences in a language.

    Returns ``lang, words, phrase, a`` (words as an array and joined by spaces, and the
    number of occurrences), and ``lang, n``, the number of words in each language.
    """
    texts = in_small_batches(docs).select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                                          F.coalesce(F.col(f"`{lang}`"), F.lit(UNKNOWN)).alias("lang"))
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = stored(texts.select("lang", F.explode(F.split(lower, f"[{BLANKS}{BREAKS}]+")).alias("word")).where("word <> ''")
                   .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "words")
    spark, known = docs.sparkSession, words.where(F.col("n") >= least).orderBy("lang", "word").toArrow()
    langs, vocabulary = known["lang"].to_pylist(), known["word"].to_pylist()
    phrases, counts = [np.arange(1, len(langs) + 1).reshape(-1, 1)], [known["n"].to_numpy()]
    if langs:
        digits = (len(langs).bit_length() + 7) // 8
        hashes = _vocabulary(langs, vocabulary)
        order = np.argsort(hashes)
        shared = spark.sparkContext.broadcast((hashes[order], (order + 1).astype(np.int32)))
        codes = stored(_code_texts(texts, shared), "codes")
        for length in range(2, longest + 1):
            trie, states = tries.build(phrases, digits)
            found = _count_longer(codes, spark.sparkContext.broadcast(trie), length, digits, least)
            if not found.num_rows:
                break
            by_state = np.argsort(states[-1])
            head, tail = (phrases[-1][by_state[np.searchsorted(states[-1], found[side].to_numpy(), sorter=by_state)]]
                          for side in ("head", "tail"))
            phrases.append(np.hstack((head, tail[:, -1:])))
            counts.append(found["n"].to_numpy())
    rows = [(langs[row[0] - 1], [vocabulary[i - 1] for i in row], int(n))
            for table, numbers in zip(phrases, counts) for row, n in zip(table.tolist(), numbers)]
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("a", pa.int64())])
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)]
    table = spark.createDataFrame(pa.Table.from_arrays(columns, schema=schema))
    return (stored(table.select("lang", "words", F.array_join("words", " ").alias("phrase"), "a"), "phrases"),
            words.groupBy("lang").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language, the most cohesive first.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times
    among ``n`` words. Its score is 1000 times how much more often it occurs than if the
    parts met by chance, at the cut where that is least. Phrases that stand in one longer
    phrase for ``covered`` percent of their occurrences are left out.

    Words are what blanks and ``.,;:!?`` or line ends separate, with A-Z lower-cased; the
    marks and line ends also end a phrase. NULL texts count as empty, and texts without
    a language as ``und``. Repeated rows count each. Other columns play no part.
    """
    phrases, totals = frequent_phrases(docs, text, lang, least, longest)
    counted = phrases.select("lang", "phrase", "a")
    longer = phrases.where(F.size("words") > 1)
    size = F.size("words")

    cuts = longer.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, size - F.col("cut")), " ").alias("rest"))
    parts = (cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
             .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
             .join(totals, "lang"))
    exact = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "n", "l", "r")}
    scored = parts.withColumns(exact).withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
    lowest = F.min(F.struct("score", "cut", "l", "r", "n")).alias("least")
    scores = scored.groupBy("lang", "phrase", "a").agg(lowest)

    inner = longer.where(size > 2).select("lang", "words", F.col("a").alias("inside"), F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
    inner = inner.select("lang", "inside", F.explode(F.transform(
        F.sequence(F.lit(1), size - F.col("k") + 1), lambda i: F.array_join(F.slice("words", i, F.col("k")), " "))).alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    own = scores.join(most, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * covered))

    order = F.desc("least.score"), F.desc("a"), "phrase"
    # First within parts of a language, so that no task sorts a whole one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = own.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *(
        value.cast("long").alias(name) for name, value in (
            ("a", F.col("a")), ("l", F.col("least.l")), ("r", F.col("least.r")), ("n", F.col("least.n")), ("score", F.col("least.score")))))
