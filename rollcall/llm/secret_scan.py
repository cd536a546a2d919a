"""Secrets in free text: assigned passwords and tokens, cloud access keys, long
hexadecimal strings, and other strings that look random.

The first three kinds are patterns. The fourth compares two character Markov
models, one of random strings and one of ordinary identifiers: a string is
reported when the mean log-likelihood ratio of its transitions reaches
``MIN_RATIO``. Both are counted over whole collections. Values that the patterns
recognise are the samples of random strings. Those of identifiers are the other
words, as they stand and joined in the styles in which programs name things.

A NULL or empty text holds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.spans import Span, spans_column

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
MIN_RATIO = 0.8

# Characters are counted in 65 classes: those of encoded secrets, and the rest.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SIZE = len(SYMBOLS) + 1
CLASS_OF = np.full(256, SIZE - 1, np.int64)
CLASS_OF[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(SIZE - 1)
# The part of each model that is spread evenly over all characters. Random strings are
# close to even, but most samples of them are hexadecimal.
EVEN, RANDOM_EVEN = 0.05, 0.8
NAME_PART = re.compile(r"[A-Za-z]{2,}")


def known_spans(text: str) -> list[Span]:
    """Spans of the three patterns, ordered by start, then by kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), True, 0.9) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span(), True, 0.95) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), True, 0.7) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def identifiers(text: str) -> str:
    """The words of a text joined as in ``someName``, ``SOME_NAME`` and ``some/name``."""
    parts = NAME_PART.findall(text)
    return "\n".join(("".join(map(str.capitalize, parts)), "_".join(parts).upper(), "/".join(parts).lower()))


def transitions(text: str) -> np.ndarray:
    """The index of each pair of neighbouring characters in a table of all pairs."""
    classes = CLASS_OF[np.frombuffer(text.encode(), np.uint8)]
    return classes[:-1] * SIZE + classes[1:]


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each transition, from the two tables of counts."""
    def log_table(counts: np.ndarray, even: float) -> np.ndarray:
        table = counts.reshape(SIZE, SIZE) + 1 / SIZE  # defined without any sample, too
        return np.log((1 - even) * table / table.sum(1, keepdims=True) + even / SIZE)

    return (log_table(random, RANDOM_EVEN) - log_table(ordinary, EVEN)).ravel()


def labelled_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Transitions counted over all texts: rows of ``random``, ``pair`` and ``n``.

    Values that a pattern recognises are the samples of random strings, the text
    around them and the identifiers made of its words those of ordinary ones.
    Each task returns at most one row per pair and label.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, random = np.zeros(SIZE * SIZE, np.int64), np.zeros(SIZE * SIZE, np.int64)
        for batch in batches:
            for value in batch.column(0):
                if not value.is_valid or not (t := value.as_py()):
                    continue
                around, done = [], 0
                for _, start, end, _, _ in known_spans(t):
                    if start >= done:  # a value inside another counts once
                        random += np.bincount(transitions(t[start:end]), minlength=SIZE * SIZE)
                        around.append(t[done:start])
                        done = end
                plain = "\n".join((*around, t[done:]))
                ordinary += np.bincount(transitions(f"{plain}\n{identifiers(plain)}"), minlength=SIZE * SIZE)
        for label, counts in ((True, random), (False, ordinary)):
            pairs = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([label] * len(pairs), pa.bool_()), pa.array(pairs), pa.array(counts[pairs])],
                                  names=["random", "pair", "n"])

    return (docs.select(text).mapInArrow(count, "random boolean, pair long, n long")
            .groupBy("random", "pair").agg(F.sum("n").alias("n")))


def fit(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Ratios of all transitions, learnt from every text of ``docs``."""
    tables = {True: np.zeros(SIZE * SIZE), False: np.zeros(SIZE * SIZE)}
    for row in labelled_counts(docs, text).collect():  # at most 2 x 65 x 65 rows
        tables[row["random"]][row["pair"]] = row["n"]
    return log_ratios(tables[True], tables[False])


def looks_random(value: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio of a string, above 0 if it is likelier random."""
    return float(ratios[transitions(value)].mean())


def find_in_text(text: str, ratios: np.ndarray) -> list[Span]:
    found = known_spans(text)
    known = [s[1:3] for s in found]
    for m in CANDIDATE.finditer(text):
        kinds = sum(any(test(c) for c in m[0]) for test in (str.isdigit, str.isupper, str.islower))
        if kinds < 2 or any(a < m.end() and m.start() < b for a, b in known):
            continue
        ratio = looks_random(m[0], ratios)
        if ratio >= MIN_RATIO:
            found.append(("random", *m.span(), False, round(1 - float(np.exp(-ratio)), 3)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, ratios: np.ndarray) -> Column:
    """The secrets of each text as a column of spans, by the model from ``fit``."""
    return spans_column(text, lambda t: find_in_text(t, ratios))
