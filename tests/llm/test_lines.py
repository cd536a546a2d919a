"""Dropping common lines, against a plain count of all lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rollcall.llm.lines import drop_common_lines

WHITE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, n_lines string, line string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(texts, least_docs, least_chars=1):
    keys = [[lower(line.strip(WHITE)) for line in (t or "").split("\n")] for t in texts]
    docs = Counter(k for found in keys for k in set(found) if len(k) >= least_chars)
    out = []
    for text, found in zip(texts, keys):
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, found) if docs[k] < least_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def run(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    return [(r["text"], r["n_lines"], r["n_dropped"]) for r in drop_common_lines(docs, **options).orderBy("doc_id").collect()]


@pytest.mark.parametrize("least_docs, least_chars", [(3, 1), (2, 4)])
def test_same_lines_as_a_plain_count(spark, least_docs, least_chars):
    rng = random.Random(least_docs)
    pool = ["Menu", " menu\t", "MENU\r", "Ünder", "ünder", "", " ", "äöü", "a ", *(f"line {i}" for i in range(40))]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(6))) for _ in range(80)]
    texts += [None, "", "\n", "\n\n", "menu\n" * 3 + "own text", "long " * 50_000 + "\nmenu", texts[0], texts[0]]
    assert run(spark, texts, least_docs=least_docs, least_chars=least_chars) == plain(texts, least_docs, least_chars)


def test_first_occurrence_can_stay(spark):
    texts = ["a\nshared\nshared", "shared\nb", "c\n Shared "]
    assert [x[0] for x in run(spark, texts, least_docs=2, keep_first=True)] == ["a\nshared", "b", "c"]


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []
