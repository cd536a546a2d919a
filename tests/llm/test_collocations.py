"""Phrases and their scores, against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rollcall.llm import tries
from rollcall.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"


def plain(rows, least, top, longest=5):
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_same_phrases_as_a_plain_count(spark):
    rng = random.Random(3)
    common = ["in order to", "New York City", "à la carte", "the", "of", "the end", "x"]
    rare = [f"w{i}" for i in range(30)]
    rows = [("".join(rng.choice(common + rare) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "en", "fr", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("one", ""), ("the the the the the the", "en"), ("word " * 40_000, "es"), rows[0]]
    docs = spark.createDataFrame([(i, *row, "a", "b") for i, row in enumerate(rows)], SCHEMA).repartition(4)
    for least, top in ((5, 2000), (20, 7)):
        found = collocations(docs, least=least, top=top).orderBy("lang", "rank")
        assert [tuple(r) for r in found.collect()] == plain(rows, least, top)


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, "a b", "en", "", "")], SCHEMA)).collect() == []


def test_trie_knows_exactly_its_sequences():
    rng = np.random.default_rng(1)
    text = rng.zipf(1.3, 60_000) % 70_000
    longer = {}
    tables = []
    for size in (1, 2, 3):
        runs, counts = np.unique(np.lib.stride_tricks.sliding_window_view(text, size), axis=0, return_counts=True)
        runs = runs[(runs > 0).all(1) & (counts > 2)] if size > 1 else np.arange(1, 70_000).reshape(-1, 1)
        tables.append(runs)
        longer[size] = set(map(tuple, runs.tolist()))
    trie, states = tries.build(tables, 3)
    assert all(len(set(s.tolist())) == len(t) for s, t in zip(states, tables))
    for size in (1, 2, 3):
        walked = tries.walk(trie, text, size, 3)
        assert [s > 0 for s in walked.tolist()] == [tuple(text[i:i + size].tolist()) in longer[size] for i in range(len(text) - size + 1)]
