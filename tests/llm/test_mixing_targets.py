"""Targets, inclusion odds and gap filling of source mixing against plain restatements."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes: dict[str | None, int], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    """Shares by weight; what a full source leaves is shared again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_words_taken(spark, seed):
    rng = np.random.default_rng(seed)
    names = ["a", "b", "c", "d", "", None]
    rows = [(i, "w " * int(rng.integers(0, 60)), names[min(int(rng.exponential(1.2)), 5)]) for i in range(900)]
    found = mixing.copies_in_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(r["text"].split())
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    expected = plain_targets(sizes)
    assert {r["source"]: r["target"] for r in found} == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 3 for s in sizes) and max(r["copies"] for r in found) <= 3


def test_odds_differ_within_a_source(spark):
    rows = [(i, "w " * (5 if i % 2 else 60), "ab"[i % 4 > 1]) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mean = lambda df, test: df.where((F.col("source") == "b") & test).agg(F.avg("copies")).first()[0]
    by_length = mixing.copies_in_mix(docs)
    assert mean(by_length, F.col("size") == 60) > mean(by_length, F.col("size") == 5) + 0.1
    chosen = mixing.copies_in_mix(docs, preference=F.when(F.col("doc_id") % 10 < 4, 1000.0).otherwise(1.0))
    assert mean(chosen, F.col("doc_id") % 10 < 4) > 0.95


def test_a_gap_is_filled_by_several_documents(spark):
    # The longest text alone exceeds the target of its source, which the others can fill together.
    rows = [(i, "w " * 75, "a") for i in range(20)] + [(100 + i, "w " * s, "b") for i, s in enumerate([2000, 900, 700, 400, 200, 90, 40, 20, 9, 4, 2, 1])]
    found = [r for r in mixing.copies_in_mix(spark.createDataFrame(rows, SCHEMA)).collect() if r["source"] == "b"]
    near = sum(r["size"] * r["copies"] for r in found) - found[0]["target"]
    assert abs(near) < 0.03 * found[0]["target"]
