"""Manifests against a tree that is built and rebuilt in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rollcall.llm import manifest

SCHEMA = "doc_id long, lang string, text string, leaf string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, run):
    """The root, and for each leaf the siblings on its way up."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(places):
            start = at - at % run
            siblings[i] += nodes[start:at] + nodes[at + 1:start + run]
            places[i] = at // run
        nodes = [sha(*nodes[i:i + run]) for i in range(0, len(nodes), run)]
    return nodes[0], siblings


def plain(rows, run):
    """Keyed by id: leaf, subroot, root and the hash of all siblings."""
    leaf = lambda row: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    parts = [[(r[0], leaf(r)) for r in group] for _, group in groupby(rows, key=lambda r: r[1])]
    trees = [tree([node for _, node in part], run) for part in parts]
    root, above = tree([t[0] for t in trees], run)
    return {i: (node, t[0], root, sha(*own, *up)) for part, t, up in zip(parts, trees, above) for (i, node), own in zip(part, t[1])}


@pytest.mark.parametrize("run, levels", [(2, 2), (3, 1), (2, 12)])
def test_same_roots_and_proofs_as_plain_trees(spark, monkeypatch, run, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = ["en"] * 21 + ["fr"] * 8 + ["é"] + [None] * 3 + [""] * 2
    rows = [(i * 7 % 101, lang, None if i % 9 == 0 else "text ü\n" * (i % 4)) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    docs = docs.withColumn("other", F.when(F.col("doc_id") % 5 == 0, "changed").otherwise(F.col("text")))
    own, other = (manifest.row_hash(["doc_id", "lang", c]) for c in ("text", "other"))
    found = {r["doc_id"]: r for r in manifest.prove_rows(docs, own, other, run=run).collect()}
    assert {i: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for i, r in found.items()} == plain(rows, run)
    for i, lang, text in rows:
        changed = [(a, b, "changed" if a == i else c) for a, b, c in rows] if i % 5 == 0 else rows
        assert found[i]["folded_root"] == plain(changed, run)[i][2]
        assert found[i]["verified"] == (i % 5 != 0)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "en", "a", "", "")] * 3 + [(None, None, None, None, None)] * 2
    found = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA), manifest.row_hash(["doc_id", "lang", "text"])).collect()
    assert len(found) == 5 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(1, "en", "a" * 200_000, "", "")], SCHEMA)
    row, = manifest.prove_rows(docs, manifest.row_hash(["text"])).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == sha("200000:", "a" * 200_000)
    assert row["proof_sha256"] == sha()
    assert manifest.prove_rows(docs.limit(0), manifest.row_hash(["text"])).collect() == []
