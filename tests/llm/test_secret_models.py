"""The models behind the secret scan, on strings that they did not learn from."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import secret_scan


@pytest.fixture(scope="module")
def halves(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = [r["text"] for r in docs.where("doc_id % 2 = 1 AND text IS NOT NULL").select("text").collect()]
    return secret_scan.fit(docs.where("doc_id % 2 = 0")), held_out


def test_held_out_identifiers_are_ordinary(halves):
    ratios, texts = halves
    scores = []
    for text in texts:
        parts = re.findall(r"\b[a-z]{3,}\b", text)
        for a, b, c in zip(parts[::3], parts[1::3], parts[2::3]):
            names = (f"{a}{b.title()}{c.title()}", f"{a.title()}{b.title()}2", f"{a}_{b}_{c}".upper(), f"{a}/{b}/{c.title()}")
            scores += [secret_scan.looks_random(n, ratios) for n in names if len(n) >= 12]
    assert len(scores) > 10_000 and np.mean(np.array(scores) >= secret_scan.MIN_RATIO) < 0.001
    text = "parseJsonToObject JavaScriptEngine WordPressPlugin src/main/java/App getUserName2 MAX_BUFFER_SIZE_2 IPv6AddressParser"
    assert secret_scan.find_in_text(text, ratios) == []


@pytest.mark.parametrize("size", [12, 16, 24])
def test_random_strings_are_found(halves, size):
    rng = np.random.default_rng(size)  # strings made up for the test
    scores = [secret_scan.looks_random("".join(rng.choice(list(secret_scan.SYMBOLS[:62]), size)), halves[0]) for _ in range(2000)]
    assert np.mean(np.array(scores) >= secret_scan.MIN_RATIO) > 0.97


def test_patterns_against_a_plain_scan(spark, halves):
    # Passwords and keys made up for the test.
    texts = ['API_KEY" : "abcdefghijkl" secret=short token:0123456789abcdef0123', "AKIA" + "Z9" * 7 + " AKIA" + "Z" * 13, None, "",
             "f" * 15 + " " + "0a" * 8, "é" * 3 + "passwd='aaaa.bbbb-cccc'", "x" * 300_000 + "password=" + "q" * 200_000] + halves[1][:300]
    rules = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
             "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = secret_scan.secret_spans(F.col("text"), halves[0])
    for row in docs.select("text", spans.alias("spans")).collect():
        expected = {(kind, *m.span()) for kind, (rule, group, least) in rules.items()
                    for m in re.finditer(rule, row["text"] or "") if len(m[group]) >= least}
        assert {(s["kind"], s["start"], s["end"]) for s in row["spans"] or [] if s["base"]} == expected
    empty = docs.limit(0)
    assert secret_scan.find_in_text("some_ordinary_words", secret_scan.fit(empty)) == []
