"""Number-list and name jobs against plain-Python restatements."""

from __future__ import annotations

import os
import unicodedata

import pytest

from rollcall.plans import numbers, roster
from tests import brute
from tests.conftest import data_dir

# The regular tables and the small copy with NULLs, repeated rows and keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_number_list_render(spark, folder):
    sf001 = os.path.join(data_dir(), folder)
    expected = {}
    for row in brute.table(sf001, "number_lists"):
        nums = row["numbers"]
        if nums is None:
            expected[row["id"]] = (None, None)
        else:
            text = " ".join("NA" if x is None else brute.render_number(x) for x in nums)
            expected[row["id"]] = (text, len(nums))
    got = {r.id: (r.rendered, r.n) for r in numbers.number_list_render(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_person_messages(spark, folder):
    sf001 = os.path.join(data_dir(), folder)
    lists = {r["id"]: r["numbers"] for r in brute.table(sf001, "number_lists")}
    expected = {}
    for p in brute.table(sf001, "roster"):
        nums = lists.get(p["id"])
        future = None if p["age"] is None else p["age"] + 10
        def na(v):
            return "NA" if v is None else str(v)
        items = "NA" if nums is None else " ".join(["NA" if x is None else brute.render_number(x) for x in nums])
        numbers_line = "My favorite numbers are:" + (" " + items if items else "")
        expected[p["id"]] = (
            future, f"My name is {na(p['name'])}", f"In 10 years, I will be {na(future)} years old.",
            numbers_line, f"The vector has {na(None if nums is None else len(nums))} elements.")
    got = {r.id: tuple(r)[1:] for r in numbers.person_messages(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_names(spark, folder):
    sf001 = os.path.join(data_dir(), folder)
    groups = {}
    for p in brute.table(sf001, "roster"):
        if p["name"] is None:
            continue
        key = " ".join(unicodedata.normalize("NFC", p["name"]).split()).casefold()
        groups.setdefault(key, []).append(p["id"])
    expected = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: (r.people, list(r.ids)) for r in roster.duplicate_names(spark, sf001).collect()}
    assert got == expected
