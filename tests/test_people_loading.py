"""Workbooks, remote CSV staging and database loads, end to end.

The people, workbooks and CSV bodies built here are made up for the tests.
"""

from __future__ import annotations


import pytest
from rollcall.sources.csv import fields_by_header
from rollcall.sources.rows import from_rows
from tests.xlsx import workbook


def _listing(spark, books: dict[str, bytes]):
    rows = [(p, len(b), bytearray(b)) for p, b in books.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary")


def test_from_rows_needs_types_for_empty_input(spark):
    with pytest.raises(Exception):
        from_rows(spark, [], ["name", "age"])
    assert from_rows(spark, [], "name string, age long").count() == 0


def _dom_rows(content: bytes):
    """Independent DOM-based restatement of the first-sheet reading rules."""
    import io
    import posixpath
    import zipfile
    from xml.dom import minidom

    z = zipfile.ZipFile(io.BytesIO(content))
    wb = minidom.parseString(z.read("xl/workbook.xml"))
    rid = wb.getElementsByTagName("sheet")[0].getAttribute("r:id")
    rels = minidom.parseString(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.getAttribute("Target") for r in rels.getElementsByTagName("Relationship")
                  if r.getAttribute("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = minidom.parseString(z.read("xl/sharedStrings.xml"))
        for si in sst.getElementsByTagName("si"):
            shared.append("".join(t.firstChild.data if t.firstChild else "" for t in si.getElementsByTagName("t")))
    sheet = minidom.parseString(z.read(part))
    rows = {}
    for row in sheet.getElementsByTagName("row"):
        cells = {}
        for c in row.getElementsByTagName("c"):
            letters = "".join(ch for ch in c.getAttribute("r") if ch.isalpha())
            col = 0
            for ch in letters:
                col = col * 26 + ord(ch) - 64
            kind = c.getAttribute("t")
            if kind == "inlineStr":
                value = "".join(t.firstChild.data if t.firstChild else "" for t in c.getElementsByTagName("t"))
            else:
                v = c.getElementsByTagName("v")
                if not v or v[0].firstChild is None:
                    continue
                value = shared[int(v[0].firstChild.data)] if kind == "s" else v[0].firstChild.data
            cells[col] = value
        if cells:
            rows[int(row.getAttribute("r"))] = cells
    return rows


def test_files_without_header_share_their_columns(spark):
    # Files made up for the test; the last two start with data.
    files = {"a": ["emp_id,att_date", "1,2025-01-01"], "b": ["ATT_DATE,EMP_ID", "2025-01-02,2"],
             "c": ["3,2025-01-03", "4,2025-01-04"], "d": [",2025-01-05", "6,2025-01-06"]}
    lines = spark.createDataFrame([(p, i + 1, x) for p, ls in files.items() for i, x in enumerate(ls)], "path string, line_no long, line string")
    rows = fields_by_header(lines).select("emp_id", "att_date", "_c0", "_c1")
    assert sorted(fields_by_header(lines).columns) == ["_c0", "_c1", "att_date", "emp_id"]
    assert {tuple(r) for r in rows.collect()} == {
        ("1", "2025-01-01", None, None), ("2", "2025-01-02", None, None),
        (None, None, "4", "2025-01-04"), (None, None, "6", "2025-01-06")}
