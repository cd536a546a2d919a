"""Landed-file jobs against brute-force parsing of the same lines in Python."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from rollcall.config import fresh_dir
from rollcall.plans import files
from tests import brute
from tests.conftest import normalize, rows_of


def _declared_rows(tables_dir):
    out = []
    for path, rows in brute.files_of(tables_dir).items():
        for row in rows[1:]:
            text = brute.text_of(row["line"])
            if text == "":
                continue
            out.append((path, row["line_no"], row["modified_at"], brute.fixed(brute.split_fields(text))))
    return out


def test_read_csv_declared_matches_python_csv(spark, sf001):
    expected = sorted((tuple(f) for _, _, _, f in _declared_rows(sf001)), key=lambda r: tuple((v is None, v or "") for v in r))
    got = sorted((tuple(r) for r in files.read_csv_declared(spark, sf001).collect()),
                 key=lambda r: tuple((v is None, v or "") for v in r))
    assert got == expected


def test_csv_to_text_writes_every_row_and_refuses_an_existing_folder(spark, sf0001):
    dest = fresh_dir(spark, "csv_text")
    lines = files.attendance_csv_to_text(spark, sf0001, dest)
    expected = sorted(",".join(v if v is not None else "" for v in f) for *_, f in _declared_rows(sf0001))
    assert sorted(r.line for r in lines.collect()) == expected
    with pytest.raises(AnalysisException):
        files.attendance_csv_to_text(spark, sf0001, dest)


def test_csv_to_text_without_null_value_fails_on_null(spark, sf0001):
    dest = fresh_dir(spark, "csv_text_strict")
    with pytest.raises(Exception):
        files.csv_to_text(files.landed_lines(spark, sf0001), dest, null_value=None)


def test_read_csv_by_header_binds_by_name(spark, sf001):
    expected = []
    wanted = sorted(brute.FIELDS)
    for path, rows in brute.files_of(sf001).items():
        names = [n.strip().lower() for n in brute.text_of(rows[0]["line"]).split(",")]
        if sorted(names) != wanted:
            continue
        for row in rows[1:]:
            text = brute.text_of(row["line"])
            if text == "":
                continue
            fields = brute.fixed(brute.split_fields(text))
            expected.append(tuple(normalize(v) for v in [path] + [fields[names.index(c)] for c in brute.FIELDS]))
    got = rows_of(files.read_csv_by_header(spark, sf001))
    assert got == sorted(expected, key=lambda r: tuple((v is None, repr(v)) for v in r))


def test_curated_merge_keeps_latest_version(spark, sf001):
    best = {}
    for path, line_no, modified_at, f in _declared_rows(sf001):
        emp, d = brute.employee(f[0]), brute.day(f[1])
        if emp is None or d is None:
            continue
        order = (modified_at, path, line_no)
        if (emp, d) not in best or order > best[(emp, d)][0]:
            best[(emp, d)] = (order, [emp, d] + f[2:] + [path, modified_at])
    expected = sorted((tuple(normalize(v) for v in v[1]) for v in best.values()),
                      key=lambda r: tuple((x is None, repr(x)) for x in r))
    table = fresh_dir(spark, "curated")
    got = rows_of(files.curated_attendance_merge(spark, sf001, table))
    assert got == expected
    # Applying the same files again changes nothing.
    files.merge_into_curated(spark, table, files.landed_lines(spark, sf001))
    assert rows_of(files.read_curated(spark, table)) == expected


def test_curated_merge_is_order_free(spark, sf001):
    lines = files.landed_lines(spark, sf001)
    late = lines.where("modified_at >= timestamp_ntz'2025-07-01 00:00:00'")
    early = lines.where("modified_at < timestamp_ntz'2025-07-01 00:00:00'")
    table = fresh_dir(spark, "curated_batches")
    files.merge_into_curated(spark, table, late)
    files.merge_into_curated(spark, table, early)
    once = fresh_dir(spark, "curated_once")
    assert rows_of(files.read_curated(spark, table)) == rows_of(files.curated_attendance_merge(spark, sf001, once))


def test_file_landing_delay(spark, sf001):
    expected = []
    for path, rows in brute.files_of(sf001).items():
        counts = {}
        for row in rows[1:]:
            text = brute.text_of(row["line"])
            if text == "":
                continue
            fields = brute.split_fields(text)
            d = brute.day(fields[1] if len(fields) > 1 and fields[1] != "" else None)
            if d is not None:
                counts[d] = counts.get(d, 0) + 1
        if counts:
            data_day = min(counts, key=lambda d: (-counts[d], d))
            start = __import__("datetime").datetime.combine(data_day, __import__("datetime").time())
            hours = (rows[0]["modified_at"] - start).total_seconds() / 3600
            expected.append((path, normalize(data_day), normalize(hours)))
    assert rows_of(files.file_landing_delay(spark, sf001)) == sorted(expected, key=lambda r: tuple((v is None, repr(v)) for v in r))


def test_malformed_lines_keep_well_formed_rows(spark, sf0001):
    out = fresh_dir(spark, "malformed")
    rejected = files.malformed_csv_lines(spark, sf0001, out)
    clean = spark.read.parquet(os.path.join(out, "outcome=clean"))
    total = sum(1 for _ in _declared_rows(sf0001))
    assert clean.count() + rejected.count() == total
    assert clean.where("fields <> 8").count() == 0


def test_read_landed_files_numbers_lines_per_file(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "one.csv").write_bytes(b"h\r\nx\r\n\r\ny")
    (tmp_path / "two.csv").write_bytes(b"h\nz\n")
    from rollcall.sources.csv import read_landed_files
    got = sorted((r.path, r.line_no, r.line) for r in read_landed_files(spark, str(tmp_path), str(tmp_path)).collect())
    assert got == [("/d/one.csv", 1, "h\r"), ("/d/one.csv", 2, "x\r"), ("/d/one.csv", 3, "\r"), ("/d/one.csv", 4, "y"),
                   ("/two.csv", 1, "h"), ("/two.csv", 2, "z")]


def test_file_load_reconciliation(spark, sf001):
    data, keyed, best = {}, {}, {}
    for path, line_no, modified_at, f in _declared_rows(sf001):
        data[path] = data.get(path, 0) + 1
        emp, d = brute.employee(f[0]), brute.day(f[1])
        if emp is None or d is None:
            continue
        keyed[path] = keyed.get(path, 0) + 1
        order = (modified_at, path, line_no)
        if (emp, d) not in best or order > best[(emp, d)]:
            best[(emp, d)] = order
    current = {}
    for _, path, _ in best.values():
        current[path] = current.get(path, 0) + 1
    expected = {p: (n, keyed.get(p, 0), current.get(p, 0), keyed.get(p, 0) - current.get(p, 0))
                for p, n in data.items()}
    got = {r.path: tuple(r)[1:] for r in files.file_load_reconciliation(spark, sf001).collect()}
    assert got == expected


def test_curated_attendance_history(spark, sf001):
    versions, best = [], {}
    for path, line_no, modified_at, f in _declared_rows(sf001):
        emp, d = brute.employee(f[0]), brute.day(f[1])
        if emp is None or d is None:
            continue
        order = (modified_at, path, line_no)
        versions.append(((emp, d), order, f[2:]))
        if (emp, d) not in best or order > best[(emp, d)]:
            best[(emp, d)] = order
    expected = sorted(
        (tuple(normalize(v) for v in [k[0], k[1], o[1], o[2], o[0], *vals, best[k][1], best[k][2], best[k][0]])
         for k, o, vals in versions if o != best[k]), key=repr)
    got = sorted((tuple(normalize(v) for v in r) for r in files.curated_attendance_history(spark, sf001).collect()),
                 key=repr)
    assert got == expected


def test_a_large_file_is_read_in_splits_with_the_same_lines(spark, tmp_path):
    from rollcall.sources.csv import read_landed_files
    header = "emp_id,att_date,actual_intime,actual_outtime,regular_intime,regular_outtime,location,attendance"
    # Made-up rows; employees repeat, so that the latest line of each has to win.
    bodies = {"a.csv": [header] + [f"{i % 50},2025-01-02,09:{i % 60:02},,,,site {i},present\r" if i % 7 else "" for i in range(3000)],
              "b.csv": [header, "7,2025-01-02,,,,,b,absent"]}
    for name, lines in bodies.items():
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n").encode())
    whole = files.curated_updates(read_landed_files(spark, str(tmp_path), str(tmp_path)))
    expected = {(r["path"], r["line_no"], r["employee"], r["location"]) for r in whole.collect()}
    settings = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        split = read_landed_files(spark, str(tmp_path), str(tmp_path))
        assert split.rdd.getNumPartitions() > 10
        assert sorted((r["path"], r["line_no"], r["line"]) for r in split.collect()) == sorted(
            (f"/{name}", i, line) for name, lines in bodies.items() for i, line in enumerate(lines, 1))
        found = files.curated_updates(split)
        assert {(r["path"], r["line_no"], r["employee"], r["location"]) for r in found.collect()} == expected
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
