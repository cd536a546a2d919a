"""The folder- and URL-based loads, on files the tests write themselves."""

from __future__ import annotations

import pytest

from rollcall.config import fresh_dir
from rollcall.plans import files

HEADER = "emp_id,att_date,actual_intime,actual_outtime,regular_intime,regular_outtime,location,attendance"


def test_csv_folder_to_text(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # Made-up attendance rows: a NULL out-time, a quoted location with a comma,
    # a short row and a CRLF file.
    (src / "a.csv").write_text(HEADER + "\n0000000007,2025-01-02,09:00:00,,09:00:00,17:00:00,\"Dock, Gate 2\",incomplete\n")
    (src / "b.csv").write_bytes((HEADER + "\r\n0000000008,2025-01-02,09:01:00\r\n").encode())
    dest = fresh_dir(spark, "text")
    files.csv_folder_to_text(spark, str(src), dest, null_value="")
    lines = sorted(r.value for r in spark.read.text(dest).collect())
    assert lines == ["0000000007,2025-01-02,09:00:00,,09:00:00,17:00:00,Dock, Gate 2,incomplete",
                     "0000000008,2025-01-02,09:01:00,,,,,"]
    with pytest.raises(Exception):
        files.csv_folder_to_text(spark, str(src), dest, null_value="")
    with pytest.raises(Exception):
        files.csv_folder_to_text(spark, str(src), fresh_dir(spark, "strict"))
