"""Remote files in any encoding, workbooks behind URLs, and databases that demand a login.

All people, workbooks and passwords here are made up for the tests.
"""

from __future__ import annotations

import pytest
from rollcall.sources.csv import read_csv_declared
from tests.conftest import rows_of


def texts(spark, *bodies):
    return spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "url string, text string")


def test_doubled_quotes_in_a_folder_of_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"x ""y""",1\n')
    assert rows_of(read_csv_declared(spark, str(tmp_path), "a string, b string")) == [('x "y"', "1")]
