"""Literal rows as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema) -> DataFrame:
    """A table from literal tuples. Names alone need every column to have a
    non-NULL value to infer from; pass a typed schema for empty or NULL data."""
    return spark.createDataFrame(list(rows), schema)
