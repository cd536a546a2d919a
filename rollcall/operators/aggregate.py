"""Group counts and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys) -> DataFrame:
    """Rows per key; NULL is a group of its own. Unordered.

    Planned as a partial (map-side) and a final hash aggregate around one
    exchange, so a hot key is collapsed before the shuffle.
    """
    return df.groupBy(*keys).count()


def count_complete_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Drop rows lacking ``key`` or ``value``, count per key, sort by key."""
    return df.dropna(subset=[key, value]).groupBy(key).count().orderBy(key)


def category_totals(df: DataFrame, category: str, value: str, alias: str = "total") -> DataFrame:
    """Net sum of ``value`` per category, NULL when the category has no value."""
    return df.groupBy(category).agg(F.sum(value).alias(alias))
