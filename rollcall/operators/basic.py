"""Projections, filters, casts, renames and the ordered preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols) -> DataFrame:
    """Keep the named columns in the order given; duplicate rows stay."""
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where ``predicate`` is true; NULL counts as false.

    A predicate on stored columns reaches the Parquet scan as a pushed filter.
    """
    return df.where(predicate)


def cast_to_string(df: DataFrame) -> DataFrame:
    """Every column as text under its own name; NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def rename_column(df: DataFrame, position: int, name: str) -> DataFrame:
    """Rename the column at 1-based ``position``."""
    if not 1 <= position <= len(df.columns):
        raise IndexError(f"column position {position} out of range 1..{len(df.columns)}")
    names = list(df.columns)
    names[position - 1] = name
    return df.toDF(*names)


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows, as a console preview shows them.

    With ``order_by`` the result is repeatable; Spark plans it as a
    TakeOrderedAndProject (a per-partition top-n, then a merge of n rows each).
    """
    if order_by is None:
        return df.limit(n)
    keys = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    return df.orderBy(*keys).limit(n)
