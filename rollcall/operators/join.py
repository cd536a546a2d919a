"""Joining a large fact table to a dimension, robust to a hot key.

Attendance rows are heavily skewed: one shared badge carries a tenth of them.
A dimension is broadcast only after its size has been measured. Above the
limit the join is a shuffle join that splits hot keys: keys with more fact
rows than a threshold are found with one aggregate over the fact's key
column, their fact rows are spread over salt buckets, and only their
dimension rows are replicated once per bucket; every other key joins as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 16
# Session settings that override the defaults, e.g. --conf rollcall.join.broadcastLimitBytes=0
BROADCAST_LIMIT_KEY = "rollcall.join.broadcastLimitBytes"
SALT_BUCKETS_KEY = "rollcall.join.saltBuckets"
HOT_KEY_ROWS_KEY = "rollcall.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def _row_bytes(df: DataFrame) -> Column:
    """Estimated in-memory bytes per row: strings by length, lists and structs by
    three times that of their text, which covers short numbers, others by width."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 16)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(3 * F.octet_length(F.col(field.name).cast("string")), F.lit(0)) + 16)
        else:
            parts.append(F.lit(_FIXED_WIDTH.get(type(field.dataType), 16)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def measured_bytes(df: DataFrame) -> int:
    """One cheap aggregate pass that bounds the size of ``df`` once collected."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return int(row["b"] or 0) + 64 * int(row["n"] or 0)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    broadcast_limit: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Join ``fact`` to a dimension whose ``dim_key`` is unique.

    The result has the fact's columns plus the dimension's non-key columns.
    ``how`` is one of ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    Limits default to the session settings ``rollcall.join.broadcastLimitBytes``,
    ``rollcall.join.saltBuckets`` and ``rollcall.join.hotKeyRows``, else 64 MiB,
    16 buckets and one million rows.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    conf = fact.sparkSession.conf
    if broadcast_limit is None:
        broadcast_limit = int(conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))
    if salt_buckets is None:
        salt_buckets = int(conf.get(SALT_BUCKETS_KEY, str(DEFAULT_SALT_BUCKETS)))
    if broadcast_limit > 0 and measured_bytes(dim) <= broadcast_limit:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], how).drop(dim[dim_key])
    hot_rows = int(conf.get(HOT_KEY_ROWS_KEY, str(DEFAULT_HOT_KEY_ROWS)))
    return _split_hot_keys_join(fact, dim, fact_key, dim_key, how, salt_buckets, hot_rows)


def _split_hot_keys_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str,
                         salt_buckets: int, hot_rows: int) -> DataFrame:
    salt, hot_key, is_hot = "_salt", "_hot_key", "_hot"
    # Rows without a key match nothing and are spread like those of a hot key.
    # At most (fact rows / hot_rows) keys can be hot, so this list is small.
    hot = (fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias(hot_key))
           .agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
           .select(hot_key, F.lit(True).alias(is_hot)))
    hot = F.broadcast(hot)
    fact_cols = [F.col(c) for c in fact.columns]
    tagged_fact = fact.join(hot, fact[fact_key] == hot[hot_key], "left").drop(hot_key)
    salted_fact = tagged_fact.withColumn(
        salt, F.when(F.col(is_hot) | F.col(fact_key).isNull(), F.pmod(F.xxhash64(*fact_cols), F.lit(salt_buckets))).otherwise(F.lit(0))
    ).drop(is_hot)
    tagged_dim = dim.join(hot, dim[dim_key] == hot[hot_key], "left").drop(hot_key)
    buckets = F.when(F.col(is_hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = tagged_dim.withColumn(salt, F.explode(buckets.cast("array<long>"))).drop(is_hot)
    cond = (salted_fact[fact_key] == salted_dim[dim_key]) & (salted_fact[salt] == salted_dim[salt])
    joined = salted_fact.join(salted_dim, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(salt)
    return joined.drop(salted_dim[dim_key]).drop(salted_fact[salt]).drop(salted_dim[salt])
