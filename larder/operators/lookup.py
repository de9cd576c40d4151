"""Dimension lookups.

Joins are written logically; adaptive execution turns a side that turns out small at
run time into a broadcast and splits skewed partitions of a sort-merge join, so no
side is broadcast on a guess. Key sets are de-duplicated before joining so a lookup
never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_set(dim: DataFrame, key: str, as_name: str) -> DataFrame:
    """Distinct non-null keys of a dimension, renamed for joining."""
    return dim.select(F.col(key).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


def lookup_inner(df: DataFrame, dim: DataFrame, on: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` is a key of ``dim``; misses vanish (semi-join)."""
    keys = key_set(dim, dim_key or on, on)
    return df.join(keys, on, "left_semi")


def lookup_misses(df: DataFrame, dim: DataFrame, on: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` is not a key of ``dim`` (anti-join); NULL keys miss."""
    keys = key_set(dim, dim_key or on, on)
    return df.join(keys, on, "left_anti")


def flag_known(df: DataFrame, dim: DataFrame, on: str, flag: str, dim_key: str | None = None) -> DataFrame:
    """Adds boolean ``flag``: whether ``on`` is a key of ``dim``. Keeps every row of ``df``."""
    keys = key_set(dim, dim_key or on, "_lk").withColumn(flag, F.lit(True))
    joined = df.join(keys, df[on] == keys["_lk"], "left").drop("_lk")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def lookup_left(df: DataFrame, dim: DataFrame, on: str, dim_key: str | None = None) -> DataFrame:
    """Keeps every row; ``on`` becomes NULL where it is not a key of ``dim``."""
    flagged = flag_known(df, dim, on, "_known", dim_key)
    return flagged.withColumn(on, F.when(F.col("_known"), F.col(on))).drop("_known")


def miss_reason(first_ok: str, second_ok: str, first: str, second: str) -> F.Column:
    """'first', 'second' or 'both' naming the lookups that missed."""
    return (
        F.when(~F.col(first_ok) & ~F.col(second_ok), F.lit("both"))
        .when(~F.col(first_ok), F.lit(first))
        .when(~F.col(second_ok), F.lit(second))
    )
