"""One row per key: the latest or earliest version under a total order.

Implemented as ``max``/``min`` of a struct whose leading fields are the ordering
columns. That is an ordinary aggregate, so Spark combines partially on the map side
before the shuffle: a key that holds a third of all rows is reduced inside every task
instead of being gathered into one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_pick"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str], agg) -> DataFrame:
    order_cols = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(v).alias(v) for v in values])
    picked = df.groupBy(*keys).agg(agg(packed).alias(_PICK))
    return picked.select(*keys, *[F.col(_PICK)[v].alias(v) for v in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row that is greatest by ``order`` (compared left to right)."""
    return _pick(df, keys, order, values, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row that is least by ``order`` (compared left to right)."""
    return _pick(df, keys, order, values, F.min)
