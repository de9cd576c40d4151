"""Keyed merges as pure DataFrame functions.

Plain Parquet has no ``MERGE``, so a merge returns the new table (and, where useful,
the change set) and the caller writes it. Keys are assumed unique on each side; run
``latest_per_key``/``earliest_per_key`` on a batch first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"


def _outer(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns]).withColumn("_t", F.lit(True))
    d = delta.select(*[F.col(c).alias(f"_d_{c}") for c in delta.columns]).withColumn("_d", F.lit(True))
    cond = [t[f"_t_{k}"] == d[f"_d_{k}"] for k in keys]
    return t.join(d, cond, "full")


def merge_upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    action_col: str | None = None,
) -> DataFrame:
    """Insert new keys; on a match overwrite only ``update_cols``, even with NULL.

    Columns of ``target`` not in ``update_cols`` keep their stored value on a match.
    With ``action_col``, rows touched by the delta are labelled 'insert' or 'update'
    and untouched rows get NULL.
    """
    j = _outer(target, delta, keys)
    in_t = F.col("_t").isNotNull()
    in_d = F.col("_d").isNotNull()
    out = []
    for c in target.columns:
        t_c, d_c = F.col(f"_t_{c}"), F.col(f"_d_{c}") if c in delta.columns else F.lit(None)
        if c in keys:
            expr = F.coalesce(t_c, d_c)
        elif c in update_cols:
            expr = F.when(in_d, d_c).otherwise(t_c)
        else:
            expr = F.when(in_t, t_c).otherwise(d_c)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    if action_col:
        out.append(F.when(in_d & in_t, F.lit(UPDATE)).when(in_d, F.lit(INSERT)).alias(action_col))
    return j.select(*out)


def merge_insert_absent(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``DO NOTHING`` semantics: keys already stored are left alone.

    Returns (new table, inserted rows). An append-only table only needs to write the
    inserted rows.
    """
    inserted = delta.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(inserted.select(*target.columns)), inserted


def merge_additive(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    add_cols: Sequence[str],
) -> DataFrame:
    """On a match add the delta's ``add_cols`` to the stored ones (NULL propagates).

    Other columns keep the stored value on a match, so a stored name stays.
    """
    j = _outer(target, delta, keys)
    in_t = F.col("_t").isNotNull()
    in_d = F.col("_d").isNotNull()
    out = []
    for c in target.columns:
        t_c, d_c = F.col(f"_t_{c}"), F.col(f"_d_{c}")
        if c in keys:
            expr = F.coalesce(t_c, d_c)
        elif c in add_cols:
            expr = F.when(in_t & in_d, t_c + d_c).when(in_d, d_c).otherwise(t_c)
        else:
            expr = F.when(in_t, t_c).otherwise(d_c)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def change_set(target: DataFrame, delta: DataFrame, keys: Sequence[str], action_col: str = "action") -> DataFrame:
    """Each delta row labelled 'insert' (key not stored) or 'update' (key stored)."""
    stored = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
    labelled = delta.join(stored, list(keys), "left")
    return labelled.withColumn(
        action_col, F.when(F.col("_stored"), F.lit(UPDATE)).otherwise(F.lit(INSERT))
    ).drop("_stored")


def except_changed(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``incoming`` that are new or differ from ``current`` (distinct; NULL equals NULL)."""
    return incoming.subtract(current.select(*incoming.columns))
