"""Shards of equal row counts whose files can be skipped by any of several columns.

Each dimension is cut into 256 steps that hold about the same number of rows. The steps of a
row are a cell of a grid, and a Hilbert curve visits all cells so that neighbours on the curve
are neighbours in the grid. Rows sorted along the curve and cut into equal runs give shards
that are narrow in every dimension, so a filter on any of them skips most files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.positions import with_positions

BITS = 8
#: bytes of a string that make its number, after the bytes that all strings of the column begin with
PREFIX_BYTES = 6
ORDER = ["_curve", "text_crc32", "size", "doc_id"]


def curve_places(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each cell; one row of coordinates per dimension."""
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns of ever smaller parts of the curve
        below = (1 << bit) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            place = place << 1 | x[axis] >> bit & 1
    return place


def _numbers(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension as a number of the same order; strings by their first bytes that differ."""
    strings = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.StringType)]
    ends = docs.agg(*(f(F.left(d, F.lit(1000))).alias(f"{name}{i}") for i, d in enumerate(strings) for name, f in (("low", F.min), ("high", F.max)))).first() if strings else None
    numbers = []
    for d in dimensions:
        if d not in strings:
            numbers.append(F.col(d).cast("double"))
            continue
        i = strings.index(d)
        common = len(os.path.commonprefix([(ends[f"{name}{i}"] or "").encode() for name in ("low", "high")]))
        bytes_after = F.hex(F.substring(F.col(d).cast("binary"), common + 1, PREFIX_BYTES))
        numbers.append(F.conv(F.rpad(bytes_after, 2 * PREFIX_BYTES, "0"), 16, 10).cast("double"))
    return numbers


def _along_curve(docs: DataFrame, dimensions: Sequence[str]) -> Column:
    """Place of each row on the curve through the steps of all dimensions."""
    numbers = _numbers(docs, dimensions)
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = [np.array(c or []) for c in docs.agg(*(F.percentile_approx(n, shares, 10_000) for n in numbers)).first()]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(cut, c.to_numpy(np.float64), "left")) for cut, c in zip(cuts, columns, strict=True)]
        return pd.Series(curve_places(np.stack(cells)))

    return place(*numbers)


def _placed(docs: DataFrame, dimensions: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """The columns of ORDER for every row, and the columns `kept` in one struct `_row`."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(text) + 8).cast("long")
    named = [F.col(d).alias(f"_{i}") if d != "size" else size.alias(f"_{i}") for i, d in enumerate(dimensions)]
    rows = docs.select(*named, "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), *([F.struct(*kept).alias("_row")] if kept else []))
    curve = _along_curve(rows, [f"_{i}" for i in range(len(dimensions))])
    return rows.withColumn("_curve", curve).select(*ORDER, *(["_row"] if kept else []))


def assign_shards(docs: DataFrame, dimensions: Sequence[str] = ("lang", "source", "size"), shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row, in shards of equal row counts.

    Dimensions are columns of `docs` that hold strings or numbers; `size` is the UTF-8 length
    of the text plus 8. Rows are sorted by their place on the curve, then equal texts lie
    together. Each shard takes the next run of rows, so counts differ by one at most, and
    `slot` numbers its rows from 0. The sort is spread over all tasks, and a text or a source
    that fills much of the table is cut like any other rows.

    A null text counts as empty, a null in a dimension as its least value. Repeated rows have
    a slot each, null ids stay null, and an empty table gives no rows.
    """
    placed = with_positions(_placed(docs, dimensions), ORDER, "_position")
    n = max(1, placed.count())
    shard = placed.withColumn("shard", F.expr(f"(_position - 1) * {shards} DIV {n}").cast("int"))
    slot = F.expr(f"_position - 1 - (shard * {n}L + {shards - 1}) DIV {shards}")
    return shard.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, folder: str, dimensions: Sequence[str] = ("lang", "source", "size"), shards: int = 24, rows_per_file: int = 1_000_000) -> None:
    """Write all columns of `docs` as Parquet under `folder`/shard=<n>, each file a stretch of the curve.

    Where the shards begin is found from small columns; the texts are shuffled once. Rows
    that equal each other in id and text stay in one shard. `folder` must not exist yet.
    """
    n = max(1, docs.count())
    positions = with_positions(_placed(docs, dimensions), ORDER, "_position")
    begins = [-(-s * n // shards) + 1 for s in range(1, shards)]
    firsts = positions.where(F.col("_position").isin(begins)).select(*ORDER).distinct().collect()  # one row per shard at most
    key = lambda values: F.struct(*(v.alias(name) for name, v in zip(ORDER, values, strict=True)))
    own = key([F.col(name) for name in ORDER])
    passed = [F.when(own >= key([F.lit(v).cast("long") for v in first]), 1).otherwise(0) for first in firsts]
    shard = sum(passed, F.lit(0)).cast("int")
    rows = _placed(docs, dimensions, docs.columns).withColumn("_shard", shard).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    out = rows.select("_row.*", F.col("_shard").alias("shard"))
    out.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(folder)
