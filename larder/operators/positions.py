"""Exact 1-based positions in a total order, computed without a single-task window.

The rows are range-partitioned and sorted on the order, each task numbers its own
rows (Arrow batches, vectorised), the per-partition row counts (one small row per
partition) give each partition's starting offset, and a broadcast join of those offsets
turns local numbers into global positions. Work stays spread over all tasks however
large the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "_part"
_LOCAL = "_local"


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the row's 1-based position when sorted by ``order``.

    ``order`` must be a total order (ties would make positions arbitrary). The numbered
    rows are checkpointed so the counts and the final join see the same partitions.
    """

    def number_rows(batches):
        # Defined here so it travels to executors by value, needing only numpy and pyarrow.
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seen = 0
        for batch in batches:
            n = batch.num_rows
            local = pa.array(np.arange(seen + 1, seen + n + 1, dtype=np.int64))
            parts = pa.array(np.full(n, part, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [parts, local], names=list(batch.schema.names) + [_PART, _LOCAL]
            )
            seen += n

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType(
        list(df.schema.fields) + [T.StructField(_PART, T.IntegerType()), T.StructField(_LOCAL, T.LongType())]
    )
    numbered = ranged.mapInArrow(number_rows, schema).checkpoint(eager=True)
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), _PART)
    return joined.withColumn(name, (F.col("_offset") + F.col(_LOCAL)).cast("long")).drop(_PART, _LOCAL, "_offset")


def top_positions(df: DataFrame, order: Sequence[str], first: int, last: int, name: str = "position") -> DataFrame:
    """Rows at positions ``first``..``last`` (1-based, inclusive) of ``df`` sorted by ``order``.
    """
    numbered = with_positions(df, order, name)
    return numbered.where((F.col(name) >= first) & (F.col(name) <= last))
