"""Tables split by a hash of their key, so that a batch touches only the parts its keys fall into.

A key's part never changes, whatever else a later version of the row says. ``PARTS`` is part of
the stored layout: tables written with another number have to be written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 32
PART = T.StructField("part", T.IntegerType())


def with_part(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``part``, the number of the part that a row's key falls into."""
    return df.withColumn("part", F.pmod(F.hash(*keys), F.lit(PARTS)))


def in_parts_of(batch: DataFrame) -> Column:
    """A partition filter on the parts of a batch (``PARTS`` numbers at most).

    The batch is read for it, so it should be checkpointed.
    """
    return F.col("part").isin([r.part for r in batch.select("part").distinct().collect()])
