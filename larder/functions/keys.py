"""Deterministic surrogate keys.

A key is the MD5 of the JSON array of the natural key values, so the same natural key
always gets the same id on every executor and every run, with no global sequence. The
array encoding keeps ('a', NULL) and (NULL, 'a') apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: str | Column) -> Column:
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.md5(F.to_json(F.array(*parts)))
