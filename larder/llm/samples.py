"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 31


def bounded_sample(rows: DataFrame, most: int, of: int) -> DataFrame:
    """At most `most` of about `of` rows, chosen by a hash of doc_id; the same on every run.

    Rows beyond the expected share are dropped where they are read, so what the tasks send
    on to pick the final rows stays about as small as the sample, however large the table.
    """
    share = min(1.0, 1.5 * most / max(1, of))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SCALE))
    return rows.where(place < int(share * SCALE)).orderBy(place, "doc_id").limit(most)
