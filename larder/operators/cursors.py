"""Cursor-based increments.

A cursor is the high-water mark of what a loader has taken from its source. Loaders
keep rows strictly after it, and advance it to the maximum of what they loaded. The
value is passed to the filter as a literal, so Catalyst can push it to the Parquet
scan; only this one value is ever brought to the driver.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where the delivery feed starts when no cursor was ever stored.
FEED_START = _dt.datetime(2022, 1, 1)


def ts_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def cursor_filter(df: DataFrame, ts_col: str | Column, cursor: _dt.datetime | None) -> DataFrame:
    """Rows strictly after the cursor; no cursor means everything."""
    if cursor is None:
        return df
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return df.where(col > ts_literal(cursor))


def until_cursor(df: DataFrame, ts_col: str | Column, cursor: _dt.datetime | None) -> DataFrame:
    """Rows at or before the cursor; no cursor means nothing."""
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    if cursor is None:
        return df.where(F.lit(False))
    return df.where(col <= ts_literal(cursor))


def stored_cursor(wf_settings: DataFrame, entity: str) -> _dt.datetime | None:
    """The ``update_ts`` of one entity in a settings table; None when missing or NULL."""
    rows = wf_settings.where(F.col("entity_name") == entity).select("update_ts").limit(1).collect()
    return rows[0]["update_ts"] if rows else None


def stored_settings(wf_settings: DataFrame, entity: str) -> dict:
    """The JSON ``settings`` document of one entity; empty when missing."""
    rows = wf_settings.where(F.col("entity_name") == entity).select("settings").limit(1).collect()
    if not rows or rows[0]["settings"] is None:
        return {}
    return json.loads(rows[0]["settings"])


def advance(current: _dt.datetime | None, batch_max: _dt.datetime | None) -> _dt.datetime | None:
    """The new cursor: the batch maximum, never moving back; an empty batch changes nothing."""
    if batch_max is None:
        return current
    if current is None:
        return batch_max
    return max(current, batch_max)


def feed_time_settings(last_order_ts: _dt.datetime) -> dict:
    """Delivery feed cursor: the last staged time, and the next time to ask for (one second on)."""
    nxt = last_order_ts.replace(microsecond=0) + _dt.timedelta(seconds=1)
    return {
        "last_order_ts": last_order_ts.strftime("%Y-%m-%d %H:%M:%S"),
        "next_load_ts": nxt.strftime("%Y-%m-%d %H:%M:%S"),
    }


def feed_offset_settings(previous: int, loaded: int) -> dict:
    """Courier feed cursor: the previous offset plus the rows just staged."""
    return {"offset": int(previous) + int(loaded)}
