"""Staging loaders: feed records into the staging envelope tables, with feed cursors.

Records are staged page by page. A page is a new version of its table and counts once the
feed's cursor is written, which names that version: after a stop between the two, the page is
taken again and counted once. Cursors are JSON settings, ``{last_order_ts, next_load_ts}`` for
deliveries and ``{offset}`` for couriers, and never move back. The delivery cursor also holds
the exact place of the last record, so a page may end between records of one time.

Staging one whole day of deliveries replaces that day in a table of its own.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.functions.json import with_parsed
from larder.operators.cursors import FEED_START, advance, feed_offset_settings, feed_time_settings, ts_literal
from larder.operators.positions import with_positions
from larder.plans.loads import _observe, _observed, count_invalid, quarantine_invalid
from larder.sources.feed import DELIVERY_PAGE, FEED_TIME_FORMAT, courier_feed, delivery_feed, feed_range, parsed_feed, valid_records
from larder.sources.store import Cursor, Warehouse

STAGED_DELIVERIES = T.StructType(
    [
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("object_value", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)
STAGED_COURIERS = T.StructType([T.StructField("courier_id", T.StringType()), T.StructField("object_value", T.StringType())])


def _feed_settings(wh: Warehouse, entity: str) -> dict:
    c = wh.cursor(entity)
    return json.loads(c.settings) if c and c.settings else {}


def _advance_delivery_cursor(wh: Warehouse, batch_last: _dt.datetime | None) -> None:
    """Store {last_order_ts, next_load_ts}; an empty batch or an older one leaves it."""
    if batch_last is None:
        return
    stored = _feed_settings(wh, "deliveries").get("last_order_ts")
    current = _dt.datetime.fromisoformat(stored) if stored else None
    last = advance(current, batch_last)
    if current is not None and last == current:
        return
    wh.write_cursors([Cursor("deliveries", None, json.dumps(feed_time_settings(last)), None)])


def stage_deliveries_day(deliveries: DataFrame, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Stage one day of feed records, replacing that day's staging partition, also when the day is empty.

    Exact repeats count once; payloads that are not JSON objects go to quarantine.
    Returns the staged day read back.
    """
    start = _dt.datetime.combine(day, _dt.time())
    in_day = feed_range(deliveries, start, start + _dt.timedelta(days=1))
    staged = delivery_feed(in_day).select("order_ts", "delivery_id", "object_value")
    observed, obs = _observe(staged, last=F.max("order_ts"))
    observed.write.mode("overwrite").parquet(f"{wh.path('staged_deliveries')}/load_date={day}")
    quarantine_invalid(wh, "deliveries", in_day, "object_value")
    _advance_delivery_cursor(wh, _observed(obs).get("last"))
    table = wh.read_partitioned("staged_deliveries", STAGED_DELIVERIES)
    return table.where(F.col("load_date") == F.lit(day)).select("order_ts", "delivery_id", "object_value")


# pages ------------------------------------------------------------------------------


def _place() -> Column:
    """A record's place in the delivery feed; the digest tells records of one time and id apart."""
    return F.struct("order_ts", F.coalesce("delivery_id", F.lit("")).alias("delivery_id"), F.sha2("object_value", 256).alias("digest"))


def deliveries_from(deliveries_env: DataFrame) -> Callable[[_dt.datetime], DataFrame]:
    """The delivery feed over a table of delivered records: everything at or after a time."""
    return lambda start: deliveries_env.where(F.col("order_ts") >= ts_literal(start))


def couriers_from(couriers_env: DataFrame) -> Callable[[int], DataFrame]:
    """The courier feed over staged loads: records past an offset, numbered once for all pages."""
    positioned = with_positions(courier_feed(couriers_env), ["courier_id"])
    return lambda offset: positioned.where(F.col("position") > offset).select("courier_id", "object_value")


def live_deliveries(spark: SparkSession, until: _dt.datetime, **options: str) -> Callable[[_dt.datetime], DataFrame]:
    """The delivery service as a feed (``fetch`` and ``endpoint`` as for the data source)."""
    as_text = lambda ts: ts.strftime(FEED_TIME_FORMAT)
    source = lambda start: spark.read.format("larder_feed").options(**options, **{"from": as_text(start), "to": as_text(until)})
    return lambda start: source(start).load().select("order_ts", "object_value")


def live_couriers(spark: SparkSession, **options: str) -> Callable[[int], DataFrame]:
    """The courier service as a feed; the service itself skips the offset."""
    source = lambda offset: spark.read.format("larder_feed").options(**options, kind="couriers", mode="offset", offset=str(offset))
    return lambda offset: source(offset).load().select(F.col("key").alias("courier_id"), "object_value")


def staged_delivery_pages(wh: Warehouse) -> DataFrame:
    """order_ts, delivery_id, object_value of all delivery records staged by pages."""
    return wh.read_appended("deliveries", STAGED_DELIVERIES).drop("load_date")


def staged_couriers(wh: Warehouse) -> DataFrame:
    """courier_id, object_value of all staged couriers."""
    return wh.read_appended("couriers", STAGED_COURIERS)


def stage_delivery_page(wh: Warehouse, read: Callable[[_dt.datetime], DataFrame], page: int | None = None, start: _dt.datetime | None = None) -> DataFrame:
    """Stage the next ``page`` records past the stored cursor (all of them without a size).

    Without a cursor the feed is read from ``start``. The records are taken from the feed
    once, since a live feed may answer differently the next time. Returns the page.
    """
    settings = _feed_settings(wh, "deliveries")
    place = settings.get("place")
    begin = _dt.datetime.fromisoformat(place[0] if place else settings["next_load_ts"]) if settings else start or FEED_START
    records = read(begin)
    parsed, unreadable = count_invalid(parsed_feed(records))
    rest = valid_records(parsed).select("order_ts", "delivery_id", "object_value")
    if place:
        rest = rest.where(_place() > F.struct(ts_literal(begin).alias("order_ts"), F.lit(place[1]).alias("delivery_id"), F.lit(place[2]).alias("digest")))
    taken = (rest if page is None else rest.orderBy(_place()).limit(page)).checkpoint(eager=True)
    quarantine_invalid(wh, "deliveries", records, "object_value", unreadable)  # reads the feed again only if there are any
    last = taken.agg(F.max(_place())).first()[0]
    if last:
        version = wh.append("deliveries", taken.withColumn("load_date", F.to_date("order_ts")), ["load_date"])
        stored = feed_time_settings(last["order_ts"]) | {"place": [last["order_ts"].isoformat(), last["delivery_id"], last["digest"]]}
        wh.write_cursors([Cursor("deliveries", None, json.dumps(stored), version)])
    return taken


def stage_courier_page(wh: Warehouse, read: Callable[[int], DataFrame], page: int | None = None, start: int | None = None) -> DataFrame:
    """Stage the next ``page`` couriers past the stored offset, or past ``start`` without one; returns the page."""
    offset = int(_feed_settings(wh, "couriers").get("offset", start or 0))
    rest = read(offset).select("courier_id", "object_value")
    taken = (rest if page is None else rest.orderBy("courier_id").limit(page)).checkpoint(eager=True)
    if rows := taken.count():
        version = wh.append("couriers", taken)
        wh.write_cursors([Cursor("couriers", None, json.dumps(feed_offset_settings(offset, rows)), version)])
    return taken


def ingest_deliveries(wh: Warehouse, read: Callable[[_dt.datetime], DataFrame], page: int | None = None, start: _dt.datetime | None = None) -> None:
    """Stage the delivery feed to its end; any page size and any stop give the same rows."""
    while not stage_delivery_page(wh, read, page, start).isEmpty():
        pass


def ingest_couriers(wh: Warehouse, read: Callable[[int], DataFrame], page: int | None = None, start: int | None = None) -> None:
    """Stage the courier feed to its end; any page size and any stop give the same rows."""
    while not stage_courier_page(wh, read, page, start).isEmpty():
        pass


def stage_deliveries_since(deliveries: DataFrame, wh: Warehouse, limit: int = DELIVERY_PAGE) -> DataFrame:
    """Stage one page of up to ``limit`` records from the stored cursor; returns the page.

    The page is the first records past the cursor by time, then delivery id.
    """
    return stage_delivery_page(wh, deliveries_from(deliveries), limit)


def stage_couriers(couriers: DataFrame, wh: Warehouse) -> DataFrame:
    """Stage couriers past the stored offset of the id-ordered courier feed.

    The feed holds each courier id once, with the payload of its latest load. The offset
    grows by the rows staged. A courier whose payload is unreadable keeps its position and
    has no name.
    """
    staged = stage_courier_page(wh, couriers_from(couriers))
    return with_parsed(staged, "object_value", schemas.COURIER).select("courier_id", F.col("_p.name").alias("courier_name"))
