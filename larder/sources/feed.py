"""The delivery-service feeds (deliveries by time, couriers by offset).

Two ways in:

* ``PagedFeedSource`` - a Spark Python data source for the live API. Its partitions
  split a time range into slices (``mode=range``) or stripe offset pages across
  partitions (``mode=offset``: partition *i* of *P* reads pages *i*, *i+P*, ... until a
  page comes back empty), so executors fetch pages in parallel. The HTTP call is an
  injected function, named ``module:function`` in the ``fetch`` option, called as
  ``fetch(kind, params) -> list[dict]``; it must be importable on executors. A condition on
  ``order_ts`` narrows the range that is asked for. Deliveries can also be read as a stream.
* DataFrame functions over a table of already-delivered records (``order_ts``,
  ``object_value``), for replays and for a feed that lands as files.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from larder import schemas
from larder.functions.json import is_json_object, with_parsed
from larder.operators.cursors import ts_literal
from larder.operators.positions import top_positions
from larder.plans import shred

FEED_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
# Page sizes the delivery service serves: deliveries by time, couriers by offset.
DELIVERY_PAGE = 50
COURIER_PAGE = 20

FEED_SCHEMA = StructType(
    [StructField("key", StringType()), StructField("order_ts", TimestampNTZType()), StructField("object_value", StringType())]
)


class _Slice(InputPartition):
    def __init__(self, index: int, start: str | None, end: str | None, stripe: int, stripes: int):
        self.index, self.start, self.end, self.stripe, self.stripes = index, start, end, stripe, stripes


def _load(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _time_slices(start: _dt.datetime, end: _dt.datetime, parts: int) -> list[_Slice]:
    """The half-open range in about equal slices that begin at whole seconds."""
    step = (end - start) / parts
    bounds = [(start + step * i).replace(microsecond=0) for i in range(parts)] + [end]
    named = [b.strftime(FEED_TIME_FORMAT) for b in bounds]
    return [_Slice(i, named[i], named[i + 1], 0, 1) for i in range(parts) if bounds[i] < bounds[i + 1]]


def _feed_time(options: dict, name: str) -> _dt.datetime | None:
    return _dt.datetime.strptime(options[name], FEED_TIME_FORMAT) if options.get(name) else None


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.kind = options.get("kind", "deliveries")
        self.mode = options.get("mode", "range")
        default_page = DELIVERY_PAGE if self.kind == "deliveries" else COURIER_PAGE
        self.page = int(options.get("page_size", default_page))
        self.parts = int(options.get("partitions", "4"))
        self.first = int(options.get("offset", "0")) if self.mode == "offset" else 0
        self.start, self.end = _feed_time(options, "from"), _feed_time(options, "to")

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Narrow the time range by conditions on ``order_ts``; Spark still checks them on each row."""
        second = _dt.timedelta(seconds=1)
        for f in filters if self.mode == "range" else []:
            if getattr(f, "attribute", None) != ("order_ts",) or not isinstance(getattr(f, "value", None), _dt.datetime):
                continue
            whole = f.value.replace(microsecond=0, tzinfo=None)
            if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                self.start = max(self.start or whole, whole)
            if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                end = whole if isinstance(f, LessThan) and not f.value.microsecond else whole + second
                self.end = min(self.end or end, end)
        return filters

    def partitions(self):
        if self.mode == "offset":
            return [_Slice(i, None, None, i, self.parts) for i in range(self.parts)]
        if self.start is None or self.end is None:
            raise ValueError("the feed needs a time range: options from and to, or conditions on order_ts")
        return _time_slices(self.start, self.end, self.parts)

    def read(self, partition: _Slice) -> Iterator[tuple]:
        fetch = _load(self.options["fetch"])
        key_field = "delivery_id" if self.kind == "deliveries" else "_id"
        page_no = partition.stripe
        while True:
            params = {
                "endpoint": self.options.get("endpoint"),
                "limit": self.page,
                "offset": self.first + page_no * self.page,
                "sort_field": "date" if self.kind == "deliveries" else "_id",
                "sort_direction": "asc",
            }
            if partition.start is not None:
                params.update({"from": partition.start, "to": partition.end})
            records = fetch(self.kind, params)
            if not records:
                return
            for r in records:
                ts = r.get("order_ts")
                yield (
                    r.get(key_field),
                    _dt.datetime.fromisoformat(ts) if ts else None,
                    json.dumps(r, ensure_ascii=False),
                )
            page_no += partition.stripes


class FeedStreamReader(DataSourceStreamReader):
    """Deliveries as a stream, whose position in Spark's checkpoint is the order time before which all is read.

    A batch reads the time from there to the newest record, less ``delay`` seconds. That end is
    exclusive, so a second that may still get records waits for the next batch. A batch that
    runs again after a stop asks for the same range.
    """

    def __init__(self, options: dict):
        self.pages = PagedFeedReader(options)
        if self.pages.kind != "deliveries" or self.pages.mode != "range" or self.pages.start is None:
            raise ValueError("only deliveries can be read as a stream, by time and with the option from")
        self.delay = _dt.timedelta(seconds=int(options.get("delay", "0")))

    def initialOffset(self) -> dict:
        return {"until": self.pages.start.strftime(FEED_TIME_FORMAT)}

    def latestOffset(self) -> dict:
        params = {"endpoint": self.pages.options.get("endpoint"), "limit": 1, "offset": 0, "sort_field": "date", "sort_direction": "desc"}
        times = [_dt.datetime.fromisoformat(r["order_ts"]) - self.delay for r in _load(self.pages.options["fetch"])("deliveries", params)]
        return {"until": max([self.pages.start, *times]).strftime(FEED_TIME_FORMAT)}

    def partitions(self, start: dict, end: dict) -> list[_Slice]:
        first, last = (_dt.datetime.strptime(offset["until"], FEED_TIME_FORMAT) for offset in (start, end))
        return _time_slices(first, last, self.pages.parts)

    def read(self, partition: _Slice) -> Iterator[tuple]:
        return self.pages.read(partition)


class PagedFeedSource(DataSource):
    """``spark.read.format("larder_feed")``: a paged REST feed read by parallel partitions.

    Options: ``fetch`` (``module:function``), ``endpoint`` (passed to it), ``kind`` (deliveries or couriers), ``mode``
    (range or offset), ``from``/``to`` (half-open, ``yyyy-MM-dd HH:mm:ss``; range mode),
    ``offset`` (records to skip, to resume a drain; offset mode), ``partitions``, ``page_size``. Every page is requested with an offset inside its
    slice, so records sharing the last second of a full page are never skipped.

    In range mode, conditions on ``order_ts`` narrow the range and can stand in for ``from`` and
    ``to``. ``spark.readStream`` reads deliveries from ``from`` on; see ``FeedStreamReader``.
    """

    @classmethod
    def name(cls) -> str:
        return "larder_feed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def register_feed_source(spark) -> None:
    """Make ``larder_feed`` known to a session, and let conditions reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedFeedSource)


# DataFrame feeds over delivered records ------------------------------------------


def delivery_feed(deliveries_env: DataFrame) -> DataFrame:
    """Distinct valid delivery records, typed: exact repeats count once, bad JSON is left out.

    order_ts (envelope), object_value, delivery_id, order_id, courier_id, rate, tip_sum.
    """
    return valid_records(parsed_feed(deliveries_env))


def parsed_feed(deliveries_env: DataFrame) -> DataFrame:
    """Distinct delivery records with their parsed fields and whether the payload is ``valid``."""
    return shred.deliveries(deliveries_env.select("order_ts", "object_value").distinct())


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select("order_ts", "object_value", "delivery_id", "order_id", "courier_id", "rate", "tip_sum")


FEED_ORDER = ["order_ts", "delivery_id", "object_value"]


def feed_range(feed: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Records with ``start <= order_ts < end``; the range reaches the scan as a filter."""
    return feed.where((F.col("order_ts") >= ts_literal(start)) & (F.col("order_ts") < ts_literal(end)))


def feed_page(feed: DataFrame, offset: int, limit: int) -> DataFrame:
    """Records at positions ``offset+1``..``offset+limit`` of the date-ordered feed."""
    return top_positions(feed, FEED_ORDER, offset + 1, offset + limit)


def courier_feed(couriers_env: DataFrame) -> DataFrame:
    """One record per courier id with the payload of its latest load (largest id).

    courier_id, object_value, courier_name (as written), valid.
    """
    latest = couriers_env.groupBy("courier_id").agg(F.max(F.struct("id", "object_value")).alias("w"))
    records = latest.select("courier_id", F.col("w.object_value").alias("object_value"))
    parsed = with_parsed(records, "object_value", schemas.COURIER)
    return parsed.select("courier_id", "object_value", F.col("_p.name").alias("courier_name"), is_json_object(F.col("_p")).alias("valid"))
