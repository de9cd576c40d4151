"""Facts that reach staging before their order: they wait in a list and are loaded late, not lost.

A run sees what was staged until the end of its day. Facts whose order it sees are loaded;
the others go to a waiting list. Each later run joins the list to the orders that are new to
it, loads what it can and keeps the rest, so the list shrinks to facts whose order never came.
One call may cover a single day or catch up on many: the outcome is the same.

The loaded rows, the new list and the cursor of a run count together, by one row group in the
cursor log. A run that stopped before left nothing that is read, and repeating a finished run
finds nothing new.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.model import WarehouseModel
from larder.sources.store import Cursor, Warehouse

ORDER_RUN = "_order_run"


def load_known_facts(wh: Warehouse, entity: str, facts: DataFrame, orders: DataFrame, until: _dt.date) -> DataFrame:
    """Load the facts whose order is known by the run of day ``until``; returns all loaded so far.

    ``facts`` have an ``order_key`` and a ``first_run`` (the day that first sees them; NULL
    means with their order), ``orders`` an ``order_key`` and an ``order_run``. The result has
    the facts' columns and ``loaded_run``. Facts that still wait are the stored table
    ``waiting_<entity>``.
    """
    last = wh.cursor_ts(entity)
    after = F.lit(last.date() if last else _dt.date(1900, 1, 1))
    seen = orders.where(F.col("order_run") <= F.lit(until)).select("order_key", F.col("order_run").alias(ORDER_RUN))
    new = facts.where(F.col("first_run").isNull() | (F.col("first_run") > after) & (F.col("first_run") <= F.lit(until)))
    new = new.join(seen, "order_key", "left").withColumn("first_run", F.coalesce("first_run", ORDER_RUN)).where(F.col("first_run") > after)
    columns = T.StructType([T.StructField(f.name, f.dataType) for f in facts.schema])
    waiting = wh.read_snapshot(f"waiting_{entity}", columns)
    again = waiting.join(seen.where(F.col(ORDER_RUN) > after), "order_key", "left")  # earlier orders have been looked at
    rows = new.unionByName(again).checkpoint(eager=True)
    loaded = rows.where(F.col(ORDER_RUN).isNotNull()).withColumn("loaded_run", F.greatest("first_run", ORDER_RUN)).drop(ORDER_RUN)
    version = wh.append(entity, loaded)
    still = wh.write_snapshot(f"waiting_{entity}", rows.where(F.col(ORDER_RUN).isNull()).drop(ORDER_RUN))
    if last is None or until > last.date():
        day = _dt.datetime.combine(until, _dt.time())
        wh.write_cursors([Cursor(entity, day, None, version), Cursor(f"waiting_{entity}", day, None, still)])
    return wh.read_appended(entity, T.StructType([*columns.fields, T.StructField("loaded_run", T.DateType())]))


def _first_run(arrivals: DataFrame, key: str) -> DataFrame:
    return arrivals.groupBy(key).agg(F.to_date(F.min("staged_ts")).alias("first_run"))


def order_runs(model: WarehouseModel) -> DataFrame:
    """order_key, order_run: the day whose run first sees each order of the dimension."""
    known = model.resolved_orders.where("user_known and restaurant_known")
    return known.select("order_key", F.to_date("staged_ts").alias("order_run"))


def sales_by_run(model: WarehouseModel, event_arrivals: DataFrame) -> DataFrame:
    """The sales fact with the day whose run first sees each row's winning event."""
    return model.sales.join(_first_run(event_arrivals, "event_id"), "event_id", "left")


def deliveries_by_run(model: WarehouseModel, delivery_arrivals: DataFrame) -> DataFrame:
    """The delivery fact, keyed by the order it names, with the day whose run first sees it."""
    named = model.deliveries.withColumn("order_key", F.col("raw_order_id"))
    return named.join(_first_run(delivery_arrivals, "delivery_id"), "delivery_id", "left")


def last_run(*runs: DataFrame) -> _dt.date | None:
    """The latest day in the ``first_run`` or ``order_run`` column of some tables."""
    latest = [df.agg(F.max("first_run" if "first_run" in df.columns else "order_run")).first()[0] for df in runs]
    return max((day for day in latest if day), default=None)
