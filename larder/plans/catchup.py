"""What a day-by-day catch-up of the daily job leaves in the settlement mart.

The scheduler replays the daily job once per day, in order, and every load keeps a cursor:

* an order is loaded on the day it is staged, unless the order cursor (the latest order time
  loaded on earlier days) has passed it by then;
* a sale is loaded on the day of its event if its order is known by then. Otherwise it waits
  for its order only until the sales cursor (the latest sale loaded) passes it;
* a run settles the closed orders after the settlement cursor that have a sale by then.

What a cursor has passed is never loaded or settled. Rather than running the job once per
day, this computes the outcome of all runs in one pass for each cursor: its value before
each day is a running maximum over per-day maxima, one small row per day. Arrival is taken
from the staging envelope of an order's chosen version and from each sale's event time;
users, restaurants and products count as known from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans import marts
from larder.plans.model import WarehouseModel
from larder.schemas import CLOSED


def cursor_before(rows: DataFrame, day: str, time: str) -> DataFrame:
    """run_day, passed: the latest ``time`` of all rows of earlier days, for every calendar day up to the one after the last."""
    per_day = rows.groupBy(F.col(day).alias("run_day")).agg(F.max(time).alias("latest"))
    days = per_day.agg(F.min("run_day").alias("a"), F.max("run_day").alias("b")).where("a is not null")
    every_day = days.select(F.explode(F.sequence("a", F.date_add("b", 1))).alias("run_day"))
    earlier = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    return every_day.join(per_day, "run_day", "left").select("run_day", F.max("latest").over(earlier).alias("passed"))


def not_passed(rows: DataFrame, cursors: DataFrame, day: str, time: str) -> DataFrame:
    """Rows whose ``time`` is after the cursor as it stands before the run of their ``day``.

    After the last day of ``cursors`` the cursor no longer moves.
    """
    last = cursors.agg(F.max("run_day").alias("last_run"))
    joined = rows.crossJoin(F.broadcast(last)).join(F.broadcast(cursors), F.least(day, "last_run") == F.col("run_day"), "left").drop("last_run")
    return joined.where(F.col("passed").isNull() | (F.col(time) > F.col("passed"))).drop("run_day", "passed")


def loaded_orders(model: WarehouseModel) -> DataFrame:
    """Orders that the daily runs load: order_key, order_ts, final_status, order_day."""
    arrived = model.resolved_orders.where("user_known and restaurant_known").select(
        "order_key", F.col("update_ts").alias("order_ts"), "final_status", F.to_date("staged_ts").alias("order_day")
    )
    return not_passed(arrived, cursor_before(arrived, "order_day", "order_ts"), "order_day", "order_ts")


def loaded_sales(model: WarehouseModel, orders: DataFrame) -> DataFrame:
    """Sales that the daily runs load, with the day of the run (sale_day)."""
    sales = model.sales.join(orders.select("order_key", "order_day"), "order_key")
    dated = sales.withColumn("sale_day", F.greatest("order_day", F.to_date("event_ts")))
    # a sale that is skipped lies before the cursor already, so all sales may move it
    return not_passed(dated, cursor_before(dated, "sale_day", "event_ts"), "sale_day", "event_ts")


def daily_catchup_settlement(model: WarehouseModel) -> DataFrame:
    """The settlement report after replaying every day in order."""
    orders = loaded_orders(model)
    sales = loaded_sales(model, orders)
    first_sale = sales.groupBy("order_key").agg(F.min("sale_day").alias("settle_day"))
    ready = orders.where(F.col("final_status") == CLOSED).join(first_sale, "order_key").select("order_key", "order_ts", "settle_day")
    settled = not_passed(ready, cursor_before(ready, "settle_day", "order_ts"), "settle_day", "order_ts")
    seen = sales.join(settled.select("order_key", "settle_day"), "order_key").where("sale_day <= settle_day")
    return marts.restaurant_settlement(seen, model.orders, model.restaurants)
