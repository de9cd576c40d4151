"""What records that reached staging late change in statements and payouts already made.

Both reports build the mart twice: from everything, and from what was staged before each
order's own deadline (the issue of its day's statement, or the payment of its month).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.money import as_share
from larder.plans import dimensions as dims
from larder.plans import facts, marts
from larder.plans.model import WarehouseModel


def next_day(ts: Column) -> Column:
    return F.date_add(F.to_date(ts), 1).cast("timestamp_ntz")


def next_month(ts: Column) -> Column:
    return F.add_months(F.trunc(F.to_date(ts), "month"), 1).cast("timestamp_ntz")


def _in_time(arrived: str, deadline: Column) -> Column:
    """Records without an arrival time were on time."""
    return F.col(arrived).isNull() | (F.col(arrived) < deadline)


def staged_in_time(model: WarehouseModel, event_arrivals: DataFrame, deadline: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The order dimension and the sales fact from what was staged before each order's deadline."""
    orders = dims.dim_orders(model.resolved_orders.where(F.col("staged_ts") < deadline(F.col("update_ts"))))
    arrivals = event_arrivals.select("event_id", F.col("staged_ts").alias("arrived"))
    lines = model.bonus_lines.join(arrivals, "event_id", "left")
    dated = lines.join(orders.select("order_key", "order_ts"), "order_key")
    in_time = dated.where(_in_time("arrived", deadline(F.col("order_ts")))).select(*model.bonus_lines.columns)
    return orders, facts.fact_product_sales(in_time, orders, model.products)


def settlement_statement_reissue(model: WarehouseModel, event_arrivals: DataFrame) -> DataFrame:
    """Daily restaurant statements that sales or orders staged after their issue have changed.

    A statement is issued at the end of its day. Old measures are null where nothing had
    been issued.
    """
    keys, measures = ["restaurant_id", "settlement_date"], schemas.SETTLEMENT_MEASURES
    orders, sales = staged_in_time(model, event_arrivals, next_day)
    issued = marts.restaurant_settlement(sales, orders, model.restaurants)
    old = issued.select(*keys, *[F.col(m).alias(f"old_{m}") for m in measures])
    new = model.settlement.where("settlement_date is not null").select(*keys, "restaurant_name", *[F.col(m).alias(f"new_{m}") for m in measures])
    changed = reduce(or_, [~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in measures])
    pairs = [f"{age}_{m}" for m in measures for age in ("old", "new")]
    return new.join(old, keys, "left").where(changed).select("restaurant_id", "restaurant_name", "settlement_date", *pairs)


def courier_payout_arrears(model: WarehouseModel, delivery_arrivals: DataFrame, event_arrivals: DataFrame) -> DataFrame:
    """What couriers are still owed, or were overpaid, for months paid before all records came.

    A month is paid when the next one begins. A missing sum counts as nothing in the
    difference and stays null in its own column.
    """
    orders, sales = staged_in_time(model, event_arrivals, next_month)
    first_seen = delivery_arrivals.groupBy("delivery_id").agg(F.min("staged_ts").alias("arrived"))
    months = orders.select("order_key", next_month(F.col("order_ts")).alias("paid_at"))
    dated = model.deliveries.join(months, "order_key").join(first_seen, "delivery_id", "left")
    seen = dated.where(_in_time("arrived", F.col("paid_at"))).select(*model.deliveries.columns)
    keys = ["courier_id", "settlement_year", "settlement_month"]
    paid = marts.courier_ledger(seen, orders, sales, model.couriers).select(*keys, F.col("courier_reward_sum").alias("paid_reward_sum"))
    due = model.ledger.where("settlement_year is not null").select(*keys, "courier_name", F.col("courier_reward_sum").alias("due_reward_sum"))
    difference = as_share(F.coalesce("due_reward_sum", F.lit(0)) - F.coalesce("paid_reward_sum", F.lit(0)))
    rows = due.join(paid, keys, "left").withColumn("difference", difference).where("difference <> 0")
    return rows.select("courier_id", "courier_name", *keys[1:], "paid_reward_sum", "due_reward_sum", "difference")
