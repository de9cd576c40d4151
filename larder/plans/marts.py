"""The two financial marts: daily restaurant settlement and monthly courier ledger.

Both are exact decimal aggregates over the facts. Joins run on ``order_key`` so the
fact side keeps one hash partitioning through the joins and the per-order aggregate;
the final roll-ups combine partially before their shuffle, so a hot restaurant or
courier never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import (
    COURIER_TIP_SHARE,
    PLATFORM_FEE_SHARE,
    RESTAURANT_SHARE,
    as_share,
    as_total,
    share_of,
    tier_of_rating,
    tiered_rate,
)
from larder.functions.time import month_start, next_month_start
from larder.operators.cursors import ts_literal
from larder.schemas import CLOSED, LEDGER, SETTLEMENT


def closed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == CLOSED).select("order_key", "order_ts", "restaurant_id", "user_id")


def settlement_measures(per_day: DataFrame) -> DataFrame:
    """Fee and reward from the summed totals; reward may be negative."""
    return per_day.withColumn("order_processing_fee", share_of(F.col("orders_total_sum"), PLATFORM_FEE_SHARE)).withColumn(
        "restaurant_reward_sum",
        as_share(F.col("orders_total_sum") * F.lit(RESTAURANT_SHARE) - F.col("orders_bonus_payment_sum")),
    )


def restaurant_settlement(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily settlement per restaurant, plus ``last_order_ts`` (the latest order reported).

    Only sales of CLOSED orders count. A sale belongs to its product's restaurant and to
    the date of its order's time. ``orders_count`` counts distinct orders, so sales are
    summed per order first and then per restaurant-day.
    """
    closed = closed_orders(orders).select("order_key", "order_ts")
    rows = sales.select("order_key", "restaurant_id", "total_sum", "bonus_payment", "bonus_grant").join(closed, "order_key")
    per_order = rows.groupBy("restaurant_id", F.to_date("order_ts").alias("settlement_date"), "order_key").agg(
        F.sum("total_sum").alias("t"),
        F.sum("bonus_payment").alias("b"),
        F.sum("bonus_grant").alias("g"),
        F.max("order_ts").alias("ts"),
    )
    per_day = per_order.groupBy("restaurant_id", "settlement_date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        as_total(F.sum("t")).alias("orders_total_sum"),
        as_total(F.sum("b")).alias("orders_bonus_payment_sum"),
        as_total(F.sum("g")).alias("orders_bonus_granted_sum"),
        F.max("ts").alias("last_order_ts"),
    )
    names = restaurants.select("restaurant_id", "restaurant_name")
    out = settlement_measures(per_day).join(names, "restaurant_id", "left")
    return out.select(*SETTLEMENT.fieldNames(), "last_order_ts")


def order_totals(sales: DataFrame) -> DataFrame:
    """order_key, order_total: Σ total_sum of each order's sales."""
    return sales.groupBy("order_key").agg(as_total(F.sum("total_sum")).alias("order_total"))


def ledger_rows(deliveries: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Paid deliveries: of CLOSED orders with a known courier, with the order's month and total."""
    closed = closed_orders(orders).select("order_key", "order_ts")
    paid = deliveries.where("courier_id is not null and order_key is not null").select(
        "delivery_id", "order_key", "courier_id", "rate", "tip_sum"
    )
    rows = paid.join(closed, "order_key").join(order_totals(sales), "order_key", "left")
    return rows.select(
        "delivery_id",
        "order_key",
        "courier_id",
        F.year("order_ts").cast("int").alias("settlement_year"),
        F.month("order_ts").cast("int").alias("settlement_month"),
        "order_ts",
        "rate",
        "tip_sum",
        "order_total",
    )


def in_month(rows: DataFrame, ts_col: str, year: int, month: int) -> DataFrame:
    """Rows whose time falls in one calendar month (a range filter the scan can use)."""
    lo = _dt.datetime.fromisoformat(month_start(year, month))
    hi = _dt.datetime.fromisoformat(next_month_start(year, month))
    return rows.where((F.col(ts_col) >= ts_literal(lo)) & (F.col(ts_col) < ts_literal(hi)))


def ledger_from_rows(rows: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly payout per courier from paid delivery rows.

    Tiers are chosen from the exact mean rating (sum and count), not the rounded
    average; a NULL total pays the floor and NULL tips give a NULL reward.
    """
    g = rows.groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rate_count"),
        F.avg("rate").alias("rate_avg"),
        as_total(F.sum("tip_sum")).alias("courier_tips_sum"),
        as_total(F.sum("order_total")).alias("orders_total_sum"),
    )
    total = F.col("orders_total_sum")
    measures = (
        g.withColumn("order_processing_fee", share_of(total, PLATFORM_FEE_SHARE))
        .withColumn("courier_order_sum", tiered_rate(F.col("rate_sum"), F.col("rate_count"), total))
        .withColumn(
            "courier_reward_sum",
            as_share(F.col("courier_order_sum") + F.col("courier_tips_sum") * F.lit(COURIER_TIP_SHARE)),
        )
        .withColumn("tier", tier_of_rating(F.col("rate_sum"), F.col("rate_count")))
    )
    names = couriers.select("courier_id", "courier_name")
    return measures.join(names, "courier_id", "left").select(*LEDGER.fieldNames(), "tier")


def courier_ledger(
    deliveries: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    couriers: DataFrame,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """The courier ledger for all months, or for one month when ``year`` and ``month`` are given."""
    orders_in_scope = orders if year is None else in_month(orders, "order_ts", year, month)
    rows = ledger_rows(deliveries, orders_in_scope, sales)
    return ledger_from_rows(rows, couriers)
