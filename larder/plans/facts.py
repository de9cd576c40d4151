"""Fact builders: product sales from loyalty events and deliveries from the delivery feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import line_total
from larder.operators.dedupe import earliest_per_key
from larder.operators.lookup import flag_known, lookup_left, miss_reason


def flag_sale_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Bonus lines flagged by whether their order and product are known.

    Adds ``order_known``, ``product_known`` and the product's ``restaurant_id``. Products
    are matched on product id alone, as the loyalty system only knows that id.
    """
    owners = products.select("product_id", "restaurant_id")
    flagged = flag_known(lines, orders, "order_key", "order_known", "order_key")
    joined = flagged.join(owners, "product_id", "left")
    return joined.withColumn("product_known", F.col("restaurant_id").isNotNull())


def fact_product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One sale per (order_key, product_id): the first matched line wins.

    First by event time, then event id, then position in the event. Columns:
    order_key, product_id, restaurant_id, count, price, total_sum, bonus_payment,
    bonus_grant, the winning line's event_ts and event_id, and the first day of the
    order's month (the stored fact is partitioned by it). ``orders`` holds one row per
    order key.
    """
    order_months = orders.where("order_key is not null").select(
        "order_key", F.trunc(F.to_date("order_ts"), "month").alias("order_month")
    )
    # one owner per product id, so the lookup never multiplies lines
    owners = products.groupBy("product_id").agg(F.min("restaurant_id").alias("restaurant_id"))
    # Dedupe right after the order join: the data is already partitioned by order_key,
    # which the (order_key, product_id) aggregate can use without another shuffle. The
    # product lookup depends on the key only, so it can follow.
    dated = lines.join(order_months, "order_key")
    first_lines = earliest_per_key(
        dated,
        ["order_key", "product_id"],
        ["event_ts", "event_id", "position"],
        ["quantity", "price", "bonus_payment", "bonus_grant", "event_ts", "event_id", "order_month"],
    )
    first = first_lines.join(owners, "product_id")
    return first.select(
        "order_key",
        "product_id",
        "restaurant_id",
        F.col("quantity").cast("int").alias("count"),
        "price",
        line_total(F.col("quantity"), F.col("price")).alias("total_sum"),
        "bonus_payment",
        "bonus_grant",
        "event_ts",
        "event_id",
        "order_month",
    )


def unmatched_sale_lines(flagged_lines: DataFrame) -> DataFrame:
    """event_id, position, order_key, product_id, reason ('order', 'product' or 'both')."""
    return flagged_lines.where("not (order_known and product_known)").select(
        "event_id",
        "position",
        "order_key",
        "product_id",
        miss_reason("order_known", "product_known", "order", "product").alias("reason"),
    )


def first_deliveries(parsed_deliveries: DataFrame) -> DataFrame:
    """One record per delivery_id among valid payloads; exact repeats count once.

    The earliest envelope order_ts wins, then the smallest payload text.
    """
    valid = parsed_deliveries.where("valid and delivery_id is not null")
    return earliest_per_key(
        valid,
        ["delivery_id"],
        ["order_ts", "object_value"],
        ["order_id", "courier_id", "payload_order_ts", "rate", "tip_sum", "order_ts", "object_value"],
    )


def fact_deliveries(first: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """delivery_id, order_key, courier_id, order_ts, rate, tip_sum (+ the raw ids).

    order_key and courier_id are NULL when the order or courier is not in its dimension;
    such deliveries are kept but never paid. ``order_ts`` is the payload time.
    """
    base = first.select(
        "delivery_id",
        F.col("order_id").alias("order_key"),
        "courier_id",
        F.col("payload_order_ts").alias("order_ts"),
        "rate",
        "tip_sum",
        F.col("order_id").alias("raw_order_id"),
        F.col("courier_id").alias("raw_courier_id"),
        F.col("order_ts").alias("staged_order_ts"),
    )
    linked = lookup_left(base, orders, "order_key", "order_key")
    return lookup_left(linked, couriers, "courier_id", "courier_id")


def unmatched_deliveries(fact: DataFrame) -> DataFrame:
    """delivery_id, order_id, courier_id (as written), missing ('order', 'courier' or 'both')."""
    flagged = fact.withColumn("order_ok", F.col("order_key").isNotNull()).withColumn(
        "courier_ok", F.col("courier_id").isNotNull()
    )
    return flagged.where("not (order_ok and courier_ok)").select(
        "delivery_id",
        F.col("raw_order_id").alias("order_id"),
        F.col("raw_courier_id").alias("courier_id"),
        miss_reason("order_ok", "courier_ok", "order", "courier").alias("missing"),
    )
