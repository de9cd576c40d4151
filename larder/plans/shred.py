"""Typed views of the staged tables.

Each function parses a payload once and exposes the fields the warehouse uses, next to
the envelope columns and a ``valid`` flag (the payload is a JSON object). Array fields
are exploded with their 1-based position; all fields of one element advance together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.json import int_from_text, is_json_object, ts_from_text, with_parsed

_P = "_p"


def users(env: DataFrame) -> DataFrame:
    """id, object_id, update_ts, valid, name, login."""
    p = F.col(_P)
    return with_parsed(env, "object_value", schemas.USER, _P).select(
        "id",
        "object_id",
        "update_ts",
        is_json_object(p).alias("valid"),
        p["name"].alias("name"),
        p["login"].alias("login"),
    )


def restaurants(env: DataFrame, menu: bool = True) -> DataFrame:
    """id, object_id, update_ts (envelope), valid, restaurant_id, name, version_ts (payload),
    and ``menu`` unless ``menu=False`` (then the menu array is not even decoded)."""
    p = F.col(_P)
    schema = schemas.RESTAURANT if menu else schemas.RESTAURANT_HEADER
    cols = [
        "id",
        "object_id",
        "update_ts",
        is_json_object(p).alias("valid"),
        p["_id"].alias("restaurant_id"),
        p["name"].alias("name"),
        ts_from_text(p["update_ts"]).alias("version_ts"),
    ]
    if menu:
        cols.append(p["menu"].alias("menu"))
    return with_parsed(env, "object_value", schema, _P).select(*cols)


def menu_items(parsed_restaurants: DataFrame) -> DataFrame:
    """One row per menu element of every valid restaurant version.

    id, update_ts, restaurant_id, name (restaurant), version_ts, position, product_id,
    product_name, price, category. A missing or empty menu gives no rows.
    """
    exploded = parsed_restaurants.where("valid").select(
        "id",
        "update_ts",
        "restaurant_id",
        "name",
        "version_ts",
        F.posexplode("menu").alias("pos", "item"),
    )
    return exploded.select(
        "id",
        "update_ts",
        "restaurant_id",
        "name",
        "version_ts",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item._id").alias("product_id"),
        F.col("item.name").alias("product_name"),
        F.col("item.price").alias("price"),
        F.col("item.category").alias("category"),
    )


def _stage_time(statuses: Column, stage: str) -> Column:
    """The earliest time an order entered a stage."""
    own = F.filter(statuses, lambda s: s["status"] == stage)
    return F.array_min(F.transform(own, lambda s: ts_from_text(s["dttm"])))


def orders(env: DataFrame, items: bool = False, stages: bool = False) -> DataFrame:
    """Every staged order version with typed fields.

    id, object_id, staged_ts (envelope time), valid, order_key, final_status, user_id,
    restaurant_id, order_date, update_ts (payload time), cost, payment, bonus_payment,
    bonus_grant, with ``items=True`` item_count and with ``stages=True`` stage_times (the
    array of either is decoded only then, and only one can be asked for).
    """
    p = F.col(_P)
    schema, more = schemas.ORDER_HEADER, []
    if items:
        schema, more = schemas.ORDER, [F.coalesce(F.size(p["order_items"]), F.lit(0)).cast("int").alias("item_count")]
    elif stages:
        times = [_stage_time(p["statuses"], stage).alias(stage) for stage in schemas.STAGES]
        schema, more = schemas.ORDER_WITH_STATUSES, [F.struct(*times).alias("stage_times")]
    return with_parsed(env, "object_value", schema, _P).select(
        "id",
        "object_id",
        F.col("update_ts").alias("staged_ts"),
        is_json_object(p).alias("valid"),
        p["_id"].alias("order_key"),
        p["final_status"].alias("final_status"),
        p["user"]["id"].alias("user_id"),
        p["restaurant"]["id"].alias("restaurant_id"),
        ts_from_text(p["date"]).alias("order_date"),
        ts_from_text(p["update_ts"]).alias("update_ts"),
        p["cost"].alias("cost"),
        p["payment"].alias("payment"),
        p["bonus_payment"].alias("bonus_payment"),
        p["bonus_grant"].alias("bonus_grant"),
        *more,
    )


def final_orders(parsed_orders: DataFrame) -> DataFrame:
    """Valid order versions in a final status (CLOSED or CANCELLED, exact text)."""
    return parsed_orders.where(F.col("valid") & F.col("final_status").isin(*schemas.FINAL_STATUSES))


def bonus_events(env: DataFrame) -> DataFrame:
    """id, event_ts, event_type, valid, user_id, order_id, product_payments."""
    p = F.col(_P)
    return with_parsed(env, "event_value", schemas.BONUS_EVENT, _P).select(
        "id",
        "event_ts",
        "event_type",
        is_json_object(p).alias("valid"),
        p["user_id"].alias("user_id"),
        p["order_id"].alias("order_id"),
        p["product_payments"].alias("product_payments"),
    )


def bonus_transactions(events_env: DataFrame) -> DataFrame:
    """Valid ``bonus_transaction`` events, parsed."""
    only = events_env.where(F.col("event_type") == schemas.BONUS_TRANSACTION)
    return bonus_events(only).where("valid")


def bonus_lines(events_env: DataFrame) -> DataFrame:
    """One row per product payment of every valid bonus transaction, copies included.

    event_id, position, event_ts, order_key, user_id, product_id, product_name, price,
    quantity, product_cost, bonus_payment, bonus_grant.
    """
    return explode_lines(bonus_transactions(events_env))


def explode_lines(transactions: DataFrame) -> DataFrame:
    """Product payment lines of parsed, valid bonus transactions (see ``bonus_lines``)."""
    exploded = transactions.select(
        F.col("id").alias("event_id"),
        "event_ts",
        F.col("order_id").alias("order_key"),
        "user_id",
        F.posexplode("product_payments").alias("pos", "line"),
    )
    return exploded.select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "event_ts",
        "order_key",
        "user_id",
        F.col("line.product_id").alias("product_id"),
        F.col("line.product_name").alias("product_name"),
        F.col("line.price").alias("price"),
        int_from_text(F.col("line.quantity")).alias("quantity"),
        F.col("line.product_cost").alias("product_cost"),
        F.col("line.bonus_payment").alias("bonus_payment"),
        F.col("line.bonus_grant").alias("bonus_grant"),
    )


def couriers(env: DataFrame) -> DataFrame:
    """id, courier_id (envelope), valid, payload_id, name."""
    p = F.col(_P)
    return with_parsed(env, "object_value", schemas.COURIER, _P).select(
        "id",
        "courier_id",
        is_json_object(p).alias("valid"),
        p["_id"].alias("payload_id"),
        p["name"].alias("name"),
    )


def deliveries(env: DataFrame) -> DataFrame:
    """Staged delivery records with typed fields.

    order_ts (envelope), object_value, valid, delivery_id, order_id, courier_id,
    payload_order_ts, rate, tip_sum.
    """
    p = F.col(_P)
    return with_parsed(env, "object_value", schemas.DELIVERY, _P).select(
        "order_ts",
        "object_value",
        is_json_object(p).alias("valid"),
        p["delivery_id"].alias("delivery_id"),
        p["order_id"].alias("order_id"),
        p["courier_id"].alias("courier_id"),
        ts_from_text(p["order_ts"]).alias("payload_order_ts"),
        int_from_text(p["rate"]).alias("rate"),
        p["tip_sum"].alias("tip_sum"),
    )
