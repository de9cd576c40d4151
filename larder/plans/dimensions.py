"""Dimension builders: pure functions from parsed staging rows to dimension rows.

Each returns one row per natural key. Loaders merge these into stored dimensions;
called on the whole staging history they give the dimension of a first full load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.operators.lookup import flag_known, miss_reason
from larder.plans import shred
from larder.schemas import OPEN_END


def open_end():
    return F.lit(OPEN_END).cast("timestamp_ntz")


def dim_users(parsed_users: DataFrame) -> DataFrame:
    """user_id, user_name, user_login, update_ts: the latest valid version of each user.

    Latest by envelope ``update_ts``, then the larger staging id. A NULL in the latest
    version wins over an older value; text is kept exactly.
    """
    latest = latest_per_key(
        parsed_users.where("valid"), ["object_id"], ["update_ts", "id"], ["name", "login", "update_ts"]
    )
    return latest.select(
        F.col("object_id").alias("user_id"),
        F.col("name").alias("user_name"),
        F.col("login").alias("user_login"),
        "update_ts",
    )


def dim_restaurants(parsed_restaurants: DataFrame) -> DataFrame:
    """restaurant_id, restaurant_name, active_from, active_to, update_ts.

    The name is that of the latest version by envelope time (then larger id); the
    validity start is the first time the restaurant was staged, which later versions do
    not move.
    """
    valid = parsed_restaurants.where("valid")
    picked = valid.groupBy("object_id").agg(
        F.max(F.struct("update_ts", "id", "name")).alias("w"),
        F.min("update_ts").alias("active_from"),
    )
    return picked.select(
        F.col("object_id").alias("restaurant_id"),
        F.col("w.name").alias("restaurant_name"),
        "active_from",
        open_end().alias("active_to"),
        F.col("w.update_ts").alias("update_ts"),
    )


def dim_timestamps(parsed_orders: DataFrame) -> DataFrame:
    """ts, year, month, date: distinct payload times of closed and cancelled order versions."""
    ts = shred.final_orders(parsed_orders).select(F.col("update_ts").alias("ts")).where("ts is not null").distinct()
    return ts.select(
        "ts",
        F.year("ts").cast("int").alias("year"),
        F.month("ts").cast("int").alias("month"),
        F.to_date("ts").alias("date"),
    )


def dim_couriers(parsed_couriers: DataFrame) -> DataFrame:
    """courier_id, courier_name: the name of each courier's latest load (largest id)."""
    latest = latest_per_key(
        parsed_couriers.where("valid and courier_id is not null"), ["courier_id"], ["id"], ["name"]
    )
    return latest.select("courier_id", F.col("name").alias("courier_name"))


def latest_listings(items: DataFrame, values: list[str]) -> DataFrame:
    """restaurant_id, product_id and ``values`` of each product's latest menu element.

    ``items`` are menu rows (``shred.menu_items``). Values come from the version with the
    latest payload time that lists the product (then later envelope time, then larger
    id); within one menu the first listing wins. Items dropped from later menus keep
    their last listed values.
    """
    keyed = items.where("restaurant_id is not null and product_id is not null")
    order = [F.col("version_ts").isNotNull(), "version_ts", "update_ts", "id", -F.col("position")]
    return latest_per_key(keyed, ["restaurant_id", "product_id"], order, values)


def dim_products(items: DataFrame) -> DataFrame:
    """restaurant_id, product_id, product_name, product_price, active_from, active_to."""
    return latest_listings(items, ["product_name", "price", "version_ts"]).select(
        "restaurant_id",
        "product_id",
        "product_name",
        F.col("price").alias("product_price"),
        F.col("version_ts").alias("active_from"),
        open_end().alias("active_to"),
    )


def product_owner_conflicts(products: DataFrame) -> DataFrame:
    """product_ids listed by more than one restaurant (sales match on product id alone)."""
    return (
        products.groupBy("product_id")
        .agg(F.count_distinct("restaurant_id").alias("restaurants"))
        .where("restaurants > 1")
    )


def first_final_versions(parsed_orders: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The first final version of every order.

    order_key, final_status, user_id, restaurant_id, update_ts, staged_ts, id, cost, and
    the columns that ``more`` names.
    First by payload time (unreadable times last), then envelope time, then staging id.
    """
    candidates = shred.final_orders(parsed_orders).where("order_key is not null")
    return earliest_per_key(
        candidates,
        ["order_key"],
        [F.col("update_ts").isNull(), "update_ts", "staged_ts", "id"],
        ["final_status", "user_id", "restaurant_id", "update_ts", "staged_ts", "id", "cost", *more],
    )


def resolve_orders(first_versions: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """First final versions flagged by whether their user and restaurant are known."""
    flagged = flag_known(first_versions, users, "user_id", "user_known", "user_id")
    return flagged.transform(lambda d: flag_known(d, restaurants, "restaurant_id", "restaurant_known", "restaurant_id"))


def dim_orders(resolved: DataFrame) -> DataFrame:
    """order_key, order_status, user_id, restaurant_id, order_ts (+ cost of the chosen version)."""
    return resolved.where("user_known and restaurant_known").select(
        "order_key",
        F.col("final_status").alias("order_status"),
        "user_id",
        "restaurant_id",
        F.col("update_ts").alias("order_ts"),
        "cost",
    )


def unmatched_orders(resolved: DataFrame) -> DataFrame:
    """order_key, user_id, restaurant_id, reason ('user', 'restaurant' or 'both')."""
    return resolved.where("not (user_known and restaurant_known)").select(
        "order_key",
        "user_id",
        "restaurant_id",
        miss_reason("user_known", "restaurant_known", "user", "restaurant").alias("reason"),
    )
