"""Reports over the warehouse: roll-ups, rankings, reconciliations and estimates.

Each function takes the warehouse tables it reads (or a ``WarehouseModel``) and returns
a DataFrame. Aggregations combine partially before shuffling; the only windows run over
already-aggregated, per-group-bounded rows (a restaurant's products in a month).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.money import as_share, as_total, tier_floor
from larder.operators.cursors import ts_literal
from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.plans import marts, shred
from larder.plans.model import WarehouseModel

_SUMMED_TOTALS = ("orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum")
_SUMMED_SHARES = ("order_processing_fee", "restaurant_reward_sum")


def _sum_settlement_measures() -> list:
    return (
        [F.sum("orders_count").cast("long").alias("orders_count")]
        + [as_total(F.sum(c)).alias(c) for c in _SUMMED_TOTALS]
        + [as_share(F.sum(c)).alias(c) for c in _SUMMED_SHARES]
    )


def settlement_monthly_rollup(settlement: DataFrame) -> DataFrame:
    """Daily settlement rows summed per restaurant and calendar month."""
    return settlement.groupBy(
        "restaurant_id",
        F.year("settlement_date").cast("int").alias("year"),
        F.month("settlement_date").cast("int").alias("month"),
    ).agg(F.max("restaurant_name").alias("restaurant_name"), *_sum_settlement_measures()).select(
        "restaurant_id", "restaurant_name", "year", "month", *schemas.SETTLEMENT_MEASURES
    )


def daily_platform_totals(settlement: DataFrame) -> DataFrame:
    """Per settlement date: restaurants settled and the summed measures."""
    return settlement.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("restaurants"), *_sum_settlement_measures()
    )


def courier_tier_distribution(ledger: DataFrame) -> DataFrame:
    """Couriers per month and payout tier, and how many were paid the tier's floor.

    ``ledger`` must carry the ``tier`` column that ``marts.courier_ledger`` adds.
    """
    at_floor = F.col("courier_order_sum") == tier_floor(F.col("tier"))
    return ledger.groupBy("settlement_year", "settlement_month", "tier").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.count(F.when(at_floor, F.lit(1))).alias("floor_paid"),
    )


def closed_sales(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales lines of CLOSED orders with the order's time, year and month."""
    closed = marts.closed_orders(orders).select("order_key", "order_ts")
    return sales.join(closed, "order_key").select(
        "*", F.year("order_ts").cast("int").alias("year"), F.month("order_ts").cast("int").alias("month")
    )


def top_products_per_restaurant_month(sales: DataFrame, orders: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue per restaurant and month (ties by product id)."""
    per_product = (
        closed_sales(sales, orders)
        .groupBy("restaurant_id", "year", "month", "product_id")
        .agg(as_total(F.sum("total_sum")).alias("revenue"), F.sum("count").cast("long").alias("quantity"))
    )
    w = Window.partitionBy("restaurant_id", "year", "month").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = products.select("restaurant_id", "product_id", "product_name")
    return ranked.join(names, ["restaurant_id", "product_id"], "left").select(
        "restaurant_id", "year", "month", "rank", "product_id", "product_name", "revenue", "quantity"
    )


def cancellation_rate_by_restaurant_month(orders: DataFrame) -> DataFrame:
    """Closed and cancelled final orders per restaurant and month, and the cancelled share."""
    counted = orders.groupBy(
        "restaurant_id",
        F.year("order_ts").cast("int").alias("year"),
        F.month("order_ts").cast("int").alias("month"),
    ).agg(
        F.count(F.when(F.col("order_status") == "CLOSED", F.lit(1))).alias("closed"),
        F.count(F.when(F.col("order_status") == "CANCELLED", F.lit(1))).alias("cancelled"),
    )
    return counted.withColumn(
        "cancel_rate", (F.col("cancelled").cast("double") / (F.col("closed") + F.col("cancelled")).cast("double"))
    )


def per_order_sales(sales: DataFrame) -> DataFrame:
    """order_key, lines, order_total, bonus_paid, bonus_granted."""
    return sales.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"),
        as_total(F.sum("total_sum")).alias("order_total"),
        as_total(F.sum("bonus_payment")).alias("bonus_paid"),
        as_total(F.sum("bonus_grant")).alias("bonus_granted"),
    )


def user_order_summary(orders: DataFrame, sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer with a closed order: order count, money spent, bonuses, first and last order."""
    closed = marts.closed_orders(orders).select("order_key", "user_id", "order_ts")
    rows = closed.join(per_order_sales(sales), "order_key", "left")
    summary = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("closed_orders"),
        as_total(F.sum("order_total")).alias("total_spent"),
        as_total(F.sum("bonus_paid")).alias("bonus_paid"),
        as_total(F.sum("bonus_granted")).alias("bonus_granted"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    names = users.select("user_id", "user_name")
    return summary.join(names, "user_id", "left").select(
        "user_id",
        "user_name",
        "closed_orders",
        "total_spent",
        "bonus_paid",
        "bonus_granted",
        "first_order_ts",
        "last_order_ts",
    )


def _array_sum(array_col: str, field: str) -> F.Column:
    """Exact sum of one decimal field over an array of structs, without exploding it."""
    return _array_total(array_col, f"coalesce(x.{field}, 0)")


def _array_total(array_col: str, value: str) -> F.Column:
    """Exact sum of an SQL expression over the elements ``x`` of an array."""
    zero = "cast(0 as decimal(38,2))"
    return F.expr(
        f"aggregate(coalesce({array_col}, array()), {zero}, "
        f"(acc, x) -> cast(acc + {value} as decimal(38,2)))"
    )


def _bonus_transactions(events_env: DataFrame) -> DataFrame:
    """Parsed bonus transactions of known users; re-sent copies (same time and payload) count once."""
    distinct_events = (
        events_env.where(F.col("event_type") == schemas.BONUS_TRANSACTION)
        .select("event_ts", "event_value")
        .distinct()
        .withColumn("id", F.lit(None).cast("long"))
        .withColumn("event_type", F.lit(schemas.BONUS_TRANSACTION))
    )
    return shred.bonus_events(distinct_events).where("valid and user_id is not null")


def bonus_liability_ageing(events_env: DataFrame) -> DataFrame:
    """Per loyalty user and month of grants: what was granted, and what is still unspent.

    All spending uses up a user's oldest grants first. A negative grant is spending and
    negative spending a grant. Events are summed to one row per user and month before
    months are put in order.
    """
    grant, payment = "coalesce(x.bonus_grant, 0)", "coalesce(x.bonus_payment, 0)"
    per_event = _bonus_transactions(events_env).select(
        "user_id",
        F.trunc("event_ts", "month").alias("grant_month"),
        _array_total("product_payments", f"greatest({grant}, 0) + greatest(-{payment}, 0)").alias("granted"),
        _array_total("product_payments", f"greatest({payment}, 0) + greatest(-{grant}, 0)").alias("spent"),
    )
    months = per_event.groupBy("user_id", "grant_month").agg(as_total(F.sum("granted")).alias("granted"), as_total(F.sum("spent")).alias("spent"))
    user = Window.partitionBy("user_id")
    so_far = F.sum("granted").over(user.orderBy("grant_month").rowsBetween(Window.unboundedPreceding, 0))
    left = months.withColumn("left", so_far - F.sum("spent").over(user)).where("granted > 0")
    return left.select("user_id", "grant_month", "granted", as_total(F.greatest(F.least("left", "granted"), F.lit(0))).alias("unspent"))


def user_bonus_balance(events_env: DataFrame) -> DataFrame:
    """Per loyalty user: distinct bonus transactions, bonuses granted and spent, and the balance.

    Re-sent copies (same time and payload) count once. Lines are summed inside each
    event, so no explode or second shuffle is needed.
    """
    per_event = _bonus_transactions(events_env).select(
        "user_id",
        _array_sum("product_payments", "bonus_grant").alias("granted"),
        _array_sum("product_payments", "bonus_payment").alias("spent"),
    )
    out = per_event.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        as_total(F.sum("granted")).alias("granted"),
        as_total(F.sum("spent")).alias("spent"),
    )
    return out.withColumn("balance", as_total(F.col("granted") - F.col("spent")))


def restaurant_delivery_rating_month(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries of CLOSED orders per order restaurant and month, with rating figures."""
    closed = marts.closed_orders(orders).select("order_key", "restaurant_id", "order_ts")
    rows = deliveries.select("order_key", "rate").join(closed, "order_key")
    return rows.groupBy(
        "restaurant_id",
        F.year("order_ts").cast("int").alias("year"),
        F.month("order_ts").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("rate").alias("rated"),
        F.avg("rate").alias("rate_avg"),
        F.count(F.when(F.col("rate") <= 2, F.lit(1))).alias("low_rated"),
    )


def bonus_event_type_daily(events_env: DataFrame) -> DataFrame:
    """Loyalty events per day and type: all rows, and distinct (time, payload) pairs."""
    per_copy = events_env.groupBy(
        F.to_date("event_ts").alias("day"), "event_type", "event_ts", "event_value"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_copy.groupBy("day", "event_type").agg(
        F.sum("copies").cast("long").alias("events"), F.count(F.lit(1)).alias("distinct_events")
    )


def restaurant_current_menu(parsed_restaurants: DataFrame) -> DataFrame:
    """The menu of each restaurant's latest valid version (payload time, envelope time, id)."""
    latest = latest_per_key(
        parsed_restaurants.where("valid and restaurant_id is not null"),
        ["restaurant_id"],
        [F.col("version_ts").isNotNull(), "version_ts", "update_ts", "id"],
        ["name", "menu", "version_ts", "update_ts", "id"],
    )
    items = shred.menu_items(latest.withColumn("valid", F.lit(True))).where("product_id is not null")
    first = earliest_per_key(
        items, ["restaurant_id", "product_id"], ["position"], ["name", "product_name", "price"]
    )
    return first.select(
        "restaurant_id", F.col("name").alias("restaurant_name"), "product_id", "product_name", "price"
    )


def courier_delivery_counts_daily(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Deliveries and tips per known courier and day of the order time."""
    counted = (
        deliveries.where("courier_id is not null")
        .groupBy("courier_id", F.to_date("order_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("deliveries"), as_total(F.sum("tip_sum")).alias("tips"))
    )
    return counted.join(couriers.select("courier_id", "courier_name"), "courier_id", "left").select(
        "courier_id", "courier_name", "day", "deliveries", "tips"
    )


def order_sales_reconciliation(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Each closed order's cost against the sales the loyalty system recorded for it."""
    closed = orders.where(F.col("order_status") == schemas.CLOSED).select("order_key", F.col("cost").alias("order_cost"))
    rows = closed.join(per_order_sales(sales), "order_key", "left")
    return rows.select(
        "order_key",
        "order_cost",
        F.col("order_total").alias("sales_total"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("sales_lines"),
        as_total(F.col("order_cost") - F.col("order_total")).alias("difference"),
    )


def closed_orders_without_sales(orders: DataFrame, sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Closed orders with no sales line (absent from settlement), and whether they were delivered."""
    closed = orders.where(F.col("order_status") == schemas.CLOSED).select("order_key", "restaurant_id", "order_ts")
    without = closed.join(sales.select("order_key"), "order_key", "left_anti")
    delivered = deliveries.where("order_key is not null").select("order_key").distinct().withColumn("delivered", F.lit(True))
    return without.join(delivered, "order_key", "left").withColumn(
        "delivered", F.coalesce(F.col("delivered"), F.lit(False))
    )


def late_sales_missed(sales: DataFrame, orders: DataFrame, cursor: _dt.datetime | None) -> DataFrame:
    """Closed orders at or before the settlement cursor whose winning sale lines arrived after it."""
    if cursor is None:
        return closed_sales(sales, orders).where(F.lit(False)).select(
            "order_key", "order_ts", F.col("event_ts").alias("first_event_ts"),
            F.lit(0).cast("long").alias("late_lines"), F.col("total_sum").alias("late_total"),
        )
    c = ts_literal(cursor)
    rows = closed_sales(sales, orders).where((F.col("order_ts") <= c) & (F.col("event_ts") > c))
    return rows.groupBy("order_key", "order_ts").agg(
        F.min("event_ts").alias("first_event_ts"),
        F.count(F.lit(1)).alias("late_lines"),
        as_total(F.sum("total_sum")).alias("late_total"),
    )


def ledger_settlement_reconciliation(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Monthly order counts and totals of both marts side by side, with the difference."""
    s = settlement.groupBy(
        F.year("settlement_date").cast("int").alias("year"), F.month("settlement_date").cast("int").alias("month")
    ).agg(
        F.sum("orders_count").cast("long").alias("settlement_orders"),
        as_total(F.sum("orders_total_sum")).alias("settlement_total"),
    )
    led = ledger.groupBy(
        F.col("settlement_year").alias("year"), F.col("settlement_month").alias("month")
    ).agg(
        F.sum("orders_count").cast("long").alias("ledger_orders"),
        as_total(F.sum("orders_total_sum")).alias("ledger_total"),
    )
    zero = F.lit(0)
    both = s.join(led, ["year", "month"], "full")
    return both.select(
        "year",
        "month",
        F.coalesce("settlement_orders", zero).cast("long").alias("settlement_orders"),
        as_total(F.coalesce("settlement_total", zero)).alias("settlement_total"),
        F.coalesce("ledger_orders", zero).cast("long").alias("ledger_orders"),
        as_total(F.coalesce("ledger_total", zero)).alias("ledger_total"),
        as_total(F.coalesce("ledger_total", zero) - F.coalesce("settlement_total", zero)).alias("difference"),
    )


def courier_name_changes(parsed_couriers: DataFrame) -> DataFrame:
    """Every load whose courier name differs (exactly; NULL equals NULL) from the previous load's.

    Loads are numbered in (courier_id, id) order with exact global positions, which
    range-partitions the rows so one courier's loads can span many tasks; each load is
    then matched to the load just before it by an equi-join on (courier_id, position).
    """
    from larder.operators.positions import with_positions

    loads = parsed_couriers.where("valid and courier_id is not null").select("courier_id", "id", "name")
    numbered = with_positions(loads, ["courier_id", "id"])
    previous = numbered.select(
        "courier_id", (F.col("position") + 1).alias("position"), F.col("name").alias("old_name")
    )
    paired = numbered.join(previous, ["courier_id", "position"])
    changed = paired.where(~F.col("name").eqNullSafe(F.col("old_name")))
    return changed.select("courier_id", F.col("id").alias("load_id"), "old_name", F.col("name").alias("new_name"))


def order_status_daily(parsed_orders: DataFrame) -> DataFrame:
    """Orders per creation day by their latest known status."""
    latest = latest_per_key(
        parsed_orders.where("valid and order_key is not null"),
        ["order_key"],
        [F.col("update_ts").isNotNull(), "update_ts", "staged_ts", "id"],
        ["final_status", "order_date"],
    )
    return latest.groupBy(F.to_date("order_date").alias("day"), F.col("final_status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def approx_distinct_users_per_restaurant_month(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers with closed orders per restaurant and month.

    A DataSketches HLL sketch per group (mergeable, so it combines partially on the map
    side): it keeps exact hashed entries while a group is small and about 0.8 % relative
    error once it is large (``lg_config_k`` 14).
    """
    closed = marts.closed_orders(orders)
    return closed.groupBy(
        "restaurant_id",
        F.year("order_ts").cast("int").alias("year"),
        F.month("order_ts").cast("int").alias("month"),
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("users_estimate"))


def approx_order_value_quantiles(sales: DataFrame, orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed order totals per month.

    ``percentile_approx`` keeps a bounded sketch per group, so a month of any size is
    summarised without sorting it; rank error is at most n / accuracy.
    """
    totals = closed_sales(sales, orders).groupBy("order_key", "year", "month").agg(
        as_total(F.sum("total_sum")).alias("order_total")
    )
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    out = totals.groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select(
        "year",
        "month",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def cursor_lag(model: WarehouseModel, wf_settings: DataFrame) -> DataFrame:
    """Per stored warehouse cursor: the newest source time and the rows still waiting beyond it."""
    restaurants = model.parsed_restaurants.where("valid")
    sources = [
        ("dm_users", model.parsed_users.where("valid").select("update_ts")),
        ("dm_restaurants", restaurants.select("update_ts")),
        ("dm_products", restaurants.select(F.col("version_ts").alias("update_ts"))),
        ("dm_orders", shred.final_orders(model.parsed_orders).select("update_ts")),
        (
            "fct_product_sales",
            shred.bonus_transactions(model.staging.events).select(F.col("event_ts").alias("update_ts")),
        ),
        ("fct_deliveries", model.parsed_deliveries.where("valid").select(F.col("payload_order_ts").alias("update_ts"))),
        ("dm_settlement_report", marts.closed_orders(model.orders).select(F.col("order_ts").alias("update_ts"))),
    ]
    times = None
    for entity, df in sources:
        part = df.select(F.lit(entity).alias("entity_name"), F.col("update_ts").alias("source_ts"))
        times = part if times is None else times.unionByName(part)
    cursors = wf_settings.where("update_ts is not null").select("entity_name", F.col("update_ts").alias("cursor_ts"))
    # at most one cursor per known entity: a side of a handful of rows, broadcast so the
    # few entity keys (each holding a large share of the source rows) are never shuffled
    known = cursors.where(F.col("entity_name").isin(*[e for e, _ in sources])).dropDuplicates(["entity_name"])
    joined = times.join(F.broadcast(known), "entity_name")
    lag = joined.groupBy("entity_name").agg(
        F.max("source_ts").alias("max_source_ts"),
        F.count(F.when(F.col("source_ts") > F.col("cursor_ts"), F.lit(1))).alias("pending_rows"),
    )
    return cursors.join(lag, "entity_name", "left").select(
        "entity_name",
        "cursor_ts",
        "max_source_ts",
        F.coalesce(F.col("pending_rows"), F.lit(0)).cast("long").alias("pending_rows"),
    )


def restaurant_versions(parsed_restaurants: DataFrame) -> DataFrame:
    """One row per (restaurant_id, version_ts) with its previous and next version times.

    Rows sharing a payload time are one version: the latest by envelope time, then id.
    """
    versions = latest_per_key(
        parsed_restaurants.where("valid and restaurant_id is not null and version_ts is not null"),
        ["restaurant_id", "version_ts"],
        ["update_ts", "id"],
        ["menu", "update_ts", "id", "name"],
    )
    w = Window.partitionBy("restaurant_id").orderBy("version_ts")
    return versions.withColumn("prev_ts", F.lag("version_ts").over(w)).withColumn("next_ts", F.lead("version_ts").over(w))


def product_price_history(parsed_restaurants: DataFrame) -> DataFrame:
    """Validity intervals of each menu item's name and price across restaurant versions.

    An interval starts at a version listing the item when the previous version did not
    list it or listed another name or price; it ends at the next version that starts
    another interval or drops the item, else it stays open (2099-12-31). Versions are
    compared with their predecessor by equi-joins, never by pairing all versions.
    """
    from larder.plans.dimensions import open_end

    versions = restaurant_versions(parsed_restaurants)
    listed = shred.menu_items(versions.withColumn("valid", F.lit(True))).where("product_id is not null")
    items = earliest_per_key(
        listed, ["restaurant_id", "version_ts", "product_id"], ["position"], ["product_name", "price"]
    )
    links = versions.select("restaurant_id", "version_ts", "prev_ts", "next_ts")
    items = items.join(links, ["restaurant_id", "version_ts"])
    prev_items = items.select(
        "restaurant_id",
        F.col("version_ts").alias("prev_ts"),
        "product_id",
        F.col("product_name").alias("prev_name"),
        F.col("price").alias("prev_price"),
        F.lit(True).alias("prev_listed"),
    )
    compared = items.join(prev_items, ["restaurant_id", "prev_ts", "product_id"], "left")
    starts = compared.where(
        F.col("prev_listed").isNull()
        | ~F.col("product_name").eqNullSafe(F.col("prev_name"))
        | ~F.col("price").eqNullSafe(F.col("prev_price"))
    ).select("restaurant_id", "product_id", F.col("version_ts").alias("ts"), "product_name", "price", F.lit(True).alias("is_start"))
    following = items.select("restaurant_id", F.col("version_ts").alias("next_ts"), "product_id").withColumn("next_listed", F.lit(True))
    drops = (
        items.where("next_ts is not null")
        .join(following, ["restaurant_id", "next_ts", "product_id"], "left")
        .where("next_listed is null")
        .select(
            "restaurant_id",
            "product_id",
            F.col("next_ts").alias("ts"),
            F.lit(None).cast("string").alias("product_name"),
            F.lit(None).cast(schemas.MONEY).alias("price"),
            F.lit(False).alias("is_start"),
        )
    )
    w = Window.partitionBy("restaurant_id", "product_id").orderBy("ts")
    bounds = starts.unionByName(drops).withColumn("valid_to", F.lead("ts").over(w))
    out = bounds.where("is_start").select(
        "restaurant_id",
        "product_id",
        F.col("ts").alias("valid_from"),
        F.coalesce(F.col("valid_to"), open_end()).alias("valid_to"),
        "product_name",
        "price",
    )
    return out.withColumn("is_current", F.col("valid_to") == open_end())


def settlement_corrections(reported: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Restaurant-days where a stored settlement differs from a full recomputation.

    Typically late sales: the daily runs settled a day before all its sales arrived.
    Returns both versions and what is missing, for re-issuing the statements.
    """
    keys = ["restaurant_id", "settlement_date"]
    r = reported.select(*keys, F.col("orders_count").alias("reported_orders"), F.col("orders_total_sum").alias("reported_total"))
    c = recomputed.select(
        *keys, "restaurant_name", F.col("orders_count").alias("correct_orders"), F.col("orders_total_sum").alias("correct_total")
    )
    both = c.join(r, keys, "full")
    zero = F.lit(0)
    out = both.select(
        *keys,
        "restaurant_name",
        F.coalesce("reported_orders", zero).cast("long").alias("reported_orders"),
        F.coalesce("correct_orders", zero).cast("long").alias("correct_orders"),
        as_total(F.coalesce("reported_total", zero)).alias("reported_total"),
        as_total(F.coalesce("correct_total", zero)).alias("correct_total"),
    )
    out = out.withColumn("missing_orders", F.col("correct_orders") - F.col("reported_orders")).withColumn(
        "missing_total", as_total(F.col("correct_total") - F.col("reported_total"))
    )
    return out.where((F.col("missing_orders") != 0) | (F.col("missing_total") != 0))
