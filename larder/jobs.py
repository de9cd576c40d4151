"""Runnable jobs: each takes a SparkSession and the folder holding the staged tables.

Jobs that write (loads, marts, staging) create a new warehouse folder inside the
shared folder named by ``spark.checkpoint.dir`` and return the written table read back.
Library users running a real warehouse call the loaders in ``larder.plans.loads`` with
their own ``Warehouse`` instead.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.config import fresh_warehouse_root, plan_quickly, shared_folder
from larder.operators.cursors import cursor_filter, stored_cursor, until_cursor
from larder.plans import insights, late_arrivals, loads, marts, quality, reports, shred
from larder.plans.model import WarehouseModel, build_model
from larder.sources.staging import Staging, read_staging, scan_staging
from larder.sources.store import Cursor, Warehouse


def _read(spark: SparkSession, root: str) -> Staging:
    plan_quickly(spark)
    return read_staging(spark, root)


def _cols(df: DataFrame, schema) -> DataFrame:
    return df.select(*schema.fieldNames())


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, fresh_warehouse_root(spark, name))


def _model(spark: SparkSession, root: str) -> WarehouseModel:
    return build_model(_read(spark, root))


def _load_dimensions(stg: Staging, wh: Warehouse) -> None:
    loads.load_dim_users(stg, wh)
    loads.load_dim_restaurants(stg, wh)


# dimensions and facts, first full load ---------------------------------------


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Load the user dimension; the latest staged version of each user wins."""
    load = loads.load_dim_users(_read(spark, root), _warehouse(spark, "dim_users"))
    return _cols(load.table, schemas.DIM_USERS)


def dim_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Load the restaurant dimension; a newer version updates only the name."""
    load = loads.load_dim_restaurants(_read(spark, root), _warehouse(spark, "dim_restaurants"))
    return _cols(load.table, schemas.DIM_RESTAURANTS)


def dim_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Build the time dimension from final-status times of closed and cancelled orders."""
    load = loads.load_dim_timestamps(_read(spark, root), _warehouse(spark, "dim_timestamps"))
    return _cols(load.table, schemas.DIM_TIMESTAMPS)


def dim_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Load the courier dimension; the latest staged name of each courier wins."""
    load = loads.load_dim_couriers(_read(spark, root), _warehouse(spark, "dim_couriers"))
    return _cols(load.table, schemas.DIM_COURIERS)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Load the product dimension from restaurant menus."""
    load = loads.load_dim_products(_read(spark, root), _warehouse(spark, "dim_products"))
    return _cols(load.table, schemas.DIM_PRODUCTS)


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    """Load closed and cancelled orders with known user and restaurant; first final version wins."""
    stg, wh = _read(spark, root), _warehouse(spark, "dim_orders")
    _load_dimensions(stg, wh)
    return _cols(loads.load_dim_orders(stg, wh).table, schemas.DIM_ORDERS)


def fact_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Load product sales from bonus transactions, one row per order and product."""
    stg, wh = _read(spark, root), _warehouse(spark, "fact_product_sales")
    _load_dimensions(stg, wh)
    loads.load_dim_products(stg, wh)
    loads.load_dim_orders(stg, wh)
    return _cols(loads.load_fact_product_sales(stg, wh).table, schemas.FCT_PRODUCT_SALES)


def fact_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Load delivery facts, linked to their order and courier when known."""
    stg, wh = _read(spark, root), _warehouse(spark, "fact_deliveries")
    _load_dimensions(stg, wh)
    loads.load_dim_couriers(stg, wh)
    loads.load_dim_orders(stg, wh)
    return _cols(loads.load_fact_deliveries(stg, wh).table, schemas.FCT_DELIVERIES)


# resuming loads after a stop ----------------------------------------------------


def _resume(stg: Staging, wh: Warehouse, entity: str, load, until) -> loads.Load:
    """Replay the stopped run (staging as it stood at the stored cursor), take over the
    stored cursor, then run the resumed load over everything staged since."""
    cursor = stored_cursor(stg.wf_settings, entity)
    load(until(stg, cursor), wh)
    if cursor is not None:
        current = wh.cursor(entity)
        wh.write_cursors([Cursor(entity, cursor, None, current.version if current else None)])
    return load(stg, wh)


def dim_users_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Upsert only users staged after the stored cursor; returns the upserted rows."""
    stg, wh = _read(spark, root), _warehouse(spark, "dim_users_incremental")
    load = _resume(
        stg, wh, "dm_users", loads.load_dim_users, lambda s, c: replace(s, users=until_cursor(s.users, "update_ts", c))
    )
    return load.changes.select("user_id", "user_name", "user_login", "update_ts")


def dim_restaurants_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Upsert restaurants staged after the stored cursor; returns them with insert/update."""
    stg, wh = _read(spark, root), _warehouse(spark, "dim_restaurants_incremental")
    load = _resume(
        stg,
        wh,
        "dm_restaurants",
        loads.load_dim_restaurants,
        lambda s, c: replace(s, restaurants=until_cursor(s.restaurants, "update_ts", c)),
    )
    return load.changes.select("restaurant_id", "restaurant_name", "update_ts", "action")


def _restaurants_until(s: Staging, c) -> Staging:
    """Restaurant versions whose payload time is at or before the cursor."""
    version_ts = shred.restaurants(s.restaurants).select("id", "version_ts")
    kept = s.restaurants.join(until_cursor(version_ts, "version_ts", c).select("id"), "id", "left_semi")
    return replace(s, restaurants=kept)


def dim_products_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Upsert menu items of versions newer than the stored cursor, labelled insert or update."""
    stg, wh = _read(spark, root), _warehouse(spark, "dim_products_change_set")
    load = _resume(stg, wh, "dm_products", loads.load_dim_products, _restaurants_until)
    return load.changes.select(
        "restaurant_id", "product_id", "product_name", "product_price", "active_from", "action"
    )


def _orders_until(s: Staging, c) -> Staging:
    payload_ts = shred.orders(s.orders).select("id", "update_ts")
    kept = s.orders.join(until_cursor(payload_ts, "update_ts", c).select("id"), "id", "left_semi")
    return replace(s, orders=kept)


def dim_orders_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Insert final orders newer than the stored cursor that are not yet present."""
    stg, wh = _read(spark, root), _warehouse(spark, "dim_orders_incremental")
    _load_dimensions(stg, wh)
    load = _resume(stg, wh, "dm_orders", loads.load_dim_orders, _orders_until)
    return _cols(load.changes, schemas.DIM_ORDERS)


def _all_dimensions(stg: Staging, wh: Warehouse) -> None:
    _load_dimensions(stg, wh)
    loads.load_dim_couriers(stg, wh)
    loads.load_dim_products(stg, wh)
    loads.load_dim_orders(stg, wh)


def fact_deliveries_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Add deliveries whose order time is after the stored cursor and whose id is new."""
    stg, wh = _read(spark, root), _warehouse(spark, "fact_deliveries_incremental")
    _all_dimensions(stg, wh)

    def until(s: Staging, c) -> Staging:
        payload = shred.deliveries(s.deliveries)
        kept = until_cursor(payload, "payload_order_ts", c).select("order_ts", "object_value")
        return replace(s, deliveries=kept)

    load = _resume(stg, wh, "fct_deliveries", loads.load_fact_deliveries, until)
    return _cols(load.changes, schemas.FCT_DELIVERIES)


def fact_product_sales_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Add sales from bonus events after the stored cursor whose (order, product) is new."""
    stg, wh = _read(spark, root), _warehouse(spark, "fact_product_sales_incremental")
    _all_dimensions(stg, wh)
    load = _resume(
        stg,
        wh,
        "fct_product_sales",
        loads.load_fact_product_sales,
        lambda s, c: replace(s, events=until_cursor(s.events, "event_ts", c)),
    )
    return _cols(load.changes, schemas.FCT_PRODUCT_SALES)


# marts --------------------------------------------------------------------------


def mart_restaurant_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Daily settlement per restaurant; writes the mart and its cursor."""
    model, wh = _model(spark, root), _warehouse(spark, "mart_restaurant_settlement")
    loads.write_settlement(wh, model.settlement, None)
    return loads.read_settlement(wh)


def mart_courier_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payout per courier for every month; writes the ledger and its run-time cursor."""
    model, wh = _model(spark, root), _warehouse(spark, "mart_courier_ledger")
    loads.refresh_ledger_month(wh, model.ledger)
    return loads.read_ledger(wh)


def mart_courier_ledger_month(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    """The courier ledger of one month; replaces only that month in the stored ledger."""
    model, wh = _model(spark, root), _warehouse(spark, "mart_courier_ledger_month")
    month_rows = marts.courier_ledger(model.deliveries, model.orders, model.sales, model.couriers, year, month)
    loads.refresh_ledger_month(wh, month_rows)
    stored = loads.read_ledger(wh)
    return stored.where((F.col("settlement_year") == year) & (F.col("settlement_month") == month))


def ledger_months(rows: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) pairs present in paid delivery rows, in order (a short list)."""
    found = rows.select("settlement_year", "settlement_month").distinct().orderBy("settlement_year", "settlement_month")
    return [(r[0], r[1]) for r in found.collect()]


def mart_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored ledger one month at a time, then every month once more.

    The paid delivery rows are computed once and checkpointed; each refresh then
    reads one month of them.
    """
    model, wh = _model(spark, root), _warehouse(spark, "mart_ledger_refresh")
    rows = marts.ledger_rows(model.deliveries, model.orders, model.sales).checkpoint(eager=True)
    months = ledger_months(rows)
    for _ in range(2):
        for year, month in months:
            one = rows.where((F.col("settlement_year") == year) & (F.col("settlement_month") == month))
            loads.refresh_ledger_month(wh, marts.ledger_from_rows(one, model.couriers))
    return loads.read_ledger(wh)


def mart_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Both marts for every past period in one job; returns the courier ledger."""
    model, wh = _model(spark, root), _warehouse(spark, "mart_backfill")
    loads.refresh_ledger_month(wh, model.ledger)
    loads.write_settlement(wh, model.settlement, None)
    return loads.read_ledger(wh)


def mart_settlement_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Fold closed orders newer than the stored settlement cursor into the stored report.

    The stored report is what the stopped run had settled (orders at or before the
    cursor). Returns the increment that was folded in.
    """
    model, wh = _model(spark, root), _warehouse(spark, "mart_settlement_incremental")
    cursor = stored_cursor(model.staging.wf_settings, "dm_settlement_report")
    settled = until_cursor(model.orders, "order_ts", cursor)
    loads.write_settlement(wh, marts.restaurant_settlement(model.sales, settled, model.restaurants), None)
    if cursor is not None:
        wh.write_cursors([Cursor("dm_settlement_report", cursor, None, None)])
    newer = loads.unsettled_orders(wh, model.orders)
    increment = marts.restaurant_settlement(model.sales, newer, model.restaurants).checkpoint()
    loads.fold_settlement(wh, increment, wh.cursor_ts("dm_settlement_report"))
    return _cols(increment, schemas.SETTLEMENT)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily job from staged data to the settlement mart, cursors written last.

    Returns the settlement mart; unmatched orders, sales and deliveries are written to
    retry tables and unparseable payloads to quarantine.
    """
    stg, wh = _read(spark, root), _warehouse(spark, "warehouse_refresh")
    return run_warehouse_refresh(stg, wh)


def run_warehouse_refresh(stg: Staging, wh: Warehouse) -> DataFrame:
    """One increment of the whole warehouse in dependency order; returns the settlement mart."""
    loads.load_dim_users(stg, wh)
    loads.load_dim_restaurants(stg, wh)
    typed = loads.type_orders(stg, wh)
    loads.load_dim_timestamps(stg, wh, typed)
    loads.load_dim_couriers(stg, wh)
    loads.load_dim_products(stg, wh)
    loads.load_dim_orders(stg, wh, typed)
    loads.load_fact_product_sales(stg, wh)
    loads.load_fact_deliveries(stg, wh)
    inputs = loads.stored_inputs(wh)
    newer = loads.unsettled_orders(wh, inputs["orders"])
    increment = marts.restaurant_settlement(inputs["sales"], newer, inputs["restaurants"])
    loads.fold_settlement(wh, increment, wh.cursor_ts("dm_settlement_report"))
    return loads.read_settlement(wh)


# reports --------------------------------------------------------------------------


def settlement_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily restaurant settlement rolled up to calendar months."""
    return reports.settlement_monthly_rollup(_cols(_model(spark, root).settlement, schemas.SETTLEMENT))


def daily_platform_totals(spark: SparkSession, root: str) -> DataFrame:
    """Platform-wide daily totals of settled sales, fees, rewards and bonuses."""
    return reports.daily_platform_totals(_cols(_model(spark, root).settlement, schemas.SETTLEMENT))


def courier_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Couriers per month and payout tier, and how many were paid the floor."""
    return reports.courier_tier_distribution(_model(spark, root).ledger)


def top_products_per_restaurant_month(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products by revenue per restaurant and month."""
    m = _model(spark, root)
    return reports.top_products_per_restaurant_month(m.sales, m.orders, m.products)


def cancellation_rate_by_restaurant_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of final orders that were cancelled, per restaurant and month."""
    return reports.cancellation_rate_by_restaurant_month(_model(spark, root).orders)


def user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: closed orders, money spent, bonuses, first and last order time."""
    m = _model(spark, root)
    return reports.user_order_summary(m.orders, m.sales, m.users)


def user_bonus_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per loyalty user: bonuses granted and spent, and the balance."""
    return reports.user_bonus_balance(_read(spark, root).events)


def bonus_liability_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Per loyalty user and month: bonuses granted, and how much of them is unspent."""
    return reports.bonus_liability_ageing(_read(spark, root).events)


def restaurant_delivery_rating_month(spark: SparkSession, root: str) -> DataFrame:
    """Delivery volume and customer rating per restaurant and month."""
    m = _model(spark, root)
    return reports.restaurant_delivery_rating_month(m.deliveries, m.orders)


def bonus_event_type_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily loyalty events by type, with and without re-sent copies."""
    return reports.bonus_event_type_daily(_read(spark, root).events)


def restaurant_current_menu(spark: SparkSession, root: str) -> DataFrame:
    """The menu of each restaurant's latest staged version."""
    return reports.restaurant_current_menu(_model(spark, root).parsed_restaurants)


def courier_delivery_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily deliveries and tips per courier."""
    m = _model(spark, root)
    return reports.courier_delivery_counts_daily(m.deliveries, m.couriers)


def order_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each closed order's cost against the sales recorded for it."""
    m = _model(spark, root)
    return reports.order_sales_reconciliation(m.orders, m.sales)


def closed_orders_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Closed orders with no sales, which the settlement report leaves out."""
    m = _model(spark, root)
    return reports.closed_orders_without_sales(m.orders, m.sales, m.deliveries).select(
        "order_key", "restaurant_id", "order_ts", "delivered"
    )


def late_sales_missed(spark: SparkSession, root: str) -> DataFrame:
    """Closed orders whose sales arrived after the settlement cursor passed the order."""
    m = _model(spark, root)
    cursor = stored_cursor(m.staging.wf_settings, "dm_settlement_report")
    return reports.late_sales_missed(m.sales, m.orders, cursor)


def cursor_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per stored cursor: newest source time and rows still waiting beyond it."""
    m = _model(spark, root)
    return reports.cursor_lag(m, m.staging.wf_settings)


def ledger_settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order totals of the courier ledger against the settlement report."""
    m = _model(spark, root)
    return reports.ledger_settlement_reconciliation(m.settlement, m.ledger)


def courier_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a courier's name across successive staged loads."""
    return reports.courier_name_changes(_model(spark, root).parsed_couriers)


def order_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders per creation day by their latest known status."""
    return reports.order_status_daily(_model(spark, root).parsed_orders)


def approx_distinct_users_per_restaurant_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers with closed orders per restaurant and month."""
    return reports.approx_distinct_users_per_restaurant_month(_model(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of closed order totals per month."""
    m = _model(spark, root)
    return reports.approx_order_value_quantiles(m.sales, m.orders)


def unmatched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Final orders dropped because their user or restaurant is unknown."""
    from larder.plans import dimensions

    return dimensions.unmatched_orders(_model(spark, root).resolved_orders)


def unmatched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Bonus lines that cannot be linked to a known order or product."""
    from larder.plans import facts

    m = _model(spark, root)
    return facts.unmatched_sale_lines(facts.flag_sale_lines(m.bonus_lines, m.orders, m.products))


def unmatched_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivery facts kept without an order or courier; they are never paid."""
    from larder.plans import facts

    return facts.unmatched_deliveries(_model(spark, root).deliveries)


# staging checks and shredding ----------------------------------------------------


def staging_validation(spark: SparkSession, root: str) -> DataFrame:
    """Failing staged rows per table and problem; failing rows are written to quarantine."""
    stg, wh = _read(spark, root), _warehouse(spark, "staging_validation")
    failing = quality.failing_rows(stg)
    wh.append_rows("quarantine", failing, ["table_name"])
    return quality.validation_report(wh.read_partitioned("quarantine", loads.QUARANTINE_STORED))


def staging_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and versioned records per staged table."""
    return quality.staging_duplicates_report(_read(spark, root))


def shred_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every staged order version as typed columns."""
    parsed = shred.orders(_read(spark, root).orders, items=True)
    return parsed.select(
        "id", "order_key", "final_status", "user_id", "restaurant_id", "order_date", "update_ts", "staged_ts",
        "cost", "payment", "bonus_payment", "bonus_grant", "item_count",
    )


def shred_bonus_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per product payment of every bonus transaction."""
    lines = shred.bonus_lines(_read(spark, root).events)
    return lines.select(
        "event_id", "position", "event_ts", "order_key", "product_id", "price", "quantity", "product_cost",
        "bonus_payment", "bonus_grant",
    )


def shred_restaurant_menus(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per menu item of every staged restaurant version."""
    items = shred.menu_items(shred.restaurants(_read(spark, root).restaurants))
    return items.select("id", "position", "restaurant_id", "version_ts", "product_id", "product_name", "price", "category")


# feeds and staging ---------------------------------------------------------------


def feed_range(spark: SparkSession, root: str, start: str = "2024-04-01 00:00:00", end: str = "2024-04-08 00:00:00") -> DataFrame:
    """Delivery records in a half-open time range of the feed, read in parallel partitions."""
    from larder.sources import feed

    lo, hi = _dt.datetime.fromisoformat(start), _dt.datetime.fromisoformat(end)
    records = feed.delivery_feed(feed.feed_range(_read(spark, root).deliveries, lo, hi))
    return records.select("delivery_id", "order_id", "courier_id", "order_ts", "rate", "tip_sum")


def feed_offset_page(spark: SparkSession, root: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """One page of delivery records by offset from the date-ordered feed."""
    from larder.sources import feed

    page = feed.feed_page(feed.delivery_feed(_read(spark, root).deliveries), offset, limit)
    return page.select("position", "delivery_id", "order_ts")


def _staging_warehouse(spark: SparkSession, stg: Staging, name: str) -> Warehouse:
    """A fresh staging area that takes over the feed cursors stored by earlier runs."""
    wh = _warehouse(spark, name)
    wh.import_cursors(stg.wf_settings.where(F.col("settings").isNotNull()))
    return wh


def stage_deliveries_day(spark: SparkSession, root: str, day: str = "2024-02-18") -> DataFrame:
    """Stage one day of delivery records, replacing that day so reloads never duplicate."""
    from larder.plans import staging_loads

    stg = _read(spark, root)
    wh = _staging_warehouse(spark, stg, "stage_deliveries_day")
    return staging_loads.stage_deliveries_day(stg.deliveries, wh, _dt.date.fromisoformat(day))


def stage_deliveries_since(spark: SparkSession, root: str) -> DataFrame:
    """Stage one page of up to 50 delivery records from the stored feed cursor."""
    from larder.plans import staging_loads

    stg = _read(spark, root)
    wh = _staging_warehouse(spark, stg, "stage_deliveries_since")
    return staging_loads.stage_deliveries_since(stg.deliveries, wh)


def stage_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Stage couriers past the stored offset of the courier feed and advance the offset."""
    from larder.plans import staging_loads

    stg = _read(spark, root)
    wh = _staging_warehouse(spark, stg, "stage_couriers")
    return staging_loads.stage_couriers(stg.couriers, wh)


# streams -------------------------------------------------------------------------


def _complete(df: DataFrame) -> DataFrame:
    """A dimension that is complete before a stream starts, cut from its lineage once."""
    return df.checkpoint(eager=True)


def stream_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load delivery facts from staged delivery files as a resumable stream."""
    from larder.streaming import jobs as streams

    model = _model(spark, root)
    wh, checkpoint = streams.fresh_run(spark, "stream_incremental_load")
    stream = streams.staged_stream(spark, root, "deliveries")
    fact = streams.stream_delivery_facts(stream, wh, checkpoint, _complete(model.orders), _complete(model.couriers))
    return _cols(fact, schemas.FCT_DELIVERIES)


def stream_daily_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily settlement current as bonus transactions stream in, late ones included."""
    from larder.streaming import jobs as streams

    model = _model(spark, root)
    wh, checkpoint = streams.fresh_run(spark, "stream_daily_settlement")
    stream = streams.staged_stream(spark, root, "bonussystem_events")
    return streams.stream_daily_settlement(
        stream, wh, checkpoint, _complete(model.orders), _complete(model.products), _complete(model.restaurants)
    )


def stream_stage_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stage delivery records continuously, dropping records already staged."""
    from larder.streaming import jobs as streams

    wh, checkpoint = streams.fresh_run(spark, "stream_stage_deliveries")
    return streams.stream_stage_deliveries(streams.staged_stream(spark, root, "deliveries"), wh, checkpoint)


def stream_order_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest known state of every order, from order versions streaming in any order."""
    from larder.streaming import jobs as streams

    wh, checkpoint = streams.fresh_run(spark, "stream_order_latest_state")
    return streams.stream_order_latest_state(streams.staged_stream(spark, root, "ordersystem_orders"), wh, checkpoint)


def stream_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Load product sales continuously from the loyalty event stream."""
    from larder.streaming import jobs as streams

    model = _model(spark, root)
    wh, checkpoint = streams.fresh_run(spark, "stream_product_sales")
    stream = streams.staged_stream(spark, root, "bonussystem_events")
    sales = streams.stream_product_sales(stream, wh, checkpoint, _complete(model.orders), _complete(model.products))
    return _cols(sales, schemas.FCT_PRODUCT_SALES)


def stream_courier_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Keep the monthly courier ledger current as deliveries stream in."""
    from larder.streaming import jobs as streams

    model = _model(spark, root)
    wh, checkpoint = streams.fresh_run(spark, "stream_courier_ledger")
    stream = streams.staged_stream(spark, root, "deliveries")
    return streams.stream_courier_ledger(
        stream, wh, checkpoint, _complete(model.orders), _complete(model.sales), _complete(model.couriers)
    )


def stream_menu_history(spark: SparkSession, root: str) -> DataFrame:
    """Keep the validity history of menu items current as restaurant versions stream in."""
    from larder.streaming import jobs as streams
    from larder.streaming import menu_history

    plan_quickly(spark)
    wh, checkpoint = streams.fresh_run(spark, "stream_menu_history")
    return menu_history.stream_menu_history(streams.staged_stream(spark, root, "ordersystem_restaurants"), wh, checkpoint)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Full validity history of each menu item's name and price across restaurant versions."""
    return reports.product_price_history(_model(spark, root).parsed_restaurants)


def restaurant_category_sales_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and quantity per restaurant, menu category and month."""
    model = _model(spark, root)
    return insights.restaurant_category_sales_month(model.sales, model.orders, model.menu_items)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a restaurant's products ordered together, and how much more often than chance."""
    model = _model(spark, root)
    shared_folder(spark)
    return insights.products_bought_together(insights.baskets(model.sales, model.orders).checkpoint())


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return insights.customer_cohort_retention(_model(spark, root).orders)


def sales_menu_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every sale's price against the menu price in force when the order was placed."""
    model = _model(spark, root)
    return insights.sales_menu_price_audit(model.sales, model.resolved_orders, reports.product_price_history(model.parsed_restaurants))


def courier_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries behind each row of the courier ledger."""
    model = _model(spark, root)
    return insights.courier_payout_statement(model.deliveries, model.orders, model.sales, model.couriers)


def restaurant_stage_times_month(spark: SparkSession, root: str) -> DataFrame:
    """How long closed orders wait, cook and travel, per restaurant and month."""
    return insights.restaurant_stage_times_month(_model(spark, root))


def settlement_statement_reissue(spark: SparkSession, root: str) -> DataFrame:
    """Daily restaurant statements changed by what was staged after their issue."""
    return late_arrivals.settlement_statement_reissue(_model(spark, root), scan_staging(spark, root, "bonussystem_event_arrivals"))


def courier_payout_arrears(spark: SparkSession, root: str) -> DataFrame:
    """What couriers are owed, or were overpaid, for months paid before all records came."""
    arrivals = [scan_staging(spark, root, table) for table in ("delivery_arrivals", "bonussystem_event_arrivals")]
    return late_arrivals.courier_payout_arrears(_model(spark, root), *arrivals)


def facts_retry_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sales and deliveries staged before their order, with the run that loaded them late.

    Catches up in steps of two months, each of which takes over the facts still waiting.
    """
    from larder.plans import waiting_facts as waiting

    model, wh = _model(spark, root), _warehouse(spark, "facts_retry_daily")
    orders = waiting.order_runs(model).checkpoint()
    facts = {
        "sale": (waiting.sales_by_run(model, scan_staging(spark, root, "bonussystem_event_arrivals")).checkpoint(), "product_id"),
        "delivery": (waiting.deliveries_by_run(model, scan_staging(spark, root, "delivery_arrivals")).checkpoint(), "delivery_id"),
    }
    end = waiting.last_run(orders, *(rows for rows, _ in facts.values())) or _dt.date.today()
    late = []
    for fact, (rows, item) in facts.items():
        for days in (120, 60, 0):
            loaded = waiting.load_known_facts(wh, f"{fact}_facts", rows, orders, end - _dt.timedelta(days=days))
        late.append(loaded.where("loaded_run > first_run").select(F.lit(fact).alias("fact"), "order_key", F.col(item).alias("item_key"), "first_run", "loaded_run"))
    return late[0].unionByName(late[1])


def settlement_journal(spark: SparkSession, root: str) -> DataFrame:
    """Signed entries for what each day's records changed in the restaurant settlement.

    Posts all days in two runs, the second of which adds to what the first has posted.
    """
    from larder.plans import journal

    model, wh = _model(spark, root), _warehouse(spark, "settlement_journal")
    versions = journal.order_versions(model).checkpoint()
    lines = journal.sale_lines(model, scan_staging(spark, root, "bonussystem_event_arrivals")).checkpoint()
    end = versions.select("seen").union(lines.select("seen")).agg(F.max("seen")).first()[0] or _dt.date.today()
    journal.post_settlement_changes(wh, versions, lines, end - _dt.timedelta(days=30))
    return journal.post_settlement_changes(wh, versions, lines, end)


def feed_ingestion_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Stage everything that both feeds hold past the stored cursors; returns what was staged."""
    from larder.plans import staging_loads

    stg = _read(spark, root)
    wh = _staging_warehouse(spark, stg, "feed_ingestion_catchup")
    staging_loads.ingest_deliveries(wh, staging_loads.deliveries_from(stg.deliveries))
    staging_loads.ingest_couriers(wh, staging_loads.couriers_from(stg.couriers))
    deliveries = staging_loads.staged_delivery_pages(wh).select(F.lit("deliveries").alias("feed"), F.col("delivery_id").alias("record_key"), "order_ts", "object_value")
    couriers = staging_loads.staged_couriers(wh).select(F.lit("couriers").alias("feed"), F.col("courier_id").alias("record_key"), F.lit(None).cast("timestamp_ntz").alias("order_ts"), "object_value")
    return deliveries.unionByName(couriers)


def warehouse_daily_catchup(spark: SparkSession, root: str) -> DataFrame:
    """The settlement report a day-by-day catch-up leaves, with the cursor skipping late sales."""
    from larder.plans.catchup import daily_catchup_settlement

    return _cols(daily_catchup_settlement(_model(spark, root)), schemas.SETTLEMENT)


def settlement_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant-days the daily catch-up settled short of a full recomputation."""
    from larder.plans.catchup import daily_catchup_settlement

    model = _model(spark, root)
    return reports.settlement_corrections(daily_catchup_settlement(model), model.settlement)
