"""Loaders: one increment of each warehouse table, from staging into a ``Warehouse``.

Every loader reads its cursor, keeps source rows strictly after it, merges them into
the stored table, writes the table, and only then writes the cursor that commits the
new version. Cursor maxima are gathered with an ``Observation`` while the table is
written, so no second pass over the batch is needed. A batch that changes nothing
writes no cursor and leaves the stored table as it was.

Loaders return a ``Load``: the stored table afterwards, the rows this run changed, the
new cursor, and rows it could not link (for retry).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.functions.json import is_valid_payload
from larder.functions.keys import surrogate_key
from larder.operators.cursors import advance, cursor_filter, ts_literal
from larder.operators.merge import change_set, except_changed, merge_additive, merge_insert_absent, merge_upsert
from larder.operators.parts import PART, in_parts_of, with_part
from larder.plans import dimensions as dims
from larder.plans import facts, shred
from larder.sources.staging import Staging
from larder.sources.store import Cursor, Warehouse

ACTION = "_action"


@dataclass
class Load:
    table: DataFrame
    changes: DataFrame
    cursor: _dt.datetime | None
    rejects: DataFrame | None = None


def _with_id(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType())] + list(schema.fields) + list(extra))


# Stored layouts: the published columns plus a surrogate id and bookkeeping columns.
STORED_USERS = _with_id(schemas.DIM_USERS, T.StructField("update_ts", schemas.TS), PART)
STORED_RESTAURANTS = _with_id(schemas.DIM_RESTAURANTS, T.StructField("update_ts", schemas.TS))
STORED_TIMESTAMPS = _with_id(schemas.DIM_TIMESTAMPS)
STORED_COURIERS = _with_id(schemas.DIM_COURIERS)
STORED_PRODUCTS = _with_id(schemas.DIM_PRODUCTS)
STORED_ORDERS = _with_id(schemas.DIM_ORDERS, T.StructField("cost", schemas.MONEY), PART)
STORED_SALES = T.StructType(
    list(schemas.FCT_PRODUCT_SALES.fields)
    + [
        T.StructField("event_ts", schemas.TS),
        T.StructField("event_id", T.LongType()),
        T.StructField("order_month", T.DateType()),
    ]
)
STORED_DELIVERIES = T.StructType(
    list(schemas.FCT_DELIVERIES.fields)
    + [
        T.StructField("raw_order_id", T.StringType()),
        T.StructField("raw_courier_id", T.StringType()),
        T.StructField("staged_order_ts", schemas.TS),
        PART,
    ]
)


def _observe(df: DataFrame, **metrics) -> tuple[DataFrame, Observation]:
    obs = Observation(f"load_{uuid.uuid4().hex[:12]}")
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def _observed(obs: Observation) -> dict:
    """The metrics an observation gathered, or {} when its part of the plan never ran
    (the optimizer may drop it, for instance when an input is empty)."""
    try:
        return obs.get or {}
    except Exception:
        return {}


def _commit_snapshot(wh: Warehouse, entity: str, merged: DataFrame, ts_col: str | None, cursor, before_commit=lambda version: None):
    """Write a merged dimension and commit it with its cursor if the batch changed anything.

    ``before_commit`` checks the written version or writes what belongs to the same batch;
    if it fails, the version does not count and the next run repeats the batch.
    """
    metrics = {"changed": F.count(F.col(ACTION))}
    if ts_col:
        metrics["batch_max"] = F.max(F.when(F.col(ACTION).isNotNull(), F.col(ts_col)))
    observed, obs = _observe(merged, **metrics)
    version = wh.write_snapshot(entity, observed.drop(ACTION))
    before_commit(version)
    stats = _observed(obs)
    if not stats:
        # metrics unavailable: commit the version, keep the cursor (the next run re-merges)
        wh.write_cursors([Cursor(entity, cursor, None, version)])
        return cursor
    if not stats.get("changed"):
        return cursor
    new_cursor = advance(cursor, stats.get("batch_max")) if ts_col else cursor
    wh.write_cursors([Cursor(entity, new_cursor, None, version)])
    return new_cursor


def _commit_append(
    wh: Warehouse,
    entity: str,
    inserted: DataFrame,
    ts_col: str,
    cursor,
    read_obs: Observation | None = None,
    partition_cols: list[str] | None = None,
    before_commit=lambda: None,
):
    """Append inserted rows as a new version; commit it with the advanced cursor.

    With ``read_obs`` the cursor advances to the maximum read (inserted or not), which
    that observation gathered during the same write. ``before_commit`` writes what belongs
    to the same batch, such as its rejects, before the cursor moves past them.
    """
    observed, obs = _observe(inserted, rows=F.count(F.lit(1)), batch_max=F.max(ts_col))
    version = wh.append(entity, observed, partition_cols)
    before_commit()
    stats = _observed(obs)
    if not stats:
        # metrics unavailable: count what was written instead
        written = wh.spark.read.schema(inserted.schema).parquet(wh.version_path(entity, version))
        row = written.agg(F.count(F.lit(1)).alias("rows"), F.max(ts_col).alias("batch_max")).first()
        stats = {"rows": row["rows"], "batch_max": row["batch_max"]}
    batch_max = (_observed(read_obs).get("read_max") if read_obs else None) or stats.get("batch_max")
    if not stats.get("rows") and batch_max is None:
        return cursor
    new_cursor = advance(cursor, batch_max)
    wh.write_cursors([Cursor(entity, new_cursor, None, version if stats.get("rows") else None)])
    return new_cursor


def _stored_beside(wh: Warehouse, table: str, schema: T.StructType, batch: DataFrame) -> DataFrame:
    """The stored rows in the parts that a batch's keys fall into: all that an insert check has to read."""
    stored = wh.read_appended(table, schema)
    return stored.where(in_parts_of(batch)) if wh.has_versions(table) else stored


QUARANTINE_STORED = T.StructType(
    [
        T.StructField("problem", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)


def count_invalid(parsed: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe how many parsed rows are not JSON objects while the load runs."""
    return _observe(parsed, invalid=F.count(F.when(~F.col("valid"), F.lit(1))))


def quarantine_invalid(
    wh: Warehouse, table_name: str, env: DataFrame, payload_col: str, seen: Observation | None = None
) -> None:
    """Add payloads that are not JSON objects to the quarantine table, each text once.

    With ``seen`` (an observation from ``count_invalid`` on the same batch) the extra
    pass over the batch only runs when the load actually met invalid payloads.
    """
    if seen is not None and _observed(seen).get("invalid") == 0:
        return
    bad = env.where(~is_valid_payload(payload_col)).select(
        F.lit(table_name).alias("table_name"),
        F.lit("invalid_json").alias("problem"),
        F.col(payload_col).alias("payload"),
    )
    wh.append_absent("quarantine", bad.select("problem", "payload", "table_name"), ["table_name"])


# staged orders, parsed once -------------------------------------------------


def type_orders(stg: Staging, wh: Warehouse) -> DataFrame:
    """Parse the order versions staged since the last run, add them to the typed table, and return all of it.

    A cursor on the payload time can't skip raw envelopes, since that time is inside the
    JSON text. Typed rows are sorted by it, so the statistics of their files let a scan skip
    what a cursor has passed. Staging is append-only: only envelopes at or after the latest
    typed one are read, and those of that very time are told apart by their id.
    """
    last = wh.cursor_ts("typed_orders")
    batch = stg.orders if last is None else stg.orders.where(F.col("update_ts") >= ts_literal(last))
    parsed, seen = count_invalid(shred.orders(batch))
    schema = parsed.schema
    if last is not None:
        same_time = wh.read_appended("typed_orders", schema).where(F.col("staged_ts") == ts_literal(last))
        parsed = parsed.join(same_time.select("id"), "id", "left_anti").select(*schema.fieldNames())
    keep_invalid = lambda: quarantine_invalid(wh, "ordersystem_orders", batch, "object_value", seen)
    _commit_append(wh, "typed_orders", parsed.sortWithinPartitions("update_ts"), "staged_ts", last, before_commit=keep_invalid)
    return wh.read_appended("typed_orders", schema)


# dimensions ----------------------------------------------------------------


def load_dim_users(stg: Staging, wh: Warehouse) -> Load:
    """Upsert users staged after the cursor; a match overwrites name and login, even with NULL.

    Only the parts of the table that hold the batch's users are read and replaced. A run that
    stops before its cursor is written merges the same users again.
    """
    cursor = wh.cursor_ts("dm_users")
    batch = cursor_filter(stg.users, "update_ts", cursor)
    parsed, seen = count_invalid(shred.users(batch))
    delta = dims.dim_users(parsed)
    keyed = with_part(delta.select(surrogate_key("user_id").alias("id"), *delta.columns), ["user_id"]).checkpoint()
    quarantine_invalid(wh, "ordersystem_users", batch, "object_value", seen)
    latest = keyed.agg(F.max("update_ts")).first()[0]
    if latest is not None:
        stored = wh.read_partitioned("dm_users", STORED_USERS).where(in_parts_of(keyed))
        merged = merge_upsert(stored, keyed, ["user_id"], ["user_name", "user_login", "update_ts"])
        wh.overwrite_partitions("dm_users", merged.checkpoint(), ["part"])
        cursor = advance(cursor, latest)
        wh.write_cursors([Cursor("dm_users", cursor, None, None)])
    return Load(wh.read_partitioned("dm_users", STORED_USERS), keyed.select(*delta.columns), cursor)


def load_dim_restaurants(stg: Staging, wh: Warehouse) -> Load:
    """Upsert restaurants staged after the cursor; a match changes only the name."""
    cursor = wh.cursor_ts("dm_restaurants")
    batch = cursor_filter(stg.restaurants, "update_ts", cursor)
    parsed, seen = count_invalid(shred.restaurants(batch, menu=False))
    delta = dims.dim_restaurants(parsed)
    keyed = delta.select(surrogate_key("restaurant_id").alias("id"), *delta.columns)
    stored = wh.read_snapshot("dm_restaurants", STORED_RESTAURANTS)
    fresh = dims.dim_restaurants(shred.restaurants(batch, menu=False))
    changes = change_set(stored, fresh.select("restaurant_id", "restaurant_name", "update_ts"), ["restaurant_id"])
    merged = merge_upsert(stored, keyed, ["restaurant_id"], ["restaurant_name", "update_ts"], ACTION)
    keep_invalid = lambda version: quarantine_invalid(wh, "ordersystem_restaurants", batch, "object_value", seen)
    if cursor is None or not batch.isEmpty():
        cursor = _commit_snapshot(wh, "dm_restaurants", merged, "update_ts", cursor, keep_invalid)
    return Load(wh.read_snapshot("dm_restaurants", STORED_RESTAURANTS), changes, cursor)


def load_dim_timestamps(stg: Staging, wh: Warehouse, typed: DataFrame | None = None) -> Load:
    """Insert the final-status times of orders after the cursor that are not stored yet.

    With ``typed`` (from ``type_orders``) staged payloads are not parsed again.
    """
    cursor = wh.cursor_ts("dm_timestamps")
    parsed = cursor_filter(shred.orders(stg.orders) if typed is None else typed, "update_ts", cursor)
    delta = dims.dim_timestamps(parsed)
    keyed = delta.select(surrogate_key("ts").alias("id"), *delta.columns)
    stored = wh.read_appended("dm_timestamps", STORED_TIMESTAMPS)
    if wh.has_versions("dm_timestamps"):
        # a timestamp fixes its own month: only the batch's months (a short list) are read
        keyed = keyed.checkpoint(eager=True)
        months = [r[0] for r in keyed.select(F.col("year") * 100 + F.col("month")).distinct().collect()]
        stored = stored.where((F.col("year") * 100 + F.col("month")).isin([m for m in months if m is not None]))
    _, inserted = merge_insert_absent(stored, keyed, ["ts"])
    cursor = _commit_append(wh, "dm_timestamps", inserted, "ts", cursor, partition_cols=["year", "month"])
    return Load(wh.read_appended("dm_timestamps", STORED_TIMESTAMPS), inserted, cursor)


def load_dim_couriers(stg: Staging, wh: Warehouse, now: _dt.datetime | None = None) -> Load:
    """Upsert couriers whose latest staged name is new or changed; record the run time.

    Couriers missing from staging keep their row.
    """
    parsed, seen = count_invalid(shred.couriers(stg.couriers))
    staged = dims.dim_couriers(parsed)
    stored = wh.read_snapshot("dm_couriers", STORED_COURIERS)
    changed = except_changed(staged, stored.select("courier_id", "courier_name")).checkpoint()
    keyed = changed.select(surrogate_key("courier_id").alias("id"), "courier_id", "courier_name")
    merged = merge_upsert(stored, keyed, ["courier_id"], ["courier_name"], ACTION)
    last = wh.cursor("dm_couriers")
    if last is None or not changed.isEmpty():
        version = wh.write_snapshot("dm_couriers", merged.drop(ACTION))
    else:
        version = last.version  # nothing changed: the stored version stays
    quarantine_invalid(wh, "couriers", stg.couriers, "object_value", seen)
    run_time = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    wh.write_cursors([Cursor("dm_couriers", run_time, None, version)])
    return Load(wh.read_snapshot("dm_couriers", STORED_COURIERS), changed, run_time)


def load_dim_products(stg: Staging, wh: Warehouse, check_owners: bool = True) -> Load:
    """Upsert menu items of restaurant versions after the cursor (by payload time).

    A match updates name, price and validity start. Changes are labelled 'insert' or
    'update'. Sales match products on product id alone, so a product id listed by two
    restaurants is refused.
    """
    cursor = wh.cursor_ts("dm_products")
    items = cursor_filter(shred.menu_items(shred.restaurants(stg.restaurants)), "version_ts", cursor)
    delta = dims.dim_products(items)
    keyed = delta.select(surrogate_key("restaurant_id", "product_id").alias("id"), *delta.columns)
    stored = wh.read_snapshot("dm_products", STORED_PRODUCTS)
    changes = change_set(
        stored,
        delta.select("restaurant_id", "product_id", "product_name", "product_price", "active_from"),
        ["restaurant_id", "product_id"],
    )
    merged = merge_upsert(
        stored, keyed, ["restaurant_id", "product_id"], ["product_name", "product_price", "active_from"], ACTION
    )

    def refuse_shared_products(version: str) -> None:
        written = wh.spark.read.schema(STORED_PRODUCTS).parquet(wh.version_path("dm_products", version))
        conflicts = dims.product_owner_conflicts(written)
        if check_owners and (some := conflicts.limit(5).collect()):
            raise ValueError(f"{conflicts.count()} product ids listed by several restaurants, such as {[r['product_id'] for r in some]}")

    cursor = _commit_snapshot(wh, "dm_products", merged, "active_from", cursor, refuse_shared_products)
    return Load(wh.read_snapshot("dm_products", STORED_PRODUCTS), changes, cursor)


def load_dim_orders(stg: Staging, wh: Warehouse, typed: DataFrame | None = None) -> Load:
    """Insert the first final version of orders after the cursor; never update.

    Orders whose user or restaurant is not in its dimension are returned as rejects. With
    ``typed`` (from ``type_orders``) staged payloads are not parsed again.
    """
    cursor = wh.cursor_ts("dm_orders")
    parsed, seen = (typed, None) if typed is not None else count_invalid(shred.orders(stg.orders))
    first = dims.first_final_versions(cursor_filter(parsed, "update_ts", cursor))
    users = wh.read_partitioned("dm_users", STORED_USERS)
    restaurants = wh.read_snapshot("dm_restaurants", STORED_RESTAURANTS)
    # the batch is resolved once; the inserted orders and the rejects are both taken from it
    resolved = dims.resolve_orders(first, users, restaurants).checkpoint(eager=True)
    delta = dims.dim_orders(resolved)
    keyed = with_part(delta.select(surrogate_key("order_key").alias("id"), *delta.columns), ["order_key"])
    stored = _stored_beside(wh, "dm_orders", STORED_ORDERS, keyed)
    _, inserted = merge_insert_absent(stored, keyed, ["order_key"])
    rejects = dims.unmatched_orders(resolved)

    def keep_rest() -> None:
        wh.append_absent("retry_orders", rejects)
        if typed is None:
            quarantine_invalid(wh, "ordersystem_orders", stg.orders, "object_value", seen)

    cursor = _commit_append(wh, "dm_orders", inserted, "order_ts", cursor, partition_cols=["part"], before_commit=keep_rest)
    return Load(wh.read_appended("dm_orders", STORED_ORDERS), inserted, cursor, rejects)


# facts ---------------------------------------------------------------------


def load_fact_product_sales(stg: Staging, wh: Warehouse) -> Load:
    """Insert sales lines of bonus events after the cursor whose (order, product) is new.

    Lines whose order or product is unknown are returned as rejects.
    """
    cursor = wh.cursor_ts("fct_product_sales")
    batch = cursor_filter(stg.events, "event_ts", cursor)
    transactions = shred.bonus_events(batch.where(F.col("event_type") == schemas.BONUS_TRANSACTION))
    parsed, seen = count_invalid(transactions)
    lines = shred.explode_lines(parsed.where("valid")).checkpoint(eager=True)  # parsed once, for sales and rejects
    orders = wh.read_appended("dm_orders", STORED_ORDERS)
    products = wh.read_snapshot("dm_products", STORED_PRODUCTS)
    delta = facts.fact_product_sales(lines, orders, products)
    if wh.has_versions("fct_product_sales"):
        # The batch is checkpointed: its order months (a short list, one per calendar
        # month) decide which stored partitions the insert-if-absent check reads, so a
        # daily batch never scans the keys of the whole fact.
        delta = delta.checkpoint(eager=True)
        months = [r[0] for r in delta.select("order_month").distinct().collect()]
        in_months = F.col("order_month").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("order_month").isNull()
        stored = wh.read_appended("fct_product_sales", STORED_SALES).where(in_months)
    else:
        stored = wh.read_appended("fct_product_sales", STORED_SALES)
    _, inserted = merge_insert_absent(stored, delta, ["order_key", "product_id"])
    rejects = facts.unmatched_sale_lines(facts.flag_sale_lines(lines, orders, products))

    def keep_rest() -> None:
        wh.append_absent("retry_sales", rejects)
        quarantine_invalid(wh, "bonussystem_events", batch, "event_value", seen)

    cursor = _commit_append(wh, "fct_product_sales", inserted, "event_ts", cursor, partition_cols=["order_month"], before_commit=keep_rest)
    return Load(wh.read_appended("fct_product_sales", STORED_SALES), inserted, cursor, rejects)


def load_fact_deliveries(stg: Staging, wh: Warehouse) -> Load:
    """Insert deliveries whose payload order time is after the cursor and whose id is new.

    The cursor advances to the latest order time read, inserted or not. Unparseable
    payloads go to quarantine; deliveries without a known order or courier are kept
    with a NULL link and also returned as rejects.
    """
    cursor = wh.cursor_ts("fct_deliveries")
    parsed, seen = count_invalid(shred.deliveries(stg.deliveries))
    batch = cursor_filter(parsed, "payload_order_ts", cursor)
    first = facts.first_deliveries(batch)
    first, read_obs = _observe(first, read_max=F.max("payload_order_ts"))
    orders = wh.read_appended("dm_orders", STORED_ORDERS)
    couriers = wh.read_snapshot("dm_couriers", STORED_COURIERS)
    delta = with_part(facts.fact_deliveries(first, orders, couriers), ["delivery_id"]).checkpoint(eager=True)  # resolved once, for facts and rejects
    stored = _stored_beside(wh, "fct_deliveries", STORED_DELIVERIES, delta)
    _, inserted = merge_insert_absent(stored, delta, ["delivery_id"])
    rejects = facts.unmatched_deliveries(delta)

    def keep_rest() -> None:
        wh.append_absent("retry_deliveries", rejects)
        quarantine_invalid(wh, "deliveries", stg.deliveries, "object_value", seen)

    cursor = _commit_append(wh, "fct_deliveries", inserted, "order_ts", cursor, read_obs, ["part"], before_commit=keep_rest)
    return Load(wh.read_appended("fct_deliveries", STORED_DELIVERIES), inserted, cursor, rejects)


# marts ---------------------------------------------------------------------

SETTLEMENT_STORED = T.StructType(
    [f for f in schemas.SETTLEMENT.fields if f.name != "settlement_date"]
    + [T.StructField("last_order_ts", schemas.TS), T.StructField("settlement_date", T.DateType())]
)
LEDGER_STORED = T.StructType(
    [f for f in schemas.LEDGER.fields if f.name not in ("settlement_year", "settlement_month")]
    + [T.StructField("settlement_year", T.IntegerType()), T.StructField("settlement_month", T.IntegerType())]
)
SETTLEMENT_KEYS = ["restaurant_id", "settlement_date"]
LEDGER_KEYS = ["courier_id", "settlement_year", "settlement_month"]


def stored_inputs(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored dimensions and facts the marts read."""
    return {
        "orders": wh.read_appended("dm_orders", STORED_ORDERS),
        "sales": wh.read_appended("fct_product_sales", STORED_SALES),
        "deliveries": wh.read_appended("fct_deliveries", STORED_DELIVERIES),
        "restaurants": wh.read_snapshot("dm_restaurants", STORED_RESTAURANTS),
        "couriers": wh.read_snapshot("dm_couriers", STORED_COURIERS),
        "products": wh.read_snapshot("dm_products", STORED_PRODUCTS),
    }


def read_settlement(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned("dm_settlement_report", SETTLEMENT_STORED).select(*schemas.SETTLEMENT.fieldNames())


def read_ledger(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned("dm_courier_ledger", LEDGER_STORED).select(*schemas.LEDGER.fieldNames())


def write_settlement(wh: Warehouse, rows: DataFrame, cursor) -> _dt.datetime | None:
    """Replace the settlement dates present in ``rows`` and advance the cursor to the
    latest order time reported (``last_order_ts``)."""
    observed, obs = _observe(rows, batch_max=F.max("last_order_ts"), rows=F.count(F.lit(1)))
    wh.overwrite_partitions(
        "dm_settlement_report", observed.select(*SETTLEMENT_STORED.fieldNames()), ["settlement_date"]
    )
    stats = _observed(obs) or rows.agg(F.max("last_order_ts").alias("batch_max"), F.count(F.lit(1)).alias("rows")).first().asDict()
    if not stats["rows"]:
        return cursor
    new_cursor = advance(cursor, stats["batch_max"])
    wh.write_cursors([Cursor("dm_settlement_report", new_cursor, None, None)])
    return new_cursor


def unsettled_orders(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Orders after the settlement cursor that no stored date holds yet.

    Every stored date knows the latest order folded into it. A run that stopped after
    writing the report and before its cursor is thereby not folded in twice.
    """
    newer = cursor_filter(orders, "order_ts", wh.cursor_ts("dm_settlement_report"))
    stored = wh.read_partitioned("dm_settlement_report", SETTLEMENT_STORED)
    settled = stored.groupBy(F.col("settlement_date").alias("_date")).agg(F.max("last_order_ts").alias("_settled"))
    dated = newer.join(F.broadcast(settled), F.to_date("order_ts") == F.col("_date"), "left")  # one row per calendar day
    return dated.where("_settled is null or order_ts > _settled").drop("_date", "_settled")


def fold_settlement(wh: Warehouse, increment: DataFrame, cursor) -> _dt.datetime | None:
    """Add an increment's six measures to the stored rows of the dates it touches.

    Unmatched increment rows are inserted and stored names are kept. The increment is
    checkpointed once (it is read for its cursor and for the merge), the merged dates
    are checkpointed too, which cuts the read of the table about to be rewritten, and
    then replace their partitions. The cursor advances to the latest order folded in.
    """
    if not wh.exists("dm_settlement_report"):
        return write_settlement(wh, increment, cursor)
    inc = increment.checkpoint(eager=True)
    stats = inc.agg(F.max("last_order_ts").alias("batch_max"), F.count(F.lit(1)).alias("rows")).first()
    if not stats["rows"]:
        return cursor
    # the touched dates are a short list (one per calendar day); filtering on them
    # prunes the stored mart to those partitions
    touched = [r[0] for r in inc.select("settlement_date").distinct().collect()]
    stored = wh.read_partitioned("dm_settlement_report", SETTLEMENT_STORED).where(F.col("settlement_date").isin(touched))
    merged = merge_additive(
        stored.select(*schemas.SETTLEMENT.fieldNames()), inc.select(*schemas.SETTLEMENT.fieldNames()), SETTLEMENT_KEYS, list(schemas.SETTLEMENT_MEASURES)
    )
    times = stored.select("settlement_date", "last_order_ts").unionByName(inc.select("settlement_date", "last_order_ts"))
    latest = times.groupBy("settlement_date").agg(F.max("last_order_ts").alias("last_order_ts"))  # one row per calendar day
    merged = merged.join(F.broadcast(latest), "settlement_date").checkpoint(eager=True)
    wh.overwrite_partitions("dm_settlement_report", merged.select(*SETTLEMENT_STORED.fieldNames()), ["settlement_date"])
    new_cursor = advance(cursor, stats["batch_max"])
    wh.write_cursors([Cursor("dm_settlement_report", new_cursor, None, None)])
    return new_cursor


def refresh_ledger_month(wh: Warehouse, month_rows: DataFrame, now: _dt.datetime | None = None) -> None:
    """Upsert one or more months of computed ledger rows into the stored ledger.

    The seven measures are replaced and a stored courier name is kept. Only the months
    present are rewritten, so repeating a refresh changes nothing.
    """
    computed = month_rows.select(*schemas.LEDGER.fieldNames())
    if wh.exists("dm_courier_ledger"):
        # the refreshed months are a short list; filtering on them prunes the stored ledger
        months = [
            r[0] * 100 + r[1]
            for r in month_rows.select("settlement_year", "settlement_month").distinct().collect()
            if r[0] is not None
        ]
        month_key = F.col("settlement_year") * 100 + F.col("settlement_month")
        stored = read_ledger(wh).where(month_key.isin(months))
        merged = merge_upsert(stored, computed, LEDGER_KEYS, list(schemas.LEDGER_MEASURES)).checkpoint(eager=True)
    else:
        merged = computed
    wh.overwrite_partitions(
        "dm_courier_ledger", merged.select(*LEDGER_STORED.fieldNames()), ["settlement_year", "settlement_month"]
    )
    run_time = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    wh.write_cursors([Cursor("dm_courier_ledger", run_time, None, None)])
