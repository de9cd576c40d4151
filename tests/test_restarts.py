"""Runs that stop half way, repeated runs, and numbers that can't be read."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.config import fresh_warehouse_root
from larder.jobs import run_warehouse_refresh
from larder.plans import shred
from larder.plans.catchup import daily_catchup_settlement
from larder.plans.model import build_model
from larder.sources.store import Warehouse
from tests import golden

TABLES = ["dm_settlement_report", "dm_orders", "fct_product_sales", "fct_deliveries", "retry_orders", "retry_sales", "retry_deliveries", "quarantine"]


def _contents(spark, wh):
    """Rows of every table that counts, without the run names of versions."""
    out = {}
    for table in TABLES:
        df = spark.read.parquet(wh.path(table))
        if "version" in df.columns:
            df = df.where(F.col("version").isin(wh._versions(table))).drop("version")
        out[table] = sorted(str(r) for r in df.select(*sorted(df.columns)).collect())
    return out


@pytest.fixture(scope="module")
def undisturbed(spark):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "undisturbed"))
    run_warehouse_refresh(golden.build(spark), wh)
    return wh, _contents(spark, wh)


def test_a_second_run_changes_no_table(spark, undisturbed):
    wh, before = undisturbed
    run_warehouse_refresh(golden.build(spark), wh)
    assert _contents(spark, wh) == before


@pytest.mark.parametrize("stopped", ["dm_orders", "fct_product_sales", "fct_deliveries", "dm_settlement_report"])
def test_a_run_stopped_before_a_cursor_converges(spark, undisturbed, stopped):
    root = fresh_warehouse_root(spark, "stopped")

    class Stopping(Warehouse):
        def write_cursors(self, cursors):
            if any(c.entity_name == stopped for c in cursors):
                raise KeyboardInterrupt
            super().write_cursors(cursors)

    with pytest.raises(KeyboardInterrupt):
        run_warehouse_refresh(golden.build(spark), Stopping(spark, root))
    wh = Warehouse(spark, root)
    run_warehouse_refresh(golden.build(spark), wh)
    assert _contents(spark, wh) == undisturbed[1]


def test_an_unreadable_number_costs_only_itself(spark):
    # deliberately wrong numbers
    ts = golden.ts("2024-04-01 10:00:00")
    delivery = {"order_id": "o1", "order_ts": "2024-04-01 10:00:00", "delivery_id": "d1", "courier_id": "c1", "rate": 5, "sum": 1, "tip_sum": "abc"}
    row = shred.deliveries(spark.createDataFrame([(ts, json.dumps(delivery)), (ts, '{"a": ')], schemas.DELIVERIES_ENVELOPE)).where("valid").collect()
    assert [(r.delivery_id, r.rate, r.tip_sum) for r in row] == [("d1", 5, None)]

    menu = [{"_id": "p1", "name": "A", "price": "n/a", "category": "x"}, {"_id": "p2", "name": "B", "price": 2.5, "category": "x"}]
    restaurant = json.dumps({"_id": "r1", "name": "R", "update_ts": "2024-04-01 10:00:00", "menu": menu})
    items = shred.menu_items(shred.restaurants(spark.createDataFrame([(1, "r1", restaurant, ts)], schemas.ENVELOPE))).collect()
    assert sorted((r.product_id, r.price is None) for r in items) == [("p1", True), ("p2", False)]

    order = {"_id": "o1", "cost": "n/a", "final_status": "CLOSED", "update_ts": "2024-04-01 10:00:00", "restaurant": {"id": "r1"}, "user": {"id": "u1"}}
    orders = shred.orders(spark.createDataFrame([(1, "o1", json.dumps(order), ts)], schemas.ENVELOPE)).where("valid").collect()
    assert [(r.order_key, r.final_status) for r in orders] == [("o1", "CLOSED")]

    lines = [{"product_id": p, "price": x, "quantity": 1, "product_cost": 1, "bonus_payment": 0, "bonus_grant": 0} for p, x in (("p1", "?"), ("p2", 3))]
    event = json.dumps({"user_id": "u1", "order_id": "o1", "product_payments": lines})
    sold = shred.bonus_lines(spark.createDataFrame([(1, ts, schemas.BONUS_TRANSACTION, event)], schemas.EVENTS_ENVELOPE)).collect()
    assert sorted((r.product_id, r.price is None) for r in sold) == [("p1", True), ("p2", False)]


def _order(number, key, final, staged):
    payload = {"_id": key, "cost": 10, "date": final, "final_status": "CLOSED", "update_ts": final, "restaurant": {"id": "r1"}, "user": {"id": "u1"}}
    return number, key, json.dumps(payload), golden.ts(staged)


def _sale(number, key, at):
    line = {"product_id": "p1", "price": 10, "quantity": 1, "product_cost": 10, "bonus_payment": 0, "bonus_grant": 0}
    return number, golden.ts(at), schemas.BONUS_TRANSACTION, json.dumps({"user_id": "u1", "order_id": key, "product_payments": [line]})


def test_catchup_equals_real_daily_runs(spark):
    # made up: a late order (b), a late sale (c), a sale before its order (d), orders on time, and two
    # sales that wait (g, h), of which the later one is loaded first and moves the cursor past the other
    orders = [
        _order(1, "a", "2024-04-01 10:00:00", "2024-04-01 10:05:00"),
        _order(2, "b", "2024-04-01 09:00:00", "2024-04-02 09:00:00"),
        _order(3, "c", "2024-04-01 11:00:00", "2024-04-01 11:05:00"),
        _order(4, "d", "2024-04-02 12:00:00", "2024-04-03 08:00:00"),
        _order(5, "e", "2024-04-02 11:00:00", "2024-04-02 11:05:00"),
        _order(6, "f", "2024-04-03 11:00:00", "2024-04-03 11:05:00"),
        _order(7, "g", "2024-04-05 10:00:00", "2024-04-05 10:05:00"),
        _order(8, "h", "2024-04-04 10:00:00", "2024-04-04 10:05:00"),
    ]
    sales = [_sale(1, "a", "2024-04-01 10:10:00"), _sale(2, "b", "2024-04-01 10:00:00"), _sale(3, "c", "2024-04-02 10:00:00"), _sale(4, "d", "2024-04-02 12:01:00"), _sale(5, "e", "2024-04-02 13:00:00"), _sale(6, "f", "2024-04-03 12:00:00"), _sale(7, "g", "2024-04-03 13:00:00"), _sale(8, "h", "2024-04-03 14:00:00")]
    base = golden.build(spark)
    early = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    stg = replace(
        base,
        users=base.users.withColumn("update_ts", early),
        restaurants=base.restaurants.withColumn("update_ts", early),
        orders=spark.createDataFrame(orders, schemas.ENVELOPE),
        events=spark.createDataFrame(sales, schemas.EVENTS_ENVELOPE),
        deliveries=base.deliveries.limit(0),
    )
    wh = Warehouse(spark, fresh_warehouse_root(spark, "daily"))
    for day in ("2024-04-02", "2024-04-03", "2024-04-04", "2024-04-05", "2024-04-06"):
        until = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
        left = run_warehouse_refresh(replace(stg, orders=stg.orders.where(F.col("update_ts") < until), events=stg.events.where(F.col("event_ts") < until)), wh)
    rows = lambda df: sorted((r.restaurant_id, str(r.settlement_date), r.orders_count, r.orders_total_sum) for r in df.collect())
    assert rows(daily_catchup_settlement(build_model(stg))) == rows(left)
