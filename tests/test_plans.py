"""Physical plans: filters reach the scan, scans read only what they need, no Python UDFs."""

import contextlib
import datetime as dt
import io
import os
from dataclasses import replace

from pyspark.sql import functions as F

from larder.config import fresh_warehouse_root
from larder.operators.cursors import cursor_filter
from larder.plans import loads
from larder.plans.model import build_model
from larder.sources import feed
from larder.sources.staging import read_staging
from larder.sources.store import Warehouse
from tests import golden


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cursor_filter_reaches_the_scan(spark, data_dir):
    users = read_staging(spark, os.path.join(data_dir, "sf0.001")).users
    plan = plan_of(cursor_filter(users, "update_ts", dt.datetime(2024, 5, 31, 21, 0, 0)))
    assert "PushedFilters: [IsNotNull(update_ts), GreaterThan(update_ts," in plan


def test_order_cursor_reaches_the_scan_of_typed_orders(spark):
    stg, wh = golden.build(spark), Warehouse(spark, fresh_warehouse_root(spark, "typed"))
    early = replace(stg, orders=stg.orders.where("update_ts <= timestamp_ntz '2024-04-01 18:00:00'"))
    assert loads.type_orders(early, wh).count() == 2
    for _ in range(2):  # the second run adds the rest, a third nothing
        typed = loads.type_orders(stg, wh)
        assert sorted(r.order_key for r in typed.collect()) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    plan = plan_of(cursor_filter(typed, "update_ts", dt.datetime(2024, 4, 1, 12)))
    assert "GreaterThan(update_ts," in plan.split("PushedFilters:")[1].split("\n")[0] and "from_json" not in plan


def test_feed_range_reaches_the_scan(spark, data_dir):
    deliveries = read_staging(spark, os.path.join(data_dir, "sf0.001")).deliveries
    plan = plan_of(feed.feed_range(deliveries, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 8)))
    assert "GreaterThanOrEqual(order_ts," in plan and "LessThan(order_ts," in plan


def test_marts_run_without_python_and_prune_columns(spark, data_dir):
    model = build_model(read_staging(spark, os.path.join(data_dir, "sf0.001")))
    for df in (model.settlement, model.ledger, model.deliveries, model.sales):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    ledger_plan = plan_of(model.ledger)
    # order versions are read without the unused envelope key column
    assert "ReadSchema: struct<id:bigint,object_value:string,update_ts:timestamp_ntz>" in ledger_plan


def test_json_is_parsed_once_per_payload(spark, data_dir):
    model = build_model(read_staging(spark, os.path.join(data_dir, "sf0.001")))
    plan = plan_of(model.orders)
    # the order payload schema (with its items array) appears in exactly one from_json
    assert plan.count("from_json(StructField(_id,StringType,true), StructField(bonus_grant") == 1


def test_stored_sales_are_read_by_committed_version_and_month(spark):
    stg = golden.build(spark)
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test_sales_pruning"))
    for load in (loads.load_dim_users, loads.load_dim_restaurants, loads.load_dim_products, loads.load_dim_orders):
        load(stg, wh)
    loads.load_fact_product_sales(stg, wh)
    stored = wh.read_appended("fct_product_sales", loads.STORED_SALES)
    plan = plan_of(stored.where(F.col("order_month") == F.lit("2024-04-01").cast("date")).select("order_key"))
    assert "PartitionFilters: [isnotnull(version" in plan and "order_month" in plan.split("PartitionFilters:")[1].split("\n")[0]
    assert stored.count() == 5
