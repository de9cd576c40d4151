"""Incremental loads: any time-ordered split into two batches equals one batch."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from larder.config import fresh_warehouse_root
from larder.jobs import run_warehouse_refresh
from larder.operators.cursors import ts_literal
from larder.plans import loads
from larder.sources.store import Warehouse
from tests import golden


def _until(stg, cut):
    c = ts_literal(cut)
    return replace(
        stg,
        users=stg.users.where(F.col("update_ts") <= c),
        restaurants=stg.restaurants.where(F.col("update_ts") <= c),
        orders=stg.orders.where(F.col("update_ts") <= c),
        events=stg.events.where(F.col("event_ts") <= c),
        deliveries=stg.deliveries.where(F.col("order_ts") <= c),
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("cut", ["2024-04-01 12:00:00", "2024-04-01 18:30:00", "2024-04-02 12:30:00"])
def test_two_batches_equal_one(spark, cut):
    stg = golden.build(spark)
    one = Warehouse(spark, fresh_warehouse_root(spark, "test_one_batch"))
    expected = _rows(run_warehouse_refresh(stg, one))
    two = Warehouse(spark, fresh_warehouse_root(spark, "test_two_batches"))
    run_warehouse_refresh(_until(stg, golden.ts(cut)), two)
    assert _rows(run_warehouse_refresh(stg, two)) == expected
    for table, schema in (("fct_product_sales", loads.STORED_SALES), ("fct_deliveries", loads.STORED_DELIVERIES)):
        a = one.read_appended(table, schema).select("*")
        b = two.read_appended(table, schema).select("*")
        assert _rows(a.drop("event_id", "event_ts", "staged_order_ts")) == _rows(b.drop("event_id", "event_ts", "staged_order_ts"))
    # cursors never move back and a replay changes nothing
    before = {e: two.cursor_ts(e) for e in ("dm_users", "dm_orders", "fct_product_sales", "dm_settlement_report")}
    assert _rows(run_warehouse_refresh(stg, two)) == expected
    for entity, value in before.items():
        assert two.cursor_ts(entity) == value
