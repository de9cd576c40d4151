"""The hand-worked example through the whole warehouse, in memory and through the loaders."""

from pyspark.sql import functions as F

from larder.config import fresh_warehouse_root
from larder.jobs import run_warehouse_refresh
from larder.plans import reports
from larder.plans.model import build_model
from larder.sources.store import Warehouse
from tests import golden


def _settlement(df):
    return {
        (r["restaurant_id"], r["settlement_date"]): (
            r["orders_count"],
            r["orders_total_sum"],
            r["orders_bonus_payment_sum"],
            r["orders_bonus_granted_sum"],
            r["order_processing_fee"],
            r["restaurant_reward_sum"],
        )
        for r in df.collect()
    }


def test_dimensions_and_facts(spark):
    m = build_model(golden.build(spark))
    assert m.orders.count() == 5  # o6 never reaches a final status
    assert m.timestamps.count() == 5
    assert m.products.count() == 3
    assert m.sales.count() == 5  # the re-sent event adds nothing
    facts = {r["delivery_id"]: r for r in m.deliveries.collect()}
    assert set(facts) == {"d1", "d2", "d3", "d4", "d5", "d6", "d7"}  # copy counted once, truncated row left out
    assert facts["d6"]["order_key"] is None  # OPEN order
    assert facts["d7"]["courier_id"] is None and facts["d7"]["rate"] == 4 and facts["d7"]["tip_sum"] is None
    couriers = {r["courier_id"]: r["courier_name"] for r in m.couriers.collect()}
    assert couriers["c1"] == "Courier 1 "  # latest load wins, trailing space kept


def test_settlement(spark):
    m = build_model(golden.build(spark))
    assert _settlement(m.settlement) == golden.SETTLEMENT
    for r in m.settlement.collect():
        assert r["order_processing_fee"] + r["restaurant_reward_sum"] + r["orders_bonus_payment_sum"] == r["orders_total_sum"]


def test_ledger(spark):
    m = build_model(golden.build(spark))
    rows = m.ledger.collect()
    got = {
        r["courier_id"]: (
            r["orders_count"],
            r["orders_total_sum"],
            r["rate_avg"],
            r["order_processing_fee"],
            r["courier_order_sum"],
            r["courier_tips_sum"],
            r["courier_reward_sum"],
        )
        for r in rows
    }
    assert got == golden.LEDGER
    assert {(r["settlement_year"], r["settlement_month"]) for r in rows} == {(2024, 4)}


def test_warehouse_refresh_matches_model_and_replay_changes_nothing(spark):
    stg = golden.build(spark)
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test_refresh"))
    first = _settlement(run_warehouse_refresh(stg, wh))
    assert first == golden.SETTLEMENT
    again = _settlement(run_warehouse_refresh(stg, wh))
    assert again == golden.SETTLEMENT
    quarantined = spark.read.parquet(wh.path("quarantine")).where(F.col("table_name") == "deliveries").count()
    assert quarantined >= 1


def test_reports_on_golden(spark):
    m = build_model(golden.build(spark))
    missing = reports.closed_orders_without_sales(m.orders, m.sales, m.deliveries).collect()
    assert [(r["order_key"], r["delivered"]) for r in missing] == [("o5", True)]
    late = reports.late_sales_missed(m.sales, m.orders, golden.ts("2024-04-01 09:00:00")).collect()
    assert late == []
    tiers = {(r["tier"], r["couriers"], r["floor_paid"]) for r in reports.courier_tier_distribution(m.ledger).collect()}
    assert tiers == {(3, 1, 1), (4, 1, 0), (1, 1, 1)}
