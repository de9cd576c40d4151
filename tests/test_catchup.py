"""The daily catch-up and its corrections on the hand-worked example plus one late sale."""

import json
from dataclasses import replace
from decimal import Decimal

from larder import schemas
from larder.plans import reports
from larder.plans.catchup import daily_catchup_settlement
from larder.plans.model import build_model
from tests import golden


def _with_late_sale(spark):
    stg = golden.build(spark)
    # made up: a second line for o2 (settled on 2024-04-01) whose event arrives two days later
    line = {"product_id": "p2", "price": 50.50, "quantity": 1, "product_cost": 50.50, "bonus_payment": 0, "bonus_grant": 0}
    late = spark.createDataFrame(
        [(200, golden.ts("2024-04-03 09:00:00"), "bonus_transaction", json.dumps({"user_id": "u1", "order_id": "o2", "product_payments": [line]}))],
        schemas.EVENTS_ENVELOPE,
    )
    return replace(stg, events=stg.events.unionByName(late))


def test_catchup_skips_the_late_sale_and_corrections_report_it(spark):
    model = build_model(_with_late_sale(spark))
    full = {(r["restaurant_id"], str(r["settlement_date"])): r["orders_total_sum"] for r in model.settlement.collect()}
    assert full[("r1", "2024-04-01")] == Decimal("401.00")
    caught = {(r["restaurant_id"], str(r["settlement_date"])): r["orders_total_sum"] for r in daily_catchup_settlement(model).collect()}
    assert caught == {("r1", "2024-04-01"): Decimal("350.50"), ("r2", "2024-04-02"): Decimal("3000.00")}
    rows = reports.settlement_corrections(daily_catchup_settlement(model), model.settlement).collect()
    assert [(r["restaurant_id"], str(r["settlement_date"]), r["missing_orders"], r["missing_total"]) for r in rows] == [
        ("r1", "2024-04-01", 0, Decimal("50.50"))
    ]
