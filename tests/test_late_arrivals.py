"""Statements and payouts on the hand-worked example, with arrival times made up for the test."""

import datetime as dt
from decimal import Decimal as D

from larder import schemas
from larder.plans import insights, late_arrivals
from larder.plans.model import build_model
from tests import golden


def test_an_event_after_the_issue_changes_the_statement(spark):
    model = build_model(golden.build(spark))
    # o2's only event comes a day late; o4's comes in the last microsecond before the issue
    arrivals = spark.createDataFrame(
        [(2, golden.ts("2024-04-02 00:00:00")), (4, golden.ts("2024-04-02 23:59:59.999999"))], schemas.EVENT_ARRIVALS
    )
    rows = late_arrivals.settlement_statement_reissue(model, arrivals).collect()
    assert [(r.restaurant_id, r.settlement_date, r.old_orders_count, r.new_orders_count) for r in rows] == [("r1", dt.date(2024, 4, 1), 1, 2)]
    assert (rows[0].old_orders_total_sum, rows[0].new_orders_total_sum) == (D("250.50"), D("350.50"))


def test_a_statement_never_issued_has_null_old_measures(spark):
    model = build_model(golden.build(spark))
    arrivals = spark.createDataFrame([(4, golden.ts("2024-04-05 00:00:00"))], schemas.EVENT_ARRIVALS)
    (row,) = late_arrivals.settlement_statement_reissue(model, arrivals).collect()
    assert (row.restaurant_id, row.old_orders_count, row.old_restaurant_reward_sum, row.new_orders_count) == ("r2", None, None, 1)


def test_a_delivery_after_the_payment_is_owed(spark):
    model = build_model(golden.build(spark))
    none = spark.createDataFrame([], schemas.EVENT_ARRIVALS)
    # d4 is staged after April was paid; of d5's two records the first was in time
    rows = [(1, "d4", golden.ts("2024-05-01 00:00:00")), (2, "d5", golden.ts("2024-04-02 15:00:00")), (3, "d5", golden.ts("2024-05-09 00:00:00"))]
    arrivals = spark.createDataFrame(rows, schemas.DELIVERY_ARRIVALS)
    owed = late_arrivals.courier_payout_arrears(model, arrivals, none).collect()
    assert [(r.courier_id, r.paid_reward_sum, r.due_reward_sum, r.difference) for r in owed] == [("c2", None, D("395.0000"), D("395.0000"))]


def test_product_pairs_and_lift(spark):
    model = build_model(golden.build(spark))
    (pair,) = insights.products_bought_together(insights.baskets(model.sales, model.orders)).collect()
    assert tuple(pair) == ("r1", "p1", "p2", 1, 2, 1, 1.0)  # p1 is in both orders of r1, p2 in one
