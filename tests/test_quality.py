"""Staging validation and duplicate measurement on rows built in the test.

Every payload here is made up; several are deliberately broken.
"""

import datetime as dt
import json

from larder import schemas
from larder.plans import quality
from larder.sources.staging import Staging

T0 = dt.datetime(2024, 4, 1, 12, 0, 0)


def _staging(spark):
    users = [(1, "u1", json.dumps({"_id": "u1", "name": "A"}), T0), (2, "u2", json.dumps({"name": "no id"}), T0)]
    restaurants = [
        (1, "r1", json.dumps({"_id": "r1", "menu": [{"_id": "p1", "price": 10}, {"_id": "p2", "price": "x"}]}), T0),
        (2, "r2", json.dumps({"_id": "r2", "menu": [{"_id": "p3", "price": "12"}]}), T0),
    ]
    orders = [
        (1, "o1", json.dumps({"_id": "o1", "cost": 5, "order_items": [{"id": "p1", "quantity": "two"}]}), T0),
        (2, "o2", json.dumps({"_id": "o2", "cost": 5.5, "order_items": [{"id": "p1", "quantity": "2"}]}), T0),
        (3, "o3", "[1, 2]", T0),
    ]
    events = [
        (1, T0, "bonus_transaction", json.dumps({"user_id": "u1", "product_payments": []})),
        (2, T0, "user_rank", json.dumps({"rank_id": 1})),
        (3, T0, "user_balance_change", json.dumps({"user_id": "u1", "balance_delta": "lots"})),
        (4, T0, "bonus_transaction", json.dumps({"user_id": "u1", "order_id": "o2", "product_payments": []})),
        (5, T0, "bonus_transaction", json.dumps({"user_id": "u1", "order_id": "o2", "product_payments": []})),
    ]
    couriers = [(1, "c1", json.dumps({"_id": "c1", "name": "C"})), (2, "c1", json.dumps({"_id": "c1", "name": "C "}))]
    deliveries = [
        (T0, json.dumps({"delivery_id": "d1", "rate": "4"})),
        (T0, json.dumps({"delivery_id": "d2", "rate": "abc"})),
        (T0, json.dumps({"delivery_id": "d3", "rate": 4.5, "tip_sum": None})),
        (T0, json.dumps({"rate": 5})),
        (T0, '{"delivery_id": "d5", "rate": '),
        (T0, '{"delivery_id": "d5", "rate": '),
    ]
    return Staging(
        users=spark.createDataFrame(users, schemas.ENVELOPE),
        restaurants=spark.createDataFrame(restaurants, schemas.ENVELOPE),
        orders=spark.createDataFrame(orders, schemas.ENVELOPE),
        events=spark.createDataFrame(events, schemas.EVENTS_ENVELOPE),
        couriers=spark.createDataFrame(couriers, schemas.COURIERS_ENVELOPE),
        deliveries=spark.createDataFrame(deliveries, schemas.DELIVERIES_ENVELOPE),
        wf_settings=spark.createDataFrame([], schemas.WF_SETTINGS),
    )


def test_validation_counts_first_problem_per_row(spark):
    report = {
        (r["table_name"], r["problem"]): r["row_count"]
        for r in quality.validation_report(quality.failing_rows(_staging(spark))).collect()
    }
    assert report == {
        ("ordersystem_users", "missing_key"): 1,
        ("ordersystem_restaurants", "bad_number"): 1,
        ("ordersystem_orders", "bad_number"): 1,
        ("ordersystem_orders", "invalid_json"): 1,
        ("bonussystem_events", "missing_key"): 2,
        ("bonussystem_events", "bad_number"): 1,
        ("deliveries", "bad_number"): 1,
        ("deliveries", "missing_key"): 1,
        ("deliveries", "invalid_json"): 2,
    }


def test_duplicates_report(spark):
    rows = {r["table_name"]: r for r in quality.staging_duplicates_report(_staging(spark)).collect()}
    assert (rows["deliveries"]["total_rows"], rows["deliveries"]["distinct_payloads"], rows["deliveries"]["extra_copies"]) == (6, 5, 1)
    assert rows["couriers"]["versioned_keys"] == 1
    assert rows["bonussystem_events"]["extra_copies"] == 1
    assert rows["bonussystem_events"]["versioned_keys"] == 0
