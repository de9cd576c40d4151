"""A small hand-worked warehouse: staged rows built in the test, with expected marts.

All names, ids and amounts are made up for the tests. Besides the worked example the
staging holds odd rows: a truncated payload, a rate given as text, a NULL tip, an
exact re-sent copy of a delivery and of a bonus event, and an order that never closes.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from larder import schemas
from larder.sources.staging import Staging


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _env(rows):
    return [(i, key, json.dumps(p, ensure_ascii=False), ts(t)) for i, (key, p, t) in enumerate(rows, start=1)]


# (order, restaurant, status, update_ts, lines [(product, quantity, paid, granted)], courier, rate, tip)
ORDERS = [
    ("o1", "r1", "CLOSED", "2024-04-01 10:00:00", [("p1", 2, 20, 10), ("p2", 1, 0, 2.5)], "c1", 5, 10),
    ("o2", "r1", "CLOSED", "2024-04-01 18:00:00", [("p1", 1, 0, 5)], "c1", 4, 0),
    ("o3", "r1", "CANCELLED", "2024-04-01 19:00:00", [("p1", 1, 0, 0)], "c1", 1, 99),
    ("o4", "r2", "CLOSED", "2024-04-02 12:00:00", [("p3", 3, 500, 150)], "c2", 5, 100),
    ("o5", "r2", "CLOSED", "2024-04-02 13:00:00", [], "c3", 3, 20),
    ("o6", "r2", "OPEN", "2024-04-02 14:00:00", [], "c3", 5, 5),
]
PRICES = {"p1": 100.00, "p2": 50.50, "p3": 1000.00}


def build(spark: SparkSession) -> Staging:
    users = _env([("u1", {"_id": "u1", "name": "Анна", "login": "anna"}, "2024-03-01 00:00:00")])
    restaurants = _env(
        [
            (
                "r1",
                {
                    "_id": "r1",
                    "name": "Пельменная",
                    "update_ts": "2024-03-01 00:00:00",
                    "menu": [
                        {"_id": "p1", "name": "Soup", "price": 100.00, "category": "soup"},
                        {"_id": "p2", "name": "Tea", "price": 50.50, "category": "drink"},
                    ],
                },
                "2024-03-01 00:00:05",
            ),
            (
                "r2",
                {
                    "_id": "r2",
                    "name": "Grill",
                    "update_ts": "2024-03-01 00:00:00",
                    "menu": [{"_id": "p3", "name": "Steak", "price": 1000, "category": "meat"}],
                },
                "2024-03-01 00:00:06",
            ),
        ]
    )
    order_rows, events, deliveries = [], [], []
    for n, (o, r, status, t, lines, courier, rate, tip) in enumerate(ORDERS):
        payload = {
            "_id": o,
            "final_status": status,
            "update_ts": t,
            "date": t,
            "cost": sum(PRICES[p] * q for p, q, _, _ in lines),
            "user": {"id": "u1"},
            "restaurant": {"id": r},
            "order_items": [],
        }
        order_rows.append((o, payload, t))
        if lines:
            pp = [
                {"product_id": p, "price": PRICES[p], "quantity": q, "product_cost": PRICES[p] * q,
                 "bonus_payment": paid, "bonus_grant": granted}
                for p, q, paid, granted in lines
            ]
            events.append((n + 1, ts(t), "bonus_transaction", json.dumps({"user_id": "u1", "order_id": o, "product_payments": pp})))
        d = {"delivery_id": f"d{n + 1}", "order_id": o, "courier_id": courier, "order_ts": t, "rate": rate, "tip_sum": tip}
        deliveries.append((ts(t), json.dumps(d)))
    # odd rows
    events.append((100, ts(ORDERS[0][3]), "bonus_transaction", events[0][3]))  # re-sent copy of o1's event
    events.append((101, ts("2024-04-01 11:00:00"), "user_rank", json.dumps({"user_id": "u1", "rank_id": 1})))
    deliveries.append(deliveries[0])  # exact copy of d1
    deliveries.append((ts("2024-04-03 00:00:00"), '{"delivery_id": "d9", "order_id": "o1", "rate": '))  # truncated
    deliveries.append(
        (ts("2024-04-02 12:00:00"), json.dumps({"delivery_id": "d7", "order_id": "o4", "courier_id": "c9", "order_ts": "2024-04-02 12:00:00", "rate": "4", "tip_sum": None}))
    )
    couriers = [(1, "c1", json.dumps({"_id": "c1", "name": "Courier 1"})),
                (2, "c2", json.dumps({"_id": "c2", "name": "Courier 2"})),
                (3, "c3", json.dumps({"_id": "c3", "name": "Courier 3"})),
                (4, "c1", json.dumps({"_id": "c1", "name": "Courier 1 "}))]
    settings = [("dm_settlement_report", ts("2024-04-01 12:00:00"), None)]
    return Staging(
        users=spark.createDataFrame(users, schemas.ENVELOPE),
        restaurants=spark.createDataFrame(restaurants, schemas.ENVELOPE),
        orders=spark.createDataFrame(_env(order_rows), schemas.ENVELOPE),
        events=spark.createDataFrame(events, schemas.EVENTS_ENVELOPE),
        couriers=spark.createDataFrame(couriers, schemas.COURIERS_ENVELOPE),
        deliveries=spark.createDataFrame(deliveries, schemas.DELIVERIES_ENVELOPE),
        wf_settings=spark.createDataFrame(settings, schemas.WF_SETTINGS),
    )


D = Decimal
SETTLEMENT = {
    ("r1", dt.date(2024, 4, 1)): (2, D("350.50"), D("20.00"), D("17.50"), D("87.6250"), D("242.8750")),
    ("r2", dt.date(2024, 4, 2)): (1, D("3000.00"), D("500.00"), D("150.00"), D("750.0000"), D("1750.0000")),
}
# courier -> (orders, total, rate_avg, fee, order pay, tips, reward); d7 names an unknown
# courier, so it is kept with a NULL courier and never paid.
LEDGER = {
    "c1": (2, D("350.50"), 4.5, D("87.6250"), D("175.0000"), D("10.00"), D("184.5000")),
    "c2": (1, D("3000.00"), 5.0, D("750.0000"), D("300.0000"), D("100.00"), D("395.0000")),
    "c3": (1, None, 3.0, None, D("100.0000"), D("20.00"), D("119.0000")),
}
