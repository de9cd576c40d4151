"""Spending uses up the oldest bonuses first."""

import datetime as dt
import json

from larder import schemas
from larder.plans import reports
from tests.golden import ts


def test_unspent_bonuses_by_month(spark):
    # made-up users: a spends before and after grants, b takes a grant back, c spends more than was granted
    moves = [
        ("a", "2024-01-05", 0, 30), ("a", "2024-02-05", 100, 0), ("a", "2024-03-05", 50, 0), ("a", "2024-04-05", 40, 90),
        ("b", "2024-01-31", 10, None), ("b", "2024-02-01", -4, -3),
        ("c", "2024-01-01", 5, 9), (None, "2024-01-01", 7, 0), ("d", "2024-01-01", 0, 1),
    ]
    rows = []
    for n, (user, day, grant, payment) in enumerate(moves):
        payload = {"user_id": user, "order_id": "o", "product_payments": [{"product_id": "p", "bonus_grant": grant, "bonus_payment": payment}]}
        rows += [(n * 2 + copy, ts(f"{day} 10:00:00"), schemas.BONUS_TRANSACTION, json.dumps(payload)) for copy in (0, 1)]
    got = reports.bonus_liability_ageing(spark.createDataFrame(rows, schemas.EVENTS_ENVELOPE)).collect()
    month = lambda number: dt.date(2024, number, 1)
    assert sorted((r.user_id, r.grant_month, int(r.granted), int(r.unspent)) for r in got) == [
        ("a", month(2), 100, 0), ("a", month(3), 50, 30), ("a", month(4), 40, 40),
        ("b", month(1), 10, 6), ("b", month(2), 3, 3),
        ("c", month(1), 5, 0),
    ]
