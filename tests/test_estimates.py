"""Approximate reports against brute-force exact answers."""

import math
import os

from pyspark.sql import functions as F

from larder.plans import marts, reports
from larder.plans.model import build_model
from larder.sources.staging import read_staging


def test_distinct_users_within_five_percent(spark, data_dir):
    m = build_model(read_staging(spark, os.path.join(data_dir, "sf0.01")))
    est = {(r[0], r[1], r[2]): r[3] for r in reports.approx_distinct_users_per_restaurant_month(m.orders).collect()}
    closed = marts.closed_orders(m.orders)
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in closed.groupBy("restaurant_id", F.year("order_ts"), F.month("order_ts"))
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_quantiles_rank_within_one_percent(spark, data_dir):
    m = build_model(read_staging(spark, os.path.join(data_dir, "sf0.01")))
    got = {(r["year"], r["month"]): r for r in reports.approx_order_value_quantiles(m.sales, m.orders).collect()}
    totals = reports.closed_sales(m.sales, m.orders).groupBy("order_key", "year", "month").agg(F.sum("total_sum").alias("t"))
    by_month = {}
    for r in totals.collect():
        by_month.setdefault((r["year"], r["month"]), []).append(float(r["t"]))
    assert set(got) == set(by_month)
    for key, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[key]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            value = got[key][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (key, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (key, col)
