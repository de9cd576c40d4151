"""Registered jobs against independent DuckDB statements, on the small and the odd tables."""

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from larder import jobs
from larder.plans import duckdb_sql as sql

STAGED = ["ordersystem_users", "ordersystem_restaurants", "ordersystem_orders", "bonussystem_events", "couriers", "deliveries", "wf_settings",
          "bonussystem_event_arrivals", "delivery_arrivals"]

# Every job with a DuckDB statement; job functions carry the query's name.
ALL_CASES = sorted(sql.ORACLE_SQL)
# Core tables and marts, also checked on the tables with nulls, copies and repeated keys.
ODD_CASES = [
    "dim_users", "dim_restaurants", "dim_products", "dim_couriers", "dim_timestamps", "dim_orders",
    "fact_product_sales", "fact_deliveries", "mart_restaurant_settlement", "mart_courier_ledger",
    "unmatched_orders", "unmatched_sales", "unmatched_deliveries", "staging_duplicates_report",
    "user_bonus_balance", "product_price_history", "stage_couriers", "fact_deliveries_incremental",
    "restaurant_category_sales_month", "sales_menu_price_audit", "restaurant_stage_times_month",
    "settlement_statement_reissue", "courier_payout_arrears", "facts_retry_daily", "feed_ingestion_catchup",
    "settlement_journal", "stream_menu_history", "bonus_liability_ageing",
]


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    return v


def rows_equal(df, con, statement):
    cols = df.columns
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    cur = con.execute(statement)
    names = [d[0] for d in cur.description]
    want = collections.Counter(tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in cur.fetchall())
    return got == want, got - want, want - got


def _check(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in STAGED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    same, extra, missing = rows_equal(getattr(jobs, name)(spark, root), con, sql.ORACLE_SQL[name])
    assert same, f"only in Spark: {list(extra.items())[:3]}; only in DuckDB: {list(missing.items())[:3]}"


@pytest.mark.parametrize("name", ALL_CASES)
def test_job_matches_duckdb(spark, data_dir, name):
    _check(spark, data_dir, "sf0.001", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_duckdb_on_odd_rows(spark, data_dir, name):
    _check(spark, data_dir, "odd", name)
