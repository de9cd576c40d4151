"""Tables split by a hash of their key: small batches read and rewrite only their own parts."""

import json
import os
import random
from dataclasses import replace

from larder import schemas
from larder.config import fresh_warehouse_root
from larder.operators.parts import PARTS, in_parts_of
from larder.plans import loads
from larder.sources.store import Warehouse
from tests import golden
from tests.test_plans import plan_of


def users(spark, numbers, name, staged):
    rows = [(n, f"u{n}", json.dumps({"_id": f"u{n}", "name": name, "login": None}), golden.ts(staged)) for n in numbers]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def files(wh, table):
    return {os.path.join(folder, f) for folder, _, names in os.walk(wh.path(table)) for f in names if f.endswith(".parquet")}


def test_ten_users_rewrite_at_most_ten_parts(spark):
    stg, wh = golden.build(spark), Warehouse(spark, fresh_warehouse_root(spark, "users"))
    everyone = users(spark, range(500), "Old", "2024-04-01 00:00:00")
    loads.load_dim_users(replace(stg, users=everyone), wh)
    before = files(wh, "dm_users")
    assert len(before) == PARTS  # one file for each small part
    again = everyone.union(users(spark, range(495, 505), "New", "2024-04-02 00:00:00"))
    load = loads.load_dim_users(replace(stg, users=again), wh)
    after = files(wh, "dm_users")
    assert len(after) == PARTS and 1 <= len(after - before) <= 10
    names = {r.user_id: r.user_name for r in load.table.collect()}
    assert names == {f"u{n}": "New" if n >= 495 else "Old" for n in range(505)}
    assert load.changes.count() == 10 and load.cursor.day == 2
    loads.load_dim_users(replace(stg, users=again), wh)
    assert files(wh, "dm_users") == after  # nothing new, nothing written


def test_insert_checks_read_only_the_parts_of_the_batch(spark):
    stg, wh = golden.build(spark), Warehouse(spark, fresh_warehouse_root(spark, "orders"))
    for load in (loads.load_dim_users, loads.load_dim_restaurants, loads.load_dim_orders):
        load(stg, wh)
    stored = wh.read_appended("dm_orders", loads.STORED_ORDERS)
    one = stored.limit(1).checkpoint()
    beside = loads._stored_beside(wh, "dm_orders", loads.STORED_ORDERS, one)
    filters = plan_of(beside.select("order_key")).split("PartitionFilters:")[1].split("\n")[0]
    assert "part#" in filters and f"= {one.first().part}" in filters
    assert {r.order_key for r in beside.collect()} == {r.order_key for r in stored.where(in_parts_of(one)).collect()} >= {one.first().order_key}


def test_a_small_partition_is_one_file_and_a_large_one_several(spark):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "even"))
    rows = spark.range(0, 400_000, 1, 8).selectExpr("uuid() AS text", "int(id % 100 = 0) AS day")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "4m")
    try:
        wh.overwrite_partitions("days", rows, ["day"])
    finally:
        spark.conf.set(size, usual)
    counts = [sum(f"day={day}/" in f for f in files(wh, "days")) for day in (0, 1)]
    assert counts[0] > 1 and counts[1] == 1
