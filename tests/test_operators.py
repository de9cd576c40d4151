"""Operators on small frames built in the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions.json import int_from_text, is_valid_payload
from larder.functions.keys import surrogate_key
from larder.functions.money import tier_of_rating, tiered_rate
from larder.operators.cursors import advance, cursor_filter, feed_time_settings
from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.operators.merge import change_set, except_changed, merge_additive, merge_insert_absent, merge_upsert


def test_latest_and_earliest_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, 10, "y"), ("a", 2, 5, "z"), ("b", 1, 1, None)], "k string, t int, id int, v string"
    )
    latest = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    earliest = {r["k"]: r["v"] for r in earliest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert latest == {"a": "y", "b": None}
    assert earliest == {"a": "x", "b": None}


def test_merge_upsert_overwrites_listed_columns_even_with_null(spark):
    target = spark.createDataFrame([("u1", "Ann", "ann", "x"), ("u2", "Bob", "bob", "y")], "k string, name string, login string, keep string")
    delta = spark.createDataFrame([("u1", None, "ANN", "changed"), ("u3", "Cy", "cy", "z")], "k string, name string, login string, keep string")
    out = {r["k"]: r for r in merge_upsert(target, delta, ["k"], ["name", "login"], "action").collect()}
    assert (out["u1"]["name"], out["u1"]["login"], out["u1"]["keep"], out["u1"]["action"]) == (None, "ANN", "x", "update")
    assert out["u2"]["action"] is None and out["u2"]["name"] == "Bob"
    assert (out["u3"]["name"], out["u3"]["action"]) == ("Cy", "insert")


def test_merge_insert_absent_keeps_first_write(spark):
    target = spark.createDataFrame([("o1", 1)], "k string, v int")
    delta = spark.createDataFrame([("o1", 2), ("o2", 3)], "k string, v int")
    table, inserted = merge_insert_absent(target, delta, ["k"])
    assert sorted(map(tuple, table.collect())) == [("o1", 1), ("o2", 3)]
    assert [tuple(r) for r in inserted.collect()] == [("o2", 3)]


def test_merge_additive_adds_measures_and_keeps_name(spark):
    schema = "k string, name string, n long, s decimal(18,2)"
    target = spark.createDataFrame([("r1", "Old", 1, Decimal("1.50")), ("r2", "Two", 1, None)], schema)
    delta = spark.createDataFrame([("r1", "New", 2, Decimal("2.25")), ("r2", "Two", 1, Decimal("1.00")), ("r3", "Three", 1, Decimal("3.00"))], schema)
    out = {r["k"]: r for r in merge_additive(target, delta, ["k"], ["n", "s"]).collect()}
    assert (out["r1"]["name"], out["r1"]["n"], out["r1"]["s"]) == ("Old", 3, Decimal("3.75"))
    assert out["r2"]["s"] is None  # NULL propagates
    assert out["r3"]["n"] == 1


def test_change_set_and_except(spark):
    target = spark.createDataFrame([("a", "x"), ("b", None)], "k string, v string")
    incoming = spark.createDataFrame([("a", "x"), ("b", None), ("c", "z"), ("a", "y")], "k string, v string")
    assert sorted(map(tuple, except_changed(incoming, target).collect())) == [("a", "y"), ("c", "z")]
    labels = {r["k"]: r["action"] for r in change_set(target, incoming.where("k != 'a'"), ["k"]).collect()}
    assert labels == {"b": "update", "c": "insert"}


def test_tiers_use_exact_mean(spark):
    # rating sums and counts for means 4, 4.5, 4.9, 4.89997 (489997 / 100000) and no rating
    rows = [(4, 1), (9, 2), (49, 10), (489997, 100000), (None, 0)]
    df = spark.createDataFrame(rows, "s long, c long").withColumn("total", F.lit(Decimal("10000.00")).cast("decimal(18,2)"))
    out = df.select(tier_of_rating(F.col("s"), F.col("c")).alias("t"), tiered_rate(F.col("s"), F.col("c"), F.col("total")).alias("pay")).collect()
    assert [r["t"] for r in out] == [2, 3, 4, 3, 4]
    assert [r["pay"] for r in out] == [Decimal("700.0000"), Decimal("800.0000"), Decimal("1000.0000"), Decimal("800.0000"), Decimal("1000.0000")]


def test_floor_applies_to_null_total(spark):
    df = spark.createDataFrame([(3, 1, None)], "s long, c long, total decimal(18,2)")
    assert df.select(tiered_rate(F.col("s"), F.col("c"), F.col("total"))).first()[0] == Decimal("100.0000")


def test_json_helpers(spark):
    # truncated, non-object and numeric-text payloads made up for the test
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": ',), ("[1]",), (None,)], "v string")
    assert [r[0] for r in df.select(is_valid_payload("v")).collect()] == [True, False, False, False]
    nums = spark.createDataFrame([("4",), (" 7 ",), ("4.5",), ("abc",), (None,)], "v string")
    assert [r[0] for r in nums.select(int_from_text(F.col("v"))).collect()] == [4, 7, None, None, None]


def test_surrogate_key_keeps_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]


def test_cursor_rules(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0),), (dt.datetime(2024, 1, 1, 0, 0, 1),)], "t timestamp_ntz")
    assert cursor_filter(df, "t", None).count() == 2
    assert cursor_filter(df, "t", dt.datetime(2024, 1, 1)).count() == 1  # a row exactly at the cursor is excluded
    assert advance(dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1)) == dt.datetime(2024, 2, 1)
    assert advance(dt.datetime(2024, 2, 1), None) == dt.datetime(2024, 2, 1)
    assert feed_time_settings(dt.datetime(2024, 5, 31, 20, 59, 59)) == {
        "last_order_ts": "2024-05-31 20:59:59",
        "next_load_ts": "2024-05-31 21:00:00",
    }


def test_courier_name_changes_pairs_each_load_with_the_one_before(spark):
    from larder.plans import reports

    # made-up courier loads: renames, a reload with the same name, a NULL name and a trailing space
    rows = [(1, "c1", True, "A"), (2, "c1", True, "A"), (3, "c1", True, "A "), (4, "c2", True, None),
            (5, "c1", True, None), (6, "c2", True, None), (7, "c2", True, "B"), (8, "c3", False, "X")]
    df = spark.createDataFrame(rows, "id long, courier_id string, valid boolean, name string").repartition(3)
    got = sorted(tuple(r) for r in reports.courier_name_changes(df).collect())
    assert got == [("c1", 3, "A", "A "), ("c1", 5, "A ", None), ("c2", 7, None, "B")]


def test_envelope_round_trip_keeps_payloads(spark):
    import json

    from larder import schemas
    from larder.functions.json import parse_payload
    from larder.sources.staging import stage_envelope

    # made-up delivery records, one with nulls and Cyrillic text
    records = spark.createDataFrame(
        [("d1", "o1", "2024-04-01 10:00:00", 5, Decimal("260.50"), "ул. Садовая"), ("d2", None, "2024-04-01 11:00:00", None, None, None)],
        "delivery_id string, order_id string, order_ts string, rate int, tip_sum decimal(14,2), address string",
    )
    staged = stage_envelope(records, "delivery_id", "key").collect()
    back = {r["key"]: json.loads(r["object_value"]) for r in staged}
    assert back["d1"] == {"delivery_id": "d1", "order_id": "o1", "order_ts": "2024-04-01 10:00:00", "rate": 5, "tip_sum": 260.5, "address": "ул. Садовая"}
    assert back["d2"]["order_id"] is None and "rate" in back["d2"]
    parsed = spark.createDataFrame([(r["object_value"],) for r in staged], "v string").select(
        parse_payload("v", schemas.DELIVERY).alias("p")
    )
    assert sorted(r["p"]["tip_sum"] for r in parsed.collect() if r["p"]["tip_sum"] is not None) == [Decimal("260.50")]


def test_time_shift_format(spark):
    from larder.functions.time import date_bucket, date_parts, time_shift_format

    df = spark.createDataFrame([(dt.datetime(2024, 5, 31, 23, 59, 59, 500000),)], "t timestamp_ntz")
    year, month = date_parts(F.col("t"))
    row = df.select(
        time_shift_format(F.col("t"), seconds=1).alias("s"),
        time_shift_format(F.col("t"), days=1).alias("d"),
        date_bucket(F.col("t")).alias("b"),
        year.alias("y"),
        month.alias("m"),
    ).first()
    assert (row["s"], row["d"], str(row["b"]), row["y"], row["m"]) == ("2024-06-01 00:00:00", "2024-06-01 23:59:59", "2024-05-31", 2024, 5)
