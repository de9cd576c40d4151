"""The paged feed source against a file-backed stand-in, and exact positions."""

import json

from pyspark.sql import functions as F
from larder.operators.positions import top_positions, with_positions
from larder.sources.feed import register_feed_source


def _write_feed(path, n_seconds=3, per_second=51):
    # made-up deliveries: 51 records share each second, more than one page of 50
    rows = []
    for s in range(n_seconds):
        for k in range(per_second):
            rows.append({"delivery_id": f"d{s:02d}{k:03d}", "order_ts": f"2024-04-01 10:00:{s:02d}", "rate": 5})
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
    return rows


def test_range_mode_reads_every_record_for_any_partitioning(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    rows = _write_feed(path)
    register_feed_source(spark)
    for parts, page in ((1, 50), (3, 7), (7, 1), (2, 200)):
        df = (
            spark.read.format("larder_feed")
            .option("fetch", "tests.feed_stub:fetch")
            .option("endpoint", str(path))
            .option("from", "2024-04-01 10:00:00")
            .option("to", "2024-04-01 10:00:03")
            .option("partitions", str(parts))
            .option("page_size", str(page))
            .load()
        )
        got = sorted(r["key"] for r in df.collect())
        assert got == sorted(r["delivery_id"] for r in rows)


def test_offset_mode_stripes_pages(spark, tmp_path):
    path = tmp_path / "couriers.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        for i in range(45):
            fh.write(json.dumps({"_id": f"c{i:03d}", "name": f"Courier {i}"}) + "\n")
    register_feed_source(spark)
    df = (
        spark.read.format("larder_feed")
        .option("fetch", "tests.feed_stub:fetch")
        .option("endpoint", str(path))
        .option("kind", "couriers")
        .option("mode", "offset")
        .option("partitions", "2")
        .load()
    )
    assert sorted(r["key"] for r in df.collect()) == [f"c{i:03d}" for i in range(45)]


def test_positions_are_exact_and_distributed(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    pos = {r["k"]: r["position"] for r in with_positions(df, ["k"]).collect()}
    assert pos == {k: k + 1 for k in range(1000)}
    page = top_positions(df, ["k"], 101, 150).collect()
    assert sorted(r["position"] for r in page) == list(range(101, 151))
    assert all(r["position"] == r["k"] + 1 for r in page)


def _feed(reader, path):
    return reader.format("larder_feed").option("fetch", "tests.feed_stub:fetch").option("endpoint", str(path)).option("partitions", "2")


def test_a_condition_on_the_order_time_sets_the_range_of_the_requests(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    _write_feed(path, n_seconds=9)
    register_feed_source(spark)
    ranges = {
        "order_ts >= timestamp_ntz '2024-04-01 10:00:03' AND order_ts < timestamp_ntz '2024-04-01 10:00:05'": ("10:00:03", "10:00:05", 102),
        "order_ts > timestamp_ntz '2024-04-01 10:00:03' AND order_ts <= timestamp_ntz '2024-04-01 10:00:05'": ("10:00:03", "10:00:06", 102),
        "order_ts = timestamp_ntz '2024-04-01 10:00:04' AND key <> 'd04000'": ("10:00:04", "10:00:05", 50),
    }
    for condition, (start, end, rows) in ranges.items():
        asked = tmp_path / "feed.jsonl.asked"
        asked.write_text("")
        assert len(_feed(spark.read, path).load().where(condition).collect()) == rows
        bounds = [line.split(",") for line in asked.read_text().split("\n") if line]
        assert min(b[0] for b in bounds)[11:] == start and max(b[1] for b in bounds)[11:] == end
