"""Shards along a Hilbert curve: equal counts, whole content, and files that filters can skip."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from larder.llm.shards import assign_shards, curve_places, write_shards


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for axes, bits in ((1, 4), (2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij")).reshape(axes, -1)
        places = curve_places(cells, bits)
        assert sorted(places) == list(range(cells.shape[1]))
        steps = np.abs(np.diff(cells[:, np.argsort(places)], axis=1))
        assert (steps.sum(axis=0) == 1).all()


def documents(spark, n):
    chosen = random.Random(8)
    rows = [(i, "é" * chosen.randint(0, 500), chosen.choice(["de", "en", None]), f"https://host{chosen.randrange(30):02}", 1) for i in range(n)]
    rows += [(n + i, "the same", "en", "https://host01", 1) for i in range(n // 2)]  # a third of all rows
    rows += [(None, None, None, None, 0), (5, "x", "en", "h", 1), (5, "x", "en", "h", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int").repartition(6)


def test_shards_have_equal_counts_and_every_row_a_slot(spark):
    docs = documents(spark, 400)
    got = assign_shards(docs, shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(map(tuple, docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 8", "crc32(cast(coalesce(text, '') AS binary))").collect()))
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(docs.where("false")).count() == 0
    assert sorted(r.shard for r in assign_shards(docs.limit(3), shards=7).collect()) == [0, 2, 4]


def test_a_filter_on_any_dimension_skips_most_shards(spark, scratch):
    docs = documents(spark, 4000).drop("shard").where("source != 'h'")
    write_shards(docs, f"{scratch}/shards", shards=24)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.drop("shard").exceptAll(docs).count() == 0 and written.count() == docs.count()
    counts = [r["count"] for r in written.groupBy("shard").count().collect()]
    assert len(counts) == 24 and max(counts) - min(counts) <= 1
    ends = written.withColumn("n", F.octet_length("text")).groupBy("shard").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("source", "n") for f in (F.min, F.max))).collect()
    assert sum(r.min_source <= "https://host20" <= r.max_source for r in ends) <= 12
    assert sum(r.min_n <= 700 <= r.max_n for r in ends) <= 12
