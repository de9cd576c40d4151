"""The validity history of menu items, kept current as restaurant versions stream in.

The stored history holds one row for each moment at which an item's name or price changed or
the item left the menu. A new version can only change what happens at its own time and at the
next version's, so a batch compares each of these with the version before it and replaces
just those moments. Older menus are never read again: what an item was at some time follows
from the history itself. That makes the order of arrival irrelevant.

History and version times are split by a hash of the restaurant, and a batch rewrites only the
parts it touches. Version times are written last, so a batch that stopped half way is merged
again in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.plans import shred
from larder.plans.dimensions import open_end
from larder.sources.store import Warehouse
from larder.streaming.jobs import run_available

PARTS = 32
PART = T.StructField("part", T.IntegerType())
MOMENTS = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("ts", schemas.TS),
        T.StructField("listed", T.BooleanType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", schemas.MONEY),
        PART,
    ]
)
VERSIONS = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("version_ts", schemas.TS),
        T.StructField("update_ts", schemas.TS),
        T.StructField("id", T.LongType()),
        PART,
    ]
)
HISTORY, TIMES = "menu_history", "menu_versions"


def _intervals(moments: DataFrame) -> DataFrame:
    """Stretches in which an item was listed unchanged; ``valid_to`` is NULL while it still is."""
    item = Window.partitionBy("restaurant_id", "product_id").orderBy("ts")
    return moments.withColumn("valid_to", F.lead("ts").over(item)).where("listed").withColumnRenamed("ts", "valid_from")


def _new_versions(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Versions of a batch that are new, or win over the stored one of the same time."""
    stored = known.select("restaurant_id", "version_ts", F.struct("update_ts", "id").alias("held"))
    joined = batch.join(stored, ["restaurant_id", "version_ts"], "left")
    return joined.where(F.col("held").isNull() | (F.struct("update_ts", "id") > F.col("held"))).drop("held")


def changed_moments(fresh: DataFrame, versions: DataFrame, moments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The version times that new versions bear on, and what changes at them.

    ``fresh`` are new versions with their menus, ``versions`` all version times of their
    restaurants with a flag ``fresh``, ``moments`` the stored history of these restaurants.
    """
    line = Window.partitionBy("restaurant_id").orderBy("version_ts")
    linked = versions.select("restaurant_id", "version_ts", "fresh", F.lag("version_ts").over(line).alias("before"), F.lag("fresh").over(line).alias("fresh_before"))
    affected = linked.where(F.col("fresh") | F.col("fresh_before"))
    listed = shred.menu_items(fresh.withColumn("valid", F.lit(True))).where("product_id is not null")
    menus = earliest_per_key(listed, ["restaurant_id", "version_ts", "product_id"], ["position"], ["product_name", "price"])
    # menus of older versions beside the new ones, as the history has them
    older = affected.where("not fresh").select("restaurant_id", "version_ts").union(affected.where("not fresh_before").select("restaurant_id", "before"))
    held = _intervals(moments).join(older.distinct(), "restaurant_id").where("version_ts >= valid_from and (valid_to is null or version_ts < valid_to)")
    menus = menus.unionByName(held.select(*menus.columns))
    columns = ["restaurant_id", "version_ts", "product_id"]
    now = affected.select("restaurant_id", "version_ts").join(menus, ["restaurant_id", "version_ts"])
    now = now.select(*columns, F.struct("product_name", "price").alias("now"))
    previous = menus.select("restaurant_id", F.col("version_ts").alias("before"), "product_id", F.struct("product_name", "price").alias("was"))
    previous = affected.select("restaurant_id", "version_ts", "before").join(previous, ["restaurant_id", "before"]).select(*columns, "was")
    changed = now.join(previous, columns, "full").where(~F.col("now").eqNullSafe(F.col("was")))
    changed = changed.select(
        "restaurant_id", "product_id", F.col("version_ts").alias("ts"), F.col("now").isNotNull().alias("listed"), "now.product_name", "now.price"
    )
    return affected.select("restaurant_id", F.col("version_ts").alias("ts")), changed


def merge_menus(wh: Warehouse, batch: DataFrame, parts: int = PARTS) -> None:
    """Merge staged restaurant versions into the stored history; a repeat changes nothing."""
    parsed = shred.restaurants(batch).where("valid and restaurant_id is not null and version_ts is not null")
    batch = latest_per_key(parsed, ["restaurant_id", "version_ts"], ["update_ts", "id"], ["update_ts", "id", "name", "menu"])
    batch = batch.withColumn("part", F.pmod(F.hash("restaurant_id"), F.lit(parts))).checkpoint()
    touched = F.col("part").isin([r.part for r in batch.select("part").distinct().collect()])
    known = wh.read_partitioned(TIMES, VERSIONS).where(touched)
    fresh = _new_versions(batch, known).checkpoint()
    if fresh.isEmpty():
        return
    replaced = fresh.select("restaurant_id", "version_ts")
    kept = known.join(replaced, ["restaurant_id", "version_ts"], "left_anti").withColumn("fresh", F.lit(False))
    versions = kept.unionByName(fresh.select(*VERSIONS.fieldNames(), F.lit(True).alias("fresh"))).checkpoint()
    restaurants = fresh.select("restaurant_id").distinct()
    stored = wh.read_partitioned(HISTORY, MOMENTS).where(touched & F.col("restaurant_id").isNotNull())
    own = lambda rows: rows.join(restaurants, "restaurant_id", "left_semi")
    affected, changed = changed_moments(fresh, own(versions), own(stored))
    changed = changed.withColumn("part", F.pmod(F.hash("restaurant_id"), F.lit(parts)))
    merged = stored.join(affected, ["restaurant_id", "ts"], "left_anti").select(*MOMENTS.fieldNames()).unionByName(changed)
    # only parts with rows are replaced, so each gets a row of no restaurant in case nothing else is left in it
    merged = merged.unionByName(batch.select("part").distinct(), allowMissingColumns=True)
    wh.overwrite_partitions(HISTORY, merged.checkpoint(), ["part"])
    wh.overwrite_partitions(TIMES, versions.drop("fresh"), ["part"])


def menu_history(wh: Warehouse) -> DataFrame:
    """restaurant_id, product_id, valid_from, valid_to, product_name, price, is_current."""
    rows = _intervals(wh.read_partitioned(HISTORY, MOMENTS))
    return rows.select(
        "restaurant_id",
        "product_id",
        "valid_from",
        F.coalesce("valid_to", open_end()).alias("valid_to"),
        "product_name",
        "price",
        F.col("valid_to").isNull().alias("is_current"),
    )


def stream_menu_history(stream: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Merge a stream of staged restaurant versions into the history; returns the history."""
    run_available(stream, lambda batch, batch_id: merge_menus(wh, batch), checkpoint)
    return menu_history(wh)
