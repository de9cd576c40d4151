"""Staged envelope tables: scanning them and wrapping records into envelopes."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas

# Staging table name -> envelope schema.
STAGING_TABLES = {
    "ordersystem_users": schemas.ENVELOPE,
    "ordersystem_restaurants": schemas.ENVELOPE,
    "ordersystem_orders": schemas.ENVELOPE,
    "bonussystem_events": schemas.EVENTS_ENVELOPE,
    "couriers": schemas.COURIERS_ENVELOPE,
    "deliveries": schemas.DELIVERIES_ENVELOPE,
    "wf_settings": schemas.WF_SETTINGS,
    "bonussystem_event_arrivals": schemas.EVENT_ARRIVALS,
    "delivery_arrivals": schemas.DELIVERY_ARRIVALS,
}

# JSON options that keep NULL fields and full microsecond times when re-serialising.
TO_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def scan_staging(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one staged table with its declared schema."""
    return spark.read.schema(STAGING_TABLES[table]).parquet(f"{root.rstrip('/')}/{table}.parquet")


@dataclass(frozen=True)
class Staging:
    """The staged input of one warehouse run."""

    users: DataFrame
    restaurants: DataFrame
    orders: DataFrame
    events: DataFrame
    couriers: DataFrame
    deliveries: DataFrame
    wf_settings: DataFrame

    def map(self, fn) -> "Staging":
        """Apply ``fn(name, df)`` to every table."""
        return replace(self, **{f.name: fn(f.name, getattr(self, f.name)) for f in fields(self)})


def read_staging(spark: SparkSession, root: str) -> Staging:
    """Scan all staged tables under ``root`` (``<root>/<table>.parquet``)."""
    def s(table: str) -> DataFrame:
        return scan_staging(spark, root, table)

    return Staging(
        users=s("ordersystem_users"),
        restaurants=s("ordersystem_restaurants"),
        orders=s("ordersystem_orders"),
        events=s("bonussystem_events"),
        couriers=s("couriers"),
        deliveries=s("deliveries"),
        wf_settings=s("wf_settings"),
    )


def stage_envelope(df: DataFrame, key: str | Column, key_name: str) -> DataFrame:
    """Wrap each record as (key, JSON text of the whole record)."""
    key_col = F.col(key) if isinstance(key, str) else key
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]), TO_JSON_OPTIONS)
    return df.select(key_col.alias(key_name), payload.alias("object_value"))
