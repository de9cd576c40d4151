"""Checks on staged payloads before they are loaded.

Validation parses each payload as a ``VARIANT`` so it can tell a JSON number from text
and inspect every element of nested arrays without exploding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.json import is_json_object, parse_payload
from larder.plans import shred
from larder.sources.staging import Staging

# Per staged table: payload column, key field(s), top-level number fields, and
# (array field, element number fields). Events choose their key by type.
VALIDATION_RULES = {
    "ordersystem_users": ("object_value", "_id", (), ()),
    "ordersystem_restaurants": ("object_value", "_id", (), (("menu", ("price",)),)),
    "ordersystem_orders": (
        "object_value",
        "_id",
        ("bonus_grant", "bonus_payment", "cost", "payment"),
        (("order_items", ("price", "quantity")),),
    ),
    "bonussystem_events": (
        "event_value",
        None,
        ("balance_delta",),
        (("product_payments", ("price", "quantity", "product_cost", "bonus_payment", "bonus_grant")),),
    ),
    "couriers": ("object_value", "_id", (), ()),
    "deliveries": ("object_value", "delivery_id", ("rate", "sum", "tip_sum"), ()),
}

STAGING_ATTR = {
    "ordersystem_users": "users",
    "ordersystem_restaurants": "restaurants",
    "ordersystem_orders": "orders",
    "bonussystem_events": "events",
    "couriers": "couriers",
    "deliveries": "deliveries",
}


def _number_ok(v: str) -> str:
    """SQL: a variant value that is absent, null, a number, or integer text."""
    t = f"schema_of_variant({v})"
    return (
        f"({v} is null or {t} = 'VOID' or {t} in ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
        f"or {t} like 'DECIMAL%' or ({t} = 'STRING' and trim(cast({v} as string)) rlike '^[+-]?[0-9]+$'))"
    )


def _problem(table: str) -> Column:
    payload, key, numbers, arrays = VALIDATION_RULES[table]
    v = f"try_parse_json({payload})"
    is_object = f"({v} is not null and schema_of_variant({v}) like 'OBJECT%')"
    if key is None:
        key_missing = (
            f"(case when event_type = '{schemas.BONUS_TRANSACTION}' "
            f"then try_variant_get({v}, '$.order_id', 'string') "
            f"else try_variant_get({v}, '$.user_id', 'string') end) is null"
        )
    else:
        key_missing = f"try_variant_get({v}, '$.{key}', 'string') is null"
    checks = [_number_ok(f"try_variant_get({v}, '$.{f}', 'variant')") for f in numbers]
    for array, element_fields in arrays:
        arr = f"try_variant_get({v}, '$.{array}', 'array<variant>')"
        inner = " and ".join(_number_ok(f"try_variant_get(e, '$.{f}', 'variant')") for f in element_fields)
        checks.append(f"coalesce(forall({arr}, e -> {inner}), true)")
    bad_number = "not (" + " and ".join(checks) + ")" if checks else "false"
    return F.expr(
        f"case when not {is_object} then 'invalid_json' "
        f"when {key_missing} then 'missing_key' "
        f"when {bad_number} then 'bad_number' end"
    )


def classify(table: str, env: DataFrame) -> DataFrame:
    """Staged rows with their first problem (NULL when the row passes)."""
    payload = VALIDATION_RULES[table][0]
    return env.select(F.lit(table).alias("table_name"), _problem(table).alias("problem"), F.col(payload).alias("payload"))


def failing_rows(stg: Staging) -> DataFrame:
    """table_name, problem, payload for every staged row that fails validation."""
    out = None
    for table, attr in STAGING_ATTR.items():
        rows = classify(table, getattr(stg, attr)).where("problem is not null")
        out = rows if out is None else out.unionByName(rows)
    return out


def validation_report(failing: DataFrame) -> DataFrame:
    """Rows failing per table and problem."""
    return failing.groupBy("table_name", "problem").agg(F.count(F.lit(1)).alias("row_count"))


def _duplicates(table: str, payloads: DataFrame, keyed: DataFrame) -> DataFrame:
    """One report row from (payload) rows and (key, payload) rows with readable keys."""
    totals = payloads.groupBy("payload").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_payloads")
    )
    versioned = (
        keyed.where("key is not null")
        .groupBy("key", "payload")
        .agg(F.lit(1).alias("one"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("versions"))
        .agg(F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("versioned_keys"))
    )
    null = F.lit(None).cast("long")
    combined = totals.select("total_rows", "distinct_payloads", null.alias("versioned_keys")).unionByName(
        versioned.select(null.alias("total_rows"), null.alias("distinct_payloads"), "versioned_keys")
    )
    one = combined.agg(*[F.max(c).alias(c) for c in ("total_rows", "distinct_payloads", "versioned_keys")])
    return one.select(
        F.lit(table).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("distinct_payloads", F.lit(0)).cast("long").alias("distinct_payloads"),
        (F.coalesce("total_rows", F.lit(0)) - F.coalesce("distinct_payloads", F.lit(0))).cast("long").alias("extra_copies"),
        F.coalesce("versioned_keys", F.lit(0)).cast("long").alias("versioned_keys"),
    )


def staging_duplicates_report(stg: Staging) -> DataFrame:
    """Per staged table: rows, distinct payloads, extra copies and keys with several versions."""
    parts = []
    for table, attr in (
        ("ordersystem_users", "users"),
        ("ordersystem_restaurants", "restaurants"),
        ("ordersystem_orders", "orders"),
    ):
        env = getattr(stg, attr)
        parts.append(
            _duplicates(
                table,
                env.select(F.col("object_value").alias("payload")),
                env.select(F.col("object_id").alias("key"), F.col("object_value").alias("payload")),
            )
        )
    parts.append(
        _duplicates(
            "couriers",
            stg.couriers.select(F.col("object_value").alias("payload")),
            stg.couriers.select(F.col("courier_id").alias("key"), F.col("object_value").alias("payload")),
        )
    )
    deliveries = shred.deliveries(stg.deliveries)
    parts.append(
        _duplicates(
            "deliveries",
            stg.deliveries.select(F.col("object_value").alias("payload")),
            deliveries.where("valid").select(F.col("delivery_id").alias("key"), F.col("object_value").alias("payload")),
        )
    )
    bonus = stg.events.where(F.col("event_type") == schemas.BONUS_TRANSACTION).select(
        "event_value", parse_payload("event_value", schemas.BONUS_EVENT).alias("p")
    )
    parts.append(
        _duplicates(
            "bonussystem_events",
            stg.events.select(F.col("event_value").alias("payload")),
            bonus.where(is_json_object(F.col("p"))).select(
                F.col("p.order_id").alias("key"), F.col("event_value").alias("payload")
            ),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
