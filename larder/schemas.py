"""Schemas of staged envelopes, JSON payloads and warehouse tables.

Payload schemas list only the fields the warehouse reads. Integers that may arrive as
text (a delivery ``rate`` of ``"4"``) are parsed as strings and cast afterwards; money is
parsed straight into ``decimal(14,2)`` so it never passes through a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
TOTAL = T.DecimalType(18, 2)
SHARE = T.DecimalType(20, 4)
TS = T.TimestampNTZType()

# Far-future end of validity written to dimension rows that are still current.
OPEN_END = "2099-12-31 00:00:00"

# Final order statuses that enter the order dimension.
FINAL_STATUSES = ("CLOSED", "CANCELLED")
CLOSED = "CLOSED"
# Statuses an order passes through, in order.
STAGES = ("OPEN", "COOKING", "DELIVERING", CLOSED)
BONUS_TRANSACTION = "bonus_transaction"


def _s(name: str, dtype: T.DataType = T.StringType()) -> T.StructField:
    return T.StructField(name, dtype, True)


# Envelope tables as staged.
ENVELOPE = T.StructType([_s("id", T.LongType()), _s("object_id"), _s("object_value"), _s("update_ts", TS)])
EVENTS_ENVELOPE = T.StructType(
    [_s("id", T.LongType()), _s("event_ts", TS), _s("event_type"), _s("event_value")]
)
COURIERS_ENVELOPE = T.StructType([_s("id", T.LongType()), _s("courier_id"), _s("object_value")])
DELIVERIES_ENVELOPE = T.StructType([_s("order_ts", TS), _s("object_value")])
# When records reached staging, where that is logged.
EVENT_ARRIVALS = T.StructType([_s("event_id", T.LongType()), _s("staged_ts", TS)])
DELIVERY_ARRIVALS = T.StructType([_s("id", T.LongType()), _s("delivery_id"), _s("staged_ts", TS)])
WF_SETTINGS = T.StructType([_s("entity_name"), _s("update_ts", TS), _s("settings")])

# Payloads.
USER = T.StructType([_s("_id"), _s("name"), _s("login")])

MENU_ITEM = T.StructType([_s("_id"), _s("name"), _s("price", MONEY), _s("category")])
RESTAURANT = T.StructType([_s("_id"), _s("name"), _s("update_ts"), _s("menu", T.ArrayType(MENU_ITEM))])

ORDER_ITEM = T.StructType([_s("id"), _s("name"), _s("price", MONEY), _s("quantity")])
ORDER = T.StructType(
    [
        _s("_id"),
        _s("bonus_grant", MONEY),
        _s("bonus_payment", MONEY),
        _s("cost", MONEY),
        _s("date"),
        _s("final_status"),
        _s("order_items", T.ArrayType(ORDER_ITEM)),
        _s("payment", MONEY),
        _s("restaurant", T.StructType([_s("id")])),
        _s("update_ts"),
        _s("user", T.StructType([_s("id")])),
    ]
)

PRODUCT_PAYMENT = T.StructType(
    [
        _s("product_id"),
        _s("product_name"),
        _s("price", MONEY),
        _s("quantity"),
        _s("product_cost", MONEY),
        _s("bonus_payment", MONEY),
        _s("bonus_grant", MONEY),
    ]
)
BONUS_EVENT = T.StructType(
    [_s("user_id"), _s("order_id"), _s("order_date"), _s("product_payments", T.ArrayType(PRODUCT_PAYMENT))]
)

# Narrow variants: parse only what a consumer reads (a parse behind a generator is not
# pruned by the optimizer, so unread arrays would still be decoded).
ORDER_HEADER = T.StructType([f for f in ORDER.fields if f.name != "order_items"])
STATUS_ENTRY = T.StructType([_s("status"), _s("dttm")])
ORDER_WITH_STATUSES = T.StructType([*ORDER_HEADER.fields, _s("statuses", T.ArrayType(STATUS_ENTRY))])
RESTAURANT_HEADER = T.StructType([f for f in RESTAURANT.fields if f.name != "menu"])

COURIER = T.StructType([_s("_id"), _s("name")])

# Delivery records also carry address, delivery_ts and sum, which nothing reads.
DELIVERY = T.StructType(
    [
        _s("order_id"),
        _s("order_ts"),
        _s("delivery_id"),
        _s("courier_id"),
        _s("rate"),
        _s("tip_sum", MONEY),
    ]
)

# Warehouse tables, with natural keys. Stored dimensions also carry a surrogate ``id``.
DIM_USERS = T.StructType([_s("user_id"), _s("user_name"), _s("user_login")])
DIM_RESTAURANTS = T.StructType(
    [_s("restaurant_id"), _s("restaurant_name"), _s("active_from", TS), _s("active_to", TS)]
)
DIM_TIMESTAMPS = T.StructType([_s("ts", TS), _s("year", T.IntegerType()), _s("month", T.IntegerType()), _s("date", T.DateType())])
DIM_COURIERS = T.StructType([_s("courier_id"), _s("courier_name")])
DIM_PRODUCTS = T.StructType(
    [
        _s("restaurant_id"),
        _s("product_id"),
        _s("product_name"),
        _s("product_price", MONEY),
        _s("active_from", TS),
        _s("active_to", TS),
    ]
)
DIM_ORDERS = T.StructType(
    [_s("order_key"), _s("order_status"), _s("user_id"), _s("restaurant_id"), _s("order_ts", TS)]
)
FCT_PRODUCT_SALES = T.StructType(
    [
        _s("order_key"),
        _s("product_id"),
        _s("restaurant_id"),
        _s("count", T.IntegerType()),
        _s("price", MONEY),
        _s("total_sum", TOTAL),
        _s("bonus_payment", MONEY),
        _s("bonus_grant", MONEY),
    ]
)
FCT_DELIVERIES = T.StructType(
    [
        _s("delivery_id"),
        _s("order_key"),
        _s("courier_id"),
        _s("order_ts", TS),
        _s("rate", T.IntegerType()),
        _s("tip_sum", MONEY),
    ]
)
SETTLEMENT = T.StructType(
    [
        _s("restaurant_id"),
        _s("restaurant_name"),
        _s("settlement_date", T.DateType()),
        _s("orders_count", T.LongType()),
        _s("orders_total_sum", TOTAL),
        _s("orders_bonus_payment_sum", TOTAL),
        _s("orders_bonus_granted_sum", TOTAL),
        _s("order_processing_fee", SHARE),
        _s("restaurant_reward_sum", SHARE),
    ]
)
LEDGER = T.StructType(
    [
        _s("courier_id"),
        _s("courier_name"),
        _s("settlement_year", T.IntegerType()),
        _s("settlement_month", T.IntegerType()),
        _s("orders_count", T.LongType()),
        _s("orders_total_sum", TOTAL),
        _s("rate_avg", T.DoubleType()),
        _s("order_processing_fee", SHARE),
        _s("courier_order_sum", SHARE),
        _s("courier_tips_sum", TOTAL),
        _s("courier_reward_sum", SHARE),
    ]
)

SETTLEMENT_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
LEDGER_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
