"""Column functions: JSON shredding, exact money, calendar parts and surrogate keys."""

from larder.functions.json import (
    int_from_text,
    is_json_object,
    parse_payload,
    payload_field,
    ts_from_text,
)
from larder.functions.keys import surrogate_key
from larder.functions.money import (
    as_money,
    as_share,
    as_total,
    greatest_floor,
    line_total,
    share_of,
    tier_of_rating,
    tiered_rate,
)
from larder.functions.time import date_bucket, date_parts, time_shift_format

__all__ = [
    "as_money",
    "as_share",
    "as_total",
    "date_bucket",
    "date_parts",
    "greatest_floor",
    "int_from_text",
    "is_json_object",
    "line_total",
    "parse_payload",
    "payload_field",
    "share_of",
    "surrogate_key",
    "tier_of_rating",
    "tiered_rate",
    "time_shift_format",
    "ts_from_text",
]
