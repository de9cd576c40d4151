"""Parsing staged JSON payloads into typed columns.

One ``from_json`` per payload with a declared schema; Catalyst prunes the fields a
query does not read. A payload that is not a JSON object lands in the corrupt-record
field, which is how loaders tell valid rows from rows to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_payload(text: Column | str, schema: T.StructType) -> Column:
    """``from_json`` with the payload schema plus a corrupt-record field."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, with_corrupt, _OPTIONS)


def with_parsed(df, text: str, schema: T.StructType, name: str = "_p"):
    """``df`` plus the parsed payload as struct column ``name``, parsed exactly once.

    The parse sits inside a one-element ``inline`` generator. Catalyst does not push
    filters on generated columns below the generator, so a filter on a payload field
    (validity, status, key) cannot copy the parse into the filter and run it again.
    """
    one = F.array(F.struct(parse_payload(text, schema).alias(name)))
    return df.select("*", F.inline(one))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload was a well-formed JSON object.

    The corrupt-record field is also filled when one value does not fit its declared type.
    Such a payload is valid and keeps its other values, so the text in that field is parsed
    again without types; this happens for those rows only.
    """
    untyped = F.from_json(parsed[CORRUPT], T.StructType([T.StructField(CORRUPT, T.StringType())]), _OPTIONS)
    return parsed.isNotNull() & F.when(parsed[CORRUPT].isNull(), F.lit(True)).otherwise(untyped.isNotNull() & untyped[CORRUPT].isNull())


def is_valid_payload(text: Column | str) -> Column:
    """True when the text is a well-formed JSON object (parsed without extracting fields)."""
    return is_json_object(parse_payload(text, T.StructType([])))


def payload_field(parsed: Column, path: str) -> Column:
    """A (possibly nested) payload field, e.g. ``user.id``; NULL when missing or JSON null."""
    out = parsed
    for part in path.split("."):
        out = out[part]
    return out


def int_from_text(value: Column) -> Column:
    """An integer given as a JSON number or as integer text (``4`` or ``"4"``).

    Anything else (``"4.5"``, ``"abc"``) becomes NULL here; the validation report
    counts such rows as bad numbers.
    """
    text = F.trim(value)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def ts_from_text(value: Column) -> Column:
    """A payload time ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; NULL when unreadable."""
    return value.try_cast(T.TimestampNTZType())
