"""Calendar helpers over ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def date_bucket(ts: Column) -> Column:
    """The calendar date of a timestamp (``to_date`` keeps it zone-free)."""
    return F.to_date(ts)


def date_parts(ts: Column) -> tuple[Column, Column]:
    """(year, month) of a timestamp, as ints."""
    return F.year(ts).cast("int"), F.month(ts).cast("int")


def time_shift_format(ts: Column, seconds: int = 0, days: int = 0) -> Column:
    """Shift a timestamp by whole seconds and days and format it as ``yyyy-MM-dd HH:mm:ss``."""
    shifted = ts
    if seconds:
        shifted = shifted + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    if days:
        shifted = shifted + F.make_dt_interval(F.lit(days))
    return F.date_format(shifted, TEXT_FORMAT)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one timestamp to another with their fraction; negative where ``end`` is earlier."""
    span = end - start
    part = lambda unit: F.extract(F.lit(unit), span).cast("double")
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")


def month_start(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}-01 00:00:00"


def next_month_start(year: int, month: int) -> str:
    return month_start(year + month // 12, month % 12 + 1)
