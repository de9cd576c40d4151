"""Exact decimal money arithmetic and the courier payout tiers.

All shares are ``Decimal`` literals so results stay decimal (a Python float would turn
them into doubles). Inputs are ``decimal(14,2)``, sums ``decimal(18,2)`` and
percentage results ``decimal(20,4)``; nothing is rounded beyond those scales.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schemas import MONEY, SHARE, TOTAL

# Share of a restaurant's sales kept by the platform, and the restaurant's share.
PLATFORM_FEE_SHARE = Decimal("0.25")
RESTAURANT_SHARE = Decimal("0.75")
# Share of tips passed on to the courier.
COURIER_TIP_SHARE = Decimal("0.95")

# Courier payout tiers: (upper bound of the mean rating, exclusive; share of the
# order total; minimum payout). The last tier has no bound and also takes a NULL rating.
COURIER_TIERS = (
    (Decimal("4"), Decimal("0.05"), Decimal("100")),
    (Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    (None, Decimal("0.10"), Decimal("200")),
)


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def as_total(c: Column) -> Column:
    return c.cast(TOTAL)


def as_share(c: Column) -> Column:
    return c.cast(SHARE)


def line_total(count: Column, price: Column) -> Column:
    """count × price, exact, as ``decimal(18,2)``."""
    return as_total(count.cast("decimal(10,0)") * price)


def share_of(amount: Column, share: Decimal) -> Column:
    """amount × share as ``decimal(20,4)``."""
    return as_share(amount * F.lit(share))


def greatest_floor(amount: Column, floor: Decimal) -> Column:
    """The larger of amount and floor; a NULL amount pays the floor (``greatest`` skips NULLs)."""
    return F.greatest(amount, F.lit(floor))


def _below(rating_sum: Column, rating_count: Column, bound: Decimal) -> Column:
    # mean < bound  <=>  sum < bound * count, for count > 0; exact, unlike a rounded avg.
    return (rating_count > 0) & (rating_sum.cast("decimal(38,4)") < F.lit(bound) * rating_count)


def tier_of_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Tier number 1..4 from the exact mean rating; no ratings fall to the top tier."""
    out = F.lit(len(COURIER_TIERS))
    for number in range(len(COURIER_TIERS) - 1, 0, -1):
        bound = COURIER_TIERS[number - 1][0]
        out = F.when(_below(rating_sum, rating_count, bound), F.lit(number)).otherwise(out)
    return out.cast("int")


def tier_floor(tier: Column) -> Column:
    """The minimum payout of a tier number."""
    out = F.lit(None).cast(SHARE)
    for number, (_, _, floor) in enumerate(COURIER_TIERS, start=1):
        out = F.when(tier == number, F.lit(floor).cast(SHARE)).otherwise(out)
    return out


def tiered_rate(rating_sum: Column, rating_count: Column, total: Column) -> Column:
    """Courier order pay: the tier's share of the total with the tier's floor."""
    tier = tier_of_rating(rating_sum, rating_count)
    out = F.lit(None).cast(SHARE)
    for number, (_, share, floor) in enumerate(COURIER_TIERS, start=1):
        pay = as_share(greatest_floor(total * F.lit(share), floor))
        out = F.when(tier == number, pay).otherwise(out)
    return out
