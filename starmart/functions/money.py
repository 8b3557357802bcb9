"""Exact decimal arithmetic. All rounding is to two decimal places, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, raise_error

from starmart.model.schema import MONEY, MONEY_TOTAL, PERCENT


def discounted_value(quantity: Column, price: Column, discount_pct: Column) -> Column:
    """Return the unrounded line amount after discount, treating a null discount as zero.

    The literals are cast to the discount's type. A plain integer would widen the product past 38
    digits, and Spark would then round it to six places before it is rounded to cents.
    """
    zero_pct = lit(0).cast(PERCENT)
    hundred_pct = lit(100).cast(PERCENT)
    return (
        quantity
        * price
        * (hundred_pct - coalesce(discount_pct, zero_pct))
        * Decimal("0.01")
    )


def try_cast_money(amount: Column) -> Column:
    """Round ``amount`` to cents, returning null if it overflows the money type."""
    return amount.try_cast(MONEY)


def cast_money(amount: Column) -> Column:
    """Round a non-null ``amount`` to cents. Overflow fails the job even outside ANSI mode."""
    return coalesce(
        try_cast_money(amount), raise_error(f"amount exceeds {MONEY.simpleString()}")
    )


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null when there are no values to sum."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the correctly rounded quotient of two amounts or counts, or null if the divisor is 0.

    Spark rounds a high-precision quotient to six places, and rounding again to two can be off by a
    cent. Subtracting the remainder first makes the division exact, truncated to three places.
    """
    dividend = dividend.cast("decimal(30,2)")
    divisor = nullif(divisor.cast(MONEY_TOTAL), lit(0))
    truncated = (dividend - dividend % (divisor * Decimal("0.001"))) / divisor
    return truncated.cast(MONEY_TOTAL)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``, or null if ``whole`` is null or 0."""
    return ratio(part * 100, whole)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the rounded percentage change, or null if ``previous`` is null or 0."""
    return percentage(current - previous, previous)
