"""Date expressions that are independent of locale and time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    element_at,
    expr,
    floor,
    lit,
    make_date,
    month,
    months_between,
    when,
    year,
)


def date_literal(day: date) -> Column:
    """Return a date literal, passed as SQL text so the JVM time zone cannot shift it."""
    return expr(f"DATE '{day.isoformat()}'")


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD ``date_key`` back to a date."""
    return make_date(floor(key / 10000), floor(key / 100) % 100, key % 100)


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day) * 12 + month(day) - 1


def name_at(position: Column, names: Sequence[str]) -> Column:
    """Look up a name, such as a weekday or month name, by its 1-based position."""
    return element_at(lit(list(names)), position)


def is_cycle_start(day: Column, anchor: date, period_days: int) -> Column:
    """Return true on or before ``anchor``, and every ``period_days`` days after it."""
    elapsed_days = datediff(day, date_literal(anchor))
    return (elapsed_days < 0) | (elapsed_days % period_days == 0)


def age_band(
    birth_date: Column,
    day: Column,
    bands: Sequence[tuple[int, str]],
    oldest_label: str,
    unknown_label: str,
) -> Column:
    """Return the label of the first band whose upper bound exceeds the age in years on ``day``."""
    age_months = months_between(day, birth_date, roundOff=False)
    band = when(birth_date.isNull(), unknown_label)
    for upper_bound, label in bands:
        band = band.when(age_months < upper_bound * 12, label)
    return band.otherwise(oldest_label)
