"""Build the date dimension and its calendar attributes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofweek,
    month,
    quarter,
    weekofyear,
    year,
)

from starmart.functions.dates import date_key, date_literal, name_at, is_cycle_start

# Polish weekday names (starting on Sunday) and month names.
DAY_NAMES = (
    "NIEDZIELA",
    "PONIEDZIAŁEK",
    "WTOREK",
    "ŚRODA",
    "CZWARTEK",
    "PIĄTEK",
    "SOBOTA",
)
MONTH_NAMES = (
    "STYCZEŃ",
    "LUTY",
    "MARZEC",
    "KWIECIEŃ",
    "MAJ",
    "CZERWIEC",
    "LIPIEC",
    "SIERPIEŃ",
    "WRZESIEŃ",
    "PAŹDZIERNIK",
    "LISTOPAD",
    "GRUDZIEŃ",
)
SUNDAY, FRIDAY, SATURDAY = 1, 6, 7

# Full moons are modeled as a fixed cycle, defined by a start date and a length in days.
FIRST_FULL_MOON = date(2018, 1, 2)
MOON_CYCLE_DAYS = 29

_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": date_key,
    "full_date": lambda day: day,
    "day_of_month": dayofmonth,
    "day_name": lambda day: name_at(dayofweek(day), DAY_NAMES),
    "day_of_week": dayofweek,
    "week_of_year": weekofyear,
    "month_num": month,
    "month_name": lambda day: name_at(month(day), MONTH_NAMES),
    "quarter": quarter,
    "year": year,
    "is_weekend": lambda day: dayofweek(day).isin(SATURDAY, SUNDAY).cast("int"),
    "is_full_moon": lambda day: is_cycle_start(
        day, FIRST_FULL_MOON, MOON_CYCLE_DAYS
    ).cast("int"),
    "is_cursed_day": lambda day: ((dayofweek(day) == FRIDAY) & (F.day(day) == 13)).cast(
        "int"
    ),
}


def build_calendar_columns(day: Column, columns: Iterable[str]) -> dict[str, Column]:
    """Derive the calendar attributes named in ``columns`` from ``day``, ignoring other names."""
    return {name: _ATTRIBUTES[name](day) for name in columns if name in _ATTRIBUTES}


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return the calendar attributes of each day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(date_literal(start_date), col("id").cast("int")).alias("day")
    )
    return days.withColumns(build_calendar_columns(col("day"), _ATTRIBUTES)).drop("day")
