"""Monthly time series with at most one row per ``by`` group, ``year`` and ``month_num``.

The calendar bounds the length of a series, so window partitions stay small at any data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, posexplode, when

MONTHS = range(1, 13)


def year_to_date(measure: str, by: Sequence[str] = ()) -> Column:
    """Return the running total of ``measure`` within the year, including the current month."""
    window = Window.partitionBy(*by, "year").orderBy("month_num")
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def previous_month_value(measure: str, by: Sequence[str] = ()) -> Column:
    """Return the value for the previous available month, across gaps and year boundaries."""
    return lag(measure).over(Window.partitionBy(*by).orderBy("year", "month_num"))


def prior_year_value(measure: str, by: Sequence[str] = ()) -> Column:
    """Return the value for the same month exactly one year earlier, or null if it is missing."""
    window = Window.partitionBy(*by, "month_num").orderBy("year")
    return F.max(measure).over(window.rangeBetween(-1, -1))


def seasonal_forecast(
    series: DataFrame,
    by: Sequence[str],
    measure: str,
    first_year: int,
    target_year: int,
) -> DataFrame:
    """Forecast the twelve months of ``target_year`` from the years since ``first_year``.

    Each group with historical data gets a least-squares fit with one level per calendar month and
    a linear trend; missing months count as 0. Over whole years the fit has a closed form: each
    level is the mean for its month, and the trend is the regression on the year. A single
    aggregation therefore fits all groups.
    """
    years = range(first_year, target_year)
    if len(years) < 2:
        raise ValueError("a trend needs at least two earlier years")
    # Doubling each year's offset from the midpoint makes it an integer, which keeps the sums exact.
    doubled_midpoint = years[0] + years[-1]
    sum_of_squares = len(MONTHS) * sum(
        (2 * year - doubled_midpoint) ** 2 for year in years
    )

    value, month = col(measure), col("month_num")
    month_sums = [
        F.sum(when(month == month_num, value).otherwise(0)) for month_num in MONTHS
    ]
    fitted = (
        series.filter(col("year").between(years[0], years[-1]))
        .groupBy(*by)
        .agg(
            F.sum(value * (2 * col("year") - doubled_midpoint))
            .cast("double")
            .alias("_tilt"),
            array(*month_sums).alias("_sums"),
        )
        .select(*by, "_tilt", posexplode("_sums").alias("_index", "_sum"))
    )
    level = col("_sum").cast("double") / len(years)
    trend = col("_tilt") * (2 * target_year - doubled_midpoint) / sum_of_squares
    return fitted.select(
        *by, (col("_index") + 1).alias("month_num"), (level + trend).alias("forecast")
    )
