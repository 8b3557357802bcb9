"""One-year revenue forecast for each store location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.series import seasonal_forecast
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize


def forecast_by_location(star: Star, first_year: int, target_year: int) -> DataFrame:
    """Forecast monthly revenue for ``target_year`` from earlier years only, and join actuals."""
    monthly_revenue = materialize(
        star.totals(["dimension", "year", "month_num"], "revenue")
    )
    forecast = seasonal_forecast(
        monthly_revenue, ["dimension"], "revenue", first_year, target_year
    )
    actual = monthly_revenue.filter(col("year") == target_year).drop("year")
    return forecast.join(actual, ["dimension", "month_num"], "left").fillna(
        0, ["revenue"]
    )
