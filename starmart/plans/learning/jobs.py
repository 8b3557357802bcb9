"""Machine learning jobs that run directly on a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.learning.cancellations import (
    score_cancellation_risk,
    build_order_features,
)
from starmart.plans.learning.forecast import forecast_by_location
from starmart.plans.learning.segments import (
    RFM_COLUMNS,
    compute_rfm_features,
    assign_segments,
)
from starmart.plans.warehouse.policy import BUILD_DAY, DEFAULT_POLICY
from starmart.plans.warehouse.source_star import SourceStar
from starmart.sources.tables import SourceFolder

SEGMENT_COUNT = 5


def seasonal_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual revenue by store location for the calendar's final year."""
    start_date = DEFAULT_POLICY.calendar_start
    end_date = DEFAULT_POLICY.calendar_end
    return forecast_by_location(
        SourceStar.over(spark, source_dir), start_date.year, end_date.year
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers with purchases into five RFM segments, numbered by ascending revenue."""
    rfm_features = compute_rfm_features(SourceStar.over(spark, source_dir), BUILD_DAY)
    return assign_segments(rfm_features, RFM_COLUMNS, SEGMENT_COUNT)


def order_cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order in the calendar's final year."""
    end_date = DEFAULT_POLICY.calendar_end
    orders = build_order_features(SourceFolder(spark, source_dir))
    return score_cancellation_risk(orders, end_date.replace(month=1, day=1), end_date)
