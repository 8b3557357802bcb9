"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starmart.functions.dates import date_literal
from starmart.functions.money import total
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "revenue")

# K-means converges once no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 0.005
MAX_ITERATIONS = 100


def compute_rfm_features(star: Star, as_of_date: date) -> DataFrame:
    """Compute each customer's days from last order to ``as_of_date``, order count and revenue."""
    return (
        star.totals(["customer_id", "order_id", "order_date"], "revenue")
        .groupBy("customer_id")
        .agg(
            datediff(date_literal(as_of_date), F.max("order_date")).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )


def assign_segments(
    df: DataFrame, columns: Sequence[str], num_segments: int, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column by fitting k-means to the log-standardized ``columns`` of all rows.

    Segments are numbered from 0 in ascending order of the last column.
    """
    df = materialize(df)
    features = _log_standardize(df, columns)
    if not features:
        return df.withColumn("segment", lit(0))

    vectors = df.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(
        k=num_segments, seed=seed, tol=CENTROID_TOLERANCE, maxIter=MAX_ITERATIONS
    ).fit(vectors)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    distances = array(
        *[
            sum((x - coord) ** 2 for x, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return df.withColumn("segment", nearest.cast("int"))


def _log_standardize(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return z-scores of ln(1 + x), clipping negative x to 0 and omitting constant columns."""
    log_columns = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in columns
    ]
    moments = df.agg(*[array(avg(x), stddev_pop(x)) for x in log_columns]).first()
    return [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_columns, moments) if stddev
    ]
