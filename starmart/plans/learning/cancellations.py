"""Order cancellation risk model."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    dayofweek,
    exp,
    lit,
    log,
    month,
    when,
)

from starmart.functions.dates import date_literal
from starmart.operators.joins import join_lookup
from starmart.plans.warehouse.facts import CANCELLED
from starmart.sources.scratch import materialize
from starmart.sources.tables import Sources

CUSTOMER_FEATURES = ("loyalty_tier", "soul_status", "how_found_us")
STORE_FEATURES = ("store_type", "danger_rating")
DATE_FEATURES = {"weekday": dayofweek, "month": month}
FEATURES = (*CUSTOMER_FEATURES, *STORE_FEATURES, *DATE_FEATURES)

# Always included in the model. Other features are added by forward selection.
BASE_FEATURE = "loyalty_tier"

# Fraction by which the rate of each base feature level is shrunk towards the overall rate. This
# preserves the ranking of the levels and keeps every risk strictly between 0 and 1.
SHRINKAGE = 0.02


def build_order_features(sources: Sources) -> DataFrame:
    """Return each order's label and ``FEATURES`` as strings, treating null as a separate level."""
    customers = sources["customers"].select("customer_id", *CUSTOMER_FEATURES)
    stores = sources["stores"].select("store_id", *STORE_FEATURES)
    source_orders = sources["sales_orders"]
    orders = join_lookup(
        source_orders, stores, "store_id", "left", origin=source_orders
    )
    orders = join_lookup(orders, customers, "customer_id", "left", origin=source_orders)
    orders = orders.withColumns(
        {name: extract("order_date") for name, extract in DATE_FEATURES.items()}
    )
    return orders.select(
        "order_id",
        "order_date",
        (col("status") == CANCELLED).cast("int").alias("is_cancelled"),
        *[
            concat_ws("=", lit(name), col(name).cast("string")).alias(name)
            for name in FEATURES
        ],
    )


def score_cancellation_risk(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Score orders from ``start_date`` to ``end_date`` with a model trained on earlier orders.

    The model is additive on the log-odds scale, with one effect per feature. It starts from the
    rate of each ``BASE_FEATURE`` level, then fits the residuals by forward selection, adding the
    most informative feature first. Training orders are aggregated by feature combination and
    effects are joined as lookup tables, so features may have any cardinality. Levels not seen in
    training have no effect.
    """
    order_date = col("order_date")
    train = orders.filter(
        (order_date < date_literal(start_date)) & col("is_cancelled").isNotNull()
    )
    count_exprs = count("*").alias("orders"), F.sum("is_cancelled").alias("cancelled")
    train_counts = materialize(train.groupBy(*FEATURES).agg(*count_exprs))
    scored = orders.filter(
        order_date.between(date_literal(start_date), date_literal(end_date))
    )

    order_count, cancelled_count = (
        train_counts.agg(F.sum("orders"), F.sum("cancelled")).fillna(0).first()
    )
    overall_rate = lit(cancelled_count / order_count if order_count else 0.0)
    if cancelled_count in (0, order_count):
        return scored.select("order_id", "is_cancelled", overall_rate.alias("risk"))

    level_rate = F.sum("cancelled") / F.sum("orders")
    base_effect = _logit(level_rate + SHRINKAGE * (overall_rate - level_rate)) - _logit(
        overall_rate
    )
    feature = BASE_FEATURE
    effects = train_counts.groupBy(BASE_FEATURE).agg(base_effect.alias("effect"))
    train_counts, scored = (
        df.withColumn("logit", _logit(overall_rate)) for df in (train_counts, scored)
    )
    candidates = list(FEATURES)
    while feature:
        candidates.remove(feature)
        scored = _apply_effects(scored, effects, feature)
        train_counts = materialize(_apply_effects(train_counts, effects, feature))
        feature, effects = (
            _select_best_feature(train_counts, candidates, order_count)
            if candidates
            else (None, None)
        )
    return scored.select(
        "order_id", "is_cancelled", _predicted_probability().alias("risk")
    )


def _select_best_feature(
    train_counts: DataFrame, candidates: list[str], order_count: int
) -> tuple[str | None, DataFrame]:
    """Return the feature with the highest BIC-penalized chi-squared statistic, and its effects.

    The feature is None if no candidate has a positive gain. Effects are one Newton step under a
    standard normal prior, which noticeably shrinks only rare levels.
    """
    expected = col("orders") * _predicted_probability()
    level_stats = (
        train_counts.unpivot(
            ["orders", "cancelled", "logit"], candidates, "trait", "level"
        )
        .groupBy("trait", "level")
        .agg(
            F.sum(col("cancelled") - expected).alias("excess"),
            (F.sum(expected * (1 - _predicted_probability())) + 1).alias("variance"),
        )
        .withColumn("effect", col("excess") / col("variance"))
    )
    gain = F.sum(col("excess") * col("effect")) - (count("*") - 1) * math.log(
        order_count
    )
    gains = (
        level_stats.groupBy("trait")
        .agg(when(count("*") > 1, gain).otherwise(0.0))
        .collect()
    )
    best_gain, best_feature = max((gain, feature) for feature, gain in gains)
    effects = level_stats.filter(col("trait") == best_feature).select(
        col("level").alias(best_feature), "effect"
    )
    return best_feature if best_gain > 0 else None, effects


def _apply_effects(df: DataFrame, effects: DataFrame, feature: str) -> DataFrame:
    updated_logit = col("logit") + coalesce("effect", lit(0.0))
    return (
        join_lookup(df, effects, feature, "left")
        .withColumn("logit", updated_logit)
        .drop("effect")
    )


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _predicted_probability() -> Column:
    return 1 / (1 + exp(-col("logit")))
