import random

import numpy as np
import pytest

from starmart.operators.series import seasonal_forecast
from starmart.plans.learning import jobs
from starmart.plans.learning.cancellations import (
    score_cancellation_risk,
    build_order_features,
)
from starmart.plans.learning.segments import RFM_COLUMNS, assign_segments
from starmart.plans.learning.sql import BUYING_HABITS, TIER_CANCELLATION_RATES
from tests.small_shop import customer, day, order, make_small_sources
from tests.support import assert_matches_sql, sort_rows, collect_sorted, run_sql


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return np.mean((margins > 0) + 0.5 * (margins == 0))


def predict_risks(spark, orders):
    customers = [
        customer(1),
        customer(2, loyalty_tier=None),
        customer(3, loyalty_tier="unseen"),
    ]
    features_df = build_order_features(
        make_small_sources(spark, customers=customers, sales_orders=orders)
    )
    scored_df = score_cancellation_risk(
        features_df, day("2025-01-01"), day("2025-12-31")
    )
    return [risk for _, risk in collect_sorted(scored_df, "order_id", "risk")]


def test_forecast_matches_least_squares_fit_with_missing_months_as_zero(spark):
    rng = random.Random(4)
    revenue = [
        rng.choice([0, 1, 1]) * rng.randrange(-50, 900 + 9 * t) for t in range(96)
    ]
    rows = [
        ("a", 2018 + t // 12, t % 12 + 1, value)
        for t, value in enumerate(revenue)
        if value
    ]
    series_df = spark.createDataFrame(
        [*rows, ("too new", 2025, 1, 5)],
        "place string, year int, month_num int, revenue long",
    )
    design_matrix = np.column_stack([np.tile(np.eye(12), (8, 1)), np.arange(96)])
    coefficients = np.linalg.lstsq(design_matrix[:84], revenue[:84])[0]
    forecast = collect_sorted(
        seasonal_forecast(series_df, ["place"], "revenue", 2018, 2025)
    )
    assert [row[2] for row in forecast] == pytest.approx(
        design_matrix[84:] @ coefficients
    )


def test_segments_have_low_inertia_and_match_nearest_centroids(spark, source_dir):
    segments_df = jobs.customer_segments(spark, source_dir)
    assert_matches_sql(segments_df.drop("segment"), BUYING_HABITS, source_dir)

    data = np.array(collect_sorted(segments_df, *RFM_COLUMNS, "segment"), dtype=float)
    log_features = np.log1p(np.maximum(data[:, :3], 0))
    labels = data[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.5 * (points**2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], []), ([3, 3], [0, 0]), ([-5, 0, 80, 80], [0, 0, 1, 1])],
)
def test_segmentation_handles_fewer_points_than_segments(spark, values, expected):
    df = spark.createDataFrame([(1, value) for value in values], "constant int, x int")
    assert [
        row[2] for row in collect_sorted(assign_segments(df, ["constant", "x"], 5))
    ] == expected


def test_risk_model_outperforms_tier_baseline_on_holdout_year(spark, sample_dir):
    actual = collect_sorted(jobs.order_cancellation_risk(spark, sample_dir))
    baseline = sort_rows(run_sql(TIER_CANCELLATION_RATES, sample_dir)[1])
    assert [row[:2] for row in actual] == [row[:2] for row in baseline]

    _, labels, scores = zip(*actual)
    *_, overall_rates, tier_rates = zip(*baseline)
    assert area_under_curve(labels, scores) > area_under_curve(labels, tier_rates)
    assert np.mean(scores) == pytest.approx(overall_rates[0], abs=0.03)


def test_every_edge_case_order_gets_a_risk_score(spark, awkward_dir):
    actual = collect_sorted(jobs.order_cancellation_risk(spark, awkward_dir))
    baseline = sort_rows(run_sql(TIER_CANCELLATION_RATES, awkward_dir)[1])
    assert [row[:2] for row in actual] == [row[:2] for row in baseline]
    assert all(0 < row[2] < 1 for row in actual)


def test_risk_reflects_training_data_without_label_leakage(spark):
    training_orders = [
        order(
            n,
            customer_id=1 + n % 2,
            status="cancelled" if n % 10 in (0, 2, 4, 6, 1) else "done",
        )
        for n in range(400)
    ]
    predictions = [
        predict_risks(
            spark,
            training_orders
            + [order(400 + n, "2025-05-05", customer_id=n, status=s) for n in range(4)],
        )
        for s in ("cancelled", None)
    ]
    assert predictions[0] == pytest.approx(predictions[1])
    assert predictions[0] == pytest.approx([0.2, 0.8, 0.2, 0.5], abs=0.02)


def test_risk_falls_back_to_base_rate_without_both_classes(spark):
    holdout_order = order(9, "2025-05-05")
    assert predict_risks(spark, [holdout_order]) == [0.0]
    assert predict_risks(spark, [order(1, status="cancelled"), holdout_order]) == [1.0]


def test_risk_ranking_matches_cancellation_rates_for_high_cardinality_tiers(spark):
    rng, tiers = random.Random(2), range(600)
    tier_labels = {
        tier: [rng.random() < tier % 7 / 8 for _ in range(3 + tier % 20)]
        for tier in tiers
    }
    training_samples = [
        (tier, cancelled) for tier in tiers for cancelled in tier_labels[tier]
    ]
    sources = make_small_sources(
        spark,
        customers=[customer(tier, loyalty_tier=f"tier {tier}") for tier in tiers],
        sales_orders=[
            *(order(tier, "2025-05-05", customer_id=tier) for tier in tiers),
            *(
                order(
                    1000 + n,
                    customer_id=tier,
                    status="cancelled" if cancelled else "done",
                )
                for n, (tier, cancelled) in enumerate(training_samples)
            ),
        ],
    )
    scored_df = score_cancellation_risk(
        build_order_features(sources), day("2025-01-01"), day("2025-12-31")
    )
    risks = [row[2] for row in collect_sorted(scored_df)]
    rates = [np.mean(tier_labels[tier]) for tier in tiers]
    ranks = [
        np.unique(values, return_inverse=True)[1].tolist() for values in (risks, rates)
    ]
    assert ranks[0] == ranks[1]
