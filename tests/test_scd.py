import random
from datetime import date, timedelta

from starmart.operators.scd import (
    ROW_CHANGED,
    apply_scd1,
    apply_scd2,
    apply_scd3,
    build_scd2_history,
)
from starmart.sources.scratch import materialize
from tests.small_shop import day
from tests.support import collect_sorted

TRACKED_DEFAULTS = {"status": "plain", "tier": "low"}
VERSION_SCHEMA = "id long, status string, tier string, valid_from date, valid_to date, is_current int"


def run_scd2_loads(spark, loads, **options):
    dim_df = spark.createDataFrame([], VERSION_SCHEMA)
    for load_day, rows in loads:
        source_df = spark.createDataFrame(rows, "id long, status string, tier string")
        merged_df = apply_scd2(
            dim_df,
            source_df,
            "id",
            tracked=TRACKED_DEFAULTS,
            day=load_day,
            fallbacks=TRACKED_DEFAULTS,
            **options
        )
        dim_df = materialize(merged_df.drop(ROW_CHANGED))
    return dim_df


def test_scd1_overwrites_with_nulls_and_preserves_keys_and_rows_missing_from_source(
    spark,
):
    target_rows = [
        (10, 1, "same"),
        (20, 2, "old"),
        (30, 3, "filled"),
        (40, 4, "gone"),
        (50, 5, None),
    ]
    source_rows = [(1, "same"), (2, "Old"), (3, None), (5, None), (6, "new")]
    merged_df = apply_scd1(
        spark.createDataFrame(target_rows, "key long, id long, name string"),
        spark.createDataFrame(source_rows, "id long, name string"),
        "id",
    )
    assert collect_sorted(merged_df) == [
        (None, 6, "new", False),
        (10, 1, "same", False),
        (20, 2, "Old", True),
        (30, 3, None, True),
        (40, 4, "gone", False),
        (50, 5, None, False),
    ]


def test_scd3_updates_previous_value_only_on_change(spark):
    dim_df = spark.createDataFrame(
        [], "id long, kind string, before string, since date"
    )
    actual = []
    for month, kind in enumerate("ABBC", start=1):
        source_df = spark.createDataFrame([(1, kind)], "id long, kind string")
        column_names = dict(tracked="kind", previous="before", changed_on="since")
        merged_df = apply_scd3(
            dim_df, source_df, "id", **column_names, day=date(2024, month, 1)
        )
        dim_df = materialize(merged_df.drop(ROW_CHANGED))
        actual += collect_sorted(dim_df, "before", "since")
    february = day("2024-02-01")
    april = day("2024-04-01")
    assert actual == [(None, None), ("A", february), ("A", february), ("B", april)]


def test_scd2_treats_null_as_unchanged_but_uses_default_in_new_version(spark):
    loads = [
        (day("2024-01-01"), [(1, "plain", "high")]),
        (day("2024-02-01"), [(1, "plain", None)]),
        (day("2024-03-01"), [(1, "sold", None)]),
    ]
    assert collect_sorted(run_scd2_loads(spark, loads)) == [
        (1, "plain", "high", day("1900-01-01"), day("2024-02-29"), 0),
        (1, "sold", "low", day("2024-03-01"), day("9999-12-31"), 1),
    ]


def test_scd2_keeps_one_current_version_after_same_day_changes(spark):
    load_days = map(day, ["2024-01-01", "2024-06-10", "2024-06-10"])
    loads = [
        (load_day, [(1, "plain", tier)]) for load_day, tier in zip(load_days, "abc")
    ]
    assert collect_sorted(run_scd2_loads(spark, loads, history_start=None)) == [
        (1, "plain", "a", day("2024-01-01"), day("2024-06-09"), 0),
        (1, "plain", "b", day("2024-06-10"), day("2024-06-09"), 0),
        (1, "plain", "c", day("2024-06-10"), day("9999-12-31"), 1),
    ]


def test_scd2_full_rebuild_matches_daily_incremental_loads(spark):
    rng = random.Random(2)
    loads = [
        (
            date(2024, 1, 1) + timedelta(offset),
            [
                (
                    key,
                    rng.choice(["plain", "sold", None]),
                    rng.choice(["low", "high", None]),
                )
                for key in rng.sample(range(300), 220)
            ],
        )
        for offset in range(6)
    ]
    snapshots_df = spark.createDataFrame(
        [(load_day, *row) for load_day, rows in loads for row in rows],
        "day date, id long, status string, tier string",
    )
    incremental_df = run_scd2_loads(spark, loads)
    rebuilt_df = build_scd2_history(
        snapshots_df, "id", "day", tracked=TRACKED_DEFAULTS, fallbacks=TRACKED_DEFAULTS
    )
    assert collect_sorted(rebuilt_df, *incremental_df.columns) == collect_sorted(
        incremental_df
    )
