"""Simulate failures during a refresh and the restarts that recover from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.functions.minor_units import split_high_low, sum_high_low, to_minor_units
from starmart.model.schema import MONEY, MONEY_TOTAL
from starmart.operators.id_sets import count_distinct_in_block, build_id_bitmaps
from starmart.operators.joins import union_all
from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import Sources


class SimulatedFailure(RuntimeError):
    """Raised to interrupt a refresh deliberately."""


class FaultInjectingStore(TableStore):
    """A store that stages about half of one table's rows, then fails before committing them."""

    def __init__(self, spark: SparkSession, root: str, stop_at: str) -> None:
        super().__init__(spark, root)
        self._stop_at = stop_at

    def stage(self, name: str, rows: DataFrame, **options) -> Change:
        return super().stage(
            name, _sample_half(rows) if name == self._stop_at else rows, **options
        )

    def stage_routed(
        self,
        rows: DataFrame,
        destination: Column,
        columns: Mapping[str, Sequence[str]],
        **options,
    ) -> list[Change]:
        rows_to_write = _sample_half(rows) if self._stop_at in columns else rows
        return super().stage_routed(rows_to_write, destination, columns, **options)

    def commit(self, *changes: Change, load_date: date | None = None) -> None:
        if load_date and any(change.table == self._stop_at for change in changes):
            raise SimulatedFailure(f"stopped while writing {self._stop_at}")
        super().commit(*changes, load_date=load_date)


def simulate_restarts(
    spark: SparkSession,
    sources: Sources,
    warehouse_dir: str,
    days: Sequence[date],
    stops: Mapping[date, str],
) -> TableStore:
    """Run a refresh for each day, injecting failures on the days in ``stops``.

    On those days the first attempt fails at the table that ``stops`` names and is then retried.
    Every attempt reopens the warehouse, so a restart sees only committed state.
    """
    for day in days:
        if day in stops:
            with suppress(SimulatedFailure):
                refresh(
                    FaultInjectingStore(spark, warehouse_dir, stops[day]),
                    sources,
                    [day],
                )
                raise ValueError(
                    f"a refresh never stops at {stops[day]}, which it does not load"
                )
        refresh(TableStore(spark, warehouse_dir), sources, [day])
    return TableStore(spark, warehouse_dir)


def summarize_loads(store: TableStore) -> DataFrame:
    """Summarize the facts by load date and order year.

    Returns the fact count, the distinct line and customer version counts, revenue and profit.
    Each id column is counted separately using block bitmaps. Two distinct counts in one aggregation
    would triple the fact rows and keep a group for every line.
    """
    star = StoredStar(store)
    group_cols = ["load_date", "year"]
    amount_cols = ("revenue", "profit")
    sum_exprs = [
        F.sum(bits).alias(f"{name}_{suffix}")
        for name in amount_cols
        for suffix, bits in zip(
            ("high", "low"), split_high_low(to_minor_units(col(name), MONEY))
        )
    ]
    line_bitmaps = build_id_bitmaps(
        star.facts(*group_cols, "item_id", *amount_cols),
        "item_id",
        group_cols,
        sum_exprs,
    )
    version_bitmaps = build_id_bitmaps(
        star.facts(*group_cols, "customer_key"), "customer_key", group_cols
    )
    block_counts = (
        line_bitmaps.withColumn("line_count", count_distinct_in_block()),
        version_bitmaps.select(
            *group_cols, count_distinct_in_block().alias("version_count")
        ),
    )
    return (
        union_all(block_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("fact_count"),
            *[F.sum(name).alias(name) for name in ("line_count", "version_count")],
            *[
                sum_high_low(
                    col(f"{name}_high"), col(f"{name}_low"), MONEY_TOTAL
                ).alias(name)
                for name in amount_cols
            ],
        )
    )


def _sample_half(rows: DataFrame) -> DataFrame:
    return rows.sample(0.5, seed=0)
