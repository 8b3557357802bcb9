"""Monthly summary per store, maintained incrementally without rescanning old facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.model.star_tables import MONTHLY_SUMMARY
from starmart.plans.warehouse.increments import update_incrementally
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import conform_to_schema

GRAIN = ("year", "month_num", "store_id")
SUMMARY_MEASURES = ("fact_count", "units", "revenue", "profit")


def update_monthly_summary(store: TableStore) -> None:
    """Merge the facts added since the last call into the stored summary, each exactly once."""

    def merge_new_facts(new_facts: DataFrame) -> Change:
        new_totals = StoredStar(store, new_facts).totals(
            [*GRAIN, "load_date"], *SUMMARY_MEASURES
        )
        load_date_columns = dict.fromkeys(
            ("first_load_date", "last_load_date"), col("load_date")
        )
        merged = (
            store.read(MONTHLY_SUMMARY.name)
            .unionByName(new_totals.withColumns(load_date_columns).drop("load_date"))
            .groupBy(*GRAIN)
            .agg(
                *[F.sum(name).alias(name) for name in SUMMARY_MEASURES],
                F.min("first_load_date").alias("first_load_date"),
                F.max("last_load_date").alias("last_load_date"),
            )
        )
        return store.stage(
            MONTHLY_SUMMARY.name, conform_to_schema(merged, MONTHLY_SUMMARY)
        )

    store.create(MONTHLY_SUMMARY)
    update_incrementally(store, MONTHLY_SUMMARY.name, merge_new_facts)
