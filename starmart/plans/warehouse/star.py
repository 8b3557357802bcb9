"""Reporting interface to the star schema: facts joined with their dimension attributes.

A report requests columns by name and a ``Star`` resolves them. The same report can therefore run
on a stored warehouse or, through ``source_star``, directly on the source tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.model.schema import Table
from starmart.model.star_tables import DIM_CUSTOMER, DIM_PRODUCT, DIMENSIONS, FACT_SALES
from starmart.operators.joins import join_lookup
from starmart.operators.subtotals import reaggregate
from starmart.plans.warehouse.measures import (
    pre_aggregate_measures,
    project_measures,
    aggregate_measures,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import TableStore

# Fact columns with business keys in place of the four dimension surrogate keys.
READABLE_FACT_COLUMNS = (
    "sale_key",
    "date_key",
    "customer_id",
    "product_id",
    "store_id",
    "method_code",
    *FACT_SALES.columns[6:],
)

# High-cardinality dimensions, mapped to the attributes that identify their members.
MEMBER_IDENTITY_COLUMNS = {
    DIM_PRODUCT: {"product_id", "product_name"},
    DIM_CUSTOMER: {"customer_id"},
}

# Aliases for dimension columns whose names would be ambiguous or collide after a join to the facts.
COLUMN_ALIASES = {
    "dim_date": {"full_date": "order_date"},
    "dim_payment_method": {"currency": "method_currency"},
    "dim_store": {"name": "store_name"},
    "dim_product": {"name": "product_name"},
    "dim_customer": {},
}


def get_dimension_attributes(dimension: Table, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that the dimension provides, after applying aliases."""
    available = [
        COLUMN_ALIASES[dimension.name].get(name, name) for name in dimension.columns[1:]
    ]
    return [name for name in available if name in columns]


class Star(ABC):
    """Sales facts and their five dimensions. Amounts are summed without currency conversion."""

    @abstractmethod
    def dimension(self, table: Table) -> DataFrame:
        """Return all members of a dimension, including those without facts."""

    @abstractmethod
    def facts(self, *columns: str) -> DataFrame:
        """Return one row per fact with the requested fact columns and dimension attributes."""

    @abstractmethod
    def totals(self, by: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate ``measures`` for each combination of the ``by`` attributes that has facts."""

    def weighted(self, *attributes: str) -> DataFrame:
        """Return rows weighted by ``fact_count``, for reports that do their own grouping."""
        return self.facts(*attributes).withColumn("fact_count", lit(1))

    def lines(self, *attributes: str) -> DataFrame:
        """Return one row per order line: attributes, ``fact_count`` and deduplicated ``revenue``."""
        facts = self.facts("item_id", *attributes, "revenue")
        return facts.groupBy(*facts.columns).agg(count("*").alias("fact_count"))


class StoredStar(Star):
    """A star over a committed warehouse. Only dimensions with a requested column are joined.

    ``facts`` overrides the stored fact table, for example to query only new rows.
    """

    def __init__(self, store: TableStore, facts: DataFrame | None = None) -> None:
        self._store = store.reopened(store.version)
        self._facts = store.read(FACT_SALES.name) if facts is None else facts

    def dimension(self, table: Table) -> DataFrame:
        return self._store.read(table.name).withColumnsRenamed(
            COLUMN_ALIASES[table.name]
        )

    def facts(self, *columns: str) -> DataFrame:
        return self._described(self._facts, columns, origin=self._facts).select(
            *columns
        )

    def totals(self, by: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate ``measures``, pre-aggregating by key before product- or customer-level joins."""
        deferred_dims = [
            table for table, names in MEMBER_IDENTITY_COLUMNS.items() if names & set(by)
        ]
        deferred_columns = [
            name
            for table in deferred_dims
            for name in get_dimension_attributes(table, by)
        ]
        pre_agg_keys = [
            *(name for name in by if name not in deferred_columns),
            *(table.key for table in deferred_dims),
        ]
        measures_df = project_measures(
            self._described(self._facts, pre_agg_keys, origin=self._facts),
            pre_agg_keys,
            measures,
        )
        if deferred_dims:
            measures_df = self._described(
                pre_aggregate_measures(measures_df, pre_agg_keys, measures),
                deferred_columns,
            )
        return aggregate_measures(measures_df, by, measures)

    def _described(
        self, df: DataFrame, columns: Sequence[str], origin: DataFrame | None = None
    ) -> DataFrame:
        for table in DIMENSIONS:
            if attributes := get_dimension_attributes(table, columns):
                dimension_df = self.dimension(table).select(table.key, *attributes)
                is_high_cardinality = table in MEMBER_IDENTITY_COLUMNS
                df = join_lookup(
                    df,
                    dimension_df,
                    table.key,
                    origin=origin if is_high_cardinality else None,
                )
        return df


class SummarizedStar(Star):
    """A star with materialized aggregates shared by reports. ``grains`` maps grain to measures."""

    def __init__(
        self,
        spark: SparkSession,
        star: Star,
        grains: Mapping[Sequence[str], Sequence[str]],
    ) -> None:
        self._star = star
        self._summaries = run_concurrently(
            spark, lambda grain: materialize(star.totals(grain, *grains[grain])), grains
        )

    def dimension(self, table: Table) -> DataFrame:
        return self._star.dimension(table)

    def facts(self, *columns: str) -> DataFrame:
        return self._star.facts(*columns)

    def totals(self, by: Sequence[str], *measures: str) -> DataFrame:
        for summary in self._summaries:
            if {*by, *measures} <= set(summary.columns):
                return reaggregate(summary.select(*by, *measures), by)
        return self._star.totals(by, *measures)
