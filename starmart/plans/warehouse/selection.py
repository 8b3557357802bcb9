"""Filter facts by date range, order or dimension member without a full table scan."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.dates import date_key, date_literal
from starmart.functions.logic import first_match
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    FACT_SALES_CLUSTERED,
    FACT_SALES_SLICED,
)
from starmart.operators.joins import union_all
from starmart.plans.warehouse.increments import get_unprocessed_facts
from starmart.plans.warehouse.star import StoredStar
from starmart.session import run_concurrently
from starmart.sources.store import TableStore

_DIMENSIONS_BY_BUSINESS_KEY = {
    "customer_id": DIM_CUSTOMER,
    "product_id": DIM_PRODUCT,
    "store_id": DIM_STORE,
    "method_code": DIM_PAYMENT_METHOD,
}
_LOOKUP_COLUMNS = (
    "order_id",
    "item_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "store_name",
    "method_code",
    "quantity",
    "revenue",
)


@dataclass(frozen=True)
class FactFilter:
    """Filter conditions on the facts, combined with AND. The date range is inclusive."""

    first_day: date | None = None
    last_day: date | None = None
    order_id: int | None = None
    customer_id: int | None = None
    product_id: int | None = None
    store_id: int | None = None
    method_code: str | None = None


def select_facts(store: TableStore, fact_filter: FactFilter) -> DataFrame:
    """Return the facts matching ``fact_filter``, read from the best-suited copy if it exists.

    Business keys are first resolved to surrogate keys, of which a member has at most one per load.
    As literals they are pushed down to the Parquet reader for data skipping; a join would not be.
    """
    if fact_filter == FactFilter():
        return store.read(FACT_SALES.name)
    facts = _read_facts_via_copy(store, _choose_fact_copy(fact_filter))
    if fact_filter.first_day:
        facts = facts.filter(
            col("date_key") >= date_key(date_literal(fact_filter.first_day))
        )
    if fact_filter.last_day:
        facts = facts.filter(
            col("date_key") <= date_key(date_literal(fact_filter.last_day))
        )
    for id_column in ("order_id", *_DIMENSIONS_BY_BUSINESS_KEY):
        if (value := getattr(fact_filter, id_column)) is not None:
            facts = facts.filter(_surrogate_key_filter(store, id_column, [value]))
    return facts


def look_up_facts(store: TableStore, **ids: Collection[int]) -> DataFrame:
    """Return denormalized facts for the given ``order``, ``customer`` or ``product`` ids.

    ``lookup_by`` and ``lookup_id`` identify the lookup that matched a row; a fact matched by
    several appears once for each. Each id type is filtered separately, so that data skipping
    applies on the clustered copy.
    """
    facts = _read_facts_via_copy(store, FACT_SALES_CLUSTERED)

    def filter_by_ids(id_type: str) -> DataFrame:
        predicate = _surrogate_key_filter(store, f"{id_type}_id", list(ids[id_type]))
        return facts.filter(predicate).withColumn("lookup_by", lit(id_type))

    matched_facts = union_all(run_concurrently(store.spark, filter_by_ids, ids))
    lookup_id = first_match(
        (col("lookup_by") == id_type, col(f"{id_type}_id")) for id_type in ids
    )
    denormalized = StoredStar(store, matched_facts).facts("lookup_by", *_LOOKUP_COLUMNS)
    return denormalized.select(
        "lookup_by", lookup_id.alias("lookup_id"), *_LOOKUP_COLUMNS
    )


def _surrogate_key_filter(store: TableStore, id_column: str, ids: list) -> Column:
    if id_column not in _DIMENSIONS_BY_BUSINESS_KEY:
        return col(id_column).isin(ids)
    dimension = _DIMENSIONS_BY_BUSINESS_KEY[id_column]
    versions = store.read(dimension.name).filter(col(id_column).isin(ids))
    return col(dimension.key).isin(
        [key for (key,) in versions.select(dimension.key).collect()]
    )


def _choose_fact_copy(fact_filter: FactFilter) -> str:
    lookup_ids = fact_filter.order_id, fact_filter.customer_id, fact_filter.product_id
    is_lookup = any(value is not None for value in lookup_ids)
    is_slice = fact_filter.store_id is not None or fact_filter.method_code is not None
    return FACT_SALES_SLICED if is_slice and not is_lookup else FACT_SALES_CLUSTERED


def _read_facts_via_copy(store: TableStore, copy_name: str) -> DataFrame:
    """Read all facts: the rows in the copy plus any loaded since its last update."""
    if copy_name not in store:
        return store.read(FACT_SALES.name)
    return get_unprocessed_facts(store, copy_name).unionByName(store.read(copy_name))
