"""Loads for the five dimensions. Each ``stage_`` function stages a change for the caller to commit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.dates import age_band, date_literal
from starmart.model.schema import Table
from starmart.model.source_tables import CUSTOMERS
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_STORE,
    PAYMENT_METHODS,
)
from starmart.operators.calendar import build_calendar
from starmart.operators.joins import join_lookup
from starmart.operators.keys import with_unique_keys
from starmart.operators.scd import (
    ROW_CHANGED,
    find_new_rows,
    apply_scd1,
    apply_scd2,
    apply_scd3,
)
from starmart.plans.warehouse.policy import DEFAULT_POLICY, LoadPolicy
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import Sources, literal_table

# Age bands as (exclusive upper bound, label), followed by the labels for older and unknown ages.
AGE_BANDS = ((26, "18-25"), (36, "26-35"), (51, "36-50"), (66, "51-65"))
OLDEST_AGE_BAND = "66+"
UNKNOWN_AGE_BAND = "Nieznany"

# A change in any of these columns creates a new SCD Type 2 version of the customer.
TRACKED_CUSTOMER_COLUMNS = ("soul_status", "loyalty_tier")

# New versions replace nulls in these columns with the source table's defaults.
CUSTOMER_DEFAULTS = {
    field.name: field.default
    for field in CUSTOMERS.fields
    if field.name in (*TRACKED_CUSTOMER_COLUMNS, "how_found_us")
}


def is_eligible_customer() -> Column:
    """Return a predicate for customers who are not banned. A null ``is_banned`` excludes the row."""
    return col("is_banned") == 0


def is_open_store() -> Column:
    """Return a predicate for open stores. A null ``is_open`` excludes the row."""
    return col("is_open") == 1


def age_group(day: Column) -> Column:
    """Return the customer's age group as of ``day``."""
    return age_band(
        col("birth_date"), day, AGE_BANDS, OLDEST_AGE_BAND, UNKNOWN_AGE_BAND
    )


def payment_methods(spark: SparkSession) -> DataFrame:
    """Return the payment method reference data, without surrogate keys."""
    schema = ", ".join(
        f"{f.name} {f.type.simpleString()}" for f in DIM_PAYMENT_METHOD.fields[1:]
    )
    return literal_table(spark, PAYMENT_METHODS, schema)


def with_category(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the category name and danger level, dropping rows with no matching category."""
    categories = sources["categories"].select(
        "category_id", col("name").alias("category_name"), "danger_level"
    )
    return join_lookup(df, categories, "category_id")


def get_eligible_customers(sources: Sources, day: date) -> DataFrame:
    """Return the customers who are not banned, with their age group as of ``day``."""
    eligible_df = sources["customers"].filter(is_eligible_customer())
    return eligible_df.withColumn("age_group", age_group(date_literal(day)))


def stage_calendar(store: TableStore, start: date, end: date) -> Change:
    """Stage the dates from ``start`` to ``end`` that are missing from the date dimension."""
    new_dates = find_new_rows(
        store.read(DIM_DATE.name), build_calendar(store.spark, start, end), "date_key"
    )
    return store.stage(DIM_DATE.name, new_dates).appended()


def stage_payment_methods(store: TableStore) -> Change:
    """Stage inserts for new payment method codes. Existing methods are never updated."""
    name = DIM_PAYMENT_METHOD.name
    key = DIM_PAYMENT_METHOD.key
    new_methods = find_new_rows(
        store.read(name), payment_methods(store.spark), "method_code"
    )
    keyed_df = with_unique_keys(new_methods, key, store.state(name).last_key)
    return store.stage(
        name, keyed_df, columns=DIM_PAYMENT_METHOD.columns, key=key
    ).appended()


def stage_stores(store: TableStore, sources: Sources) -> Change:
    """Stage an SCD Type 1 upsert of the open stores. A store that closes keeps its last row."""
    source_df = _select_dimension_columns(
        sources["stores"].filter(is_open_store()), DIM_STORE
    )
    return _stage_merge(
        store, DIM_STORE, apply_scd1(store.read(DIM_STORE.name), source_df, "store_id")
    )


def stage_products(store: TableStore, sources: Sources, day: date) -> Change:
    """Stage an SCD Type 3 upsert of the products, retaining each product's previous category."""
    merged_df = apply_scd3(
        store.read(DIM_PRODUCT.name),
        _select_dimension_columns(
            with_category(sources["products"], sources), DIM_PRODUCT
        ),
        "product_id",
        tracked="category_name",
        previous="prev_category_name",
        changed_on="category_changed_at",
        day=day,
    )
    return _stage_merge(store, DIM_PRODUCT, merged_df)


def stage_customers(
    store: TableStore, sources: Sources, day: date, policy: LoadPolicy = DEFAULT_POLICY
) -> Change:
    """Stage an SCD Type 2 merge of the customers.

    A new customer or a change in status or tier opens a version and closes any previous one.
    """
    merged_df = apply_scd2(
        store.read(DIM_CUSTOMER.name),
        _select_dimension_columns(get_eligible_customers(sources, day), DIM_CUSTOMER),
        "customer_id",
        tracked=TRACKED_CUSTOMER_COLUMNS,
        day=day,
        fallbacks=CUSTOMER_DEFAULTS,
        history_start=policy.history_start,
    )
    return _stage_merge(store, DIM_CUSTOMER, merged_df)


def _select_dimension_columns(df: DataFrame, dimension: Table) -> DataFrame:
    return df.select(*[column for column in df.columns if column in dimension.columns])


def _stage_merge(store: TableStore, dimension: Table, merged_df: DataFrame) -> Change:
    keyed_df = with_unique_keys(
        merged_df, dimension.key, store.state(dimension.name).last_key
    )
    return store.stage(
        dimension.name,
        keyed_df,
        columns=dimension.columns,
        key=dimension.key,
        counts={"rows_changed": col(ROW_CHANGED)},
    )
