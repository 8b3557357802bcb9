"""Column statistics and control totals for the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from starmart.functions.money import total
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    STAR_TABLES,
    TABLE_STATISTICS,
)
from starmart.operators.id_sets import count_distinct_in_block, build_id_bitmaps
from starmart.operators.joins import union_all
from starmart.operators.profiling import compute_approx_profile, compute_exact_profile
from starmart.sources.store import TableStore

PROFILED_TABLES = (FACT_SALES, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE)
SURROGATE_KEYS = [table.key for table in STAR_TABLES if table is not DIM_DATE]

# The column that identifies each table's records outside the warehouse.
BUSINESS_KEYS = {
    "dim_date": "date_key",
    "dim_payment_method": "method_code",
    "dim_store": "store_id",
    "dim_product": "product_id",
    "dim_customer": "customer_id",
    "fact_sales": "item_id",
}


def gather_statistics(store: TableStore, exact: bool = False) -> DataFrame:
    """Profile the fact table and four dimensions, and commit the result to the same store.

    Distinct counts are approximate unless ``exact`` is set, which shuffles every distinct value.
    Surrogate key values are arbitrary, so their min and max are null.
    """
    tables = {t.name: store.read(t.name).select(*t.columns) for t in PROFILED_TABLES}
    profile = compute_exact_profile(tables) if exact else compute_approx_profile(tables)
    is_non_surrogate = ~col("column_name").isin(SURROGATE_KEYS)
    min_max_columns = {
        name: when(is_non_surrogate, col(name)) for name in ("min_value", "max_value")
    }
    store.commit(store.stage(TABLE_STATISTICS, profile.withColumns(min_max_columns)))
    return store.read(TABLE_STATISTICS)


def control_totals(store: TableStore) -> DataFrame:
    """Return row and distinct business key counts per table, plus fact revenue and profit."""

    def compute_table_totals(name: str, key: str) -> DataFrame:
        df = store.read(name)
        label = lit(name).alias("table_name")
        if name != FACT_SALES.name:
            counts = count("*").alias("row_count"), count_distinct(key).alias(
                "id_count"
            )
            return df.agg(label, *counts)
        amounts = [total(amount).alias(amount) for amount in ("revenue", "profit")]
        counts = F.sum("row_count").alias("row_count"), F.sum(
            count_distinct_in_block()
        ).alias("id_count")
        return (
            build_id_bitmaps(df, key, aggregates=amounts)
            .agg(label, *counts, *amounts)
            .fillna(0)
        )

    return union_all(
        compute_table_totals(name, key) for name, key in BUSINESS_KEYS.items()
    )
