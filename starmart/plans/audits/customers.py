"""Audits of the stored customer dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from starmart.functions.dates import date_literal
from starmart.operators.scd import build_history_checks
from starmart.plans.warehouse.dimensions import CUSTOMER_DEFAULTS, age_group

# Changes to these untracked columns create no new version, so the dimension keeps the old value.
FROZEN_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "city",
    "region",
    "age_group",
    "how_found_us",
)


def count_history_violations(versions: DataFrame) -> DataFrame:
    """Count the versions that fail each history check and report the lowest affected customer id.

    Gaps cause a point-in-time join to drop facts, and overlaps cause it to duplicate them.
    """
    checks = build_history_checks("customer_id")

    def summarize_check(name: str) -> Column:
        return struct(
            lit(name).alias("fault"),
            count("*").alias("version_count"),
            count_if(name).alias("violations"),
            F.min(when(col(name), col("customer_id"))).alias("first_customer_id"),
        )

    summary = versions.withColumns(checks).agg(
        array(*map(summarize_check, checks)).alias("tallies")
    )
    return summary.select(inline("tallies"))


def find_drifted_values(
    versions: DataFrame, customers: DataFrame, day: date
) -> DataFrame:
    """Return the untracked values of current versions that differ from the source ``customers``.

    A customer banned after being loaded is still current, and is reported under ``is_banned``.
    """
    compared_columns = (*FROZEN_COLUMNS, "is_banned")
    string_values = array(*[col(name).cast("string") for name in compared_columns])
    stored = versions.filter("is_current = 1").withColumn("is_banned", lit(0))
    source = customers.fillna(CUSTOMER_DEFAULTS)
    source = source.withColumn("age_group", age_group(date_literal(day)))
    return (
        stored.select("customer_id", string_values.alias("stored_value"))
        .join(
            source.select("customer_id", string_values.alias("source_value")),
            "customer_id",
        )
        .withColumn("column_name", lit(list(compared_columns)))
        .selectExpr(
            "customer_id", "inline(arrays_zip(column_name, stored_value, source_value))"
        )
        .filter("stored_value IS DISTINCT FROM source_value")
    )
