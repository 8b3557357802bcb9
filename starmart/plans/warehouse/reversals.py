"""Reverse the facts of cancelled and returned orders without modifying the fact table.

A stored fact is never deleted. Instead a reversal entry with ``sign`` -1 is posted against it, and
an entry with ``sign`` 1 if its order is reinstated. Net sales are the facts plus these entries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from starmart.functions.dates import date_literal
from starmart.functions.money import total
from starmart.model.star_tables import FACT_REVERSALS, FACT_SALES
from starmart.operators.joins import union_all
from starmart.operators.key_ranges import KeySet
from starmart.plans.warehouse.facts import is_non_billable
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.scratch import materialize
from starmart.sources.store import TableStore
from starmart.sources.tables import conform_to_schema

_INHERITED_FACT_COLUMNS = ("sale_key", "date_key", "revenue", "profit")


def post_reversals(store: TableStore, orders: DataFrame, day: date) -> None:
    """Append the entries that reconcile net sales with the status of ``orders``.

    Each entry is the difference between the required and posted reversals, so this is idempotent.
    """
    store.create(FACT_REVERSALS)
    # Materialize the non-billable orders so their size is known and the facts need not be shuffled.
    non_billable_keys = KeySet(
        materialize(orders.filter(is_non_billable()).select("order_id")), "order_id"
    )
    facts_to_reverse = non_billable_keys.rows_in(
        store.read(FACT_SALES.name), with_hot_keys=True
    )
    posted_entries = store.read(FACT_REVERSALS.name)
    new_entries = (
        facts_to_reverse.selectExpr(*_INHERITED_FACT_COLUMNS, "-1 AS sign")
        .unionByName(
            posted_entries.selectExpr(*_INHERITED_FACT_COLUMNS, "-sign AS sign")
        )
        .groupBy(*_INHERITED_FACT_COLUMNS)
        .agg(F.sum("sign").alias("sign"), date_literal(day).alias("load_date"))
        .filter("sign != 0")
    )
    change = store.stage(
        FACT_REVERSALS.name, conform_to_schema(new_entries, FACT_REVERSALS)
    )
    store.commit(change.appended(), load_date=day)


def net_sales(store: TableStore) -> DataFrame:
    """Return gross revenue, reversal and reinstatement counts, and net amounts by order month."""
    rows = union_all(store.read(table.name) for table in (FACT_SALES, FACT_REVERSALS))
    sign, revenue = col("sign"), col("revenue")
    weight = coalesce(sign, lit(1))
    return (
        StoredStar(store, rows)
        .facts("year", "month_num", "sign", "revenue", "profit")
        .groupBy("year", "month_num")
        .agg(
            total(when(sign.isNull(), revenue)).alias("gross_revenue"),
            count_if(sign == -1).alias("reversal_count"),
            count_if(sign == 1).alias("reinstatement_count"),
            total(revenue * weight).alias("net_revenue"),
            total(col("profit") * weight).alias("net_profit"),
        )
    )
