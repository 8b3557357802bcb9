"""Transform order lines into sales facts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starmart.errors import ConstraintError, GrainError
from starmart.functions.dates import date_key, date_literal
from starmart.functions.logic import any_of
from starmart.functions.money import discounted_value, try_cast_money
from starmart.model.schema import FRACTION, MONEY_TOTAL, PERCENT
from starmart.model.star_tables import FACT_REJECTS, FACT_SALES
from starmart.operators.changes import get_earliest_records
from starmart.operators.id_sets import exclude_ids
from starmart.operators.joins import (
    join_many_to_many,
    join_valid_at,
    join_lookup,
    union_all,
)
from starmart.operators.key_ranges import KeySet
from starmart.operators.keys import with_unique_keys
from starmart.plans.warehouse.extract import of_orders
from starmart.plans.warehouse.increments import refresh_loaded_line_ids
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import Sources

# Fixed rate for converting the ``soul_fraction`` surcharge to USD.
USD_PER_SOUL = 666000

CANCELLED, RETURNED = "cancelled", "returned"
AMOUNT_COLUMNS = ("revenue", "cost", "profit", "soul_equivalent_usd")

_STORED_COLUMNS = [field.name for field in FACT_SALES.stored_fields]

# Fact ids and amounts have high cardinality, so delta encoding is faster and smaller than
# dictionary encoding.
FACT_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def is_billable() -> Column:
    """Return a predicate for orders that count as sales.

    Pending and returned orders are included; orders with a null status are not.
    """
    return col("status") != CANCELLED


def is_non_billable() -> Column:
    """Return a predicate for cancelled or returned orders."""
    return col("status").isin(CANCELLED, RETURNED)


def line_value() -> Column:
    """Return a line's discounted value, rounded to cents, in a wide decimal to avoid overflow."""
    return line_amounts()["revenue"].cast(MONEY_TOTAL)


def line_amounts() -> dict[str, Column]:
    """Return the exact, unrounded amounts of a line joined with its product's ``unit_cost``.

    Profit is rounded once from unrounded terms, so it can differ from revenue minus cost by a cent.
    """
    quantity = col("quantity")
    revenue = discounted_value(quantity, col("unit_price"), col("discount_pct"))
    cost = quantity * col("unit_cost")
    surcharge = coalesce("soul_fraction", lit(0)) * USD_PER_SOUL
    return dict(zip(AMOUNT_COLUMNS, (revenue, cost, revenue - cost, surcharge)))


@dataclass(frozen=True)
class FactBuilder:
    """Builds facts from order lines using pre-joined order and product lookups.

    There are far fewer orders and products than lines, so resolving their dimension keys first cuts
    the joins on the lines from seven to two. ``payments`` is only used to detect skewed order ids.
    """

    paid_orders: DataFrame
    products: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, store: TableStore, sources: Sources) -> FactBuilder:
        """Create a builder from the sources and the store's committed dimensions, at its grain."""
        paid_orders = _build_order_lookup(store, sources)
        return cls(
            paid_orders, _build_product_lookup(store, sources), sources["payments"]
        )

    def materialized(self) -> FactBuilder:
        """Return a builder with its lookups sorted by key and materialized for reuse across batches."""

        def materialize_sorted(lookup_spec: tuple[DataFrame, list[str]]) -> DataFrame:
            df, sort_keys = lookup_spec
            return materialize(
                df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
            )

        lookup_specs = (self.paid_orders, ["order_id", "payment_id"]), (
            self.products,
            ["product_id"],
        )
        paid_orders, products = run_concurrently(
            self.products.sparkSession, materialize_sorted, lookup_specs
        )
        return FactBuilder(paid_orders, products, payments=paid_orders)

    def for_batch(self, lines: DataFrame) -> FactBuilder:
        """Prune a ``materialized`` builder's lookups to the keys in ``lines``. The rest is not read."""
        join_keys = "order_id", "product_id"
        order_ids, product_ids = run_concurrently(
            lines.sparkSession, partial(KeySet, lines), join_keys
        )
        paid_orders = order_ids.rows_in(self.paid_orders, with_hot_keys=True)
        return FactBuilder(
            paid_orders, product_ids.rows_in(self.products), payments=paid_orders
        )

    def candidates(
        self, lines: DataFrame, loaded_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return one candidate fact per line and payment whose dimension rows all exist.

        Lines whose ids are in the ``loaded_ids`` bitmaps are skipped. ``fault`` is null for valid
        rows, or names the first failed rule: ``outside_calendar``, ``bad_quantity`` or ``overflow``.
        """
        pending_lines = (
            lines if loaded_ids is None else exclude_ids(lines, "item_id", loaded_ids)
        )
        lines_with_cost = join_lookup(
            pending_lines, self.products, "product_id", origin=lines
        )
        joined_df = join_many_to_many(
            lines_with_cost,
            self.paid_orders,
            "order_id",
            left_origin=lines,
            right_origin=self.payments,
        )
        reject_reason = (
            when(col("in_calendar").isNull(), "outside_calendar")
            .when(~has_positive_quantity(), "bad_quantity")
            .when(has_amount_overflow(), "overflow")
        )
        return joined_df.withColumns(
            {
                "discount_pct": coalesce("discount_pct", lit(0).cast(PERCENT)),
                "soul_fraction": coalesce("soul_fraction", lit(0).cast(FRACTION)),
                **{
                    name: try_cast_money(amount)
                    for name, amount in line_amounts().items()
                },
            }
        ).withColumn("fault", reject_reason)


def get_pending_candidates(
    store: TableStore, sources: Sources, loaded_ids: DataFrame | None
) -> DataFrame:
    """Return candidate facts for lines not in the ``loaded_ids`` bitmaps, or for all lines if None.

    Pending lines are identified first, regardless of age. Only their orders and payments are joined
    to the dimensions, so a fully loaded order costs no more than its scan.
    """
    lines = sources["order_items"]
    if loaded_ids is not None:
        lines = materialize(exclude_ids(lines, "item_id", loaded_ids))
        sources = of_orders(sources, KeySet(lines, "order_id"))
    return FactBuilder.of(store, sources).candidates(lines)


def has_positive_quantity() -> Column:
    """Return a predicate for lines with a quantity above 0. Never evaluates to null."""
    return any_of([col("quantity") > 0])


def has_amount_overflow() -> Column:
    """Return a predicate for candidates with an amount that overflows its column type."""
    return any_of(col(name).isNull() for name in AMOUNT_COLUMNS)


def set_grain(store: TableStore, first_payment_only: bool) -> None:
    """Set the fact grain to one row per line or one row per line and payment.

    The grain cannot be changed once the table contains facts.
    """
    if first_payment_only == is_first_payment_only(store):
        return
    if store.state(FACT_SALES.name).rows:
        current_grain = "line and payment" if first_payment_only else "line"
        raise GrainError(
            f"{FACT_SALES.name} already holds one fact per {current_grain}"
        )
    store.commit(
        store.unchanged(FACT_SALES.name).marked(first_payment_only=first_payment_only)
    )


def stage_facts(
    store: TableStore, candidates: DataFrame, day: date, strict: bool = False
) -> tuple[Change, Change]:
    """Stage valid candidates as new facts and invalid ones as rejects, in a single pass.

    Raises ``ConstraintError`` before anything can be committed if an amount overflows, or if
    ``strict`` is set and any row is rejected.
    """
    reject_reason = col("fault")
    facts_change, rejects_change = store.stage_routed(
        _keyed(store, candidates, day),
        when(reject_reason.isNull(), FACT_SALES.name).otherwise(FACT_REJECTS),
        {
            FACT_SALES.name: _STORED_COLUMNS,
            FACT_REJECTS: [*_STORED_COLUMNS[1:], "fault"],
        },
        key=FACT_SALES.key,
        counts={
            "fatal": (
                reject_reason.isNotNull() if strict else reject_reason == "overflow"
            )
        },
        options=FACT_ENCODING,
    )
    if facts_change.counts["fatal"]:
        violation = "break a rule of" if strict else "have an amount too large for"
        raise ConstraintError(
            f"{facts_change.counts['fatal']} rows {violation} {FACT_SALES.name}"
        )
    return facts_change.appended(), rejects_change


def load_atomic_batches(
    store: TableStore,
    builder: FactBuilder,
    lines: DataFrame,
    batch_column: str,
    day: date,
) -> DataFrame:
    """Load each batch of lines with the same ``batch_column`` value atomically.

    One invalid candidate rejects its whole batch. All batches are validated in one pass outside the
    store, so a rejected batch writes nothing to it. Returns one row per batch with
    ``candidate_count``, ``bad_count`` and ``outcome`` (``committed`` or ``refused``).
    """
    columns = [
        batch_column,
        "fault",
        *(name for name in _STORED_COLUMNS[1:] if name != "load_date"),
    ]
    candidates = materialize(
        builder.candidates(lines, refresh_loaded_line_ids(store)).select(*columns)
    )

    is_invalid = col("fault").isNotNull().alias("is_bad")
    batch_results = materialize(
        union_all(
            [lines.select(batch_column), candidates.select(batch_column, is_invalid)]
        )
        .groupBy(batch_column)
        .agg(
            count("is_bad").alias("candidate_count"),
            count_if("is_bad").alias("bad_count"),
        )
        .withColumn(
            "outcome", when(col("bad_count") > 0, "refused").otherwise("committed")
        )
    )
    valid_df = join_lookup(
        candidates,
        batch_results.filter("bad_count = 0").select(batch_column),
        batch_column,
        "left_semi",
    )
    keyed_df = _keyed(store, valid_df, day)
    facts_change = store.stage(
        FACT_SALES.name,
        keyed_df,
        columns=_STORED_COLUMNS,
        key=FACT_SALES.key,
        options=FACT_ENCODING,
    )
    store.commit(facts_change.appended(), load_date=day)
    return batch_results


def is_first_payment_only(store: TableStore) -> bool:
    """Return whether the store's grain is one fact per line."""
    return bool(store.state(FACT_SALES.name).marks.get("first_payment_only"))


def _build_order_lookup(store: TableStore, sources: Sources) -> DataFrame:
    """Return one row per payment of a billable order, with the keys of four dimensions."""
    methods = store.read("dim_payment_method").select(
        col("method_code").alias("method"), "payment_method_key"
    )
    payments = join_lookup(sources["payments"], methods, "method").select(
        "order_id", "payment_id", "payment_date", "payment_method_key"
    )
    if is_first_payment_only(store):
        payments = get_earliest_records(
            payments, ["order_id"], ["payment_date", "payment_id"]
        )

    stores = store.read("dim_store").select("store_id", "store_key")
    customer_versions = store.read("dim_customer").select(
        "customer_id", "customer_key", "valid_from", "valid_to"
    )
    dates = store.read("dim_date").select("date_key", lit(True).alias("in_calendar"))

    source_orders = sources["sales_orders"]
    orders = join_lookup(
        source_orders.filter(is_billable()), stores, "store_id", origin=source_orders
    )
    orders = join_valid_at(
        orders, customer_versions, "customer_id", "order_date", origin=source_orders
    )
    orders = join_lookup(
        orders.withColumn("date_key", date_key("order_date")), dates, "date_key", "left"
    )
    return join_lookup(payments, orders, "order_id", origin=sources["payments"]).select(
        "payment_id",
        "order_id",
        "date_key",
        "in_calendar",
        "customer_key",
        "store_key",
        "payment_method_key",
    )


def _build_product_lookup(store: TableStore, sources: Sources) -> DataFrame:
    """Return the surrogate key and current unit cost of each product in the dimension.

    Uses a union and aggregation instead of a join: Spark estimates a join's size as the product of
    its inputs, and would shuffle all lines even when the products are small enough to broadcast.
    """
    costs = sources["products"].select("product_id", "unit_cost")
    product_keys = store.read("dim_product").select("product_id", "product_key")
    grouped = union_all([costs, product_keys]).groupBy("product_id")
    return grouped.agg(
        *[F.max(name).alias(name) for name in ("unit_cost", "product_key")]
    ).dropna()


def _keyed(store: TableStore, candidates: DataFrame, day: date) -> DataFrame:
    with_load_date = candidates.withColumn("load_date", date_literal(day))
    return with_unique_keys(
        with_load_date, FACT_SALES.key, store.state(FACT_SALES.name).last_key
    )
