"""Two-way reconciliation between the stored facts and the source order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from starmart.functions.logic import any_of, first_match
from starmart.functions.money import total
from starmart.model.schema import MONEY_TOTAL
from starmart.model.source_tables import METHOD_CODES
from starmart.operators.changes import get_earliest_records
from starmart.operators.joins import join_valid_at, join_lookup, union_all
from starmart.plans.audits.loads import add_drop_reasons
from starmart.plans.warehouse.facts import line_value
from starmart.plans.warehouse.policy import DEFAULT_POLICY, LoadPolicy
from starmart.sources.scratch import materialize
from starmart.sources.tables import Sources


def reconcile_load(
    facts: DataFrame,
    sources: Sources,
    policy: LoadPolicy = DEFAULT_POLICY,
    cost_history: DataFrame | None = None,
) -> DataFrame:
    """Reconcile all source lines with all stored facts and summarize them by ``outcome``.

    The normal outcomes are ``loaded`` or a line's drop reason. Any other outcome means that the
    facts are inconsistent with the sources:

    - ``missing``, ``unexpected``, ``no_line``: a line has no facts, has facts but should have been
      dropped, or no longer exists in the source.
    - ``doubled``: a line is stored more than once for the same payment.
    - ``wrong_payment``: a line is stored for a payment that is not eligible at the policy's grain.
    - ``partly_missing``: a line has no fact for one or more of its expected payments.
    - ``wrong_revenue``, ``wrong_cost``: one of a line's facts has an incorrect amount.

    For a warehouse loaded from the change feeds, pass the result of ``build_cost_history`` as
    ``cost_history``. Each line is then checked against the payments and cost visible to its load.
    """
    lines = sources["order_items"]
    base_costs = sources["products"].selectExpr("product_id", "unit_cost AS base_cost")
    lines_with_reasons = add_drop_reasons(sources, policy)
    source_lines = join_lookup(
        lines_with_reasons, base_costs, "product_id", "left", origin=lines
    )
    stored_lines = _summarize_stored_lines(
        facts,
        _get_eligible_payments(sources, policy),
        by_load_date=cost_history is not None,
    )
    joined = source_lines.join(stored_lines.drop("order_id"), "item_id", "full_outer")
    cost_columns = ["base_cost"]
    if cost_history is not None:
        with_as_of_date = joined.withColumn("eve", date_sub("load_date", 1))
        joined = join_valid_at(
            with_as_of_date,
            materialize(cost_history),
            "product_id",
            "eve",
            "left",
            origin=lines,
        )
        cost_columns.append("unit_cost")

    line_amount = line_value()
    fact_count = col("facts")
    valid_costs = [
        (col("quantity") * col(name)).cast(MONEY_TOTAL) for name in cost_columns
    ]
    outcome = first_match(
        [
            (line_amount.isNull(), "no_line"),
            (fact_count.isNull(), coalesce("reason", lit("missing"))),
            (fact_count > col("payments"), "doubled"),
            (isnotnull("reason"), "unexpected"),
            (col("payments") > col("own_payments"), "wrong_payment"),
            (col("payments") < col("expected"), "partly_missing"),
            (~col("revenue").eqNullSafe(line_amount), "wrong_revenue"),
            (~any_of([col("cost").isin(valid_costs) & col("adds_up")]), "wrong_cost"),
        ],
        otherwise="loaded",
    )
    return joined.groupBy(outcome.alias("outcome")).agg(
        count(line_amount).alias("line_count"),
        total(line_amount).alias("line_value"),
        coalesce(F.sum(fact_count), lit(0)).alias("fact_count"),
        total("stored_revenue").alias("stored_revenue"),
    )


def _get_eligible_payments(sources: Sources, policy: LoadPolicy) -> DataFrame:
    """Return the payments that produce a fact row for each line of their order."""
    valid_payments = sources["payments"].filter(col("method").isin(*METHOD_CODES))
    payments = valid_payments.select("payment_id", "order_id", "payment_date")
    if policy.first_payment_only:
        return get_earliest_records(
            payments, ["order_id"], ["payment_date", "payment_id"]
        )
    return payments


def _summarize_stored_lines(
    facts: DataFrame, payments: DataFrame, by_load_date: bool
) -> DataFrame:
    """Aggregate the stored facts per order line and add the ``expected`` payment count.

    Expected payments are counted per order rather than joined to each line. Revenue or cost is
    null if it differs between a line's facts.
    """
    facts_with_payments = join_lookup(
        facts, payments, ["payment_id", "order_id"], "left", origin=facts
    )
    profit_error = F.abs(col("revenue") - col("cost") - col("profit"))
    # A payment dated on or after the load date means the load read the sources with no date cutoff.
    has_no_cutoff = (
        F.max("payment_date") >= F.min("load_date") if by_load_date else lit(True)
    )
    lines = materialize(
        facts_with_payments.groupBy("item_id").agg(
            F.min("order_id").alias("order_id"),
            F.min("load_date").alias("load_date"),
            any_of([has_no_cutoff]).alias("saw_all"),
            count("*").alias("facts"),
            count_distinct(struct("payment_id")).alias("payments"),
            count("payment_date").alias("own_payments"),
            total("revenue").alias("stored_revenue"),
            *[
                when(F.min(c) == F.max(c), F.min(c)).alias(c)
                for c in ("revenue", "cost")
            ],
            bool_and(any_of([profit_error <= Decimal("0.01")])).alias("adds_up"),
        )
    )
    # A payment is visible to loads from the next day on. Grouping by day bounds each order's
    # window partition to one row per day.
    daily_groups = union_all(
        [
            lines.select("order_id", "load_date", lit(0).alias("paid")),
            payments.selectExpr(
                "order_id", "date_add(payment_date, 1) AS load_date", "1 AS paid"
            ),
        ]
    ).groupBy("order_id", "load_date")
    order_window = Window.partitionBy("order_id")
    payment_counts = daily_groups.agg(
        F.sum(F.sum("paid")).over(order_window.orderBy("load_date")).alias("so_far"),
        F.sum(F.sum("paid")).over(order_window).alias("in_all"),
    )
    lines_with_counts = join_lookup(
        lines, payment_counts, ["order_id", "load_date"], "left", origin=lines
    )
    return lines_with_counts.withColumn("expected", expr("if(saw_all, in_all, so_far)"))
