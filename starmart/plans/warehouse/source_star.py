"""Run reports directly on the source tables, without materializing a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmart.functions.money import cast_money, try_cast_money
from starmart.model.schema import Table
from starmart.model.source_tables import METHOD_CODES
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_STORE,
)
from starmart.operators.calendar import build_calendar, build_calendar_columns
from starmart.operators.joins import join_many_to_many, join_valid_at, join_lookup
from starmart.plans.warehouse import dimensions
from starmart.plans.warehouse.facts import is_billable, line_amounts
from starmart.plans.warehouse.measures import (
    pre_aggregate_measures,
    project_measures,
    weight_measures,
    aggregate_measures,
)
from starmart.plans.warehouse.policy import BUILD_DAY, DEFAULT_POLICY, LoadPolicy
from starmart.plans.warehouse.star import (
    MEMBER_IDENTITY_COLUMNS,
    COLUMN_ALIASES,
    Star,
    get_dimension_attributes,
)
from starmart.sources.tables import SourceFolder, Sources

# These use the product cost and are rounded per line, so join products before aggregating lines.
_COST_DEPENDENT_MEASURES = {"cost", "profit", "loss_count"}


class SourceStar(Star):
    """A view of the star schema that a build on ``day`` would store: no surrogate keys or writes.

    With a customer ``history``, facts take the attributes of the version valid on the order date.
    Totals weight each line by its order's payment count instead of joining it to every payment.
    """

    def __init__(
        self,
        sources: Sources,
        day: date = BUILD_DAY,
        policy: LoadPolicy = DEFAULT_POLICY,
        history: DataFrame | None = None,
    ) -> None:
        if policy.first_payment_only or policy.history_start is None:
            raise ValueError("this policy needs a stored warehouse")
        self._sources = sources
        self._day = day
        self._policy = policy
        self._history = history

    @classmethod
    def over(cls, spark: SparkSession, source_dir: str) -> SourceStar:
        """Create a star schema view over the source tables in ``source_dir``."""
        return cls(SourceFolder(spark, source_dir))

    def dimension(self, table: Table) -> DataFrame:
        sources, policy = self._sources, self._policy
        spark = sources["sales_orders"].sparkSession
        builders = {
            DIM_DATE: lambda: build_calendar(
                spark, policy.calendar_start, policy.calendar_end
            ),
            DIM_PAYMENT_METHOD: lambda: dimensions.payment_methods(spark),
            DIM_STORE: lambda: sources["stores"].filter(dimensions.is_open_store()),
            DIM_PRODUCT: lambda: dimensions.with_category(self._products(), sources),
            DIM_CUSTOMER: self._customers,
        }
        return builders[table]().withColumnsRenamed(COLUMN_ALIASES[table.name])

    def facts(self, *columns: str) -> DataFrame:
        lines = self._sources["order_items"]
        payments = self._sources["payments"]
        order_payments = join_lookup(
            self._payments(columns), self._orders(columns), "order_id", origin=payments
        )
        product_lines = self._with_products(self._lines())
        sales = join_many_to_many(
            product_lines,
            order_payments,
            "order_id",
            left_origin=lines,
            right_origin=payments,
        )
        return _with_amounts(sales).select(*columns)

    def lines(self, *attributes: str) -> DataFrame:
        sales = self._with_orders(self._lines(), self._counted_orders(attributes))
        return _with_amounts(self._with_products(sales)).select(
            "item_id", *attributes, "revenue", col("payments").alias("fact_count")
        )

    def weighted(self, *attributes: str) -> DataFrame:
        return self.lines(*attributes).select(*attributes, "fact_count")

    def totals(self, group_cols: Sequence[str], *measures: str) -> DataFrame:
        orders = self._counted_orders(group_cols)
        order_cols = [name for name in group_cols if name in orders.columns]
        if len(order_cols) == len(group_cols):
            partials = self._parts_by_order(orders, measures)
        elif _COST_DEPENDENT_MEASURES & set(measures):
            sales = self._with_products(self._with_orders(self._lines(), orders))
            partials = _weight_by_payment_count(
                _project_line_measures(sales, [*group_cols, "payments"], measures),
                measures,
            )
        else:
            lines = _project_line_measures(
                self._lines(), ["item_id", "order_id", "product_id"], measures
            )
            partials = _weight_by_payment_count(
                self._with_orders(lines, orders), measures
            )
            # Pre-aggregate before the product join so line-level rows never carry product names.
            if MEMBER_IDENTITY_COLUMNS[DIM_PRODUCT] & set(group_cols):
                partials = pre_aggregate_measures(
                    partials, ["product_id", *order_cols], measures
                )
            partials = self._with_products(partials)
        return aggregate_measures(partials, group_cols, measures)

    def _parts_by_order(self, orders: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Return partials per order, aggregating lines first so large orders cause no join skew."""
        lines = _project_line_measures(
            self._with_products(self._lines()), ["order_id"], measures
        )
        order_partials = pre_aggregate_measures(lines, ["order_id"], measures)
        return _weight_by_payment_count(
            order_partials.join(orders, "order_id"), measures
        )

    def _with_orders(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        return join_lookup(
            lines, orders, "order_id", origin=self._sources["order_items"]
        )

    def _lines(self) -> DataFrame:
        return self._sources["order_items"].filter("quantity > 0")

    def _products(self) -> DataFrame:
        products = self._sources["products"].drop("unit_price")
        return products.withColumnsRenamed(COLUMN_ALIASES[DIM_PRODUCT.name])

    def _with_products(self, df: DataFrame) -> DataFrame:
        """Join products and categories separately, so that Spark has a size estimate for each."""
        origin = self._sources["order_items"] if "item_id" in df.columns else None
        joined = join_lookup(df, self._products(), "product_id", origin=origin)
        return dimensions.with_category(joined, self._sources)

    def _customers(self) -> DataFrame:
        eligible_customers = dimensions.get_eligible_customers(self._sources, self._day)
        if self._history is not None:
            return self._history.join(eligible_customers, "customer_id", "left_semi")
        return eligible_customers.fillna(dimensions.CUSTOMER_DEFAULTS).withColumn(
            "is_current", lit(1)
        )

    def _orders(self, columns: Sequence[str]) -> DataFrame:
        """Return the orders that can produce facts, with store, customer and date attributes."""
        source_orders, customers = self._sources["sales_orders"], self._customers()
        required_cols = {"customer_id", "valid_from", "valid_to", *columns}
        customers = customers.select(
            *[name for name in customers.columns if name in required_cols]
        )

        order_date = col("order_date")
        orders = source_orders.filter(
            is_billable() & self._policy.in_calendar(order_date)
        )
        orders = join_lookup(
            orders, self.dimension(DIM_STORE), "store_id", origin=source_orders
        )
        if self._history is None:
            orders = join_lookup(orders, customers, "customer_id", origin=source_orders)
        else:
            orders = join_valid_at(
                orders, customers, "customer_id", "order_date", origin=source_orders
            )
        return orders.withColumns(build_calendar_columns(order_date, columns))

    def _payments(self, columns: Sequence[str]) -> DataFrame:
        """Return payments by a known method, with the order id and requested method attributes."""
        valid_payments = self._sources["payments"].filter(
            col("method").isin(*METHOD_CODES)
        )
        method_cols = get_dimension_attributes(DIM_PAYMENT_METHOD, columns)
        if method_cols:
            with_method_code = valid_payments.selectExpr(
                "payment_id", "order_id", "method AS method_code"
            )
            valid_payments = join_lookup(
                with_method_code, self.dimension(DIM_PAYMENT_METHOD), "method_code"
            )
        return valid_payments.select("payment_id", "order_id", *method_cols)

    def _counted_orders(self, columns: Sequence[str]) -> DataFrame:
        """Return paid orders with a ``payments`` count, split by any requested method attribute."""
        payments = self._payments(columns).drop("payment_id")
        payment_counts = payments.groupBy(*payments.columns).agg(
            count("*").alias("payments")
        )
        return self._orders(columns).join(payment_counts, "order_id")


def _with_amounts(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: cast_money(amount) for name, amount in line_amounts().items()}
    )


def _project_line_measures(
    lines: DataFrame, keep_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the partials of one fact per line. Only cost-dependent measures need ``unit_cost``."""
    needs_cost = bool(_COST_DEPENDENT_MEASURES & set(measures))
    amounts = {
        name: try_cast_money(amount)
        for name, amount in line_amounts().items()
        if needs_cost or name not in _COST_DEPENDENT_MEASURES
    }
    return project_measures(lines.withColumns(amounts), keep_cols, measures)


def _weight_by_payment_count(partials: DataFrame, measures: Sequence[str]) -> DataFrame:
    return weight_measures(partials, "payments", measures)
