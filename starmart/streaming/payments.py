"""Join orders and payments that arrive on separate streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from starmart.model.schema import DATE, INT, MONEY, TEXT, Field, Table, id_field
from starmart.model.source_tables import PAYMENTS, SALES_ORDERS
from starmart.operators.joins import join_lookup, union_all
from starmart.operators.key_ranges import KeySet
from starmart.plans.warehouse.facts import is_billable
from starmart.sources.layout import stage_sorted_by_key
from starmart.sources.store import Change, TableStore
from starmart.streaming.runner import start_stream

ORDER_PAYMENTS = Table(
    "order_payments",
    (
        id_field("payment_id"),
        id_field("order_id"),
        id_field("customer_id"),
        id_field("store_id"),
        Field("order_date", DATE),
        Field("payment_date", DATE),
        Field("amount", MONEY),
        Field("method", TEXT),
        Field("days_to_pay", INT),
    ),
)
ARRIVED_ORDERS = Table("arrived_orders", SALES_ORDERS.fields)
PENDING_PAYMENTS = Table("waiting_payments", PAYMENTS.fields)


def start_order_payment_join(
    orders_stream: DataFrame,
    payments_stream: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Join payments to billable orders and append the matches, whichever side arrives first.

    Orders are retained indefinitely, since another payment may arrive at any time. A payment is
    buffered only until its order arrives.
    """
    store.create(ORDER_PAYMENTS, ARRIVED_ORDERS, PENDING_PAYMENTS)
    streams = {"order": orders_stream, "payment": payments_stream}
    combined_stream = union_all(
        df.select(struct("*").alias(side)) for side, df in streams.items()
    )

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        new_dfs = {
            side: batch_df.filter(col(side).isNotNull()).select(f"{side}.*")
            for side in streams
        }
        orders_change = stage_sorted_by_key(
            store, ARRIVED_ORDERS.name, new_dfs["order"], "order_id"
        )
        # Pending payments can only match new orders, so look up stored orders for new payments only.
        existing_orders_df = KeySet(new_dfs["payment"], "order_id").rows_in(
            store.read(ARRIVED_ORDERS.name)
        )
        unmatched_df = store.read(PENDING_PAYMENTS.name).unionByName(new_dfs["payment"])

        has_order = col("has_order").isNotNull()
        orders_df = existing_orders_df.union(
            store.read_staged(orders_change)
        ).withColumn("has_order", lit(True))
        joined_df = join_lookup(
            unmatched_df, orders_df, "order_id", "left", origin=unmatched_df
        )
        joined_df = joined_df.filter(~has_order | is_billable())
        matched_change, pending_change = store.stage_routed(
            joined_df.withColumn("days_to_pay", datediff("payment_date", "order_date")),
            when(has_order, ORDER_PAYMENTS.name).otherwise(PENDING_PAYMENTS.name),
            {table.name: table.columns for table in (ORDER_PAYMENTS, PENDING_PAYMENTS)},
        )
        return [orders_change.appended(), matched_change.appended(), pending_change]

    return start_stream(
        combined_stream, store, ORDER_PAYMENTS.name, stage_batch, interval
    )
