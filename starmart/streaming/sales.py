"""Load sales facts and aggregate monthly revenue from a stream of order lines."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.model.schema import (
    ID,
    INT,
    MONEY_TOTAL,
    QUANTITY_TOTAL,
    TEXT,
    Field,
    Table,
)
from starmart.model.source_tables import ORDER_ITEMS
from starmart.model.star_tables import FACT_SALES
from starmart.operators.id_sets import build_id_bitmaps
from starmart.operators.key_ranges import KeySet
from starmart.operators.subtotals import reaggregate
from starmart.plans.warehouse.facts import (
    FactBuilder,
    has_positive_quantity,
    stage_facts,
)
from starmart.plans.warehouse.increments import refresh_loaded_line_ids
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.scratch import materialize
from starmart.sources.store import Change, TableStore
from starmart.streaming.runner import start_stream

_GRAIN_TYPES = {"year": INT, "month_num": INT, "dimension": TEXT}
_MEASURE_TYPES = {"fact_count": ID, "units": QUANTITY_TOTAL, "revenue": MONEY_TOTAL}

LOCATION_REVENUE = Table(
    "location_revenue",
    tuple(Field(*column) for column in (_GRAIN_TYPES | _MEASURE_TYPES).items()),
)

# Order lines that have not produced a fact yet, e.g. because their order is unknown or unpaid.
UNMATCHED_LINES = Table("unmatched_lines", ORDER_ITEMS.stored_fields)


def start_fact_load(
    lines_stream: DataFrame,
    store: TableStore,
    builder: FactBuilder,
    load_date: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the facts and rejected rows from each micro-batch of order lines to the warehouse.

    Lines already loaded by an earlier batch or a refresh are skipped. Lines whose order is not yet
    known to ``builder`` are deferred to the next refresh.
    """

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        loaded_ids_df = KeySet(build_id_bitmaps(batch_df, "item_id"), "block").rows_in(
            refresh_loaded_line_ids(store)
        )
        facts_change, rejects_change = stage_facts(
            store,
            builder.for_batch(batch_df).candidates(batch_df, loaded_ids_df),
            load_date,
        )
        return [facts_change, rejects_change.appended()]

    return start_stream(lines_stream, store, FACT_SALES.name, stage_batch, interval)


def start_location_revenue(
    lines_stream: DataFrame,
    store: TableStore,
    get_builder: Callable[[], FactBuilder],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate revenue by order month and store location, including late data.

    Lines that produce no fact are stored and retried when the stream starts and whenever
    ``get_builder`` returns a new builder. Aggregated lines are not retained for deduplication, so
    the source must deliver each line exactly once.
    """
    table_name, builder = LOCATION_REVENUE.name, None
    store.create(LOCATION_REVENUE, UNMATCHED_LINES)

    def stage_totals(lines_df: DataFrame) -> tuple[Change, Change]:
        sold_df = lines_df.filter(has_positive_quantity())
        candidates_df = (
            builder.for_batch(sold_df).candidates(sold_df).filter("in_calendar")
        )
        facts_df = materialize(
            candidates_df.select(
                "item_id", "date_key", "store_key", "quantity", "revenue"
            )
        )
        batch_totals_df = StoredStar(store, facts_df).totals(
            list(_GRAIN_TYPES), *_MEASURE_TYPES
        )
        return (
            store.stage(
                table_name,
                reaggregate(
                    store.read(table_name).unionByName(batch_totals_df),
                    list(_GRAIN_TYPES),
                ),
            ),
            store.stage(
                UNMATCHED_LINES.name, sold_df.join(facts_df, "item_id", "left_anti")
            ),
        )

    def refresh_builder() -> None:
        nonlocal builder
        previous_builder, builder = builder, get_builder()
        if builder is not previous_builder and store.state(UNMATCHED_LINES.name).rows:
            store.commit(*stage_totals(store.read(UNMATCHED_LINES.name)))

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        refresh_builder()
        totals_change, unmatched_change = stage_totals(batch_df)
        return [totals_change, unmatched_change.appended()]

    refresh_builder()
    return start_stream(lines_stream, store, table_name, stage_batch, interval)


def cache_with_ttl(
    factory: Callable[[], FactBuilder], seconds: float
) -> Callable[[], FactBuilder]:
    """Cache the result of ``factory`` for a long-running stream, expiring it every ``seconds``."""
    start_time = time.monotonic()
    get_for_period = lru_cache(maxsize=1)(lambda period: factory())
    return lambda: get_for_period((time.monotonic() - start_time) // seconds)
