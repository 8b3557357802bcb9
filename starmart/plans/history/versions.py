"""SCD Type 2 customer versions, equivalent to those produced by daily loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.changes import (
    CHANGED_ON,
    UPDATE_ORDER,
    get_latest_daily_updates,
)
from starmart.operators.joins import union_all
from starmart.operators.scd import build_scd2_history
from starmart.plans.warehouse.dimensions import (
    CUSTOMER_DEFAULTS,
    TRACKED_CUSTOMER_COLUMNS,
    is_eligible_customer,
)
from starmart.sources.tables import Sources

CUSTOMER_HISTORY = "customer_history"

# The stored history records the customer's city as of the start of each version.
HISTORY_EXTRA_COLUMNS = ("city",)
HISTORY_COLUMNS = (
    "customer_id",
    "valid_from",
    "valid_to",
    "is_current",
    *TRACKED_CUSTOMER_COLUMNS,
    *HISTORY_EXTRA_COLUMNS,
)


def get_state_columns(extra_columns: Sequence[str]) -> list[str]:
    """Return the customer columns needed for versioning, plus ``extra_columns``, deduplicated."""
    return list(
        dict.fromkeys(
            ["customer_id", *TRACKED_CUSTOMER_COLUMNS, "is_banned", *extra_columns]
        )
    )


def get_daily_states(
    updates: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest update per customer and day."""
    key, *columns = get_state_columns(extra_columns)
    return get_latest_daily_updates(updates, key, columns)


def build_history_from_states(states: DataFrame) -> DataFrame:
    """Build SCD2 versions from daily states, skipping states in which the customer is banned."""
    return build_scd2_history(
        states.filter(is_eligible_customer()).drop("is_banned", *UPDATE_ORDER),
        "customer_id",
        CHANGED_ON,
        tracked=TRACKED_CUSTOMER_COLUMNS,
        fallbacks=CUSTOMER_DEFAULTS,
    )


def build_customer_history(
    sources: Sources, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build all customer versions, with status, tier and ``extra_columns`` as of their start."""
    base = sources["customers"].select(*get_state_columns(extra_columns))
    return build_history_from_states(
        union_all([base, get_daily_states(sources["customer_updates"], extra_columns)])
    )
