"""Configuration options for warehouse loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

from starmart.functions.dates import date_literal
from starmart.operators.scd import HISTORY_START

# Load dates used by the jobs that take only a source directory.
YEARLY_LOAD_DAYS = (date(2024, 1, 1), date(2025, 1, 1), date(2026, 1, 1))
BUILD_DAY = YEARLY_LOAD_DAYS[-1]


@dataclass(frozen=True)
class LoadPolicy:
    """Options that control how source tables are loaded into dimensions and facts.

    Attributes:
        calendar_start: The first day of the calendar. Orders outside the calendar produce no facts.
        calendar_end: The last day of the calendar.
        history_start: The effective date of a customer's first version. If None, that version
            starts on its load date, and the customer's earlier orders never produce facts.
        first_payment_only: Create one fact per order line, for the order's first payment. Otherwise
            a line gets one fact per payment, each at the line's full value.
        strict: Fail the load if any row violates a fact table constraint, instead of rejecting the
            row. An amount that overflows fails the load either way.
    """

    calendar_start: date = date(2018, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    history_start: date | None = HISTORY_START
    first_payment_only: bool = False
    strict: bool = False

    def in_calendar(self, day: Column) -> Column:
        return day.between(
            date_literal(self.calendar_start), date_literal(self.calendar_end)
        )


DEFAULT_POLICY = LoadPolicy()
