"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. Never null: null conditions count as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def first_match(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition."""
    (condition, result), *remaining_cases = cases
    case_expr = reduce(
        lambda acc, case: acc.when(*case), remaining_cases, when(condition, result)
    )
    return case_expr.otherwise(otherwise)
