"""Constraint violation audits for tables that are already typed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.model.schema import Table
from starmart.model.source_tables import SOURCE_TABLES
from starmart.model.star_tables import STAR_TABLES
from starmart.operators.constraints import count_violations, find_violations
from starmart.sources.store import TableStore
from starmart.sources.tables import Sources

SOURCE_VIOLATIONS = "source_violations"
STAR_VIOLATIONS = "star_violations"


def audit_sources(sources: Sources, output: TableStore) -> DataFrame:
    """Store the row id and rule of each source violation, and return the counts per rule."""
    return _run_audit(SOURCE_TABLES, sources, output, SOURCE_VIOLATIONS)


def audit_star(warehouse: TableStore, output: TableStore) -> DataFrame:
    """Store and count violations in a stored star schema, as Parquet enforces no constraints."""
    return _run_audit(STAR_TABLES, warehouse, output, STAR_VIOLATIONS)


def _run_audit(
    tables: Sequence[Table],
    data: Mapping[str, DataFrame],
    output: TableStore,
    output_table: str,
) -> DataFrame:
    output.commit(output.stage(output_table, find_violations(tables, data)))
    return count_violations(tables, data, output.read(output_table))
