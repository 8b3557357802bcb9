"""Temporary warehouses in the cluster's shared folder, deleted when the application exits."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from starmart.model.schema import Table
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.policy import (
    BUILD_DAY,
    DEFAULT_POLICY,
    YEARLY_LOAD_DAYS,
    LoadPolicy,
)
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import SourceFolder, Sources


def build_single_load_warehouse(
    spark: SparkSession, source_dir: str, policy: LoadPolicy = DEFAULT_POLICY
) -> TableStore:
    """Build a warehouse with one full load of the source tables, ignoring the change feeds."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    refresh(store, sources, [BUILD_DAY], policy, use_feeds=False)
    return store


def build_yearly_load_warehouse(
    spark: SparkSession, source_dir: str, policy: LoadPolicy = DEFAULT_POLICY
) -> TableStore:
    """Build a warehouse by running the yearly loads with the change feeds applied."""
    store = TableStore.temporary(spark)
    refresh(store, SourceFolder(spark, source_dir), YEARLY_LOAD_DAYS, policy)
    return store


def build_yearly_load_dimension(
    spark: SparkSession,
    source_dir: str,
    dimension: Table,
    stage_fn: Callable[[TableStore, Sources, date], Change],
) -> TableStore:
    """Build a store with a single dimension by calling ``stage_fn`` for each yearly load."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    store.create(dimension)
    for load_date in YEARLY_LOAD_DAYS:
        store.commit(
            stage_fn(store, SourceSnapshot(sources, load_date), load_date),
            load_date=load_date,
        )
    return store
