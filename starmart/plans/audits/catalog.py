"""Registry of the audits that run against a stored warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from starmart.plans.audits.costs import build_cost_history, restate_costs
from starmart.plans.audits.customers import (
    find_drifted_values,
    count_history_violations,
)
from starmart.plans.audits.loads import payment_fanout, find_stale_orders
from starmart.plans.audits.reconciliation import reconcile_load
from starmart.plans.warehouse.facts import is_first_payment_only
from starmart.plans.warehouse.policy import LoadPolicy
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.store import TableStore
from starmart.sources.tables import Sources


@dataclass(frozen=True)
class AuditContext:
    """Audit inputs: a warehouse, its sources and change feeds, and details of its last load.

    ``seen``, ``day`` and ``policy`` are that load's source snapshot, load date and load policy.
    """

    store: TableStore
    sources: Sources
    seen: Sources
    day: date
    policy: LoadPolicy


def _run_load_reconciliation(it: AuditContext) -> DataFrame:
    policy = replace(it.policy, first_payment_only=is_first_payment_only(it.store))
    cost_history = None if it.seen is it.sources else build_cost_history(it.sources)
    return reconcile_load(it.store["fact_sales"], it.seen, policy, cost_history)


AUDITS: dict[str, Callable[[AuditContext], DataFrame]] = {
    "load_reconciliation": _run_load_reconciliation,
    "stale_facts_audit": lambda it: find_stale_orders(
        it.store["fact_sales"], it.sources
    ),
    "payment_fanout_audit": lambda it: payment_fanout(StoredStar(it.store)),
    "cost_restatement": lambda it: restate_costs(
        StoredStar(it.store), build_cost_history(it.sources)
    ),
    "customer_history_audit": lambda it: count_history_violations(
        it.store["dim_customer"]
    ),
    "customer_drift_audit": lambda it: find_drifted_values(
        it.store["dim_customer"], it.seen["customers"], it.day
    ),
}
