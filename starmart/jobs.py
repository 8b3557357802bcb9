"""Registry, keyed by name, of jobs that map a session and a source directory to a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.audits import jobs as audits
from starmart.plans.history import jobs as history
from starmart.plans.learning import jobs as learning
from starmart.plans.payments import jobs as payments
from starmart.plans.quality import jobs as quality
from starmart.plans.reports import jobs as reports
from starmart.plans.warehouse import jobs as warehouse
from starmart.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        warehouse,
        reports,
        history,
        audits,
        payments,
        quality,
        learning,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
