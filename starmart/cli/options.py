"""Command-line option definitions and helpers that build objects from parsed arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import JOBS
from starmart.plans.audits.catalog import AUDITS
from starmart.plans.learning.jobs import SEGMENT_COUNT
from starmart.plans.reports.catalog import REPORTS
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.policy import DEFAULT_POLICY, LoadPolicy
from starmart.plans.warehouse.selection import FactFilter
from starmart.sources.store import open_sources
from starmart.sources.tables import Sources
from starmart.streaming.runner import BATCH_BYTES

# A command's handler function and the names of its arguments.
Command = tuple[Callable[[SparkSession, Namespace], DataFrame | None], Sequence[str]]

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_ARG = {"action": "store_true"}


def _choice_arg(names: Collection[str]) -> dict:
    return {
        "choices": list(names),
        "metavar": "NAME",
        "help": f"one of {', '.join(names)}",
    }


LOAD_OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder of input tables, or a store that holds them",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--day": {
        **_DATE_ARG,
        "default": date.today(),
        "help": "load day (default: today)",
    },
}
CALENDAR_OPTIONS = {
    "--calendar-start": {**_DATE_ARG, "default": DEFAULT_POLICY.calendar_start},
    "--calendar-end": {**_DATE_ARG, "default": DEFAULT_POLICY.calendar_end},
}
POLICY_OPTIONS = {
    **CALENDAR_OPTIONS,
    "--no-backdating": {
        **_FLAG_ARG,
        "help": "start a customer's history on their first load day",
    },
    "--first-payment-only": {
        **_FLAG_ARG,
        "help": "one fact per line, not per line and payment",
    },
    "--strict": {
        **_FLAG_ARG,
        "help": "fail the load instead of setting faulty facts aside",
    },
}
SELECTION_OPTIONS = {
    "--first-day": {**_DATE_ARG, "help": "only facts ordered on or after this day"},
    "--last-day": {**_DATE_ARG, "help": "only facts ordered on or before this day"},
    "--order-id": {"type": int, "help": "only the facts of this order"},
    "--customer-id": {"type": int, "help": "only the facts of this customer"},
    "--product-id": {"type": int, "help": "only the facts of this product"},
    "--store-id": {"type": int, "help": "only the facts of this store"},
    "--method-code": {"help": "only the facts of this payment method"},
}
RESULT_OPTIONS = {
    "--write-to": {"help": "write the whole result to this new Parquet folder"},
    "--explain": {**_FLAG_ARG, "help": "show the plan instead of the result"},
    "--rows": {
        "type": int,
        "default": 100,
        "help": "rows of the result to show (default: 100)",
    },
}
OPTIONS = {
    **LOAD_OPTIONS,
    **POLICY_OPTIONS,
    **SELECTION_OPTIONS,
    **RESULT_OPTIONS,
    "--output": {
        "required": True,
        "help": "folder of the store that takes the results",
    },
    "--no-feeds": {**_FLAG_ARG, "help": "take the source tables as they stand"},
    "--with-sources": {
        **_FLAG_ARG,
        "help": "also empty the source tables that were ingested here",
    },
    "--exact": {**_FLAG_ARG, "help": "count distinct values exactly"},
    "--intake": {"required": True, "help": "Parquet file or folder of raw intake rows"},
    "--start-from": {"help": "folder of source tables to copy on the first run"},
    "--landing": {
        "required": True,
        "help": "folder with a subfolder per arriving table",
    },
    "--interval": {
        "help": "keep running, with this much time between batches, e.g. '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "most bytes of files per batch",
    },
    "--since-day": {
        **_DATE_ARG,
        "required": True,
        "help": "take the orders touched from this day on",
    },
    "--keep": {
        "type": int,
        "default": 100,
        "help": "commits to keep readable (default: 100)",
    },
    "--database": {"required": True, "help": "existing database of Spark's catalog"},
    "--analyze": {**_FLAG_ARG, "help": "also gather statistics for Spark's optimizer"},
    "--year": {"type": int, "required": True, "help": "the year to predict"},
    "--since": {
        "type": int,
        "default": DEFAULT_POLICY.calendar_start.year,
        "help": "first year",
    },
    "--segments": {"type": int, "default": SEGMENT_COUNT, "help": "number of segments"},
    "report": _choice_arg(REPORTS),
    "audit": _choice_arg(AUDITS),
    "job": _choice_arg(JOBS),
    "stream": _choice_arg(
        ("facts", "revenue", "intake", "customers", "products", "payments")
    ),
    "table": {"help": "name of a stored table"},
    "statement": {"help": "Spark SQL over the stored tables"},
}


def policy_from_args(args: Namespace) -> LoadPolicy:
    """Build a load policy from the ``POLICY_OPTIONS`` arguments."""
    return LoadPolicy(
        calendar_start=args.calendar_start,
        calendar_end=args.calendar_end,
        history_start=None if args.no_backdating else DEFAULT_POLICY.history_start,
        first_payment_only=args.first_payment_only,
        strict=args.strict,
    )


def selection_from_args(args: Namespace) -> FactFilter:
    """Build a fact filter from the ``SELECTION_OPTIONS`` arguments."""
    return FactFilter(
        **{field.name: getattr(args, field.name) for field in fields(FactFilter)}
    )


def read_sources_from_args(spark: SparkSession, args: Namespace) -> Sources:
    """Return the source tables as of the load date, or unmodified if change feeds are disabled."""
    sources = open_sources(spark, args.source)
    return sources if args.no_feeds else SourceSnapshot(sources, args.day)
