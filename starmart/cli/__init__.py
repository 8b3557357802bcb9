"""Command-line interface with one subcommand per manual or scheduled task."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.cli import checking, loading, reporting, upkeep
from starmart.cli.options import OPTIONS
from starmart.errors import StarmartError
from starmart.session import create_session

COMMANDS = {
    **loading.COMMANDS,
    **reporting.COMMANDS,
    **checking.COMMANDS,
    **upkeep.COMMANDS,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(spark or create_session(args.master), args)
    except StarmartError as error:
        print(f"starmart: {error.args[0]}", file=sys.stderr)
        return 1
    if result is not None:
        _output_result(result, args)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description="A sales warehouse on Spark.")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.explain:
        result.explain("formatted")
    elif args.write_to:
        result.write.parquet(args.write_to)
    else:
        result.show(args.rows, truncate=False)
