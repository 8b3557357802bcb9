"""Run one corpus job over a folder of tables: ``python -m starmart.llm JOB --source FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.llm.jobs import JOBS
from starmart.session import create_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="starmart.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument("--source", required=True, help="folder of input tables")
        subparser.add_argument(
            "--write-to", help="new Parquet folder (default: show the first rows)"
        )
    args = parser.parse_args(argv)

    result = JOBS[args.job](spark or create_session(args.master), args.source)
    if args.write_to:
        result.write.parquet(args.write_to)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
