"""The ``shoptide`` CLI, with one subcommand per job."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptide.cli import batch, streams
from shoptide.plans.catalog import discover_reports
from shoptide.session import build_session
from shoptide.sources.schemas import InputError


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptide", description="Web shop analytics on Spark."
    )
    parser.add_argument(
        "--hive", action="store_true", help="look tables up in the Hive metastore"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("reports", help="List the ready-made reports.")
    batch.commands.add_to(subparsers)
    streams.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code. Job failures propagate so that schedulers can detect them."""
    args = build_parser().parse_args(argv)
    if args.command == "reports":
        for name, report in discover_reports().items():
            print(f"{name}: {report.__doc__}")
        return 0

    spark_conf = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    spark = SparkSession.getActiveSession() or build_session(
        f"shoptide {args.command}", spark_conf
    )
    try:
        args.run(spark, args)
    except InputError as error:
        print(f"shoptide: {error}", file=sys.stderr)
        return 2
    return 0
