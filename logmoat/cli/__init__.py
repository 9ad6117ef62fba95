"""Command-line interface. Each command module registers a group of related subcommands."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logmoat.cli import logs, models, platform, queries, traffic
from logmoat.rules.files import RuleError
from logmoat.session import build_session

MAX_DISPLAY_ROWS = 500


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="logmoat", description="Security log analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        return command

    for module in (logs, traffic, models, platform, queries):
        module.register(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the resulting DataFrame if there is one, and return the exit code."""
    arguments = build_parser().parse_args(argv)
    spark_conf = dict(setting.partition("=")[::2] for setting in arguments.conf)
    spark = SparkSession.getActiveSession() or build_session(
        arguments.master, spark_conf
    )
    try:
        result = arguments.run(spark, arguments)
    except (
        FileNotFoundError,
        FileExistsError,
        RuleError,
        argparse.ArgumentTypeError,
    ) as error:
        print(f"logmoat: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
