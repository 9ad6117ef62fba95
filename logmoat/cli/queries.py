"""Commands that describe and run named queries."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logmoat.cli.options import RESULT_HELP, instant, write_or_return_result
from logmoat.plans.catalog import Query, named_queries

# Parsers for query option values, keyed by the option's type annotation.
_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    datetime | None: instant,
    Sequence[str]: lambda text: text.split(","),
}


def register(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the named query subcommands."""
    command = add_command("queries", describe_queries)
    command.add_argument("name", nargs="?", choices=named_queries(), metavar="NAME")

    command = add_command("query", run_query)
    command.add_argument("name", choices=named_queries(), metavar="NAME")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument("--set", nargs="+", default=(), metavar="OPTION=VALUE")
    command.add_argument("--output", help=RESULT_HELP)


def describe_queries(spark: SparkSession, arguments: Namespace) -> None:
    """List the named queries, or describe one with its options."""
    if arguments.name is None:
        for name, query in named_queries().items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    query = named_queries()[arguments.name]
    print(inspect.getdoc(query))
    for name, option in _get_query_options(query).items():
        print(f"  --set {name}=...  (default: {option.default!r})")


def run_query(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run a named query on a directory of tables."""
    query = named_queries()[arguments.name]
    options = dict(_parse_option(query, setting) for setting in arguments.set)
    return write_or_return_result(
        query(spark, arguments.data, **options), arguments.output
    )


def _get_query_options(query: Query) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param for param in parameters if param.default is not param.empty
    }


def _parse_option(query: Query, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    if name not in (options := _get_query_options(query)):
        raise ArgumentTypeError(f"{query.__name__} has no option {name!r}")
    try:
        return name, _OPTION_PARSERS[options[name].annotation](raw_value)
    except ValueError as error:
        raise ArgumentTypeError(f"{name}: {error}") from error
