"""The named queries, by name."""

from collections.abc import Callable
from functools import wraps
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from logmoat.session import configure_session

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "access_logs",
    "requests",
    "traffic",
    "scoring",
    "uploads",
    "ingest",
    "endpoints",
    "alerts",
    "live",
    "models",
)

_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """List a function in the catalog under its own name, and let it run in any session."""

    @wraps(function)
    def run(spark: SparkSession, *arguments: object, **options: object) -> DataFrame:
        return function(configure_session(spark), *arguments, **options)

    _QUERIES[function.__name__] = run
    return run


def named_queries() -> dict[str, Query]:
    """Every named query, in alphabetical order."""
    for area in AREAS:
        import_module(f"{__package__}.{area}")
    return dict(sorted(_QUERIES.items()))
