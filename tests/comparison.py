"""Helpers for order-independent result comparison and query plan inspection."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from logmoat.plans.catalog import named_queries
from logmoat.plans.sql import statement


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(statement(name)).to_arrow_table().to_pylist()


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the queries given by the ``name`` parameter of a module's selected tests.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    tests = [item for item in request.session.items if item.path == request.path]
    tests = [test for test in tests if "name" in test.fixturenames]

    def run_query(name: str) -> list[dict]:
        return collect_rows(named_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        query_names = sorted({test.callspec.params["name"] for test in tests})
        return {name: pool.submit(run_query, name) for name in query_names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class PlanNode(NamedTuple):
    """The description and output row count of a node in an executed plan."""

    description: str
    rows: int


def capture_parquet_scans(
    spark: SparkSession,
) -> AbstractContextManager[list[PlanNode]]:
    """Capture the Parquet scans of all queries run in the block. The list is populated on exit."""
    return _capture_plan_nodes(spark, "Scan parquet", "number of output rows")


def capture_shuffles(spark: SparkSession) -> AbstractContextManager[list[PlanNode]]:
    """Capture the shuffles of all queries run in the block. The list is populated on exit."""
    return _capture_plan_nodes(spark, "Exchange", "shuffle records written")


@contextmanager
def _capture_plan_nodes(
    spark: SparkSession, name: str, row_metric: str
) -> Iterator[list[PlanNode]]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    plan_nodes = []
    baseline_id = get_last_execution_id()
    yield plan_nodes
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        execution_metrics = as_java(status_store.executionMetrics(execution_id).toSeq())
        metric_values = {pair._1(): pair._2() for pair in execution_metrics}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(name):
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                row_count = metric_values.get(accumulator_ids[row_metric], "0")
                plan_nodes.append(
                    PlanNode(node.desc(), int(row_count.replace(",", "")))
                )


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in actual_row
            if not _values_match(actual_row[key], expected_row[key])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: Mapping) -> tuple:
    values = [
        row[name]
        for name in sorted(row, key=lambda name: (not name.endswith("_id"), name))
    ]
    non_float_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in values
        if type(value) is not float
    ]
    return repr(non_float_values), [value for value in values if type(value) is float]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
