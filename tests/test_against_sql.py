"""Every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from logmoat.plans.catalog import named_queries
from logmoat.plans.sql import has_statement
from tests.comparison import assert_same_rows, run_selected_queries, run_reference_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if has_statement(name)]
)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_reference_sql(name, data_dir)
    assert expected, "the tables should exercise the query"
    assert_same_rows(results[name].result(), expected)
