"""Every query handles empty input tables."""

import pytest

from logmoat.plans.catalog import named_queries
from tests.builders import write_tables
from tests.comparison import run_selected_queries

# Expected row counts for queries that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "access_log_run_summary": 1,
    "balancing_comparison": 5,
    "cross_corpus_evaluation": 3,
    "data_quality_report": 1,
    "detector_ranking_metrics": 4,
    "label_confusion_matrix": 1,
    "label_quality_metrics": 1,
    "model_fine_tuning": 2,
    "model_suite_training": 4,
    "platform_kpis": 1,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", named_queries())
def test_empty_input_returns_no_rows_or_zeros(results, name):
    rows = results[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0 for row in rows for value in row.values() if type(value) is int
    )
