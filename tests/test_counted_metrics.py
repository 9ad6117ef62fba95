"""Metrics computed from pre-aggregated counts exactly match row-level metrics."""

import pytest

from logmoat.jobs.training import train_suite
from logmoat.ml import bundle
from logmoat.ml.metrics import evaluate_scores
from tests.comparison import assert_same_rows, collect_rows
from tests.test_binned_forest import make_noisy_rows


def test_count_weighted_metrics_match_row_level_metrics(spark):
    df = make_noisy_rows(spark, 5_000)
    thresholds = {"a": 14.0, "b": None}
    weighted_metrics_df = evaluate_scores(
        df.groupBy("a", "b", "y").count(), thresholds, "count"
    )
    assert_same_rows(weighted_metrics_df, collect_rows(evaluate_scores(df, thresholds)))


def test_train_suite_does_not_join_scores_to_holdout_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        bundle, "score_stored", lambda *_: pytest.fail("Single rows were scored")
    )
    matrix_df = spark.range(400).selectExpr(
        "id AS request_id", "id % 7 AS url_length", "0 AS y"
    )
    metrics = train_suite(
        matrix_df, tmp_path / "bundle", tmp_path / "metrics"
    ).collect()
    assert [(row.train_rows, row.test_rows) for row in metrics] == [(300, 100)] * 4
