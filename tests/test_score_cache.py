"""Tests for the bounded per-task cache that avoids rescoring rows repeated across batches."""

import numpy as np

from logmoat.ml.binned_forest import fit_binned_forest
from logmoat.ml.isolation import fit_isolation
from logmoat.ml.score_cache import cached
from logmoat.ml.training_set import TrainingSet
from tests.test_binned_forest import FEATURES, make_noisy_rows, predict_probabilities


def test_cached_rows_are_not_rescored_until_capacity_is_exceeded():
    rows = np.random.default_rng(1).random((30, 3))
    miss_counts = []

    def sum_features(values):
        miss_counts.append(len(values))
        return values.sum(axis=1)

    score = cached(sum_features, capacity=20)
    for batch in (rows[:10], rows[5:15], rows[14::-1], rows[:0], rows, rows[:10]):
        assert score(batch).tolist() == batch.sum(axis=1).tolist()
    assert miss_counts == [10, 5, 15, 10]


def test_scores_are_independent_of_arrow_batch_size(spark, configure):
    df = make_noisy_rows(spark, 5_000).selectExpr("*", "id AS request_id").coalesce(1)
    training_set = TrainingSet.of(df, FEATURES)
    models = fit_binned_forest(training_set, [1.0, 1.0], 3, 3, 1), fit_isolation(
        training_set
    )
    single_batch_scores = [
        predict_probabilities(model, df).tolist() for model in models
    ]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    assert [
        predict_probabilities(model, df).tolist() for model in models
    ] == single_batch_scores
