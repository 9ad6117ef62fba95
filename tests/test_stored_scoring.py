"""Models trained on large datasets score a stored table without a shuffle."""

import pytest

from logmoat.jobs import scanning, training
from logmoat.ml.binned_forest import fit_binned_forest
from logmoat.ml.bundle import FOREST, ISOLATION, Bundle, with_model_outputs
from logmoat.ml.classifiers import Classifier
from logmoat.ml.isolation import fit_isolation
from logmoat.ml.training_set import TrainingSet
from logmoat.operators.scoring import score_requests
from logmoat.primitives.lookup import derive_per_distinct_key
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.test_binned_forest import FEATURES, make_noisy_rows


@pytest.fixture(scope="module")
def rows(spark):
    extra_columns = "y", "slice(array('RULE'), 1, y) AS rule_ids", "'test' AS split"
    return make_noisy_rows(spark, 4_000).selectExpr(
        "id AS request_id", *FEATURES, *extra_columns
    )


@pytest.fixture(scope="module")
def bundle(rows):
    training_set = TrainingSet.of(rows, FEATURES)
    forest = Classifier(
        training_set.features, fit_binned_forest(training_set, [1.0, 1.0], 3, 3, 1)
    )
    return Bundle(
        {FOREST: forest, ISOLATION: fit_isolation(training_set)},
        training_set.features,
        "",
    )


def assert_unshuffled_and_equal(actual_df, expected_df):
    assert "Exchange" not in get_physical_plan(actual_df)
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert actual_df.columns == expected_df.columns


def test_score_stored_requests_does_not_shuffle(rows, bundle, as_if_large):
    joined_df = derive_per_distinct_key(
        rows, FEATURES, lambda keys_df: with_model_outputs(keys_df, bundle)
    )
    scored_df = scanning.score_stored_requests(rows, bundle)
    assert_unshuffled_and_equal(scored_df, score_requests(joined_df))


def test_predict_matrix_does_not_shuffle(rows, bundle, as_if_large):
    joined_df = derive_per_distinct_key(rows, FEATURES, bundle.predict)
    assert_unshuffled_and_equal(bundle.predict_matrix(rows), joined_df)


def test_score_held_out_does_not_shuffle(rows, bundle, as_if_large):
    forest = bundle.models[FOREST]
    joined_df = derive_per_distinct_key(
        rows.drop("split"), FEATURES, lambda keys_df: forest.score(keys_df, "p")
    )
    assert_unshuffled_and_equal(training._score_held_out(forest, rows, "p"), joined_df)
