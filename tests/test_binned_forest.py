"""Forests for large training sets are fitted on binned counts, emulating a row-level bootstrap."""

import numpy as np
import pytest

from logmoat.ml import binned_forest
from logmoat.ml.binned_forest import BINS, fit_binned_forest
from logmoat.ml.classifiers import FOREST_MAX_DEPTH, NUM_TREES, Classifier, fit_forest
from logmoat.ml.training_set import TrainingSet

FEATURES = ["a", "b", "c"]


def make_noisy_rows(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id",
        "double(id % 23) AS a",
        "double(id % 17) AS b",
        "double(id % 5) AS c",
        "int(pmod(xxhash64(id), 100) < if(id % 23 > 14 AND id % 17 < 9, 85, 8)) AS y",
    )


def predict_probabilities(model, df):
    return model.score(df, "p").orderBy("id").select("p").toArrow()["p"].to_numpy()


def test_large_forest_is_fitted_and_saved_without_expanding_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        TrainingSet, "single_rows", lambda _: pytest.fail("Rows were expanded")
    )
    forest = fit_forest(
        TrainingSet.of(make_noisy_rows(spark, 2_000_000), FEATURES), balanced=False
    )
    df = make_noisy_rows(spark, 2_000)
    probs = predict_probabilities(forest, df)
    expected = [0.85 if i % 23 > 14 and i % 17 < 9 else 0.08 for i in range(2_000)]
    assert probs == pytest.approx(expected, abs=0.02)
    forest.save(spark, tmp_path / "forest")
    assert (
        predict_probabilities(Classifier.load(spark, tmp_path / "forest"), df) == probs
    ).all()


def test_binned_forest_matches_row_level_forest_within_sampling_noise(spark):
    df = make_noisy_rows(spark, 6_000)
    training_set = TrainingSet.of(df, FEATURES)
    weights = [3_000 / training_set.class_sizes[y] for y in (0, 1)]
    binned_probs = predict_probabilities(
        fit_binned_forest(training_set, weights, NUM_TREES, FOREST_MAX_DEPTH, 1), df
    )
    baseline_probs, reseeded_probs = (
        predict_probabilities(fit_forest(training_set, seed), df) for seed in (1, 1_000)
    )
    assert (
        np.abs(binned_probs - baseline_probs).mean()
        < 1.25 * np.abs(reseeded_probs - baseline_probs).mean()
    )


def test_variance_across_trees_matches_row_level_bootstrap(spark):
    df = spark.range(100_000).selectExpr("0D AS a", "int(id % 4 = 0) AS y")
    forest = fit_binned_forest(
        TrainingSet.of(df, ["a"]), [1.0, 1.0], 400, FOREST_MAX_DEPTH, 1
    )
    tree_probs = np.concatenate([tree.probability for tree in forest.trees])
    assert tree_probs.mean() == pytest.approx(0.25, abs=3e-4)
    assert tree_probs.std() == pytest.approx(np.sqrt(0.25 * 0.75 / 100_000), rel=0.12)


def test_forest_is_independent_of_partitioning_and_node_group_size(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(binned_forest, "_CELLS_IN_ONE_BLOCK", 300)
    df = make_noisy_rows(spark, 20_000)
    baseline_forest = fit_binned_forest(
        TrainingSet.of(df, FEATURES), [1.0, 1.0], 5, 4, 1
    )
    monkeypatch.setattr(binned_forest, "_NODES_IN_ONE_GROUP", 3)
    repartitioned_forest = fit_binned_forest(
        TrainingSet.of(df.repartition(3), FEATURES), [1.0, 1.0], 5, 4, 1
    )
    probs = predict_probabilities(baseline_forest, df)
    assert (probs == predict_probabilities(repartitioned_forest, df)).all()
    assert probs.mean() == pytest.approx(df.filter("y = 1").count() / 20_000, abs=0.005)
    assert max(len(tree.left) for tree in baseline_forest.trees) == 2**5 - 1


def test_bins_have_equal_weight_and_separate_rare_flag_values(spark):
    df = spark.range(3_200).selectExpr(
        "double(id) AS a", "double(id > 0) AS b", "id % 2 AS y"
    )
    forest = fit_binned_forest(TrainingSet.of(df, ["a", "b"]), [1.0, 1.0], 1, 1, 1)
    assert forest.edges == [[100 * i - 0.5 for i in range(1, BINS)], [0.5]]
