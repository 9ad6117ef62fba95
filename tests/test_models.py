"""Tests for model quality on held-out data, reproducibility, persistence and metrics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logmoat.jobs import training
from logmoat.ml import bundle as bundles
from logmoat.ml.classifiers import Classifier, fit_forest, fit_logistic
from logmoat.ml.isolation import fit_isolation
from logmoat.ml.matrix import MODEL_FEATURES, class_sizes
from logmoat.ml.metrics import compute_class_weighted_metrics, evaluate_scores
from logmoat.ml.sampling import get_training_rows, with_split
from logmoat.ml.training_set import TrainingSet
from logmoat.operators.client_windows import WINDOW_FEATURES
from logmoat.operators.request_features import FLAG_FEATURES, SHAPE_FEATURES
from logmoat.plans import models
from logmoat.plans.access_logs import http_capture_parse
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql


@pytest.fixture(scope="module")
def predictions(spark, trained):
    bundle = bundles.load_bundle(spark, trained.bundle_path)
    return collect_rows(bundle.predict(with_split(trained.matrix)))


def test_every_model_meets_minimum_roc_auc_on_test_set(trained, predictions):
    test_rows = [row for row in predictions if row["split"] == "test"]
    assert {row["model"] for row in trained.metrics} == set(bundles.ALL_MODELS)
    for row in trained.metrics:
        assert row["train_rows"] == len(predictions) - len(test_rows)
        assert row["test_rows"] == len(test_rows)
        expected_auc = brute_force.roc_auc(test_rows, row["model"])
        assert row["roc_auc"] == pytest.approx(expected_auc, abs=1e-4)
        assert row["roc_auc"] >= (0.75 if row["model"] == bundles.ISOLATION else 0.9)


def exact_logistic_probabilities(pdf, feature_names):
    """Fit exact L2-regularised logistic regression on the training split and score every row."""
    features = pdf[list(feature_names)]
    is_training = pdf.split == "train"
    scaled = (
        (features - features[is_training].mean()) / features[is_training].std()
    ).fillna(0)
    design = scaled.assign(intercept=1.0).to_numpy()
    x = design[is_training]
    y = pdf.y[is_training].to_numpy()
    penalty = np.diag([1.0] * len(feature_names) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        hessian = x.T * (p * (1 - p)) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty @ weights)
    return (1 + np.tanh(design @ weights / 2)) / 2


def test_logistic_model_matches_exact_regularised_fit(predictions):
    pdf = pd.DataFrame(predictions)
    assert (
        np.abs(exact_logistic_probabilities(pdf, MODEL_FEATURES) - pdf.logistic).max()
        < 0.005
    )


@pytest.mark.parametrize(
    "names", [["size", "twice", "fixed", "other"], ["fixed", "zero"]]
)
def test_logistic_model_handles_constant_and_collinear_features(spark, names):
    df = spark.range(300).selectExpr(
        "double(id % 7) AS size",
        "double(id % 7 * 2) AS twice",
        "double(id % 5) AS other",
        "3D AS fixed",
        "0D AS zero",
        "int(id % 7 + id % 4 > 6) AS y",
        "'train' AS split",
    )
    pdf = pd.DataFrame(
        collect_rows(fit_logistic(TrainingSet.of(df, names)).score(df, "p"))
    )
    assert np.abs(exact_logistic_probabilities(pdf, names) - pdf.p).max() < 0.005


def test_retraining_after_repartition_reproduces_predictions(
    spark, trained, predictions
):
    # Using an Observation makes the session unserialisable; newly trained models must still work.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    split_df = with_split(trained.matrix.repartition(3))
    retrained = bundles.train_bundle(
        get_training_rows(split_df), bundles.SCORING_MODELS
    )
    columns = ["request_id", *bundles.SCORING_MODELS]
    expected = [{name: row[name] for name in columns} for row in predictions]
    assert_same_rows(retrained.predict_matrix(split_df).select(*columns), expected)


def test_features_are_matched_by_name_and_default_to_zero(spark, scoring_bundle):
    sparse_df = spark.range(1).selectExpr(
        "1 AS has_sql_kw", "NULL AS is_404", "50 AS url_length"
    )
    zeros = dict.fromkeys(set(MODEL_FEATURES) - {"has_sql_kw", "url_length"}, F.lit(0))
    actual = bundles.with_model_outputs(sparse_df, scoring_bundle).first()
    expected = bundles.with_model_outputs(
        sparse_df.withColumns(zeros), scoring_bundle
    ).first()
    assert (actual.ml_prob, actual.anomaly) == (expected.ml_prob, expected.anomaly)


def test_model_outputs_are_zero_without_bundle(spark, tmp_path):
    missing_bundle = bundles.load_scoring_bundle(spark, tmp_path / "absent")
    assert tuple(
        bundles.with_model_outputs(spark.range(1), missing_bundle).first()
    ) == (0, 0.0, 0.0)


def test_single_class_produces_constant_classifiers(spark, tmp_path):
    attacks_df = spark.range(5).selectExpr(
        "id AS request_id", "double(id) AS size", "1 AS y"
    )
    bundle = bundles.train_bundle(attacks_df, features=["size"])
    bundles.save_bundle(spark, bundle, tmp_path / "bundle")
    for row in (
        bundles.load_bundle(spark, tmp_path / "bundle").predict(attacks_df).collect()
    ):
        assert (row.logistic, row.forest, row.boosted) == (1.0, 1.0, 1.0)
        assert 0 < row.isolation <= 1


@pytest.mark.parametrize(
    "balanced, expected, error", [(False, 0.01, 0.002), (True, 0.5, 0.01)]
)
def test_forest_preserves_weight_of_duplicate_rows(spark, balanced, expected, error):
    df = spark.range(60_000).selectExpr(
        "double(id % 3) AS size", "int(id % 100 = 0) AS y"
    )
    training_set = TrainingSet.of(df, ["size"])
    assert training_set.single_rows().drop("weight").exceptAll(df).isEmpty()
    assert training_set.single_rows().count() == 60_000
    scored_df = fit_forest(training_set, balanced=balanced).score(df.limit(3), "p")
    assert [row.p for row in scored_df.collect()] == pytest.approx(
        [expected] * 3, abs=error
    )


def test_quick_fit_uses_bounded_sample(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "QUICK_FIT_ROWS", 30)
    feature_exprs = [f"double(id) AS {name}" for name in MODEL_FEATURES]
    matrix_df = spark.range(200).selectExpr(
        "id AS request_id", *feature_exprs, "0 AS y"
    )
    metrics_df = training.train_suite(
        matrix_df, tmp_path / "bundle", tmp_path / "metrics", quick=True
    )
    assert set(metrics_df.select("train_rows", "test_rows").collect()) == {(30, 50)}


def test_exported_catalogue_documents_every_feature(spark, tmp_path):
    training.export_matrix(spark.range(1), tmp_path)
    catalogue = pd.read_csv(next((tmp_path / "catalogue").glob("*.csv")))
    features = {*SHAPE_FEATURES, *FLAG_FEATURES, *WINDOW_FEATURES, "encoding_depth"}
    assert set(catalogue.name) == features
    assert catalogue.notna().all(axis=None) and set(catalogue.level) == {
        "request",
        "window",
    }


def test_isolation_forest_trains_on_benign_rows_only(spark):
    df = spark.range(3_000).selectExpr(
        "id AS request_id",
        "if(id < 1000, randn(1), 50D) AS size",
        "int(id >= 1000) AS y",
    )
    model = fit_isolation(TrainingSet.of(df, ["size"]))
    assert (model.sample_size, len(model.thresholds)) == (256, 100)
    means = dict(model.score(df, "score").groupBy("y").avg("score").collect())
    assert means[0] < 0.5 and means[1] > 0.7


def test_equal_features_get_equal_probabilities(spark, awkward_dir):
    matrix = pd.DataFrame(run_reference_sql("feature_matrix_export", awkward_dir))
    scored = pd.DataFrame(collect_rows(models.forest_attack_model(spark, awkward_dir)))
    joined = matrix.merge(scored, on=["request_id", "y"], validate="one_to_one")
    assert len(joined) == len(matrix) == len(scored)
    assert joined.groupby(list(MODEL_FEATURES)).probability.nunique().max() == 1
    assert (joined.prediction == (joined.probability > 0.5)).all()


def test_outliers_exceed_upper_quartile_of_test_scores(spark, awkward_dir):
    scored = pd.DataFrame(
        collect_rows(models.isolation_anomaly_scores(spark, awkward_dir))
    )
    cutoff = np.quantile(scored.raw_score[scored.split == "test"], 0.75)
    assert (scored.is_outlier == (scored.raw_score > cutoff)).all()
    assert (scored.anomaly == np.minimum(scored.raw_score + 0.5, 1)).all()
    split_assignments = scored[["request_id", "y", "split"]].to_dict("records")
    assert_same_rows(models.stratified_split(spark, awkward_dir), split_assignments)


def test_every_overwritten_bundle_is_backed_up(spark, tmp_path):
    def save(trained_at):
        bundle = bundles.Bundle(
            {bundles.FOREST: Classifier((), constant=0.0)}, (), trained_at
        )
        return bundles.save_bundle(spark, bundle, tmp_path / "bundle")

    initial_backup, *backups = [
        save(trained_at) for trained_at in ("first", "second", "third")
    ]
    paths = [*backups, tmp_path / "bundle"]
    trained_at_values = [bundles.load_bundle(spark, path).trained_at for path in paths]
    assert initial_backup is None and trained_at_values == ["first", "second", "third"]
    with pytest.raises(FileExistsError, match="not a model bundle"):
        bundles.save_bundle(spark, bundles.Bundle({}, (), ""), tmp_path)


def test_classifiers_generalise_to_another_site(spark, medium_dir, trained, tmp_path):
    captures_df = http_capture_parse(spark, medium_dir)
    metrics_df = training.evaluate_on_captures(
        captures_df, trained.bundle_path, tmp_path / "examples"
    )
    row_count = captures_df.count()
    attack_count = captures_df.where("label <> 'benign'").count()
    results = metrics_df.collect()
    assert [(row.test_rows, row.tp + row.fn) for row in results] == [
        (row_count, attack_count)
    ] * 3
    assert max(row.roc_auc for row in results) >= 0.7
    examples_df = spark.read.csv(
        str(tmp_path / "examples"), header=True, multiLine=True, escape='"'
    )
    assert dict(examples_df.groupBy("outcome").count().collect()) == {
        "caught": 3,
        "missed": 3,
    }


def test_fine_tuning_meets_minimum_roc_auc_on_both_datasets(
    spark, medium_dir, trained, tmp_path
):
    captures_df = http_capture_parse(spark, medium_dir)
    captures, requests = training.fine_tune(
        captures_df, trained.matrix, tmp_path / "bundle"
    ).collect()
    assert (
        captures.train_rows
        == requests.train_rows
        == captures_df.count() - captures.test_rows
    )
    assert min(captures.roc_auc, requests.roc_auc) >= 0.8
    assert all((tmp_path / "bundle" / name).is_dir() for name in bundles.ALL_MODELS)


def test_balancing_methods_resample_only_the_training_set(spark, trained, tmp_path):
    results = training.compare_balancing(trained.matrix, tmp_path / "best").collect()
    minority, majority = sorted(
        class_sizes(get_training_rows(with_split(trained.matrix))).values()
    )
    assert {row.method: row.train_samples for row in results} == {
        "none": minority + majority,
        "under": 2 * minority,
        "over": 2 * majority,
        "smote": 2 * majority,
        "class_weight": minority + majority,
    }
    assert {row.test_samples for row in results} == {
        trained.matrix.count() - minority - majority
    }
    (best,) = [row for row in results if row.is_best]
    assert best.f1_weighted == max(row.f1_weighted for row in results) >= 0.9
    written_df = spark.read.parquet(str(tmp_path / "best"))
    assert written_df.select("target_label").count() == best.train_samples


def test_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.1)], ["y", "p"]
    )
    row = evaluate_scores(df, {"p": 0.5}).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (1, 1, 1, 2)
    assert (row.roc_auc, row.pr_auc) == pytest.approx((4.5 / 6, (1 + 2 / 4) / 2))
    assert tuple(compute_class_weighted_metrics(df, "p").first()) == pytest.approx(
        (5, 0.6, 0.6, 0.6)
    )
    only_attacks = evaluate_scores(df.where("y = 1"), {"p": None}).first()
    assert (only_attacks.cutoff, only_attacks.roc_auc, only_attacks.pr_auc) == (
        0.8,
        0.5,
        0.0,
    )
