"""Queries that build training sets, train models and evaluate them."""

from collections.abc import Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.text import or_default
from logmoat.jobs import training
from logmoat.ml import bundle as bundles
from logmoat.ml import sampling
from logmoat.ml.matrix import CONTINUOUS_FEATURES, MODEL_FEATURES, build_feature_matrix
from logmoat.ml.metrics import (
    CONFUSION_COUNTS,
    DECISION_THRESHOLD,
    METRICS,
    OUTLIER_QUANTILE,
    evaluate_scores,
)
from logmoat.ml.sampling import SEED, get_held_out_rows, get_training_rows, with_split
from logmoat.ml.smote import generate_synthetic_rows, with_synthetic_rows
from logmoat.plans.access_logs import http_capture_parse
from logmoat.plans.catalog import query
from logmoat.plans.requests import load_labelled_archive
from logmoat.primitives.quantiles import exact_quantile
from logmoat.scratch import scratch_path, stage
from logmoat.session import in_background
from logmoat.sinks.files import write_parquet

BASELINE_DETECTORS = ("url_length", "special_chars", "special_ratio", "digit_ratio")


def _stage_feature_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    return stage(build_feature_matrix(load_labelled_archive(spark, data_dir), features))


def train_and_store(split: DataFrame, names: Sequence[str], seed: int = SEED) -> str:
    """Train the named models on the training split, save the bundle and return its path."""
    spark = split.sparkSession
    path = scratch_path(spark, "bundle")
    bundles.save_bundle(
        spark, bundles.train_bundle(get_training_rows(split), names, seed=seed), path
    )
    return path


def archive_scoring_bundle(spark: SparkSession, data_dir: str) -> bundles.Bundle:
    """Train the scoring models on the request archive, save them and return the reloaded bundle."""
    path = train_and_store(
        with_split(_stage_feature_matrix(spark, data_dir)), bundles.SCORING_MODELS
    )
    return bundles.load_scoring_bundle(spark, path)


def train_archive_bundle_async(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[Future[bundles.Bundle]]:
    """Run :func:`archive_scoring_bundle` in the background while the caller prepares its input."""
    return in_background(spark, partial(archive_scoring_bundle, spark, data_dir))


@query
def feature_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table of 15 numeric features and the binary attack label.

    The table is written as Parquet, with a CSV data dictionary describing each feature.
    """
    matrix = build_feature_matrix(load_labelled_archive(spark, data_dir))
    return training.export_matrix(matrix, scratch_path(spark, "matrix"))


@query
def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each request to the train or test split, stratified by class.

    Exactly 25% of each class is held out. Assignment depends only on the seed and request IDs.
    """
    return with_split(_stage_feature_matrix(spark, data_dir, features=()), seed=seed)


@query
def random_undersampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Undersample the majority class to the minority class size and flag the retained requests.

    The balanced training set is written with its features.
    """
    flagged = sampling.with_kept(_stage_feature_matrix(spark, data_dir), seed)
    write_parquet(
        sampling.get_sampled_rows(flagged), scratch_path(spark, "undersampled")
    )
    return flagged.select("request_id", "y", "kept")


@query
def random_oversampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Oversample the minority class to the majority class size and count copies per request.

    The balanced training set is written with its features.
    """
    balanced = sampling.oversample(_stage_feature_matrix(spark, data_dir), seed)
    written = write_parquet(balanced, scratch_path(spark, "oversampled"))
    return written.groupBy("request_id", "y").agg(F.count("*").alias("copies"))


@query
def smote_oversampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate synthetic minority class rows using SMOTE with exact nearest neighbours.

    The synthetic and original rows are written together as a balanced training set.
    """
    matrix = _stage_feature_matrix(spark, data_dir, CONTINUOUS_FEATURES)
    synthetic = stage(generate_synthetic_rows(matrix, seed=seed))
    write_parquet(
        with_synthetic_rows(matrix, synthetic), scratch_path(spark, "synthesized")
    )
    return synthetic


@query
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a class weight so that both classes contribute equally."""
    return sampling.with_class_weights(
        _stage_feature_matrix(spark, data_dir, features=())
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, name: str, seed: int
) -> DataFrame:
    split = with_split(_stage_feature_matrix(spark, data_dir), seed=seed)
    bundle = bundles.train_bundle(get_training_rows(split), [name], seed=seed)
    bundles.save_bundle(spark, bundle, scratch_path(spark, name))
    return bundle.predict_matrix(split).select("request_id", "y", "split", name)


def _classify(spark: SparkSession, data_dir: str, name: str, seed: int) -> DataFrame:
    scored = _fit_and_predict(spark, data_dir, name, seed).withColumnRenamed(
        name, "probability"
    )
    return scored.withColumn(
        "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
    )


@query
def logistic_attack_model(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Predict each request's attack probability with the logistic regression baseline."""
    return _classify(spark, data_dir, bundles.LOGISTIC, seed)


@query
def forest_attack_model(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Predict each request's attack probability with the class-balanced random forest.

    This classifier is used for the threat score. Rows marked ``test`` are excluded from training.
    """
    return _classify(spark, data_dir, bundles.FOREST, seed)


@query
def boosted_attack_model(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Predict each request's attack probability with gradient-boosted trees."""
    return _classify(spark, data_dir, bundles.BOOSTED, seed)


@query
def isolation_anomaly_scores(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute each request's anomaly score relative to benign training requests.

    Training requires no attack examples, so the model can detect attack types that no rule covers.
    """
    scores = _fit_and_predict(spark, data_dir, bundles.ISOLATION, seed)
    scores = stage(scores.withColumnRenamed(bundles.ISOLATION, "raw_score"))
    threshold = exact_quantile(get_held_out_rows(scores), "raw_score", OUTLIER_QUANTILE)
    raw_score = F.col("raw_score")
    return scores.withColumns(
        {
            "anomaly": bundles.anomaly_signal(raw_score),
            "is_outlier": or_default(raw_score > F.lit(threshold), False),
        }
    )


@query
def detector_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate single-feature attack detectors as baselines for the models."""
    matrix = build_feature_matrix(
        load_labelled_archive(spark, data_dir), BASELINE_DETECTORS
    )
    metrics = evaluate_scores(matrix, dict.fromkeys(BASELINE_DETECTORS))
    return metrics.select("detector", "cutoff", *METRICS)


@query
def model_suite_training(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Train the three classifiers and the anomaly detector, and return their test metrics.

    All four models are saved as one bundle, which is reloaded for evaluation.
    """
    output_dir = scratch_path(spark, "suite")
    matrix = _stage_feature_matrix(spark, data_dir)
    return training.train_suite(
        matrix, f"{output_dir}/bundle", f"{output_dir}/metrics", seed=seed
    )


@query
def balancing_comparison(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare five strategies for handling class imbalance on the same test set.

    The data is split before resampling so that test rows cannot leak into training. The training
    set for the best strategy is written.
    """
    matrix = _stage_feature_matrix(spark, data_dir, CONTINUOUS_FEATURES)
    return training.compare_balancing(matrix, scratch_path(spark, "balanced"), seed)


@query
def model_fine_tuning(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Retrain on HTTP captures and archived requests, and return test metrics for both datasets.

    The archive is downsampled to the size of the captures so that it does not dominate training.
    """
    captures = http_capture_parse(spark, data_dir)
    matrix = _stage_feature_matrix(spark, data_dir)
    return training.fine_tune(
        captures, matrix, scratch_path(spark, "bundle"), seed
    ).drop("pr_auc")


@query
def cross_corpus_evaluation(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Evaluate classifiers trained on the archive against another site's HTTP captures.

    This shows whether the models learn general attack patterns or overfit to one site.
    """
    split = with_split(_stage_feature_matrix(spark, data_dir), seed=seed)
    train_fn = partial(train_and_store, split, bundles.CLASSIFIERS, seed)
    with in_background(spark, train_fn) as bundle_path_future:
        metrics = training.evaluate_on_captures(
            http_capture_parse(spark, data_dir),
            bundle_path_future,
            scratch_path(spark, "examples"),
        )
    return metrics.select("model", "test_rows", "attacks", *CONFUSION_COUNTS, *METRICS)
