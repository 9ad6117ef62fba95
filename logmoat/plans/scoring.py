"""Queries that score web requests and generate alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.jobs.scanning import export_evidence, scan_urls, score_stored_requests
from logmoat.ml.bundle import SCORING_MODELS, load_scoring_bundle
from logmoat.ml.matrix import MODEL_FEATURES, build_feature_matrix
from logmoat.ml.sampling import with_split
from logmoat.operators.alerts import sessionize_alerts, select_web_hits
from logmoat.operators.request_features import (
    with_request_features,
    with_shape_features,
)
from logmoat.operators.scoring import score_requests, with_shape_estimates
from logmoat.plans.catalog import query
from logmoat.plans.models import archive_scoring_bundle, train_and_store
from logmoat.plans.requests import read_archive, load_labelled_archive
from logmoat.scratch import scratch_path, stage

_SCORE_COLUMNS = ("ml_prob", "anomaly", "score", "severity")


def _score_without_models(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = with_shape_features(load_labelled_archive(spark, data_dir))
    return score_requests(with_shape_estimates(features_df))


@query
def threat_score_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's threat score and reasons, using URL shape heuristics instead of models.

    This demonstrates the scoring formula without any training.
    """
    scored = _score_without_models(spark, data_dir)
    return scored.select("request_id", "rule_ids", *_SCORE_COLUMNS, "reasons")


@query
def web_alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per session of high-scoring requests, keyed by client and rule.

    A session ends after ten minutes of inactivity, so a scan of any length produces a single alert.
    """
    alerts = sessionize_alerts(
        select_web_hits(_score_without_models(spark, data_dir)), ["request_id"]
    )
    return alerts.select(
        "request_id",
        "host",
        "rule_id",
        F.col("target").alias("ip"),
        "first_ts",
        "last_ts",
        "hit_count",
        "score",
        "severity",
    )


@query
def threat_evidence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 250 highest-scoring requests for forensic analysis.

    The requests are written as CSV and JSON, and the result is read back from the CSV.
    """
    return export_evidence(
        _score_without_models(spark, data_dir), scratch_path(spark, "evidence")
    )


@query
def hybrid_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request using rules, the random forest and the anomaly detector.

    Both models are trained on 75% of the archive, then saved, reloaded and applied to the full
    archive.
    """
    base_columns = ("request_id", "label", "rule_ids")
    features_df = stage(
        with_request_features(load_labelled_archive(spark, data_dir)).select(
            *base_columns, *MODEL_FEATURES
        )
    )
    bundle_path = train_and_store(
        with_split(build_feature_matrix(features_df)), SCORING_MODELS
    )
    scored = score_stored_requests(features_df, load_scoring_bundle(spark, bundle_path))
    return scored.select(*base_columns, *_SCORE_COLUMNS)


@query
def url_threat_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a threat score for each distinct URL without request context.

    Use this for URL lists that have no client, timestamp or response data.
    """
    scanned = scan_urls(
        read_archive(spark, data_dir), archive_scoring_bundle(spark, data_dir)
    )
    shape_columns = ("url_length", "query_length", "url_entropy")
    return scanned.select(
        "url", "decoded_url", "rule_ids", *shape_columns, *_SCORE_COLUMNS
    )
