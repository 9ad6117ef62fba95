"""Queries that clean, label and extract features from the request archive."""

from pyspark.sql import DataFrame, SparkSession

from logmoat.operators import ground_truth, labelling, site_rules
from logmoat.operators.cleaning import clean_requests, normalize_fields, with_url_parts
from logmoat.operators.client_windows import WINDOW_FEATURES, with_window_features
from logmoat.operators.request_features import (
    FLAG_FEATURES,
    SHAPE_FEATURES,
    with_flags,
    with_shape_features,
)
from logmoat.operators.search import search_requests
from logmoat.operators.techniques import map_rule_hits_to_techniques
from logmoat.plans.catalog import query
from logmoat.scratch import stage
from logmoat.sources.tables import read_table


def read_archive(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the typed requests without cleaning them."""
    return read_table(spark, data_dir, "web_requests", spread)


def load_decoded_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all requests, including duplicates, with normalised fields and decoded URLs."""
    return with_url_parts(normalize_fields(read_archive(spark, data_dir, spread=True)))


def load_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned, deduplicated requests."""
    return clean_requests(read_archive(spark, data_dir))


def load_labelled_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned requests with their final labels."""
    return labelling.label_requests(load_clean_archive(spark, data_dir))


@query
def url_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each URL and extract its encoding depth, path and query.

    Attackers encode payloads repeatedly to evade signatures, so up to three layers are decoded.
    Paths are normalised so that equivalent paths are counted together.
    """
    return load_decoded_archive(spark, data_dir).select(
        "request_id", "decoded_url", "encoding_depth", "path_raw", "query", "path"
    )


@query
def request_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with normalised fields and decoded URLs.

    Deduplication keeps the lowest request id.
    """
    return load_clean_archive(spark, data_dir).select(
        "request_id",
        "ip",
        "remote_user",
        "ts",
        "method",
        "raw_url",
        "decoded_url",
        "encoding_depth",
        "path",
        "query",
        "proto",
        "status",
        "bytes",
        "referrer",
        "ua",
    )


@query
def signature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request by its most severe matching signature and list all matches.

    Every logged row, including duplicates, is evaluated independently.
    """
    labelled = labelling.apply_signatures(load_decoded_archive(spark, data_dir))
    return labelled.select("request_id", "label", "rule_ids")


@query
def request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned request's final label, based on signatures and login bursts.

    Five login POSTs from one client in a calendar minute count as brute force, overriding any
    other match.
    """
    return load_labelled_archive(spark, data_dir).select(
        "request_id", "ip", "ts", "label", "rule_ids"
    )


@query
def sliding_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login attempts that reach the burst threshold in a sliding one-minute window."""
    bursts = labelling.detect_sliding_login_bursts(load_clean_archive(spark, data_dir))
    return bursts.select(
        "request_id", "ip", "ts", "posts_in_window", "caught_by_minute"
    )


@query
def site_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned request using the site rule table.

    This allows detection rules to change without a release. Invalid rules are logged and skipped.
    """
    rules = read_table(spark, data_dir, "site_rules")
    labelled = site_rules.label_with_site_rules(
        load_clean_archive(spark, data_dir), rules
    )
    return labelled.select("request_id", "label", "severity", "rule_ids")


@query
def site_rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise archive hits per site rule to identify noisy, shadowed and unused rules."""
    rules = read_table(spark, data_dir, "site_rules")
    return site_rules.summarize_site_rules(load_clean_archive(spark, data_dir), rules)


@query
def web_rule_hit_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each built-in or site rule hit to its OWASP category and ATT&CK technique.

    Compliance reports use this table to count findings by those codes.
    """
    rules = read_table(spark, data_dir, "site_rules")
    return map_rule_hits_to_techniques(load_labelled_archive(spark, data_dir), rules)


@query
def url_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, character composition and entropy of each decoded URL."""
    features_df = with_shape_features(load_decoded_archive(spark, data_dir))
    return features_df.select("request_id", *SHAPE_FEATURES)


@query
def request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's keyword, method and status flags and its user agent class."""
    return with_flags(load_decoded_archive(spark, data_dir)).select(
        "request_id", *FLAG_FEATURES
    )


@query
def client_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client features over a trailing five-minute window for each cleaned request.

    Volume, error ratios, request rate and path diversity distinguish scripts and scanners from
    human users.
    """
    cleaned_df = stage(
        load_clean_archive(spark, data_dir).select(
            "request_id", "ip", "ts", "status", "path"
        )
    )
    return with_window_features(cleaned_df).select(
        "request_id", "ip", "ts", *WINDOW_FEATURES
    )


@query
def request_search(spark: SparkSession, data_dir: str, term: str = "SHOP") -> DataFrame:
    """Return labelled requests containing a search term, with their matching filter presets."""
    return search_requests(load_labelled_archive(spark, data_dir), term).select(
        "request_id", "ip", "ts", "method", "decoded_url", "status", "label", "presets"
    )


def _with_ground_truth(requests: DataFrame, data_dir: str) -> DataFrame:
    # Cleaning does not change ip or ts, so the raw columns are enough to match attack windows.
    spark = requests.sparkSession
    windows = read_table(spark, data_dir, "attack_windows")
    window_matches = ground_truth.match_timestamps_to_windows(
        read_archive(spark, data_dir), windows
    )
    return ground_truth.attach_ground_truth(requests, window_matches)


@query
def ground_truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned request's ground truth label from the recorded attack windows.

    The windows are independent of the rules, so they can be used to evaluate them. Where windows
    overlap, the last one written takes precedence.
    """
    ground_truth_df = _with_ground_truth(load_clean_archive(spark, data_dir), data_dir)
    return ground_truth_df.select("request_id", "ip", "ts", "window_id", "ground_truth")


@query
def label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of rule labels against ground truth, with totals."""
    ground_truth_df = _with_ground_truth(
        load_labelled_archive(spark, data_dir), data_dir
    )
    return ground_truth.confusion_matrix(ground_truth_df)


@query
def label_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the rule labels against ground truth."""
    ground_truth_df = _with_ground_truth(
        load_labelled_archive(spark, data_dir), data_dir
    )
    return ground_truth.compute_label_metrics(ground_truth_df)
