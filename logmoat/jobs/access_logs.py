"""Batch jobs over raw access logs."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.operators.cleaning import clean_requests
from logmoat.operators.client_windows import WINDOW_FEATURES, with_window_features
from logmoat.operators.labelling import is_attack, known_labels, label_requests
from logmoat.operators.request_features import (
    FLAG_FEATURES,
    SHAPE_FEATURES,
    with_request_features,
)
from logmoat.reports.traffic import label_counts
from logmoat.rules.web import Signature, load_signatures
from logmoat.scratch import materialize, stage
from logmoat.session import run_concurrently
from logmoat.sinks.files import overwrite_daily_table, write_lines, write_parquet
from logmoat.sources import access_log
from logmoat.sources.records import PARSED, REJECTED, select_parsed_requests
from logmoat.sources.text_files import Paths, validate_paths, scan_log_lines

FEATURE_TABLE_COLUMNS = (
    "line_id",
    "ip",
    "remote_user",
    "ts",
    "method",
    "raw_url",
    "decoded_url",
    "path",
    "query",
    "proto",
    "encoding_depth",
    "status",
    "bytes",
    "referrer",
    "ua",
    "label",
    "rule_ids",
    *SHAPE_FEATURES,
    *FLAG_FEATURES,
    *WINDOW_FEATURES,
)


@dataclass(frozen=True)
class FeatureRun:
    """The feature table written by a run, and its one-row summary."""

    features: DataFrame
    summary: DataFrame


def convert_log(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write parsed requests and rejected lines as Parquet, and return the parsed requests."""
    parsed = materialize(
        access_log.drop_parsed_text(access_log.parse_access_lines(lines))
    )
    write_tasks = {
        "requests": partial(write_parquet, select_parsed_requests(parsed), output_path),
        "rejects": partial(
            write_parquet, access_log.rejected_lines(parsed), quarantine_path
        ),
    }
    return run_concurrently(lines.sparkSession, write_tasks)["requests"]


def write_reject_log(lines: DataFrame, output_path: str) -> DataFrame:
    """Write one text line per reject, prefixed with its source file, and return the rejects."""
    rejects = stage(access_log.rejected_lines(access_log.parse_access_lines(lines)))
    sorted_rejects = rejects.sortWithinPartitions("log_file", "line_no")
    write_lines(sorted_rejects, output_path, "log_file", "entry")
    return rejects


def build_feature_table(
    lines: DataFrame,
    output_path: str,
    summary_path: str,
    input_path: str,
    signatures: Sequence[Signature] | None = None,
) -> FeatureRun:
    """Parse, clean and label log lines, then write the feature table and a JSON summary.

    All input files are treated as one log. A rerun overwrites both outputs. ``input_path`` is only
    recorded in the summary.
    """
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    cleaned, reject_count = _clean_and_count_rejects(lines)
    labelled = label_requests(cleaned, signatures, history=cleaned)
    enriched = with_window_features(labelled, "line_id", history=cleaned)
    feature_rows = with_request_features(enriched).select(*FEATURE_TABLE_COLUMNS)
    features = overwrite_daily_table(feature_rows, output_path)

    labels = known_labels(signatures)
    summary = features.agg(
        F.count("*").alias("total_parsed_rows"),
        F.lit(reject_count).cast("bigint").alias("total_rejects"),
        F.count_if(is_attack()).alias("total_attacks"),
        *label_counts(labels),
    )
    totals = summary.first().asDict()
    distribution = {label: totals.pop(label) for label in labels}
    run_summary = {
        "run_at": started_at.isoformat(),
        "input_path": str(input_path),
        "output_path": str(output_path),
        "duration_seconds": round(time.monotonic() - timer_start, 3),
        **totals,
        "label_distribution": distribution,
    }
    summary_json = json.dumps(run_summary, indent=2)
    filesystem.write_text(lines.sparkSession, summary_path, summary_json, replace=True)
    return FeatureRun(features, summary)


def _clean_and_count_rejects(lines: DataFrame) -> tuple[DataFrame, int]:
    """Parse once, count rejects and stage cleaned requests for burst and window computations.

    Rejected lines have no parsed fields, so they deduplicate to one row, counted in ``copies``.
    """
    outcome = F.col("outcome")
    cleaned = clean_requests(
        access_log.parse_access_lines(lines), "line_id", ["outcome"]
    )
    staged = stage(cleaned.drop("path_raw"))
    reject_rows = staged.filter(outcome == REJECTED).select("copies").collect()
    return staged.filter(outcome == PARSED), sum(row.copies for row in reject_rows)


def logs_to_features(
    spark: SparkSession,
    log_paths: Paths,
    output_path: str,
    summary_path: str,
    rules_path: str | None = None,
) -> FeatureRun:
    """Run :func:`build_feature_table` on text files. Fail fast if a log or rule file is missing."""
    signatures = load_signatures(rules_path)
    lines = scan_log_lines(spark, log_paths)
    source = (
        ", ".join(map(str, log_paths))
        if isinstance(log_paths, (list, tuple))
        else log_paths
    )
    return build_feature_table(lines, output_path, summary_path, source, signatures)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, renaming ``line_id`` to ``request_id``."""
    features = spark.read.parquet(*validate_paths(spark, path))
    return features.withColumnRenamed("line_id", "request_id")
