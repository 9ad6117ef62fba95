"""Queries on uploaded logs in any supported format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.jobs import uploads as jobs
from logmoat.operators.search import search_requests
from logmoat.plans.access_logs import log_lines
from logmoat.plans.catalog import query
from logmoat.plans.models import train_archive_bundle_async
from logmoat.reports import upload_reports
from logmoat.reports.log_files import build_parse_report
from logmoat.scratch import scratch_path
from logmoat.sources.csv_log import parse_csv_lines
from logmoat.sources.mixed_log import parse_mixed_lines
from logmoat.sources.records import PARSED, REQUEST_FIELDS, select_parsed_requests
from logmoat.sources.uploads import parse_uploads


def _analyze_with_rules(spark: SparkSession, data_dir: str) -> jobs.UploadAnalysis:
    return jobs.analyze_lines(log_lines(spark, data_dir))


def _analyze_with_rules_and_models(
    spark: SparkSession, data_dir: str
) -> jobs.UploadAnalysis:
    with train_archive_bundle_async(spark, data_dir) as bundle:
        return jobs.analyze_lines(log_lines(spark, data_dir), bundle)


@query
def upload_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON, standard and loosely formatted log lines into typed requests.

    The format is detected per line, so a file may mix formats.
    """
    parsed = parse_mixed_lines(log_lines(spark, data_dir)).filter(
        F.col("outcome") == PARSED
    )
    return parsed.select("line_id", "log_file", "line_format", *REQUEST_FIELDS)


@query
def upload_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV log records into typed requests, allowing headers to vary between files."""
    return select_parsed_requests(parse_csv_lines(log_lines(spark, data_dir)))


@query
def upload_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted, parsed and rejected lines per file after trying every supported format."""
    return build_parse_report(parse_uploads(log_lines(spark, data_dir)))


@query
def upload_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected format, attack totals and risk verdict for each file.

    Each file is parsed in its detected format and scored independently, using models trained on
    the archive. The full analysis is written as one JSON document per file.
    """
    output_path = scratch_path(spark, "analyses")
    return jobs.write_analyses(
        _analyze_with_rules_and_models(spark, data_dir).stored(), output_path
    ).select(
        "log_file",
        "detected_format",
        "total_lines",
        "parsed_rows",
        "rejected_lines",
        "total_attacks",
        "success_pct",
        "attack_pct",
        "peak_score",
        "verdict",
    )


@query
def upload_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown incident report with firewall commands for each file.

    It covers the verdict, severities, techniques, attackers, targets, evidence and next steps.
    """
    output_path = scratch_path(spark, "audits")
    return jobs.write_audit_reports(
        _analyze_with_rules_and_models(spark, data_dir).stored(), output_path
    )


@query
def upload_top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve attacking clients per file and flag which to block.

    The flagged addresses are also written to a plain-text firewall blocklist.
    """
    return jobs.write_block_list(
        _analyze_with_rules(spark, data_dir), scratch_path(spark, "block-list")
    )


@query
def upload_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most attacked paths per file."""
    return upload_reports.top_paths(_analyze_with_rules(spark, data_dir).requests)


@query
def upload_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's 250 highest-scoring requests, used as evidence in its analysis."""
    return upload_reports.top_events(
        _analyze_with_rules_and_models(spark, data_dir).requests
    ).select(
        "log_file", "place", "line_id", "ts", *upload_reports.REPLAYED_FIELDS, "score"
    )


@query
def upload_scored_search(
    spark: SparkSession, data_dir: str, term: str = "SHOP", preset: str | None = None
) -> DataFrame:
    """Return all scored upload requests containing a search term, with their matching presets.

    ``preset`` filters the results to one preset, such as the ``critical`` or ``high`` score band.
    """
    return search_requests(
        _analyze_with_rules_and_models(spark, data_dir).requests, term, preset
    ).select(
        "line_id",
        "log_file",
        "ip",
        "ts",
        "method",
        "decoded_url",
        "status",
        "label",
        "rule_ids",
        "ml_prob",
        "anomaly",
        "score",
        "presets",
    )


@query
def upload_threat_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each file's attacks by category, with their ATT&CK technique codes."""
    return upload_reports.summarize_threat_techniques(
        _analyze_with_rules(spark, data_dir).requests
    ).drop("technique")


@query
def upload_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's requests by severity, status and method."""
    return upload_reports.distributions(_analyze_with_rules(spark, data_dir).requests)


@query
def threat_replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the attacks found in uploads for replay into live web log ingestion.

    Each batch is written as a JSON payload so that historical findings can feed into live alerts.
    """
    batches = jobs.write_replay_feed(
        _analyze_with_rules(spark, data_dir), scratch_path(spark, "replay")
    )
    return batches.select(
        "line_id", "log_file", "batch_no", *upload_reports.REPLAYED_FIELDS
    )
