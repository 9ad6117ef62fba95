"""Queries on raw access logs."""

from pyspark.sql import DataFrame, SparkSession

from logmoat.jobs import access_logs as jobs
from logmoat.plans.catalog import query
from logmoat.reports import log_files
from logmoat.scratch import scratch_path
from logmoat.sources.access_log import parse_access_lines
from logmoat.sources.http_captures import parse_captures
from logmoat.sources.tables import read_table, table_path


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines, partitioned for parallel parsing on all cores."""
    return read_table(spark, data_dir, "log_lines", spread=True)


def _run_feature_job(spark: SparkSession, data_dir: str) -> jobs.FeatureRun:
    output_dir = scratch_path(spark, "features")
    return jobs.build_feature_table(
        log_lines(spark, data_dir),
        output_path=f"{output_dir}/table",
        summary_path=f"{output_dir}/summary.json",
        input_path=table_path(data_dir, "log_lines"),
    )


@query
def access_log_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, labelled feature table from all access logs.

    This is the main batch job. It parses and deduplicates lines, then adds labels, request features
    and client features over a trailing five-minute window. The table is partitioned by day and
    written alongside a JSON run summary.
    """
    return _run_feature_job(spark, data_dir).features


@query
def access_log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows, rejected lines, attacks and labels of a feature run.

    Runs the full feature job and counts its output, so duplicates are counted once.
    """
    return _run_feature_job(spark, data_dir).summary


@query
def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Combined and Common Log Format lines into typed requests and quarantine the rest.

    Lines are not decoded or deduplicated. Those with an invalid timestamp are kept with a null one.
    """
    out_dir = scratch_path(spark, "parsed")
    return jobs.convert_log(
        log_lines(spark, data_dir), f"{out_dir}/requests", f"{out_dir}/rejects"
    )


@query
def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed access log lines with their file and line number.

    Rejected lines are also written as text to provide an audit trail. Blank lines and comments do
    not count as rejects.
    """
    return jobs.write_reject_log(
        log_lines(spark, data_dir), scratch_path(spark, "rejects")
    )


@query
def parse_success_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted, parsed and rejected lines per file."""
    return log_files.build_parse_report(parse_access_lines(log_lines(spark, data_dir)))


@query
def log_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's size, line counts, first and last lines and inferred format.

    Useful for inspecting a file before ingestion.
    """
    return log_files.profile_files(read_table(spark, data_dir, "log_lines"))


@query
def log_line_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible uniform sample of ten lines per file."""
    return log_files.sample_lines(read_table(spark, data_dir, "log_lines"), seed=seed)


@query
def http_capture_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw HTTP capture files into labelled requests.

    POST form data is appended to the query string, where attack payloads are expected to appear.
    """
    return parse_captures(read_table(spark, data_dir, "http_captures", spread=True))
