"""Commands that process raw log files."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.cli.options import (
    BUNDLE_HELP,
    LOGS_HELP,
    RULES_HELP,
    add_follow_options,
    read_log_stream,
)
from logmoat.functions.text import trim_whitespace
from logmoat.jobs import access_logs, uploads
from logmoat.jobs.scanning import scan_urls
from logmoat.ml.bundle import load_scoring_bundle
from logmoat.reports import log_files
from logmoat.rules.web import load_signatures
from logmoat.sinks.files import write_parquet
from logmoat.sources.text_files import validate_paths, read_log_lines
from logmoat.streaming.web import forward_requests


def register(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the log processing subcommands."""
    command = add_command("features", features)
    command.add_argument("logs", nargs="+", help=LOGS_HELP)
    command.add_argument("--output", required=True, help="folder of the Parquet table")
    command.add_argument(
        "--summary", help="JSON run summary; OUTPUT.summary.json by default"
    )
    command.add_argument("--rules", help=RULES_HELP)
    add_follow_options(command)

    command = add_command("profile", profile)
    command.add_argument("logs", nargs="+", help=LOGS_HELP)
    command.add_argument(
        "--sample", type=int, help="show this many random lines per file instead"
    )

    command = add_command("parse", parse)
    command.add_argument("logs", nargs="+", help=LOGS_HELP)
    command.add_argument(
        "--output", required=True, help="new folder for requests and rejects"
    )

    command = add_command("analyze", analyze)
    command.add_argument("logs", nargs="+", help=LOGS_HELP)
    command.add_argument("--output", required=True, help="new folder for the reports")
    command.add_argument("--rules", help=RULES_HELP)
    command.add_argument("--bundle", help=BUNDLE_HELP)

    command = add_command("scan", scan)
    command.add_argument("urls", nargs="+", help="text files with one URL per line")
    command.add_argument(
        "--output", required=True, help="new folder for the Parquet table"
    )
    command.add_argument("--rules", help=RULES_HELP)
    command.add_argument("--bundle", help=BUNDLE_HELP)


def features(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Build a labelled feature table from access logs, in batch or streaming mode."""
    if arguments.follow:
        signatures = load_signatures(arguments.rules)
        lines = read_log_stream(spark, arguments)
        forward_requests(
            lines, arguments.output, signatures, arguments.interval
        ).awaitTermination()
        return None
    summary_path = arguments.summary or f"{arguments.output.rstrip('/')}.summary.json"
    return access_logs.logs_to_features(
        spark, arguments.logs, arguments.output, summary_path, arguments.rules
    ).summary


def profile(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show size, line counts and format of log files."""
    lines = read_log_lines(spark, arguments.logs)
    if arguments.sample:
        return log_files.sample_lines(lines, arguments.sample).orderBy(
            "log_file", "slot"
        )
    return log_files.profile_files(lines).orderBy("log_file")


def parse(spark: SparkSession, arguments: Namespace) -> None:
    """Convert access logs to typed Parquet and quarantine malformed lines."""
    lines = read_log_lines(spark, arguments.logs)
    access_logs.convert_log(
        lines, f"{arguments.output}/requests", f"{arguments.output}/rejects"
    )


def analyze(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write JSON analyses, audit reports, a block list and a replay feed for logs of any format."""
    analysis = uploads.analyze_files(
        spark, arguments.logs, arguments.bundle, arguments.rules
    )
    file_reports = uploads.write_analyses(analysis, f"{arguments.output}/analyses")
    uploads.write_audit_reports(analysis, f"{arguments.output}/audits")
    uploads.write_block_list(analysis, f"{arguments.output}/block_list")
    uploads.write_replay_feed(analysis, f"{arguments.output}/replay")
    return file_reports.select(
        "log_file",
        "detected_format",
        "parsed_rows",
        "total_attacks",
        "verdict",
        "problem",
    )


def scan(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score URLs read from text files, one per line."""
    lines = spark.read.text(validate_paths(spark, arguments.urls))
    urls = lines.select(
        trim_whitespace(F.make_valid_utf8("value")).alias("url")
    ).filter("url <> ''")
    bundle = load_scoring_bundle(spark, arguments.bundle)
    scored_urls = scan_urls(urls, bundle, load_signatures(arguments.rules))
    return write_parquet(scored_urls, arguments.output).groupBy("severity").count()
