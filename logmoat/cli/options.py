"""Options and helpers shared by CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logmoat.sinks.files import write_parquet
from logmoat.sources.growing_files import follow_log_lines

LOGS_HELP = "log files, folders or patterns"
FEATURES_HELP = "table written by the features command"
RULES_HELP = "rule file; the built-in rules by default"
BUNDLE_HELP = "model bundle; without one, rules alone decide the score"
RESULT_HELP = "new folder for the result as Parquet; by default, show its start"


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def add_follow_options(command: ArgumentParser) -> None:
    """Add the options for tailing log files to a command."""
    command.add_argument(
        "--follow", action="store_true", help="keep reading as the logs grow"
    )
    command.add_argument(
        "--from-end", action="store_true", help="follow new lines only"
    )
    command.add_argument(
        "--interval", default="1 second", help="how often to look for new lines"
    )
    command.add_argument(
        "--once",
        action="store_const",
        dest="interval",
        help="stop following once caught up",
    )


def read_log_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Return a streaming DataFrame of log lines, using the :func:`add_follow_options` options."""
    if len(arguments.logs) > 1:
        raise ArgumentTypeError("--follow takes one file or one folder")
    return follow_log_lines(spark, arguments.logs[0], arguments.from_end)


def write_or_return_result(
    result: DataFrame, output_path: str | None
) -> DataFrame | None:
    """Write the result as Parquet if a path is given; otherwise return it for display."""
    if output_path is None:
        return result
    write_parquet(result, output_path)
    return None
