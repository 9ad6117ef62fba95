"""Profiling, sampling and parse statistics for raw log files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import empty_array, first_matching_case, percent
from logmoat.functions.patterns import matches
from logmoat.functions.text import or_default, size_text, trim_column
from logmoat.primitives.ordering import top_n_per_group
from logmoat.sources.records import PARSED, REJECTED, SKIPPED, is_content

# Loose patterns for the two access-log formats, used only for format detection.
COMMON_LOG_PATTERN = r'^\S+ \S+ \S+ \[.*?\] "[A-Z]+ \S.*?" \d{3} \S+'
COMBINED_LOG_PATTERN = COMMON_LOG_PATTERN + r' ".*?" ".*?"'
FORMAT_PROBE_LINES = 50
PREVIEW_LINES = 5
UNKNOWN_FORMAT = "unknown"


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's size, line counts, first and last content lines, and detected format."""
    trimmed_line = trim_column("line")
    content_lines = lines.select("log_file", "line_no", "line").filter(
        is_content(trimmed_line)
    )

    def at_least_half_match(pattern: str) -> Column:
        return F.count_if(matches(trimmed_line, pattern)) * 2 >= F.count("*")

    preview_entry = F.when(F.col("place") <= PREVIEW_LINES, F.struct("line_no", "line"))
    preview_lines = F.sort_array(F.collect_list(preview_entry))["line"]
    log_format = first_matching_case(
        [
            (at_least_half_match(COMBINED_LOG_PATTERN), "combined"),
            (at_least_half_match(COMMON_LOG_PATTERN), "common"),
        ],
        UNKNOWN_FORMAT,
    )
    heads = (
        top_n_per_group(content_lines, ["log_file"], ["line_no"], FORMAT_PROBE_LINES)
        .groupBy("log_file")
        .agg(preview_lines.alias("first_lines"), log_format.alias("log_format"))
    )
    tails = (
        top_n_per_group(content_lines, ["log_file"], [F.desc("line_no")], PREVIEW_LINES)
        .groupBy("log_file")
        .agg(preview_lines.alias("last_lines"))
    )
    size_bytes = F.sum(F.octet_length("line") + 1)
    totals = lines.groupBy("log_file").agg(
        size_bytes.alias("size_bytes"),
        size_text(size_bytes).alias("size_text"),
        F.count("*").alias("physical_lines"),
        F.count_if(is_content(trimmed_line)).alias("content_lines"),
    )
    return (
        totals.join(heads, "log_file", "left")
        .join(tails, "log_file", "left")
        .select(
            *totals.columns,
            F.coalesce("first_lines", empty_array()).alias("first_lines"),
            F.coalesce("last_lines", empty_array()).alias("last_lines"),
            or_default("log_format", UNKNOWN_FORMAT).alias("log_format"),
        )
    )


def sample_lines(lines: DataFrame, sample_size: int = 10, seed: int = 42) -> DataFrame:
    """Return a uniform sample of each file's non-blank lines, numbered by ``slot`` in file order.

    Sampling hashes each line's position, so it is independent of row order and partitioning.
    """
    non_blank_lines = lines.select("log_file", "line_no", "line").filter(
        trim_column("line") != ""
    )
    sample_hash = F.xxhash64(F.lit(seed), "log_file", "line_no")
    sampled_lines = top_n_per_group(
        non_blank_lines, ["log_file"], [sample_hash, "line"], sample_size
    )
    numbered_lines = top_n_per_group(
        sampled_lines, ["log_file"], ["line_no", "line"], sample_size, place="slot"
    )
    return numbered_lines.select("log_file", "slot", "line_no", "line")


def build_parse_report(outcomes: DataFrame) -> DataFrame:
    """Count the attempted, parsed and rejected lines in each file."""
    outcome = F.col("outcome")
    return (
        outcomes.groupBy("log_file")
        .agg(
            F.count_if(outcome != SKIPPED).alias("attempted"),
            F.count_if(outcome == PARSED).alias("parsed"),
            F.count_if(outcome == REJECTED).alias("rejected"),
        )
        .withColumn("success_pct", percent(F.col("parsed"), F.col("attempted"), 2))
    )
