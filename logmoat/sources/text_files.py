"""Read text log files into DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import with_preceding_aggregates
from logmoat.scratch import stage

Paths = str | Sequence[str]


def validate_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Return a deduplicated list of files, directories or globs. Raise if any has no match."""
    path_list = [
        str(path) for path in (paths if isinstance(paths, (list, tuple)) else [paths])
    ]
    for path in path_list:
        if not filesystem.glob_exists(spark, path):
            raise FileNotFoundError(f"No such file: {path}")
    return list(dict.fromkeys(path_list))


def scan_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files in a single pass, as ``line_id``, ``log_file`` and ``line``.

    Invalid UTF-8 becomes U+FFFD. The IDs are unique and increase within a file split, but depend on
    how Spark splits the files. Jobs that report line numbers use :func:`read_log_lines`.
    """
    lines = _scan(spark, paths).select(
        F.col("serial").alias("line_id"), "log_file", "line"
    )
    return _strip_carriage_returns(lines)


def read_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines with :func:`read_numbered_lines` and strip the CR of CRLF line endings."""
    return _strip_carriage_returns(read_numbered_lines(spark, paths))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as ``line_id``, ``log_file``, ``line_no`` and ``line``, numbered from 1.

    Invalid UTF-8 becomes U+FFFD. Large files are still read in parallel splits: only the line
    count per split is shuffled to compute each split's starting offset.
    """
    split_keys = ["log_file", "split_start"]
    lines = stage(_scan(spark, paths))
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first_serial"),
        F.lit(0).alias("log"),
    )
    splits = with_preceding_aggregates(
        splits, ["log"], split_keys, sums={"before_in_log": F.col("lines")}
    )
    splits = with_preceding_aggregates(
        splits, ["log_file"], ["split_start"], sums={"before_in_file": F.col("lines")}
    )
    line_no_in_split = F.col("serial") - F.col("first_serial") + 1
    return join_lookup(lines, splits, split_keys).select(
        (F.col("before_in_log") + line_no_in_split).alias("line_id"),
        "log_file",
        (F.col("before_in_file") + line_no_in_split).alias("line_no"),
        "line",
    )


def _scan(spark: SparkSession, paths: Paths) -> DataFrame:
    raw_lines = spark.read.text(
        validate_paths(spark, paths), lineSep="\n", recursiveFileLookup=True
    )
    return raw_lines.select(
        _source_file().alias("log_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.make_valid_utf8("value").alias("line"),
    )


def _source_file() -> Column:
    """Return the URL-decoded path of each row's source file."""
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return F.regexp_replace(F.url_decode(uri), r"\Afile:/+", "/")


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    stripped = F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)
    return lines.withColumn("line", stripped)
