"""Detect the format of uploaded logs and parse them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.text import trim_column
from logmoat.primitives.lookup import join_lookup
from logmoat.scratch import stage
from logmoat.sources.csv_log import CSV_FORMAT, with_csv_record
from logmoat.sources.mixed_log import with_mixed_record
from logmoat.sources.records import PARSED


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse each line into an ``outcome`` and, on success, ``line_format`` and the request fields.

    A file is treated as CSV if that yields at least one record, and as mixed-format otherwise. File
    names do not affect detection. Parsing takes one pass: non-CSV lines also go through the
    mixed-format parser, and the staged results determine which format applies to each file.
    """
    is_csv_record = F.col("csv_outcome").eqNullSafe(PARSED)
    candidates = with_mixed_record(
        with_csv_record(lines), F.when(~is_csv_record, trim_column("line"))
    )
    parse_results = stage(
        candidates.withColumn("record", F.coalesce("csv_record", "record")).select(
            "line_id",
            "log_file",
            "line_no",
            "csv_outcome",
            "outcome",
            "line_format",
            "record.*",
        )
    )
    file_formats = parse_results.groupBy("log_file").agg(
        F.bool_or(is_csv_record).alias("is_csv"), F.count("*").alias("lines")
    )
    is_csv = F.col("is_csv")
    return (
        join_lookup(parse_results, file_formats, ["log_file"], row_count="lines")
        .withColumns(
            {
                "outcome": F.when(is_csv, F.col("csv_outcome")).otherwise(
                    F.col("outcome")
                ),
                "line_format": F.when(is_csv, CSV_FORMAT).otherwise(
                    F.col("line_format")
                ),
            }
        )
        .drop("csv_outcome", "is_csv")
    )
