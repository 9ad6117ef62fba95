"""Parser for CSV request logs whose schema varies by file.

Spark's CSV reader applies one header to all files and silently repairs malformed lines. This module
instead parses each file's header into a small layout row and joins it to that file's lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case
from logmoat.functions.text import null_if_empty, to_integer, trim_whitespace
from logmoat.primitives.columns import compute_once
from logmoat.primitives.lookup import join_lookup
from logmoat.sources.records import (
    PARSED,
    REJECTED,
    SKIPPED,
    is_content,
    record_from_texts,
)

CSV_FORMAT = "csv"
# Accepted header names for each field, in order of preference.
HEADER_ALIASES = {
    "url": ("url", "path", "uri"),
    "ip": ("ip", "client_ip", "remote_addr"),
    "method": ("method", "verb"),
    "status": ("status", "status_code"),
    "ua": ("ua", "user_agent"),
    "ts": ("ts", "timestamp", "time"),
}

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_NEXT_CELL = rf'\G((?:"{_QUOTED_TEXT}"|(?!"))[^,]*+),'
# Captures a quoted cell's text up to the next quote, plus the second quote of an escaped pair. Each
# match resumes where the previous one ended. Text after the closing quote is kept unchanged.
_QUOTED_SEGMENT = r'(?s)(?:\A"|\G(?!\A))([^"]*+)"("|.*)'


def _cells(line: Column) -> Column:
    """Split a line into raw cells, stopping at an unterminated quote."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_CELL), 1)


def _unquote(cell: Column) -> Column:
    return F.regexp_replace(cell, _QUOTED_SEGMENT, "$1$2")


def _detect_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's line count and, if it starts with a request log header, its ``layout``."""
    header = F.col("first.line")
    header_names = F.transform(
        _cells(header), lambda cell: F.lower(trim_whitespace(_unquote(cell)))
    )
    positions = [
        F.coalesce(*[F.nullifzero(F.array_position("names", name)) for name in aliases])
        .cast("int")
        .alias(field)
        for field, aliases in HEADER_ALIASES.items()
    ]
    layout = F.struct(
        F.col("first.line_no").alias("header_no"),
        F.array_size("names").alias("width"),
        *positions,
    )
    headers_df = lines_df.groupBy("log_file").agg(
        F.min(F.struct("line_no", "line")).alias("first"), F.count("*").alias("lines")
    )
    parsed_headers_df = compute_once(
        headers_df, "names", F.when(header.contains(","), header_names)
    )
    is_request_log = layout["url"].isNotNull()
    return parsed_headers_df.select(
        "log_file", "lines", F.when(is_request_log, layout).alias("layout")
    )


def with_csv_record(lines_df: DataFrame) -> DataFrame:
    """Add ``csv_outcome`` and, for parsed lines, ``csv_record``. Both are null in non-CSV files."""
    line = F.col("line")
    cells = F.col("_cells")
    raw_fields = F.col("_texts")
    has_layout = F.col("layout").isNotNull()
    field_exprs = [
        null_if_empty(
            _unquote(F.try_element_at(cells, F.col(f"layout.{field}")))
        ).alias(field)
        for field in HEADER_ALIASES
    ]
    is_header = F.col("line_no") == F.col("layout.header_no")
    is_valid_record = (
        (F.array_size(cells) <= F.col("layout.width"))
        & (F.array_join(cells, ",") == line)
        & (
            raw_fields["status"].isNull()
            | to_integer(raw_fields["status"], "int").isNotNull()
        )
    )
    outcome = first_matching_case(
        [
            (~has_layout, None),
            (is_header | (trim_whitespace(line) == ""), SKIPPED),
            (is_valid_record, PARSED),
            (is_content(trim_whitespace(line)), REJECTED),
        ],
        SKIPPED,
    )
    record = record_from_texts({field: raw_fields[field] for field in HEADER_ALIASES})

    df = join_lookup(
        lines_df, _detect_layouts(lines_df), ["log_file"], row_count="lines"
    )
    df = compute_once(df, "_cells", F.when(has_layout, _cells(line)))
    df = compute_once(df, "_texts", F.when(has_layout, F.struct(*field_exprs)))
    df = compute_once(df, "csv_outcome", outcome)
    df = compute_once(df, "csv_record", F.when(F.col("csv_outcome") == PARSED, record))
    return df.drop("layout", "_cells", "_texts")


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Return only lines from CSV files, each with its ``outcome`` and any parsed fields."""
    return (
        with_csv_record(lines_df)
        .filter(F.col("csv_outcome").isNotNull())
        .select(
            *lines_df.columns, F.col("csv_outcome").alias("outcome"), "csv_record.*"
        )
    )
