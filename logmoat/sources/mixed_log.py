"""Parser for logs that mix JSON lines, standard access lines and loosely formatted proxy lines."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions import json_values as js
from logmoat.functions.logic import first_matching_case
from logmoat.functions.patterns import to_java_pattern
from logmoat.functions.text import trim_column
from logmoat.primitives.columns import compute_once
from logmoat.sources.access_log import with_access_record
from logmoat.sources.records import (
    MISSING_VALUE,
    PARSED,
    REJECTED,
    SKIPPED,
    is_content,
    record_from_texts,
)

# Accepted JSON keys for each field, in order of preference.
JSON_FIELD_ALIASES = {
    "ip": ("ip", "client_ip"),
    "remote_user": ("user",),
    "ts": ("ts", "timestamp"),
    "method": ("method",),
    "url": ("url", "uri", "path"),
    "proto": ("proto",),
    "status": ("status",),
    "bytes": ("bytes",),
    "referrer": ("referrer",),
    "ua": ("ua", "user_agent"),
}
# The loose format is an IP address followed, anywhere later, by a quoted request, a status and an
# optional size. If no request follows the first address, none follows a later one, so the regex
# never backtracks to try another. It also never starts a match inside a run of hex digits. Both
# keep matching linear in the line length.
_ADDRESS = r"\b(?:\d{1,3}\.){3}\d{1,3}\b|(?<![a-fA-F0-9:])[a-fA-F0-9:]{3,}+"
_REQUEST = r'"([A-Z]{3,7})\s++(\S+)(?:\s++[A-Z0-9./]++)?"\s++(\d{3})(?:\s++(\S++))?'
_LOOSE_LINE = rf"(?s)\A(?:(?>.*?({_ADDRESS})\s).*?{_REQUEST})?.*+"
_LOOSE_GROUPS = ("ip", "method", "url", "status", "bytes")
_FALSE_OR_ZERO = ("false", "0", "0.0", "-0.0")


def parse_mixed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines, adding ``outcome`` and, on success, ``line_format`` and the request fields."""
    parsed_df = with_mixed_record(lines_df, trim_column("line"))
    return parsed_df.select(*lines_df.columns, "outcome", "line_format", "record.*")


def with_mixed_record(lines_df: DataFrame, trimmed_line: Column) -> DataFrame:
    """Add ``outcome`` and, for parsed lines, ``line_format`` and the ``record`` struct.

    JSON is tried first, then the standard format, then the loose format. Each parser runs only on
    lines that the previous parsers did not match.
    """
    text = F.col("_text")
    line_format = F.col("line_format")
    is_json = F.isnotnull("json_record")
    is_standard = F.col("is_access_line")
    formats = [
        (is_json, "json"),
        (is_standard, "standard"),
        (F.isnotnull("loose_record"), "loose"),
    ]
    outcome = first_matching_case(
        [(line_format.isNotNull(), PARSED), (text.isNull(), SKIPPED)], REJECTED
    )

    df = compute_once(lines_df, "_trimmed", trimmed_line)
    df = df.withColumn(
        "_text", F.when(is_content(F.col("_trimmed")), F.col("_trimmed"))
    )
    df = _with_json_record(df, text)
    df = with_access_record(df, F.when(~is_json, text))
    df = _with_loose_record(df, F.when(~is_json & ~is_standard, text))
    return df.withColumn("line_format", first_matching_case(formats, None)).select(
        *lines_df.columns,
        outcome.alias("outcome"),
        "line_format",
        F.coalesce("json_record", "access_record", "loose_record").alias("record"),
    )


def _with_json_record(df: DataFrame, text: Column) -> DataFrame:
    document = F.col("_json")
    json_keys = chain.from_iterable(JSON_FIELD_ALIASES.values())
    record = record_from_texts(
        {field: F.col(f"_json_{field}") for field in JSON_FIELD_ALIASES}
    )
    is_valid_record = document.isNotNull() & _is_parsable_status(F.col("_json_status"))

    df = compute_once(
        df, "_json", F.when(text.startswith("{"), js.parse_json_variant(text))
    )
    df = compute_once(df, "_members", js.get_field_texts(document, json_keys))
    # Extracting all fields in one projection would generate a method too large for the JVM to
    # compile.
    for field in JSON_FIELD_ALIASES:
        df = compute_once(
            df, f"_json_{field}", F.when(document.isNotNull(), _json_text(field))
        )
    return compute_once(df, "json_record", F.when(is_valid_record, record))


def _json_text(field: str) -> Column:
    """Return the first value among a field's aliases that is not null, empty, zero or false.

    Non-string values are serialized as compact JSON with sorted keys.
    """
    candidates = []
    for alias in JSON_FIELD_ALIASES[field]:
        text = F.col("_members")[alias]
        is_falsy = text.isin(*_FALSE_OR_ZERO) & ~js.is_string(
            js.get_field("_json", alias)
        )
        candidates.append(F.when((text != "") & ~is_falsy, text))
    return F.coalesce(*candidates)


def _is_parsable_status(status: Column) -> Column:
    """Check that the status is null, a digit string, or a number with no fraction or exponent."""
    value_type = js.variant_type(js.get_field("_json", "status"))
    is_integer = (value_type == "BIGINT") | (
        (value_type == "STRING") & status.rlike(r"\A\d+\z")
    )
    return status.isNull() | (is_integer & status.try_cast("int").isNotNull())


def _with_loose_record(df: DataFrame, text: Column) -> DataFrame:
    """Add ``loose_record``, extracting all capture groups with a single ``regexp_replace``.

    Groups never contain spaces, so a space is a safe delimiter. All are empty if there is no match.
    """
    delimited = F.regexp_replace(text, to_java_pattern(_LOOSE_LINE), "$1 $2 $3 $4 $5")
    raw_fields = {name: F.col("_groups")[i] for i, name in enumerate(_LOOSE_GROUPS)}
    record = F.when(
        raw_fields["method"] != "",
        record_from_texts({**raw_fields, "ua": F.lit(MISSING_VALUE)}),
    )
    df = compute_once(
        df, "_groups", F.when(text.rlike(_REQUEST), F.split(delimited, " "))
    )
    return compute_once(df, "loose_record", record)
