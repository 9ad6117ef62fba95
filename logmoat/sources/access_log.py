"""Parser for access logs in the Combined and Common Log Formats."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.text import or_default, to_integer, trim_column
from logmoat.functions.times import mostly_regular_log_time
from logmoat.primitives.columns import compute_once
from logmoat.sources.records import (
    MISSING_VALUE,
    PARSED,
    REJECTED,
    SKIPPED,
    is_content,
    request_record,
)

# Combined Log Format; Common Log Format omits the last two fields. The hasProto and hasClient
# groups distinguish a missing field from an empty one.
_LINE_FORMAT = (
    r"(?<ip>\S+)\s+\S+\s+(?<user>\S+)\s+\[(?<ts>[^\]]+)\]\s+"
    r'"(?<method>[A-Z]+)\s+(?<url>\S+)(?:(?<hasProto>\s+)(?<proto>[^"]*))?"\s+'
    r"(?<status>\d{3})\s+(?<bytes>\S+)"
    r'(?:(?<hasClient>\s+)"(?<referrer>[^"]*)"\s+"(?<ua>[^"]*)")?'
)
# Extracting each group separately would run the regex once per field. Instead, one regexp_replace
# joins the groups with delimiters they cannot contain: spaces first, then double quotes.
_SPACE_DELIMITED_GROUPS = ("ip", "user", "method", "url", "status", "bytes")
_QUOTED_GROUPS = ("hasProto", "proto", "hasClient", "referrer", "ua", "ts")
# Java reparses the replacement string for each line, and resolves numbered groups faster than
# named ones.
_GROUP_REFERENCES = {
    name: f"${i}" for i, name in enumerate(re.findall(r"<(\w+)>", _LINE_FORMAT), 1)
}


def with_access_record(lines_df: DataFrame, text: Column) -> DataFrame:
    """Add ``is_access_line`` and, for matching lines, the typed struct ``access_record``."""
    quoted_replacement = '"'.join(_GROUP_REFERENCES[name] for name in _QUOTED_GROUPS)
    replacement = " ".join(
        [
            *(_GROUP_REFERENCES[name] for name in _SPACE_DELIMITED_GROUPS),
            quoted_replacement,
        ]
    )
    delimited = F.regexp_replace(text, rf"(?s)\A(?:{_LINE_FORMAT})?.*", replacement)
    space_parts = F.col("_spaced")
    quote_parts = F.col("_quoted")
    groups = {name: space_parts[i] for i, name in enumerate(_SPACE_DELIMITED_GROUPS)}
    groups |= {name: quote_parts[i] for i, name in enumerate(_QUOTED_GROUPS)}

    def get_optional_group(name: str, marker: str) -> Column:
        return F.when(groups[marker] == "", MISSING_VALUE).otherwise(groups[name])

    record = request_record(
        ip=groups["ip"],
        remote_user=groups["user"],
        ts=mostly_regular_log_time(groups["ts"]),
        method=groups["method"],
        url=groups["url"],
        proto=get_optional_group("proto", "hasProto"),
        status=groups["status"].try_cast("int"),
        bytes=F.zeroifnull(to_integer(groups["bytes"])),
        referrer=get_optional_group("referrer", "hasClient"),
        ua=get_optional_group("ua", "hasClient"),
    )
    is_match = or_default(groups["method"] != "", False)
    return (
        compute_once(
            lines_df,
            "_spaced",
            F.split(delimited, " ", len(_SPACE_DELIMITED_GROUPS) + 1),
        )
        .withColumn(
            "_quoted",
            F.split(
                space_parts[len(_SPACE_DELIMITED_GROUPS)], '"', len(_QUOTED_GROUPS)
            ),
        )
        .withColumns(
            {"is_access_line": is_match, "access_record": F.when(is_match, record)}
        )
        .drop("_spaced", "_quoted")
    )


def parse_access_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines, adding ``outcome`` (skipped, parsed or rejected) and any parsed fields."""
    text = trim_column("line")
    outcome = (
        F.when(F.col("is_access_line"), PARSED)
        .when(is_content(text), REJECTED)
        .otherwise(SKIPPED)
    )
    return with_access_record(lines_df, F.when(is_content(text), text)).select(
        *lines_df.columns, outcome.alias("outcome"), "access_record.*"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, each with an ``entry`` for the audit trail."""
    entry = F.format_string("Line %d: %s", "line_no", "line")
    return parsed_df.filter(F.col("outcome") == REJECTED).select(
        "line_id", "log_file", "line_no", entry.alias("entry")
    )


def drop_parsed_text(parsed_df: DataFrame) -> DataFrame:
    """Keep raw text only for rejected lines, before parse results are materialized for reuse."""
    return parsed_df.withColumn(
        "line", F.when(F.col("outcome") == REJECTED, F.col("line"))
    )
