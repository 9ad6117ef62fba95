"""The request record schema and parse outcomes shared by all log parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.text import or_default, to_integer
from logmoat.functions.times import log_time

SKIPPED = "skipped"
PARSED = "parsed"
REJECTED = "rejected"
MISSING_VALUE = "-"

# Deduplication key: rows that match on all of these fields are the same request.
REQUEST_FIELDS = (
    "ip",
    "remote_user",
    "ts",
    "method",
    "url",
    "proto",
    "status",
    "bytes",
    "referrer",
    "ua",
)
# Default values for fields missing from a structured record.
FIELD_DEFAULTS = {
    "ip": "127.0.0.1",
    "remote_user": MISSING_VALUE,
    "method": "GET",
    "url": "/",
    "proto": "HTTP/1.1",
    "status": 200,
    "bytes": 0,
    "referrer": MISSING_VALUE,
    "ua": "Mozilla/5.0",
}


def is_content(text: Column) -> Column:
    """Return whether a trimmed line is neither blank nor a comment."""
    return (text != "") & ~text.startswith("#")


def request_record(**fields: object) -> Column:
    """Build a struct of the request fields in schema order."""
    return F.struct(*[F.lit(fields[name]).alias(name) for name in REQUEST_FIELDS])


def record_from_texts(raw_fields: dict[str, Column]) -> Column:
    """Build a typed request from string columns, using defaults for null or missing fields."""
    converters = {
        "ts": log_time,
        "method": F.upper,
        "status": lambda text: to_integer(text, "int"),
        "bytes": to_integer,
    }
    fields = {**FIELD_DEFAULTS, "ts": F.lit(None).cast("timestamp")}
    for name, text in raw_fields.items():
        value = converters[name](text) if name in converters else text
        fields[name] = or_default(value, fields[name])
    fields["bytes"] = F.lit(fields["bytes"]).cast("bigint")
    return request_record(**fields)


def select_parsed_requests(parse_results: DataFrame) -> DataFrame:
    """Return the successfully parsed requests, with their ``line_id`` and ``log_file``."""
    return parse_results.filter(F.col("outcome") == PARSED).select(
        "line_id", "log_file", *REQUEST_FIELDS
    )
