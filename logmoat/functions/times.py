"""Timestamp parsing and UTC bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

ACCESS_LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Matches fixed-width access-log timestamps whose date is valid in any year.
_REGULAR_LOG_TIME = (
    r"\A(?:0[1-9]|1\d|2[0-8]|(?:29|30)(?!/Feb)|31(?!/(?:Feb|Apr|Jun|Sep|Nov)))"
    rf"/(?:{_MONTHS})/(?:19|2\d)\d\d:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-](?:0\d|1[0-7])[0-5]\d\z"
)
_ISO_LOCAL = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def access_log_time(text: Column) -> Column:
    """Parse a timestamp like ``09/Mar/2025:17:04:05 +0530``; null if malformed or invalid."""
    return F.try_to_timestamp(text, F.lit(ACCESS_LOG_TIME_FORMAT))


def mostly_regular_log_time(text: Column) -> Column:
    """Parse like :func:`access_log_time`, with a fast path for fixed-width timestamps.

    The fast path extracts fields by position, avoiding Java's general date parser. ``text`` is
    evaluated repeatedly, so it should be a cheap expression.
    """

    def int_at(start: int, digits: int = 2) -> Column:
        return F.substring(text, start, digits).cast("int")

    month = F.shiftright(F.position(F.substring(text, 4, 3), F.lit(_MONTHS)), 2) + 1
    epoch_day = F.unix_date(F.make_date(int_at(8, 4), month, int_at(1))).cast("bigint")
    local_seconds = (
        epoch_day * DAY + int_at(13) * HOUR + int_at(16) * MINUTE + int_at(19)
    )
    offset = (int_at(23) * HOUR + int_at(25) * MINUTE) * F.when(
        text.contains("-"), -1
    ).otherwise(1)
    fast_path = F.when(
        text.rlike(_REGULAR_LOG_TIME), F.timestamp_seconds(local_seconds - offset)
    )
    return fast_path.otherwise(access_log_time(text))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 with ``Z`` or an offset, truncated to microseconds; null for other input."""
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    parsed_ts = F.translate(with_seconds, ",", ".").try_cast("timestamp")
    return F.when(text.rlike(rf"{_ISO_LOCAL}{_ISO_ZONE}\z"), parsed_ts)


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return parse_iso_timestamp(F.regexp_replace(text, rf"{_ISO_LOCAL}\z", "$0Z"))


def log_time(text: Column) -> Column:
    """Parse a structured log's timestamp in either ISO 8601 or access-log format."""
    return F.coalesce(parse_iso_timestamp(text), access_log_time(text))


def time_bucket_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` containing ``ts``."""
    return F.floor(F.unix_seconds(ts) / seconds)


def time_bucket_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket of width ``seconds`` containing ``ts``."""
    return F.timestamp_seconds(time_bucket_index(ts, seconds) * seconds)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(time_bucket_index(ts, HOUR), F.lit(24))


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the number of microseconds from ``start_ts`` to ``end_ts``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)
