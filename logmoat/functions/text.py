"""Text helpers."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.patterns import matches

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def trim_column(column: str) -> Column:
    """Apply :func:`trim_whitespace` to a named column, skipping values that are already trimmed.

    Trimming indexes the whole string, as does finding its last character, so the first and last
    bytes are checked beforehand.
    """
    text = F.col(column)
    is_trimmed = (text >= "!") & (F.substring(text.cast("binary"), -1, 1) >= b"!")
    return F.when(is_trimmed, text).otherwise(trim_whitespace(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with a constant default."""
    return F.coalesce(value, F.lit(default))


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed string of digits. Return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text contains any of the words, ignoring ASCII case; false for null."""
    return or_default(matches(text, f"(?i){_alternation_pattern(words)}"), False)


def equals_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text equals any of the words, ignoring ASCII case; false for null."""
    return or_default(text.rlike(rf"(?i)\A{_alternation_pattern(words)}\z"), False)


def _alternation_pattern(words: Iterable[str]) -> str:
    escaped = [re.escape(word) for word in words]
    return f"(?:{'|'.join(escaped)})" if escaped else "(?!)"


def truncate_text(text: Column, limit: int, marker: str) -> Column:
    """Truncate to ``limit`` code points, appending ``marker`` if anything was removed."""
    truncated = F.concat(F.substring(text, 1, limit), F.lit(marker))
    return F.when(F.length(text) > limit, truncated).otherwise(text)


def size_text(size_bytes: Column) -> Column:
    """Format a byte count in the largest unit that keeps it at least 1, such as ``1.50 KB``."""
    formatted_sizes = [
        F.when(
            size_bytes >= (1024**power if power else 0),
            F.format_string(f"%.2f {unit}", size_bytes / 1024**power),
        )
        for power, unit in enumerate(SIZE_UNITS)
    ]
    return F.coalesce(*reversed(formatted_sizes))
