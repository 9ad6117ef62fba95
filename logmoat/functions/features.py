"""Per-request features for detecting injection payloads and automated clients."""

import math
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case
from logmoat.functions.patterns import matches
from logmoat.functions.text import contains_any

EMPTY_USER_AGENT = "EMPTY_UA"

# Character classes counted in a decoded URL.
COUNTED_CHARACTERS = {
    "special_chars": "'\"<>;%()=-",
    "digit_count": string.digits,
    "upper_count": string.ascii_uppercase,
}
# Attack patterns for the keyword flags. These are broader than the labelling signatures.
KEYWORD_PATTERNS = {
    "has_sql_kw": (
        r"\b(union|select|insert|update|delete|drop|information_schema|sleep|benchmark)\b"
    ),
    "has_script_tag": r"<script|javascript:|onerror|onload|alert\(|<svg",
    "has_traversal": r"\.\./|\.\.\\|%2e%2e|/etc/passwd|win\.ini",
    "has_cmd_kw": r";\s*(cat|whoami|id|ls)|\|\s*whoami|&&\s*id|/bin/sh",
}
# Substrings that identify a user agent as a tool or crawler.
TOOL_USER_AGENTS = "sqlmap nikto nmap curl wget python-requests gobuster hydra dirbuster masscan wpscan".split()
BOT_USER_AGENTS = "bot crawler spider slurp bingpreview".split()
COMMON_METHODS = ("GET", "POST", "HEAD")

# Vectorised counting uses several bytes of memory per input byte, so longer strings use the JVM.
_BATCHED_TEXT_BYTES = 500


def character_counts(text: Column) -> dict[str, Column]:
    """Count the characters in each ``COUNTED_CHARACTERS`` class.

    A single ``translate`` maps every character to the first one in its class, so classes can be
    counted without a regex.
    """
    char_classes = COUNTED_CHARACTERS.values()
    replacements = "".join(chars[0] * len(chars) for chars in char_classes)
    translated = F.translate(text, "".join(char_classes), replacements)
    return {
        name: F.octet_length(translated)
        - F.octet_length(F.replace(translated, F.lit(chars[0])))
        for name, chars in COUNTED_CHARACTERS.items()
    }


def entropy(text: Column, batched: bool = False) -> Column:
    """Compute the Shannon entropy of the text's code points in bits, or 0 for empty text.

    For n code points this is ``(n log n - sum(c log c)) / n``, where only counts c > 1 contribute.
    Terms are summed in sorted order, so the same counts give identical floating-point results.

    With ``batched``, short ASCII strings are counted in an Arrow UDF and the rest in the JVM.
    This is faster and gives the same results, but requires Python on the executors.
    """

    def x_log_x(count: Column) -> Column:
        return count * F.ln(count)

    length = F.length(text)
    sorted_chars = F.array_join(F.sort_array(F.split(text, "")), "")
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1++"), 0)
    counts = F.sort_array(F.transform(runs, F.length))
    if batched:
        counts = F.coalesce(_ascii_repeat_counts(text), counts)
    sum_c_log_c = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + x_log_x(count)
    )
    return F.when(
        text != "", (x_log_x(length) - sum_c_log_c) / length / math.log(2)
    ).otherwise(0.0)


def _ascii_repeat_counts(text: Column) -> Column:
    """Return the sorted counts of repeated characters, or null unless the text is short ASCII."""

    @F.arrow_udf("array<int>")
    def count_repeated_chars(texts: pa.Array) -> pa.Array:
        filled = texts.fill_null(b"")
        null_mask = texts.is_null().to_numpy(False, writable=True)
        byte_values = np.frombuffer(b"".join(filled.to_numpy(False)), np.uint8)
        # Pack the row index into the upper 32 bits of each key, so one sort handles all rows.
        row_keys = np.arange(len(texts) + 1, dtype=np.int64) << 32
        byte_row_keys = np.repeat(row_keys[:-1], pc.binary_length(filled).to_numpy())
        null_mask[byte_row_keys[byte_values > 127] >> 32] = True
        row_char_keys, counts = np.unique(
            byte_row_keys | byte_values, return_counts=True
        )
        packed_counts = np.sort((row_char_keys >> 32 << 32 | counts)[counts > 1])
        offsets = np.searchsorted(packed_counts, row_keys).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, packed_counts.astype(np.int32), mask=pa.array(null_mask)
        )

    return count_repeated_chars(
        F.when(F.octet_length(text) <= _BATCHED_TEXT_BYTES, text.cast("binary"))
    )


def parameter_count(query: Column) -> Column:
    """Count the ``&``-separated parameters in a query string, returning 0 if it is empty."""
    separator_count = F.octet_length(query) - F.octet_length(
        F.replace(query, F.lit("&"))
    )
    return F.when(query == "", 0).otherwise(separator_count + 1)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def keyword_flags(decoded_url: Column) -> dict[str, Column]:
    """Return a 0/1 flag for each category of attack keywords."""
    return {
        name: flag(matches(decoded_url, f"(?i){pattern}"))
        for name, pattern in KEYWORD_PATTERNS.items()
    }


def batched_counts_and_flags(decoded_url: Column) -> dict[str, Column]:
    """Compute :func:`character_counts` and :func:`keyword_flags` in a single Arrow UDF.

    The classes and keywords are ASCII, so matching on bytes gives the same result for any text.
    Select the columns together so the UDF runs only once per batch.
    """
    char_classes = [f"[{re.escape(chars)}]" for chars in COUNTED_CHARACTERS.values()]
    # Unlike Java's, Arrow's \s does not match the vertical tab.
    keyword_patterns = [
        "(?i)" + p.replace(r"\s", "[[:space:]]") for p in KEYWORD_PATTERNS.values()
    ]
    names = [*COUNTED_CHARACTERS, *KEYWORD_PATTERNS]

    @F.arrow_udf(", ".join(f"{name} int" for name in names))
    def compute_counts_and_flags(texts: pa.Array) -> pa.Array:
        counts = [pc.count_substring_regex(texts, pattern) for pattern in char_classes]
        flags = [
            pc.match_substring_regex(texts, pattern) for pattern in keyword_patterns
        ]
        return pa.StructArray.from_arrays(
            [arr.cast(pa.int32()) for arr in counts + flags], names
        )

    feature_struct = compute_counts_and_flags(decoded_url.cast("binary"))
    return {name: feature_struct[name] for name in COUNTED_CHARACTERS} | {
        name: flag(feature_struct[name] == 1) for name in KEYWORD_PATTERNS
    }


def agent_class(ua: Column) -> Column:
    """Classify a cleaned user agent as ``empty``, ``tool``, ``bot`` or ``browser``."""
    cases = [
        (ua == EMPTY_USER_AGENT, "empty"),
        (contains_any(ua, TOOL_USER_AGENTS), "tool"),
        (contains_any(ua, BOT_USER_AGENTS), "bot"),
    ]
    return first_matching_case(cases, "browser")
