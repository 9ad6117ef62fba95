"""URL decoding, splitting and path normalisation. These functions never fail on malformed input.

A regular expression costs as much as dozens of substring operations, and nearly all URLs are
simple, so the functions try a fast path for the common case before the general logic.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case
from logmoat.functions.text import trim_whitespace

DECODE_PASSES = 3
# Default documents, which refer to the same resource as the site root.
ROOT_ALIASES = ("/index", "/index.html", "/index.htm", "/index.php", "/default.aspx")

_ENCODED = r"\+|%[0-9A-Fa-f]{2}"
_MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD_BYTE = r"%[Ee][Dd](?=%[ABab][0-9A-Fa-f])"
# An escape that is malformed, may start a surrogate, or decodes to a % or + needing another pass.
_SPECIAL_CASE_ESCAPE = r"%(?:2[5Bb]|[Ee][Dd]|(?![0-9A-Fa-f]{2}))"

_PATH = r"\A[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?]*)?([^?]*)"
_ANY_ROOT_ALIAS = "|".join(map(re.escape, ROOT_ALIASES))
_ROOT_OR_TRAILING_SLASHES = rf"\A(?:{_ANY_ROOT_ALIAS})\z|(?<!/)/++\z"
_NORMAL_SEGMENT = f"/[{string.ascii_lowercase}{string.digits}._~-]++"
_STARTS_WITH_NORMAL_PATH = (
    rf"\A(?!{_ANY_ROOT_ALIAS})(?:(?:{_NORMAL_SEGMENT})++|/)(?:\?|\z)"
)


def decode_url(url: Column, passes: int = DECODE_PASSES) -> Column:
    """Decode up to ``passes`` layers of percent and plus encoding."""
    decoded = url
    for _ in range(passes):
        decoded = _decode_pass(decoded)
    fast_paths = [
        (_is_unencoded(url), url),
        (~url.rlike(_SPECIAL_CASE_ESCAPE), F.url_decode(url)),
    ]
    return first_matching_case(fast_paths, decoded)


def encoding_depth(url: Column, passes: int = DECODE_PASSES) -> Column:
    """Count the decoding passes that change the URL."""
    cases = [(_is_unencoded(url), 0), (~url.rlike(_SPECIAL_CASE_ESCAPE), 1)]
    for depth in range(passes):
        cases.append((~url.rlike(_ENCODED), depth))
        url = _decode_pass(url)
    return first_matching_case(cases, passes)


def url_path(url: Column) -> Column:
    """Extract the path, dropping the scheme, authority, query and fragment."""
    return F.regexp_extract(_strip_fragment(url), _PATH, 1)


def url_query(url: Column) -> Column:
    """Extract the query string, without the leading ``?`` or fragment; empty if there is none."""
    return after_question_mark(_strip_fragment(url))


def after_question_mark(url: Column) -> Column:
    """Return everything after the first ``?``, or an empty string if there is none."""
    return F.substr(url, F.length(F.substring_index(url, "?", 1)) + 2)


def normalize_path(path: Column) -> Column:
    """Normalise a path: lowercase, single slashes, no control characters or trailing slash."""
    collapsed = F.regexp_replace(trim_whitespace(F.lower(path)), "//+", "/")
    printable = F.regexp_replace(collapsed, r"\p{Cntrl}", "")
    stripped = F.regexp_replace(printable, _ROOT_OR_TRAILING_SLASHES, "")
    return F.regexp_replace(stripped, r"\A\z", "/")


def normalized_url_path(url: Column) -> Column:
    """Extract the path with :func:`url_path` and apply :func:`normalize_path`."""
    fast_path = F.when(
        url.rlike(_STARTS_WITH_NORMAL_PATH), F.substring_index(url, "?", 1)
    )
    return fast_path.otherwise(normalize_path(url_path(url)))


def _is_unencoded(url: Column) -> Column:
    return ~url.contains("%") & ~url.contains("+")


def _decode_pass(text: Column) -> Column:
    # url_decode rejects malformed escapes, so their percent sign is escaped first. It would also
    # collapse an encoded surrogate into one U+FFFD, although each of its bytes is invalid UTF-8.
    well_formed = F.regexp_replace(text, _MALFORMED_ESCAPE, "%25")
    return F.url_decode(F.regexp_replace(well_formed, _SURROGATE_LEAD_BYTE, "%FF"))


def _strip_fragment(url: Column) -> Column:
    """Remove the ``#`` fragment, along with the tabs and line breaks that browsers ignore."""
    for ignored_char in "\t\r\n":
        url = F.replace(url, F.lit(ignored_char))
    return F.substring_index(url, "#", 1)
