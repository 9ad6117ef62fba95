"""Allow and block rules for URLs, indexed by their rarest literal token.

A token is a maximal run of ASCII letters and digits. A URL that matches a rule contains all of the
rule's complete literal tokens, so each rule is indexed by the one that occurs in the fewest URLs.
An equi-join on token finds the few candidate rules for each URL, and only their regular expressions
are evaluated. Rules are stored in a DataFrame, so there can be millions of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.text import ascii_lower, null_if_empty, or_default
from logmoat.llm.batches import resolve_passthrough_columns, named
from logmoat.primitives.lookup import join_lookup, join_salted, semi_join
from logmoat.scratch import stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_TOKEN = r"[A-Za-z0-9]++"
_REQUIRED_TOKEN = rf"(?<![A-Za-z0-9*]){_TOKEN}(?!\*)"
# Added to every URL and rule, so a rule with no other token is checked against all URLs.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to every row.

    ``rules_df`` follows :data:`RULE_SCHEMA`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path; ``*`` is a wildcard within either part. The longest rule takes
    precedence, then block over allow, then the last in alphabetical order. If none matches, the
    rule is null and the verdict is ``default``. A rule without a host matches every host, one
    without a path matches every path, and one with an unknown verdict is ignored.

    The host follows the first ``://`` and has A-Z lowercased. The path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. Each distinct (host, path) is
    evaluated once and the result is joined back to its rows. The columns in ``keep`` (default: all)
    pass through one shuffle, except those whose names collide with an output column.
    """
    passthrough_cols, aliases = resolve_passthrough_columns(
        pages_df, keep, _OUTPUT_COLUMNS
    )
    host, path = (
        or_default(F.regexp_extract(named(url_col), _HOST_AND_PATH, n), "")
        for n in (1, 2)
    )
    parsed_df = pages_df.select(
        *map(named, passthrough_cols), ascii_lower(host), path
    ).toDF(*aliases, "host", "path")
    urls_df = stage(parsed_df.select("host", "path").distinct())

    is_match = F.regexp_like(F.concat("host", "path"), "pattern")
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches_df = (
        find_candidate_rules(urls_df, index_rules(rules_df, urls_df))
        .filter(is_match)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    joined_df = join_salted(parsed_df, best_matches_df, ["host", "path"])
    verdict = or_default("winner.verdict", default)
    return joined_df.select(*aliases, "host", "path", "winner.rule", verdict).toDF(
        *passthrough_cols, *_OUTPUT_COLUMNS
    )


def index_rules(rules_df: DataFrame, urls_df: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``verdict``, ``pattern`` and rarest ``token``.

    The index is staged, so Spark knows its size and broadcasts it only if it is small.
    """
    host = ascii_lower(or_default(null_if_empty("host"), "*"))
    path = or_default("path", "")
    valid_df = rules_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    pattern = F.format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s",
        _wildcard_to_regex("host", "[^/]*"),
        _wildcard_to_regex("path", ".*"),
    )
    rule_tokens_df = valid_df.select(
        "verdict", host.alias("host"), path.alias("path")
    ).select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        # Paths match by prefix, so a rule's trailing token may be only part of a URL token.
        _explode_tokens("host", F.concat("path", F.lit("*")), _REQUIRED_TOKEN),
    )
    url_tokens_df = urls_df.select(_explode_tokens("host", "path", _TOKEN))
    counts_df = (
        semi_join(url_tokens_df, rule_tokens_df.select("token"))
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return stage(
        join_lookup(rule_tokens_df, counts_df, ["token"])
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def find_candidate_rules(urls_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Find candidate rules for each ``host`` and ``path`` by joining to the index on token."""
    url_tokens_df = urls_df.select(
        "host", "path", _explode_tokens("host", "path", _TOKEN)
    )
    return url_tokens_df.join(index_df, "token")


def _explode_tokens(host: Column | str, path: Column | str, pattern: str) -> Column:
    """Explode into one row per distinct token, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    prefixed_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    tokens = F.concat(F.array(F.lit(_CATCH_ALL_TOKEN)), host_tokens, prefixed_tokens)
    return F.explode(F.array_distinct(tokens)).alias("token")


def _wildcard_to_regex(col_name: str, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(col_name, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
