"""Per-request features. All are projections, so they work on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions import features
from logmoat.functions.features import flag

SHAPE_FEATURES = (
    "url_length",
    "query_length",
    "num_params",
    "special_chars",
    "digit_count",
    "upper_count",
    "special_ratio",
    "digit_ratio",
    "upper_ratio",
    "url_entropy",
)
FLAG_FEATURES = (
    *features.KEYWORD_PATTERNS,
    "method_is_post",
    "is_rare_method",
    "is_4xx",
    "is_404",
    "is_5xx",
    "ua_class",
)


def with_shape_features(requests: DataFrame, batched: bool = False) -> DataFrame:
    """Add length, character composition and entropy features from ``decoded_url`` and ``query``.

    For ``batched``, see :func:`logmoat.functions.features.entropy`.
    """
    url = F.col("decoded_url")
    with_counts = requests.withColumns(_lengths() | features.character_counts(url))
    return with_counts.withColumns(
        {**_ratio_features(), "url_entropy": features.entropy(url, batched)}
    )


def with_flags(requests: DataFrame) -> DataFrame:
    """Add keyword, method and status flags and the user agent class."""
    return requests.withColumns(
        features.keyword_flags(F.col("decoded_url")) | _field_flags()
    )


def with_request_features(requests: DataFrame) -> DataFrame:
    """Add all per-request features: the :func:`with_flags` columns, then the shape features.

    Features that scan the URL's characters are computed in a single pass over Arrow batches.
    """
    url = F.col("decoded_url")
    with_url_stats = requests.withColumns(
        features.batched_counts_and_flags(url)
        | {"url_entropy": features.entropy(url, True)}
    )
    enriched = with_url_stats.withColumns(_lengths() | _field_flags()).withColumns(
        _ratio_features()
    )
    return enriched.select(
        *dict.fromkeys([*requests.columns, *FLAG_FEATURES, *SHAPE_FEATURES])
    )


def _lengths() -> dict[str, Column]:
    return {
        "url_length": F.length("decoded_url"),
        "query_length": F.length("query"),
        "num_params": features.parameter_count(F.col("query")),
    }


def _ratio_features() -> dict[str, Column]:
    length = F.greatest("url_length", F.lit(1))
    return {
        "special_ratio": F.col("special_chars") / length,
        "digit_ratio": F.col("digit_count") / length,
        "upper_ratio": F.col("upper_count") / length,
    }


def _field_flags() -> dict[str, Column]:
    method, status = F.col("method"), F.col("status")
    return {
        "method_is_post": flag(method == "POST"),
        "is_rare_method": flag(~method.isin(*features.COMMON_METHODS)),
        "is_4xx": flag(status.between(400, 499)),
        "is_404": flag(status == 404),
        "is_5xx": flag(status >= 500),
        "ua_class": features.agent_class(F.col("ua")),
    }
