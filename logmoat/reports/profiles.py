"""Feature distribution statistics by label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.primitives.quantiles import quantile, rank_histogram
from logmoat.scratch import materialize

_FIVE_NUMBER_QUANTILES = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}
_QUARTILES = ("q1", "median", "q3")


def feature_profile(requests: DataFrame) -> DataFrame:
    """Compute the traffic share, feature means and exact URL entropy quartiles per label.

    The input must have labels, shape features and window features. It is scanned once to build a
    histogram of entropy values that also holds the partial sums for the means.
    """
    histogram = requests.groupBy("label", F.col("url_entropy").alias("value")).agg(
        F.count("*").alias("rows"),
        F.sum("url_length").alias("length_sum"),
        F.sum("win_ratio_404").alias("ratio_sum"),
        F.count("win_ratio_404").alias("ratio_rows"),
    )
    label_stats = materialize(
        rank_histogram(histogram, ["label"])
        .groupBy("label")
        .agg(
            F.sum("rows").alias("requests"),
            (F.sum("length_sum") / F.sum("rows")).alias("mean_url_length"),
            (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias(
                "mean_entropy"
            ),
            F.try_divide(F.sum("ratio_sum"), F.sum("ratio_rows")).alias(
                "mean_win_ratio_404"
            ),
            *[
                quantile(probability).alias(f"entropy_{name}")
                for name, probability in _FIVE_NUMBER_QUANTILES.items()
            ],
        )
    )
    share_pct = F.col("requests") * 100 / label_stats.agg(F.sum("requests")).scalar()
    return label_stats.select(
        "label", "requests", share_pct.alias("share_pct"), *label_stats.columns[2:]
    )


def estimate_quartiles(
    requests: DataFrame, features: Sequence[str] = ("url_entropy", "url_length")
) -> DataFrame:
    """Estimate box-plot statistics per label and feature with mergeable sketches to avoid a sort."""
    feature_values = requests.select(
        "label", *[F.col(name).cast("double") for name in features]
    )
    quartiles = F.percentile_approx(
        "value", [_FIVE_NUMBER_QUANTILES[name] for name in _QUARTILES]
    )
    return (
        feature_values.unpivot("label", list(features), "feature", "value")
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("requests"),
            F.min("value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )
