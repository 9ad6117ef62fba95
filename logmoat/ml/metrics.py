"""Exact threshold and ranking metrics.

MLlib's evaluator bins scores and integrates precision with the trapezoidal rule. Here ROC AUC and
PR AUC are exact sums over the distinct scores, which are never collected to the driver.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case, safe_divide
from logmoat.primitives.quantiles import quantile, rank_histogram

DECISION_THRESHOLD = 0.5
# A detector with no fixed threshold predicts an attack above this quantile of its scores.
OUTLIER_QUANTILE = 0.75
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRICS = (
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_auc",
    "pr_auc",
)


def evaluate_scores(
    scored_df: DataFrame,
    thresholds: Mapping[str, float | None],
    count_column: str | None = None,
) -> DataFrame:
    """Evaluate the score columns named in ``thresholds`` against ``y``, returning one row for each.

    A score above its threshold predicts an attack. A threshold of None uses the upper quartile of
    that column. Besides :data:`METRICS` and :data:`CONFUSION_COUNTS`, each row has ``detector``,
    ``cutoff``, ``test_rows`` and ``attacks``.

    For pre-aggregated input, ``count_column`` names the column holding each row's frequency.
    """
    frequency = (F.col(count_column) if count_column else F.lit(1)).alias("_copies")
    values_df = scored_df.select(
        "y", frequency, *[F.col(name).cast("double") for name in thresholds]
    )
    histogram_df = (
        values_df.unpivot(["y", "_copies"], list(thresholds), "detector", "value")
        .groupBy("detector", "value")
        .agg(
            F.sum("_copies").alias("rows"), F.expr("sum(y * _copies)").alias("attacks")
        )
    )
    ranked_df = rank_histogram(histogram_df, ["detector"], ["rows", "attacks"])
    totals_df = _aggregate_by_detector(ranked_df, thresholds)
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    num_pairs = (tp + fn).cast("double") * (fp + tn)
    return totals_df.withColumns(
        {
            "test_rows": tp + fp + fn + tn,
            "attacks": tp + fn,
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, tp + fn),
            "f1_score": safe_divide(tp * 2, tp * 2 + fp + fn),
            "roc_auc": safe_divide("pairs_won", num_pairs, if_empty=0.5),
            "pr_auc": F.when(
                num_pairs > 0, safe_divide("precision_sum", tp + fn)
            ).otherwise(0.0),
        }
    ).drop("pairs_won", "precision_sum")


def _aggregate_by_detector(
    ranked_df: DataFrame, thresholds: Mapping[str, float | None]
) -> DataFrame:
    fixed_threshold = first_matching_case(
        [(F.col("detector") == name, value) for name, value in thresholds.items()], None
    )
    above_quantile = F.col("rows_below") > F.floor(
        (F.col("rows_total") - 1) * OUTLIER_QUANTILE
    )
    is_flagged = F.coalesce(F.col("value") > fixed_threshold, above_quantile)
    attacks = F.col("attacks")
    benign = F.col("rows") - F.col("attacks")
    benign_below = F.col("rows_below") - F.col("attacks_below")
    precision_at_score = F.expr(
        "(attacks_total - attacks_below) / (rows_total - rows_below)"
    )

    def sum_if(count: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, count)))

    # A placeholder row with null counts keeps each detector in the result if the input is empty.
    detector_names = F.explode(F.lit(list(thresholds))).alias("detector")
    detectors_df = ranked_df.sparkSession.range(1, numPartitions=1).select(
        detector_names
    )
    return (
        ranked_df.unionByName(detectors_df, allowMissingColumns=True)
        .groupBy("detector")
        .agg(
            F.coalesce(
                F.max(fixed_threshold.cast("double")), quantile(OUTLIER_QUANTILE)
            ).alias("cutoff"),
            sum_if(attacks, is_flagged).alias("tp"),
            sum_if(benign, is_flagged).alias("fp"),
            sum_if(attacks, ~is_flagged).alias("fn"),
            sum_if(benign, ~is_flagged).alias("tn"),
            F.sum(attacks * (benign_below + benign / 2)).alias("pairs_won"),
            F.sum(attacks * precision_at_score).alias("precision_sum"),
        )
    )


def compute_class_weighted_metrics(
    scored_df: DataFrame, probability_column: str
) -> DataFrame:
    """Return one row with the support-weighted average precision, recall and F1 of both classes."""
    prediction = (F.col(probability_column) > DECISION_THRESHOLD).cast("int")
    weighted_sums = dict.fromkeys(
        ("precision_weighted", "recall_weighted", "f1_weighted"), F.lit(0.0)
    )
    for label in (0, 1):
        support = F.count_if(F.col("y") == label)
        num_predicted = F.count_if(prediction == label)
        tp = F.count_if((F.col("y") == label) & (prediction == label))
        weighted_sums["precision_weighted"] += support * safe_divide(tp, num_predicted)
        weighted_sums["recall_weighted"] += tp
        weighted_sums["f1_weighted"] += support * safe_divide(
            tp * 2, support + num_predicted
        )
    return scored_df.agg(
        F.count("*").alias("test_samples"),
        *[
            safe_divide(value, F.count("*")).alias(name)
            for name, value in weighted_sums.items()
        ],
    )
