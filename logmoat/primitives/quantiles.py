"""Exact quantiles computed without collecting a group's values into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import with_preceding_aggregates
from logmoat.scratch import materialize


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], count_columns: Sequence[str] = ("rows",)
) -> DataFrame:
    """Rank each distinct ``value`` of a histogram within its group.

    For every count column ``c`` this adds ``c_below``, its sum over the group's smaller values,
    and ``c_total``, its sum over the whole group.
    """
    histogram = materialize(histogram)
    totals = histogram.groupBy(*keys).agg(
        *[F.sum(name).alias(f"{name}_total") for name in count_columns]
    )
    prefix_sums = {f"{name}_below": F.col(name) for name in count_columns}
    return join_lookup(
        with_preceding_aggregates(histogram, keys, ["value"], sums=prefix_sums),
        totals,
        keys,
    )


def quantile(probability: float) -> Column:
    """Aggregate a ranked histogram into the linearly interpolated quantile of ``value``."""
    position = (F.col("rows_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("rows_below") <= index, F.col("value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantile(df: DataFrame, value_col: str, probability: float) -> float | None:
    """Return a column's linearly interpolated quantile, or None if it has no non-null values."""
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.lit(value_col).alias("column"), F.col(value_col).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    return rank_histogram(histogram, ["column"]).agg(quantile(probability)).first()[0]
