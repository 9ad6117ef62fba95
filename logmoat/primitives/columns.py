"""Helpers that control where an expression is evaluated in the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters can read without recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference, which multiplies the cost of expensive expressions such as parsers. Filters on a
    generated column stay above the generator, while all others are still pushed down.
    """
    return df.withColumn(name, expr).withColumn(
        name, F.expr(f"explode_outer(array(`{name}`))")
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, so the referenced columns are not recomputed."""
    return compute_once(df, "_is_kept", condition).filter("_is_kept").drop("_is_kept")
