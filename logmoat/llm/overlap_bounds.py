"""Exact overlap bounds for pruning candidate pairs of shingle sets from different components.

The bounds avoid an all-pairs comparison within large buckets. A shingle that occurs in only one
component cannot link it to another, so it is dropped. The rest are ordered by ascending frequency.
The overlap of two sets is at most the number of shingles either has left from their first common
shingle onwards, which bounds the size of a matching set (the prefix and positional filters of Xiao
et al., 2008). Each set is therefore indexed only under its few rarest shingles, with that size
bound as ``reach``. Documents that merely quote the same passage produce no postings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmoat.primitives.lookup import join_lookup


def build_prefix_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build prefix-filter postings from the ``node``, ``component`` and ``shingles`` columns."""
    size = F.size("shingles").cast("bigint").alias("size")
    occurrences = shingle_sets.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    cross_component = (
        occurrences.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            (F.min("component") < F.max("component")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        F.desc("uses"), "shingle"
    )
    shared = join_lookup(occurrences, cross_component, ["shingle"]).filter("uses > 0")
    ranked = shared.withColumn(
        "remaining", F.row_number().over(frequency_window).cast("bigint")
    )
    return ranked.filter(f"100 * remaining >= {percent} * size").selectExpr(
        "shingle",
        "node",
        "component",
        "size",
        f"remaining * {100 + percent} div {percent} - size AS reach",
    )


def filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that may still have a match, and add per-shingle statistics.

    ``pivot`` is the shingle's posting with the highest reach-to-size ratio, ``leader`` is the
    component with the most postings, and ``outsiders`` counts the postings in other components.
    """
    reach_ratio = (F.col("reach") / F.col("size")).alias("spare")
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(F.struct(reach_ratio, "node", "component", "size", "reach")).alias(
            "pivot"
        ),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "component"))["component"].alias("leader"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("pivot").alias("pivot"),
    )
    enriched = join_lookup(postings, shingle_stats.filter("outsiders > 0"), ["shingle"])
    return enriched.filter("reach >= least_size AND size <= most_reach")


def pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each candidate posting with its shingle's pivot, where the bounds allow a match."""
    is_candidate = (
        "component <> pivot.component AND size <= pivot.reach AND pivot.size <= reach"
    )
    return postings.filter(is_candidate).selectExpr("node", "pivot.node AS partner")


def remaining_pairs(postings: DataFrame) -> DataFrame:
    """Return all cross-component pairs within bounds; ``leader`` postings stay on the left side."""
    partners = postings.filter("component <> leader").selectExpr(
        "shingle", "struct(node, component, size, reach) AS other"
    )
    is_candidate = """(component = leader OR component < other.component)
        AND size <= other.reach AND other.size <= reach"""
    pairs = postings.drop("pivot").join(partners, "shingle").filter(is_candidate)
    return pairs.selectExpr("node", "other.node AS partner")
