"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one full copy. The remaining 0.4
is sampled without replacement: each document has an inclusion probability ``p`` proportional to
its priority, and a random number ``u``. Documents with ``p = 1`` (certainty units) are always
selected. The rest are ranked by ``(u / (1 - u)) / (p / (1 - p))`` and the first ``n`` are selected,
where the sample size ``n`` is the sum of their probabilities.

Fixing the document count does not fix the word count, so several samples are drawn and the one
whose total size is closest to the target is used.

There is no full sort per source. Documents are pre-aggregated into a few hundred buckets per source
before each shuffle, and only the odds bucket containing the sample cutoff is ranked, using range
partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmoat.llm.batches import resolve_passthrough_columns, named
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.ordering import with_preceding_aggregates
from logmoat.scratch import materialize

_PRIORITY_STEPS_PER_DOUBLING = 8
_ODDS_BUCKETS = 256
_ROUNDING_TOLERANCE = 1e-12
_OUTPUT_COLUMNS = ("source_size", "target", "inclusion", "copies")


def source_sizes(
    docs: DataFrame, source: str = "source", size: str = "size"
) -> DataFrame:
    """Return the total size of each ``source``, including null, as ``source_size``."""
    total = F.sum(_non_negative_size(size)).alias("source_size")
    return docs.groupBy(named(source).alias("source")).agg(total)


def allocate_budget(
    sources: DataFrame, budget_ratio: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    A budget of ``budget_ratio`` times the total size is allocated by weight. Each target is capped
    at ``max_repeats`` times its source's size, and the excess is redistributed among the others. A
    null or negative weight counts as 0. Each iteration collects a single scalar to the driver.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_target = F.col("source_size") * float(max_repeats)
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (max_target <= weight * rate)
        capped_total = F.zeroifnull(F.sum(F.when(is_capped, max_target)))
        remaining = F.sum("source_size") * budget_ratio - capped_total
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", F.least(max_target, weight * rate))
        rate = next_rate


def plan_mixture(
    docs: DataFrame,
    targets: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    priority: str | None = None,
    seed: int = 0,
    draws: int = 32,
) -> "Mixture":
    """Build a sampling plan for every source; ``targets`` comes from :func:`allocate_budget`.

    The id, source, size and priority columns of ``docs`` are read three times, so persist them
    first if they are expensive to compute. Priority defaults to the size and is rounded to steps
    of 9%. The result depends on ``seed`` and the ids, not on row order or partitioning.
    """
    unit_columns = [
        _source_key(source),
        F.xxhash64(named(doc_id), _non_negative_size(size)).alias("unit_id"),
        _non_negative_size(size).alias("size"),
        _rounded_priority(priority or size).alias("priority"),
    ]
    units = docs.select(*unit_columns)
    designs = materialize(_build_sampling_designs(units, targets))
    draw = F.explode(F.sequence(F.lit(0), F.lit(draws - 1)))
    best_draws = _select_best_draws(
        _with_odds(
            _filter_non_certainty_units(units, designs).withColumn("draw", draw), seed
        )
    )
    plans = materialize(designs.join(best_draws, "key", "left"))
    cutoffs = _compute_rank_cutoffs(
        _with_odds(_filter_non_certainty_units(units, plans), seed)
    )
    return Mixture(plans.join(cutoffs, "key", "left"), unit_columns, seed)


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with one row per source, used to derive each document's copy count."""

    sources: DataFrame
    unit_columns: Sequence[Column]
    seed: int

    def assign_copies(
        self, docs: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``source_size``, ``target``, ``inclusion`` and ``copies`` to every row.

        ``inclusion`` is the probability of one extra copy beyond the full copies. Null is treated
        as a separate source, and a source without a target gets no copies. A null or negative size
        counts as 0. Documents with zero size or without a positive, finite priority get full copies
        only. Rows with the same id (including null), size and priority tie, and are selected or
        excluded together. Output columns replace input columns of the same name.
        """
        passthrough_cols, aliases = resolve_passthrough_columns(
            docs, keep, _OUTPUT_COLUMNS
        )
        aliased_cols = [
            named(name).alias(alias) for name, alias in zip(passthrough_cols, aliases)
        ]
        units = docs.select(*self.unit_columns, *aliased_cols)
        rows = _with_odds(_with_inclusion_probability(units, self.sources), self.seed)
        is_sampled = (F.col("inclusion") >= 1) | (F.col("odds") <= F.col("last_odds"))
        copies = F.zeroifnull("whole_copies") + F.when(is_sampled, 1).otherwise(0)
        return rows.select(*aliases, *_OUTPUT_COLUMNS[:-1], copies.cast("int")).toDF(
            *passthrough_cols, *_OUTPUT_COLUMNS
        )


def repeat_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``."""
    selected = docs.filter(named(copies) > 0)
    return selected.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), named(copies) - 1))
    )


def _non_negative_size(size: str) -> Column:
    return F.greatest(named(size).cast("bigint"), F.lit(0))


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(named(source).alias("source")).alias("key")


def _rounded_priority(priority: str) -> Column:
    value = named(priority).cast("double")
    steps = _PRIORITY_STEPS_PER_DOUBLING
    return F.when(
        value < float("inf"), F.pow(2.0, F.rint(F.log2(value) * steps) / steps)
    )


def _build_sampling_designs(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full copy count and the ``scale`` from priority to probability.

    The expected size, the sum of ``min(1, scale * priority) * size``, must equal the remainder.
    That sum is the minimum of several linear functions, each treating the priorities above one
    bucket as certainty units, so the scale is the maximum of their solutions.
    """
    repeats = F.zeroifnull(F.try_divide("target", "source_size"))
    whole_copies = F.floor(repeats + _ROUNDING_TOLERANCE)
    remainder = F.greatest(
        F.col("target") - whole_copies * F.col("source_size"), F.lit(0.0)
    )
    sources = targets.select(
        _source_key("source"),
        "source_size",
        "target",
        whole_copies.alias("whole_copies"),
        remainder.alias("remainder"),
    )
    buckets = (
        units.filter("size > 0 AND priority > 0")
        .groupBy("key", "priority")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("size"))
        .join(sources.select("key", "remainder"), "key")
    )
    running_window = Window.partitionBy("key").orderBy("priority")
    source_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_above = F.sum("size").over(source_window) - F.sum("size").over(running_window)
    slope = F.sum(F.col("size") * F.col("priority")).over(running_window)
    solutions = buckets.withColumn(
        "scale", F.try_divide(F.col("remainder") - size_above, slope)
    )
    scaled = solutions.withColumn("scale", F.max("scale").over(source_window))
    inclusion = F.col("scale") * F.col("priority")
    certainty_size = F.sum(F.when(inclusion >= 1, F.col("size")).otherwise(0))
    samples = scaled.groupBy("key").agg(
        F.max("scale").alias("scale"),
        F.round(F.sum(F.when(inclusion < 1, inclusion * F.col("documents")))).alias(
            "sample_count"
        ),
        (F.max("remainder") - certainty_size).alias("sample_size"),
    )
    return sources.drop("remainder").join(samples, "key", "left")


def _with_inclusion_probability(units: DataFrame, designs: DataFrame) -> DataFrame:
    scaled_priority = F.when(F.col("size") > 0, F.col("scale") * F.col("priority"))
    inclusion = F.least(F.zeroifnull(scaled_priority), F.lit(1.0))
    return join_lookup(units, designs, ["key"]).withColumn("inclusion", inclusion)


def _filter_non_certainty_units(units: DataFrame, designs: DataFrame) -> DataFrame:
    rows = _with_inclusion_probability(units, designs)
    return rows.filter("inclusion > 0 AND inclusion < 1 AND sample_count > 0")


def _with_odds(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's Pareto ranking value for its ``draw``, and the bucket of that value."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "draw", "unit_id"), 12)
    uniform = (bits + 0.5) / float(2**52)
    inclusion = F.col("inclusion")
    odds = F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
    odds_bucket = F.floor(_ODDS_BUCKETS - _ODDS_BUCKETS / (1 + F.col("odds")))
    return df.withColumn("odds", odds).withColumn("odds_class", odds_bucket)


def _select_best_draws(ranked: DataFrame) -> DataFrame:
    """Return the draw closest to each source's target, with its cutoff bucket and rank in it."""
    buckets = ranked.groupBy(
        "key", "sample_count", "sample_size", "draw", "odds_class"
    ).agg(F.count("*").alias("documents"), F.sum("size").alias("size"))
    running_window = Window.partitionBy("key", "draw").orderBy("odds_class")
    surplus = F.sum("documents").over(running_window) - F.col("sample_count")
    totals = buckets.withColumns(
        {"surplus": surplus, "total": F.sum("size").over(running_window)}
    )
    estimated_size = F.col("total") - F.col("surplus") * F.col("size") / F.col(
        "documents"
    )
    cutoff = F.struct(
        F.abs(estimated_size - F.col("sample_size")).alias("miss"),
        "draw",
        F.col("odds_class").alias("last_class"),
        (F.col("documents") - F.col("surplus")).alias("last_place"),
    )
    cutoff_buckets = totals.filter("surplus >= 0 AND surplus < documents")
    return (
        cutoff_buckets.groupBy("key")
        .agg(F.min(cutoff).alias("best"))
        .select("key", "best.*")
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the ranking value of the last sampled document for each source."""
    boundary = (
        ranked.filter("odds_class = last_class")
        .groupBy("key", "last_place", "odds")
        .count()
    )
    totals = with_preceding_aggregates(
        boundary, ["key"], ["odds"], sums={"ahead": F.col("count")}
    )
    return (
        totals.filter("ahead < last_place")
        .groupBy("key")
        .agg(F.max("odds").alias("last_odds"))
    )
