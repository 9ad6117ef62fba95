"""Reports on request traffic: summaries, time series and crosstabs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.features import EMPTY_USER_AGENT
from logmoat.functions.logic import all_matching_cases, percent
from logmoat.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_of_day,
    time_bucket_index,
    time_bucket_start,
)
from logmoat.operators.geo import with_country
from logmoat.operators.ground_truth import TOTAL
from logmoat.operators.labelling import is_attack, known_labels
from logmoat.primitives.ordering import top_n_rows
from logmoat.scratch import materialize

# A theta sketch with 2**14 entries is exact up to that cardinality, with under 1% error above it.
_SKETCH_SIZE_LOG2 = 14


def label_counts(labels: Sequence[str] | None = None) -> list[Column]:
    """Return one row-count aggregate per label, aliased to the label name."""
    return [
        F.count_if(F.col("label") == label).alias(label)
        for label in labels or known_labels()
    ]


def get_distinct_labels(labelled: DataFrame) -> list[str]:
    """Collect a table's distinct labels, sorted. They come from a rule file, so there are few."""
    return sorted(row.label for row in labelled.select("label").distinct().collect())


def quality_report(requests: DataFrame) -> DataFrame:
    """Profile cleaned requests in one row: counts, missing values, time range and distributions."""
    dimensions = ["ip", "path", "method", "status"]
    value_stats = requests.groupingSets(
        [[dimension] for dimension in dimensions], *dimensions
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("referrer").isNull()).alias("no_referrer"),
        F.count_if(F.col("ua") == EMPTY_USER_AGENT).alias("no_agent"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.grouping("status") == 0).alias("by_status"),
    )

    def sum_counts(count: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("by_status"), F.col(count))))

    def collect_value_counts(dimension: str) -> Column:
        entry = F.when(F.col(dimension).isNotNull(), F.struct(dimension, "requests"))
        return F.sort_array(F.collect_list(entry))

    return value_stats.agg(
        sum_counts("requests").alias("total_records"),
        F.count("ip").alias("unique_ips"),
        F.count("path").alias("unique_paths"),
        sum_counts("no_referrer").alias("missing_referrers"),
        sum_counts("no_agent").alias("empty_user_agents"),
        F.min("first_ts").alias("start_time"),
        F.max("last_ts").alias("end_time"),
        collect_value_counts("method").alias("method_counts"),
        collect_value_counts("status").alias("status_counts"),
    )


def client_summary(
    labelled: DataFrame, labels: Sequence[str] | None = None, all_quiet: bool = False
) -> DataFrame:
    """Summarise each client's request count, distinct paths, time range, attacks and labels.

    Using one flag per label keeps this a hash aggregation; collecting a set would require a sort.
    Set ``all_quiet`` if every client has few requests: paths are then counted with ``collect_set``,
    which avoids an intermediate table of all (client, path) pairs.
    """
    unique_paths = (
        F.size(F.collect_set("path")).cast("bigint")
        if all_quiet
        else F.count_distinct("path")
    )
    label_cases = [
        (F.bool_or(F.col("label") == label), label)
        for label in labels or known_labels()
    ]
    return labelled.groupBy("ip").agg(
        F.count("*").alias("requests"),
        unique_paths.alias("unique_paths"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_if(is_attack()).alias("attacks"),
        F.round(F.count_if(is_attack()) / F.count("*"), 4).alias("attack_ratio"),
        all_matching_cases(label_cases).alias("distinct_labels"),
    )


def busiest_attackers(labelled: DataFrame, count: int = 10) -> DataFrame:
    """Return the top clients by attack count, with their first and last attack timestamps."""
    attackers = (
        labelled.filter(is_attack())
        .groupBy("ip")
        .agg(
            F.count("*").alias("attacks"),
            F.min("ts").alias("first_attack"),
            F.max("ts").alias("last_attack"),
        )
    )
    return top_n_rows(attackers, [F.desc("attacks"), "ip"], count).select(
        "place", *attackers.columns
    )


def headline_figures(labelled: DataFrame) -> DataFrame:
    """Return one row of KPIs: requests, attacks, errors, distinct clients and attack percentage."""
    return _with_attack_pct(_counts_per_client(labelled).agg(*_kpi_aggregates()))


def compute_country_kpis(labelled: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """Compute KPIs by country and label, with subtotals and the grand total marked ``All``.

    Requests are pre-aggregated by client and label before the geolocation lookup and the cube.
    """
    geolocated_counts = with_country(_counts_per_client(labelled), geo_ranges)
    totals = geolocated_counts.cube("geo_country", "label").agg(*_kpi_aggregates())
    return _with_attack_pct(totals).fillna(TOTAL)


def _counts_per_client(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("ip", "label").agg(
        F.count("*").alias("requests"),
        F.count_if(is_attack()).alias("attacks"),
        F.count_if(F.col("status") >= 400).alias("errors"),
    )


def _kpi_aggregates() -> list[Column]:
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("requests", "attacks", "errors")
    ]
    return [*sums, F.count_distinct("ip").alias("unique_ips")]


def _with_attack_pct(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "attack_pct", percent(F.col("attacks"), F.col("requests"), 1)
    )


def traffic_by_label(
    labelled: DataFrame, seconds: int = HOUR, labels: Sequence[str] | None = None
) -> DataFrame:
    """Count requests per period, with one column per label. Empty periods are omitted."""
    return (
        labelled.filter(F.col("ts").isNotNull())
        .groupBy(time_bucket_start("ts", seconds).alias("period_start"))
        .agg(*label_counts(labels))
    )


def traffic_series(requests: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Count requests per period from the first request to the last, filling gaps with 0."""
    counts = materialize(
        requests.filter(F.col("ts").isNotNull())
        .groupBy(time_bucket_index("ts", seconds).alias("id"))
        .count()
    )
    min_bucket, max_bucket = counts.agg(F.min("id"), F.max("id")).first()
    periods = requests.sparkSession.range(
        *((0,) if min_bucket is None else (min_bucket, max_bucket + 1))
    )
    return periods.join(counts, "id", "left").select(
        F.timestamp_seconds(F.col("id") * seconds).alias("period_start"),
        F.zeroifnull("count").alias("total_requests"),
    )


def explode_dimensions(df: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Explode each row into one row per non-null ``dimension``, with its value cast to string."""
    entries = [
        F.struct(
            F.lit(name).alias("dimension"),
            value.cast("string").alias("dimension_value"),
        )
        for name, value in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*entries))).filter(
        "dimension_value IS NOT NULL"
    )


def label_crosstabs(
    labelled: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Cross-tabulate labels against method, status, hour of day and client in a single pass."""
    dimensions = {
        "method": F.col("method"),
        "status": F.col("status"),
        "hour": hour_of_day("ts"),
        "ip": F.col("ip"),
    }
    return (
        explode_dimensions(labelled, dimensions)
        .groupBy("dimension", "dimension_value")
        .agg(*label_counts(labels))
    )


def estimate_distinct(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct clients and paths per hour, per day and overall.

    Sketches are built once, at hourly grain, then unioned for the daily and overall estimates.
    Theta sketches keep the smallest hashes, so row order and duplicates do not affect an estimate.
    """

    def build_sketch(column_name: str) -> Column:
        return F.theta_sketch_agg(F.xxhash64(column_name), _SKETCH_SIZE_LOG2)

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_column, _SKETCH_SIZE_LOG2)
        )

    hourly_sketches = (
        requests.filter(F.col("ts").isNotNull())
        .groupBy(time_bucket_start("ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            build_sketch("ip").alias("ips"),
            build_sketch("path").alias("paths"),
        )
        .withColumn("day", time_bucket_start("hour", DAY))
    )
    periods = F.expr(
        "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, period)"
    )
    return (
        hourly_sketches.select("*", periods)
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("rows").alias("requests"),
            estimate_cardinality("ips").alias("unique_ips"),
            estimate_cardinality("paths").alias("unique_paths"),
        )
        .drop("period")
    )
