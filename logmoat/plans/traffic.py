"""Reports on the request archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logmoat.functions.times import MINUTE
from logmoat.operators.cleaning import clean_requests
from logmoat.operators.client_windows import with_window_features
from logmoat.operators.geo import with_country
from logmoat.operators.labelling import label_requests
from logmoat.operators.noise import drop_noise
from logmoat.operators.request_features import with_shape_features
from logmoat.operators.search import select_traffic
from logmoat.plans.catalog import query
from logmoat.plans.requests import (
    read_archive,
    load_clean_archive,
    load_decoded_archive,
    load_labelled_archive,
)
from logmoat.primitives.lookup import may_be_hot
from logmoat.reports import profiles, traffic
from logmoat.scratch import stage
from logmoat.sources.tables import read_table


@query
def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cleaned requests: counts, cardinality, missing values, time range and distributions."""
    return traffic.quality_report(load_clean_archive(spark, data_dir))


@query
def noise_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests from internal addresses and allowlisted crawlers."""
    external_df = drop_noise(read_archive(spark, data_dir, spread=True))
    return external_df.select("request_id", "ip", "ts", "url", "ua")


@query
def geo_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with its country.

    The most specific matching IP range is used. Internal and unmatched addresses get fixed
    placeholder values.
    """
    requests = read_archive(spark, data_dir, spread=True).select("request_id", "ip")
    return with_country(requests, read_table(spark, data_dir, "geo_ranges"))


@query
def perimeter_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each external client's attack count, attack types and country.

    Internal addresses and allowlisted crawlers are excluded; benign external clients are included.
    """
    requests = read_archive(spark, data_dir)
    is_hot = may_be_hot(requests, ["ip"])
    low_volume_summary = _summarize_external_clients(
        requests.filter(~is_hot), all_quiet=True
    )
    high_volume_summary = _summarize_external_clients(
        requests.filter(is_hot), all_quiet=False
    )
    # Stage the result so the aggregation tasks do not also hold the IP ranges in memory.
    clients = stage(low_volume_summary.union(high_volume_summary))
    return with_country(clients, read_table(spark, data_dir, "geo_ranges"))


def _summarize_external_clients(requests: DataFrame, all_quiet: bool) -> DataFrame:
    """Aggregate requests per external client. For low-volume clients, cleaning and aggregation share
    one shuffle by IP. High-volume clients would skew it, so each step reshuffles their rows.
    """
    # Noise is dropped before shuffling and rule matching, but its logins still count towards bursts.
    external_df = drop_noise(requests)
    if all_quiet:
        # One task combines, cleans and aggregates instead of three, so triple the partition count.
        num_partitions = 3 * int(
            requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        external_df = external_df.repartition(num_partitions, "ip")
    labelled = label_requests(
        clean_requests(external_df), history=clean_requests(requests)
    )
    return traffic.client_summary(labelled, all_quiet=all_quiet)


@query
def top_attacking_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten clients with the most attacks in the archive."""
    return traffic.busiest_attackers(load_labelled_archive(spark, data_dir))


@query
def country_threat_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threat KPIs by country and label, including subtotals and a grand total."""
    geo_ranges = read_table(spark, data_dir, "geo_ranges")
    return traffic.compute_country_kpis(
        load_labelled_archive(spark, data_dir), geo_ranges
    )


@query
def hourly_traffic_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour, with one column per label."""
    hourly = traffic.traffic_by_label(load_labelled_archive(spark, data_dir))
    return hourly.withColumnRenamed("period_start", "hour_start")


@query
def minute_traffic_by_label(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """Count requests per minute and label, optionally filtered by label and country."""
    requests = load_labelled_archive(spark, data_dir)
    if countries:
        requests = with_country(requests, read_table(spark, data_dir, "geo_ranges"))
    by_minute = traffic.traffic_by_label(
        select_traffic(requests, labels, countries), MINUTE
    )
    return by_minute.withColumnRenamed("period_start", "minute_start")


@query
def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of request counts per minute."""
    series = traffic.traffic_series(load_clean_archive(spark, data_dir))
    return series.withColumnRenamed("period_start", "minute_start")


@query
def label_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate labels against method, status, hour of day and client."""
    return traffic.label_crosstabs(load_labelled_archive(spark, data_dir))


@query
def label_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic share, feature means and exact URL entropy quartiles per label."""
    features_df = stage(
        with_shape_features(load_labelled_archive(spark, data_dir)).select(
            "request_id",
            "ip",
            "ts",
            "status",
            "path",
            "label",
            "url_length",
            "url_entropy",
        )
    )
    return profiles.feature_profile(
        with_window_features(features_df, features=["win_ratio_404"])
    )


@query
def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client and path counts per hour, per day and overall.

    Sketches avoid the shuffle required for exact counts, with an error of about 1%.
    """
    return traffic.estimate_distinct(load_decoded_archive(spark, data_dir))


@query
def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of URL entropy and length per label."""
    return profiles.estimate_quartiles(
        with_shape_features(load_labelled_archive(spark, data_dir))
    )
