"""Commands that report on, search and score a feature table."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logmoat.cli.options import (
    BUNDLE_HELP,
    FEATURES_HELP,
    RESULT_HELP,
    write_or_return_result,
)
from logmoat.jobs.access_logs import read_feature_table
from logmoat.jobs.scanning import score_feature_table
from logmoat.ml.bundle import load_scoring_bundle
from logmoat.operators import ground_truth
from logmoat.operators.geo import with_country
from logmoat.operators.noise import drop_noise
from logmoat.operators.search import (
    PRESETS,
    SCORED_PRESETS,
    search_requests,
    select_traffic,
)
from logmoat.reports import profiles, traffic
from logmoat.rules.allowlist import load_allowlist
from logmoat.sources.attack_record import read_attack_windows
from logmoat.sources.text_files import validate_paths

REPORTS = {
    "kpis": traffic.headline_figures,
    "quality": traffic.quality_report,
    "attackers": traffic.busiest_attackers,
    "per-minute": traffic.traffic_series,
    "distinct": traffic.estimate_distinct,
    "profile": profiles.feature_profile,
    "quartiles": profiles.estimate_quartiles,
}
# These reports have a column or list entry per label, so they take the table's distinct labels.
REPORTS_BY_LABEL = {
    "clients": traffic.client_summary,
    "hourly": traffic.traffic_by_label,
    "pivots": traffic.label_crosstabs,
}


def register(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the traffic analysis subcommands."""
    command = add_command("report", report)
    command.add_argument("name", choices=[*REPORTS, *REPORTS_BY_LABEL])
    command.add_argument("features", help=FEATURES_HELP)
    command.add_argument(
        "--perimeter", action="store_true", help="drop internal and crawler noise"
    )
    command.add_argument(
        "--allowlist", help="file that says what is noise; implies --perimeter"
    )
    command.add_argument(
        "--label", nargs="+", default=(), help="keep only these labels"
    )
    command.add_argument(
        "--country", nargs="+", default=(), help="keep only these countries"
    )
    command.add_argument(
        "--geo-ranges", help="Parquet table of address ranges, for --country"
    )
    command.add_argument("--output", help=RESULT_HELP)

    command = add_command("search", search)
    command.add_argument(
        "features", help="table written by the features or score command"
    )
    command.add_argument(
        "term", nargs="?", default="", help="text in the client, method or URL"
    )
    command.add_argument("--preset", choices=PRESETS)
    command.add_argument("--output", help=RESULT_HELP)

    command = add_command("score", score)
    command.add_argument("features", help=FEATURES_HELP)
    command.add_argument(
        "--output", required=True, help="new folder for scores and alerts"
    )
    command.add_argument("--bundle", help=BUNDLE_HELP)

    command = add_command("check-labels", check_labels)
    command.add_argument("features", help=FEATURES_HELP)
    command.add_argument("attacks", help="CSV record of attack runs")
    command.add_argument(
        "--matrix", action="store_true", help="show the confusion matrix"
    )


def report(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Summarise a feature table after applying any filters."""
    requests = read_feature_table(spark, arguments.features)
    filtered = _apply_traffic_filters(requests, arguments)
    if arguments.name in REPORTS:
        result = REPORTS[arguments.name](filtered)
    else:
        result = REPORTS_BY_LABEL[arguments.name](
            filtered, labels=traffic.get_distinct_labels(requests)
        )
    return write_or_return_result(result, arguments.output)


def _apply_traffic_filters(requests: DataFrame, arguments: Namespace) -> DataFrame:
    spark = requests.sparkSession
    if arguments.perimeter or arguments.allowlist:
        requests = drop_noise(requests, load_allowlist(arguments.allowlist))
    if arguments.country:
        if not arguments.geo_ranges:
            raise ArgumentTypeError("--country needs --geo-ranges")
        geo_ranges = spark.read.parquet(*validate_paths(spark, arguments.geo_ranges))
        requests = with_country(requests, geo_ranges)
    return select_traffic(requests, arguments.label, arguments.country)


def search(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Search requests by free text and an optional filter preset."""
    requests = read_feature_table(spark, arguments.features)
    if arguments.preset in SCORED_PRESETS and "severity" not in requests.columns:
        raise ArgumentTypeError(f"--preset {arguments.preset} needs a scored table")
    matches = search_requests(requests, arguments.term, arguments.preset)
    columns = (
        "request_id",
        "ts",
        "ip",
        "method",
        "decoded_url",
        "status",
        "label",
        "presets",
    )
    return write_or_return_result(matches.select(*columns), arguments.output)


def score(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score a feature table, and write the scores, the alerts and the top evidence."""
    features = read_feature_table(spark, arguments.features)
    bundle = load_scoring_bundle(spark, arguments.bundle)
    return (
        score_feature_table(features, arguments.output, bundle)
        .groupBy("rule_id")
        .count()
    )


def check_labels(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Evaluate a feature table's labels against ground truth from recorded attack runs."""
    requests = read_feature_table(spark, arguments.features)
    annotated = ground_truth.with_ground_truth(
        requests, read_attack_windows(spark, arguments.attacks)
    )
    if arguments.matrix:
        return ground_truth.confusion_matrix(annotated).orderBy("ground_truth", "label")
    return ground_truth.compute_label_metrics(annotated)
