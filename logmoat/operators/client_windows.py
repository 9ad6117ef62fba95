"""Rolling-window features of each client's activity leading up to a request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmoat.functions.logic import safe_divide
from logmoat.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket_index
from logmoat.primitives.lookup import estimate_key_counts, join_salted, may_be_hot
from logmoat.primitives.trailing import TrailingWindow

WINDOW_SECONDS = 5 * MINUTE
WINDOW_FEATURES = (
    "inter_request_gap",
    "win_req_count",
    "win_ratio_404",
    "win_ratio_4xx",
    "win_gap_mean",
    "win_gap_std",
    "win_unique_paths",
    "win_path_scan_ratio",
)

_INPUT_COLUMNS = ("ip", "ts", "status", "path")


def with_window_features(
    requests: DataFrame,
    id_column: str = "request_id",
    window_seconds: int = WINDOW_SECONDS,
    features: Sequence[str] = WINDOW_FEATURES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add per-client features for request volume, error rates, timing and distinct paths.

    The window is ``(ts - window_seconds, ts]`` and includes ties; distinct paths are counted over
    the tumbling window containing ``ts``. Among requests with the same timestamp, the lowest id
    gets the gap to the previous request and the others get 0. Null timestamps yield null features.

    Low-volume clients are shuffled once and their features computed per row. For hot clients, the
    requested ``features`` are computed once per timestamp and joined back, so no single task
    processes a whole client. This scans ``requests`` several times, so it should be materialised.
    If ``history`` holds the same requests materialised, all statistics are computed from it and
    ``requests`` is scanned once.
    """
    if history is not None:
        return _join_features_by_timestamp(
            requests, history, id_column, window_seconds, features
        )
    is_hot_or_null = may_be_hot(requests, ["ip"]) | F.isnull("ip") | F.isnull("ts")
    skewed_requests = requests.filter(is_hot_or_null)
    skewed_features = _join_features_by_timestamp(
        skewed_requests, skewed_requests, id_column, window_seconds, features
    )
    regular_features = _compute_features_per_client(
        requests.filter(~is_hot_or_null), id_column, window_seconds, features
    )
    return skewed_features.unionByName(regular_features)


def _compute_features_per_client(
    requests: DataFrame, id_column: str, window_seconds: int, features: Sequence[str]
) -> DataFrame:
    """Compute features in one shuffle, treating each client's whole history as a single slot."""
    window = TrailingWindow(["ip"], window_seconds)
    # Prefix passthrough columns to avoid name collisions with intermediate columns.
    passthrough_aliases = {
        name: f"_carried_{name}"
        for name in requests.columns
        if name not in _INPUT_COLUMNS
    }
    helper_columns = {
        "slot": F.lit(0),
        "micros": F.unix_micros("ts"),
        "requests": F.lit(1),
        "not_found": F.when(_is_not_found(), 1).otherwise(0),
        "refused": F.when(_is_client_error(), 1).otherwise(0),
    }
    # Each task sorts its rows twice, so pin the partition count to stop AQE from coalescing.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = (
        requests.withColumnsRenamed(passthrough_aliases)
        .repartition(num_partitions, "ip")
        .withColumns(helper_columns)
    )

    same_ts_window = window.in_time_order().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_tied = F.col(passthrough_aliases[id_column]) != F.min(
        passthrough_aliases[id_column]
    ).over(same_ts_window)
    gap = F.when(is_tied, 0.0).otherwise(
        F.max("inter_request_gap").over(same_ts_window)
    )
    df = _with_rolling_stats(df, window).withColumns(
        {"inter_request_gap": gap, "period": time_bucket_index("ts", window_seconds)}
    )

    period_window = Window.partitionBy("ip", "period")
    rank = (
        F.dense_rank()
        .over(period_window.orderBy(F.asc_nulls_last("path")))
        .cast("bigint")
    )
    ranked = df.withColumn("path_rank", F.when(F.isnotnull("path"), rank).otherwise(0))
    enriched = _with_path_stats(ranked, F.max("path_rank").over(period_window))
    restored_columns = [
        F.col(prefixed).alias(name) for name, prefixed in passthrough_aliases.items()
    ]
    return enriched.select(*_INPUT_COLUMNS, *restored_columns, *features)


def _join_features_by_timestamp(
    requests: DataFrame,
    history: DataFrame,
    id_column: str,
    window_seconds: int,
    features: Sequence[str],
) -> DataFrame:
    join_keys = ["ip", "ts"]
    timestamped = history.filter(F.col("ts").isNotNull())
    stats = _compute_stats_per_timestamp(timestamped, id_column, window_seconds).select(
        *join_keys, "first_id", *features
    )
    joined = join_salted(
        requests, stats, join_keys, estimate_key_counts(timestamped, join_keys)
    )
    if "inter_request_gap" in features:
        is_tied = F.col(id_column) != F.col("first_id")
        gap = F.when(is_tied, 0.0).otherwise(F.col("inter_request_gap"))
        joined = joined.withColumn("inter_request_gap", gap)
    return joined.drop("first_id")


def _compute_stats_per_timestamp(
    requests: DataFrame, id_column: str, window_seconds: int
) -> DataFrame:
    window = TrailingWindow(["ip"], window_seconds)
    timestamp_counts = requests.groupBy("ip", "ts").agg(
        F.min(id_column).alias("first_id"),
        F.count("*").alias("requests"),
        F.count_if(_is_not_found()).alias("not_found"),
        F.count_if(_is_client_error()).alias("refused"),
    )
    bucketed = window.with_context(timestamp_counts).unionByName(
        _build_slot_context_rows(requests, window_seconds), allowMissingColumns=True
    )
    unique_paths = F.max("unique_paths").over(window.whole_slot())
    stats = _with_path_stats(_with_rolling_stats(bucketed, window), unique_paths)
    return window.without_context(stats)


def _with_rolling_stats(bucketed: DataFrame, window: TrailingWindow) -> DataFrame:
    """Add rolling request counts, error rates and gap statistics from per-row request counts."""
    gap = F.zeroifnull(F.col("micros") - F.lag("micros").over(window.in_time_order()))
    # Decimals keep the running sum of squares exact after a multi-day gap.
    exact_gap = F.col("gap").cast("decimal(18,0)")
    totals = bucketed.withColumn("gap", gap).withColumns(
        {
            "win_req_count": window.total("requests"),
            "win_not_found": window.total("not_found"),
            "win_refused": window.total("refused"),
            "gap_sum": window.total("gap"),
            "gap_squares": window.total(exact_gap * exact_gap),
        }
    )

    count = F.col("win_req_count")
    sum_of_squares = F.col("gap_squares")
    exact_sum = F.col("gap_sum").cast("decimal(18,0)")
    variance_numerator = F.coalesce(
        (F.try_multiply(sum_of_squares, count) - exact_sum * exact_sum).cast("double"),
        sum_of_squares.cast("double") * count - F.pow("gap_sum", 2),
    )
    return totals.withColumns(
        {
            "inter_request_gap": F.col("gap") / MICROS_PER_SECOND,
            "win_ratio_404": F.col("win_not_found") / count,
            "win_ratio_4xx": F.col("win_refused") / count,
            "win_gap_mean": F.col("gap_sum") / MICROS_PER_SECOND / count,
            "win_gap_std": F.sqrt(safe_divide(variance_numerator / count, count - 1))
            / MICROS_PER_SECOND,
        }
    )


def _with_path_stats(df: DataFrame, unique_paths: Column) -> DataFrame:
    with_path_counts = df.withColumn("win_unique_paths", unique_paths)
    return with_path_counts.withColumn(
        "win_path_scan_ratio", F.expr("win_unique_paths / win_req_count")
    )


def _is_not_found() -> Column:
    return F.col("status") == 404


def _is_client_error() -> Column:
    return F.col("status").between(400, 499)


def _build_slot_context_rows(requests: DataFrame, window_seconds: int) -> DataFrame:
    """Build one context row per client and active slot, holding the slot's distinct path count.

    The row takes the timestamp of the client's last request before the slot's other context rows,
    however old, so that ``lag`` also finds a predecessor for the earliest row.
    """
    active_slots = requests.groupBy(
        "ip", time_bucket_index("ts", window_seconds).alias("slot")
    ).agg(
        F.count_distinct("path").alias("unique_paths"),
        F.max(F.unix_micros("ts")).alias("last"),
    )
    before_context_window = (
        Window.partitionBy("ip")
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    return active_slots.select(
        "ip",
        "slot",
        "unique_paths",
        F.max("last").over(before_context_window).alias("micros"),
        F.lit(True).alias("is_context"),
    )
