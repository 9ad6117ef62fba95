"""Ground truth from independently recorded attack runs, and evaluation of the rules against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import first_matching_case, safe_divide
from logmoat.functions.text import or_default
from logmoat.functions.times import DAY, MICROS_PER_SECOND, MINUTE, time_bucket_index
from logmoat.operators.labelling import BENIGN, is_attack
from logmoat.primitives.lookup import join_lookup
from logmoat.scratch import materialize

TOTAL = "All"
UNNAMED_ATTACK = "attack"

_BUCKET_SECONDS = 5 * MINUTE
_BUCKETS_PER_DAY = DAY // _BUCKET_SECONDS
# A day-range bucket (``era``) spans 2 ** bits days. The largest exceeds the timestamp range.
_DAY_RANGE_BITS = list(range(4, 29, 4))


def with_ground_truth(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``window_id`` and ``ground_truth`` from the last recorded window covering a request."""
    return attach_ground_truth(requests, match_timestamps_to_windows(requests, windows))


def attach_ground_truth(requests: DataFrame, window_matches: DataFrame) -> DataFrame:
    """Join the output of :func:`match_timestamps_to_windows`; unmatched requests are benign."""
    joined = join_lookup(requests, window_matches, ["ip", "ts"], row_count="count")
    return joined.withColumn("ground_truth", or_default("ground_truth", BENIGN))


def match_timestamps_to_windows(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the request ``count`` and last recorded window for each covered ``ip`` and ``ts``.

    Joining on IP alone would pair every request of a hot client with all its windows. Instead,
    distinct timestamps are joined only to the distinct window segments in the same five-minute
    bucket. Every join key includes a time component, so hot clients are distributed across tasks.
    """
    windows = windows.filter(F.col("start_ts") <= F.col("end_ts")).withColumnRenamed(
        "attacker_ip", "ip"
    )
    timestamp_counts = materialize(
        requests.filter(F.col("ts").isNotNull())
        .groupBy("ip", "ts")
        .count()
        .withColumn("cell", time_bucket_index("ts", _BUCKET_SECONDS))
        .withColumn("daily_cell", _time_of_day_bucket())
        .join(_get_daily_buckets_per_ip(windows), ["ip", "daily_cell"], "left_semi")
        .drop("daily_cell")
    )
    active_days = timestamp_counts.select(
        "ip", time_bucket_index("ts", DAY).alias("day")
    ).distinct()
    return (
        timestamp_counts.join(
            _split_windows_by_bucket(windows, active_days), ["ip", "cell"]
        )
        .filter(F.unix_micros("ts").between(F.col("piece_start"), F.col("piece_end")))
        .groupBy("ip", "ts", "count")
        .agg(F.max("winner").alias("winner"))
        .select("ip", "ts", "count", "winner.*")
    )


def _time_of_day_bucket() -> Column:
    return F.pmod("cell", F.lit(_BUCKETS_PER_DAY)).alias("daily_cell")


def _get_daily_buckets_per_ip(windows: DataFrame) -> DataFrame:
    """Return the time-of-day buckets that each IP's windows overlap on any day."""
    first_bucket = time_bucket_index("start_ts", _BUCKET_SECONDS)
    last_bucket = time_bucket_index("end_ts", _BUCKET_SECONDS)
    buckets = F.explode(
        F.sequence(
            first_bucket, F.least(last_bucket, first_bucket + (_BUCKETS_PER_DAY - 1))
        )
    )
    return (
        windows.select("ip", buckets.alias("cell"))
        .select("ip", _time_of_day_bucket())
        .distinct()
    )


def _day_range_bucket(day: Column) -> Column:
    return F.call_function("shiftright", day, F.col("era_bits"))


def _explode_window_days(windows: DataFrame, active_days: DataFrame) -> DataFrame:
    """Explode each window into one row per ``day`` that it overlaps.

    A mistyped year can make a window last for centuries, so windows spanning more than two days
    are limited to the days on which their client was active. These days are found by joining on
    day-range buckets, using the smallest bucket size longer than the window so that it overlaps
    at most two buckets.
    """
    first_day = time_bucket_index("start_ts", DAY)
    last_day = time_bucket_index("end_ts", DAY)
    is_short = last_day - first_day <= 1
    short_windows = windows.filter(is_short).withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    range_bits = first_matching_case(
        [(last_day - first_day < 2**bits, bits) for bits in _DAY_RANGE_BITS], None
    )
    days_by_range_size = active_days.withColumn(
        "era_bits", F.explode(F.lit(_DAY_RANGE_BITS))
    )
    long_windows = (
        windows.filter(~is_short)
        .withColumn("era_bits", range_bits)
        .withColumn(
            "era",
            F.explode(
                F.sequence(_day_range_bucket(first_day), _day_range_bucket(last_day))
            ),
        )
        .join(
            days_by_range_size.withColumn("era", _day_range_bucket(F.col("day"))),
            ["ip", "era_bits", "era"],
        )
        .filter(F.col("day").between(first_day, last_day))
    )
    return short_windows.unionByName(long_windows.drop("era_bits", "era"))


def _split_windows_by_bucket(windows: DataFrame, active_days: DataFrame) -> DataFrame:
    """Split windows at bucket boundaries, keeping the highest ``window_id`` per distinct segment."""
    day_start = F.col("day") * _BUCKETS_PER_DAY
    first_bucket = F.greatest(time_bucket_index("start_ts", _BUCKET_SECONDS), day_start)
    last_bucket = F.least(
        time_bucket_index("end_ts", _BUCKET_SECONDS), day_start + (_BUCKETS_PER_DAY - 1)
    )
    bucket_micros = _BUCKET_SECONDS * MICROS_PER_SECOND
    bucket_start = F.col("cell") * bucket_micros
    attack_label = or_default("attack_type", UNNAMED_ATTACK).alias("ground_truth")
    return (
        _explode_window_days(windows, active_days)
        .withColumn("cell", F.explode(F.sequence(first_bucket, last_bucket)))
        .groupBy(
            "ip",
            "cell",
            F.greatest(F.unix_micros("start_ts"), bucket_start).alias("piece_start"),
            F.least(F.unix_micros("end_ts"), bucket_start + (bucket_micros - 1)).alias(
                "piece_end"
            ),
        )
        .agg(F.max(F.struct("window_id", attack_label)).alias("winner"))
    )


def confusion_matrix(requests: DataFrame) -> DataFrame:
    """Count requests by ``ground_truth`` and ``label``, including zero counts and ``All`` totals."""
    counts = materialize(requests.groupBy("ground_truth", "label").count())
    # Labels come from the rule file, so their cardinality is low.
    labels = counts.agg(F.collect_set("label")).scalar()
    zero_counts = counts.select(
        "ground_truth", F.explode(labels).alias("label"), F.lit(0).alias("count")
    )
    counts_with_subtotals = (
        counts.unionByName(zero_counts)
        .groupingSets(
            [["ground_truth", "label"], ["ground_truth"], ["label"]],
            "ground_truth",
            "label",
        )
        .agg(F.sum("count").alias("requests"))
    )
    grand_total = counts.agg(F.zeroifnull(F.sum("count")).alias("requests"))
    return counts_with_subtotals.unionByName(
        grand_total, allowMissingColumns=True
    ).fillna(TOTAL)


def compute_label_metrics(requests: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for attack versus benign labels.

    F1 is computed from the rounded precision and recall, so the reported metrics are consistent.
    """
    predicted = is_attack()
    actual = F.col("ground_truth") != BENIGN
    counts = requests.agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    )
    scale = 10_000.0

    def compute_scaled_ratio(error_column: str) -> Column:
        return F.round(
            safe_divide(
                F.col("tp") * scale, F.col("tp") + F.col(error_column), if_empty=scale
            )
        )

    precision = compute_scaled_ratio("fp")
    recall = compute_scaled_ratio("fn")
    return counts.withColumns(
        {
            "precision_score": precision / scale,
            "recall_score": recall / scale,
            "f1_score": F.round(safe_divide(precision * recall * 2, precision + recall))
            / scale,
        }
    )
