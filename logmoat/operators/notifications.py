"""Outbound notifications for urgent alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions import json_values as js
from logmoat.functions.scores import SEVERITY_THRESHOLDS
from logmoat.functions.times import MICROS_PER_SECOND
from logmoat.primitives.spacing import select_spaced_positions

URGENT_SEVERITIES = ("CRITICAL", "HIGH")
MIN_INTERVAL_SECONDS = 5
REASONS_PER_MESSAGE = 3


def urgent_alerts(alerts: DataFrame) -> DataFrame:
    """Select alerts that require immediate notification, with their first few reasons."""
    is_urgent = F.col("severity").isin(*URGENT_SEVERITIES) | (
        F.col("score") >= SEVERITY_THRESHOLDS["CRITICAL"]
    )
    top_reasons = F.slice(js.string_list(F.col("reasons_json")), 1, REASONS_PER_MESSAGE)
    return alerts.filter(is_urgent).select(
        "alert_id",
        "ts",
        "host",
        "rule_id",
        "target",
        "severity",
        "score",
        top_reasons.alias("top_reasons"),
    )


def throttle(
    notifications: DataFrame,
    seconds: int = MIN_INTERVAL_SECONDS,
    last_sent: int | None = None,
) -> DataFrame:
    """Add a ``sent`` flag that rate-limits notifications to one every ``seconds`` across all hosts.

    Suppressed notifications are never retried and do not extend the cooldown. ``last_sent`` is the
    time, in epoch microseconds, of the last notification sent before this batch.
    """
    candidates = notifications.groupBy(F.unix_micros("ts").alias("position")).agg(
        F.min("alert_id").alias("alert_id")
    )
    if last_sent is not None:
        candidates = candidates.filter(
            F.col("position") >= last_sent + seconds * MICROS_PER_SECOND
        )
    send_times = select_spaced_positions(candidates, seconds * MICROS_PER_SECOND).hint(
        "shuffle_hash"
    )
    sent = candidates.join(send_times, "position").select(
        "alert_id", F.lit(True).alias("sent")
    )
    return notifications.join(sent, "alert_id", "left").fillna({"sent": False})


def message() -> Column:
    """Format a notification as plain text."""
    headline = F.format_string(
        "%s (%.1f/100): %s on %s, target %s",
        "severity",
        "score",
        "rule_id",
        "host",
        "target",
    )
    return F.concat_ws("\n- ", headline, "top_reasons")
