"""Alert triage: analyst feedback, review queues and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmoat.functions import json_values as js
from logmoat.functions.logic import first_matching_case
from logmoat.functions.text import or_default
from logmoat.operators.alerts import OPEN
from logmoat.operators.endpoint_scores import HEARTBEAT
from logmoat.primitives.ordering import top_n_rows

TRIAGE_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")
ACKNOWLEDGED = "acknowledged"
FALSE_POSITIVE = "false_positive"


def apply_feedback(alerts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Update each alert's status from its latest feedback, breaking ties by highest feedback ID.

    Adds ``previous_status``, ``last_remark``, ``updated_at`` and ``feedback_count``.
    """
    decision = F.struct(
        "ts", "feedback_id", "action", or_default("remark", "").alias("remark")
    )
    latest_feedback = feedback.groupBy("alert_id").agg(
        F.max(decision).alias("_decision"), F.count("*").alias("_feedback_rows")
    )
    return (
        alerts.join(latest_feedback, "alert_id", "left")
        .withColumns(
            {
                "previous_status": F.col("status"),
                "status": F.coalesce("_decision.action", "status"),
                "last_remark": F.col("_decision.remark"),
                "updated_at": F.col("_decision.ts"),
                "feedback_count": F.zeroifnull("_feedback_rows"),
            }
        )
        .drop("_decision", "_feedback_rows")
    )


def build_triage_queue(
    alerts: DataFrame,
    status: str | None = OPEN,
    severities: Sequence[str] | None = TRIAGE_SEVERITIES,
    limit: int = 100,
) -> DataFrame:
    """Return the latest alerts filtered by status and severity, with their reasons and actor.

    Pass None for ``status`` or ``severities`` to disable that filter.
    """
    if status is not None:
        alerts = alerts.filter(F.col("status") == status)
    if severities is not None:
        alerts = alerts.filter(F.col("severity").isin(list(severities)))
    display_columns = ["ts", "host", "rule_id", "severity", "score", "hit_count"]
    evidence = js.parse_json_variant(F.col("evidence_json"))
    candidates = alerts.select(
        "alert_id", *display_columns, "reasons_json", "evidence_json"
    )
    return top_n_rows(candidates, [F.desc("alert_id")], limit).select(
        "alert_id",
        "place",
        *display_columns,
        js.string_list(F.col("reasons_json")).alias("reasons"),
        js.as_string(js.get_field(evidence, "actor")).alias("evidence_actor"),
    )


def with_titles(alerts: DataFrame, rule_names: Mapping[str, str]) -> DataFrame:
    """Add a ``title`` built from the rule name and host, using the rule ID if it has no name."""
    cases = [
        (F.col("rule_id") == rule_id, name)
        for rule_id, name in rule_names.items()
        if name
    ]
    title = F.format_string(
        "%s on %s", first_matching_case(cases, F.col("rule_id")), "host"
    )
    return alerts.withColumn("title", title)


def build_alert_timeline(alerts: DataFrame, bins: int = 20) -> DataFrame:
    """Count alerts by severity in ``bins`` equal-width time bins from the first to last alert."""
    micros = F.unix_micros("ts")
    min_ts, max_ts = alerts.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    span = max_ts - min_ts
    scaled_offset = (micros - min_ts).cast("decimal(20,0)") * bins
    bin_index = F.least(
        F.call_function("div", scaled_offset, F.lit(max(span, 1))), F.lit(bins - 1)
    )
    bin_starts = [
        (F.col("bin_no") == i + 1, min_ts + i * span // bins) for i in range(bins)
    ]
    bin_counts = alerts.groupBy(
        (bin_index + 1).cast("int").alias("bin_no"), "severity"
    ).count()
    return bin_counts.select(
        "bin_no",
        "severity",
        F.timestamp_micros(first_matching_case(bin_starts, None)).alias("bin_start"),
        F.col("count").alias("alerts"),
        F.sum("count").over(Window.partitionBy("severity")).alias("severity_total"),
    )


def compute_false_positive_rates(alerts: DataFrame) -> DataFrame:
    """Compute alert counts by status and the false positive rate for each rule.

    The rate only includes alerts marked as acknowledged or false positive.
    """
    status = F.col("status")
    ack_count = F.count_if(status == ACKNOWLEDGED)
    fp_count = F.count_if(status == FALSE_POSITIVE)
    return alerts.groupBy("rule_id").agg(
        F.count("*").alias("alerts"),
        F.sum("hit_count").alias("hits"),
        F.count_if(status == OPEN).alias("open_alerts"),
        ack_count.alias("acknowledged"),
        fp_count.alias("false_positives"),
        F.count_if(~status.isin(OPEN, ACKNOWLEDGED, FALSE_POSITIVE)).alias(
            "other_status"
        ),
        F.try_divide(fp_count, fp_count + ack_count).alias("false_positive_rate"),
    )


def compute_summary_counts(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row with counts of distinct events and hosts, open alerts and critical alerts."""
    non_heartbeat_id = F.when(F.col("action") != HEARTBEAT, F.col("event_id"))
    event_counts = events.agg(
        F.count_distinct(non_heartbeat_id).alias("total_events"),
        F.count_distinct("host").alias("total_hosts"),
    )
    alert_counts = alerts.agg(
        F.count_if(F.col("status") == OPEN).alias("open_alerts"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_alerts"),
    )
    all_counts = event_counts.unionByName(alert_counts, allowMissingColumns=True)
    return all_counts.agg(*[F.max(name).alias(name) for name in all_counts.columns])
