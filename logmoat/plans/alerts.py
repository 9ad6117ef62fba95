"""Queries on the alert store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.jobs import alert_store
from logmoat.operators import triage
from logmoat.operators.alerts import INSERTED
from logmoat.operators.labelling import BRUTE_FORCE_NAME, BRUTE_FORCE_RULE
from logmoat.plans.catalog import query
from logmoat.rules.endpoint import load_endpoint_rules
from logmoat.rules.web import load_signatures
from logmoat.scratch import scratch_path
from logmoat.sinks.store import Store, create_scratch_store
from logmoat.sinks.tables import ALERTS
from logmoat.sources.tables import read_table


def _read_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_alerts")


def _load_alerts_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    feedback = read_table(spark, data_dir, "alert_feedback")
    return triage.apply_feedback(_read_stored_alerts(spark, data_dir), feedback)


def _build_imported_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark)
    alert_store.import_alerts(store, _read_stored_alerts(spark, data_dir))
    return store


@query
def alert_feedback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge analyst status updates into the store and return all alerts.

    The latest update sets the status. Update history is retained, and updates for unknown alerts
    are quarantined.
    """
    store = _build_imported_store(spark, data_dir)
    alert_store.merge_feedback(store, read_table(spark, data_dir, "alert_feedback"))
    return store.read(ALERTS).select(
        "alert_id",
        "host",
        "rule_id",
        "severity",
        F.coalesce("previous_status", "status").alias("previous_status"),
        "status",
        "last_remark",
        "updated_at",
        F.zeroifnull("feedback_count").alias("feedback_count"),
    )


@query
def alert_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new endpoint detections into the store and return all alerts.

    A detection updates its matching alert if that alert is still active, and is inserted otherwise.
    """
    store = _build_imported_store(spark, data_dir)
    alert_store.merge_detections(store, read_table(spark, data_dir, "agent_events"))
    ref_id = F.when(F.col("outcome") == INSERTED, F.col("origin_id")).otherwise(
        F.col("alert_id")
    )
    return store.read(ALERTS).select(
        "outcome",
        ref_id.alias("ref_id"),
        "host",
        "rule_id",
        "target",
        "ts",
        "hit_count",
        "score",
        "severity",
        "status",
    )


@query
def alert_triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 open alerts of medium or higher severity."""
    return triage.build_triage_queue(_load_alerts_with_feedback(spark, data_dir))


@query
def alert_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its current status and a readable title based on its rule name."""
    rule_names = {
        rule.rule_id: rule.name for rule in (*load_signatures(), *load_endpoint_rules())
    }
    rule_names[BRUTE_FORCE_RULE] = BRUTE_FORCE_NAME
    titled_alerts = triage.with_titles(
        _load_alerts_with_feedback(spark, data_dir), rule_names
    )
    return titled_alerts.select("alert_id", "ts", "title", "severity", "status")


@query
def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by severity in 20 equal-width time bins."""
    return triage.build_alert_timeline(_read_stored_alerts(spark, data_dir))


@query
def notification_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent alerts, flagging those allowed by the notification rate limit.

    At most one notification per five seconds is written to the outbox, so an alert storm cannot
    overwhelm the on-call engineer.
    """
    return alert_store.write_outbox(
        _read_stored_alerts(spark, data_dir), scratch_path(spark, "outbox")
    )


@query
def rule_false_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate per rule to identify noisy rules."""
    return triage.compute_false_positive_rates(
        _load_alerts_with_feedback(spark, data_dir)
    )


@query
def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events, monitored hosts, open alerts and critical alerts."""
    events = read_table(spark, data_dir, "agent_events")
    return triage.compute_summary_counts(
        events, _load_alerts_with_feedback(spark, data_dir)
    )
