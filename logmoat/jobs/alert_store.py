"""Jobs that maintain the alert table and send notifications."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.operators import alerts, notifications
from logmoat.operators.endpoint_scores import score_events
from logmoat.operators.telemetry import redact_commands
from logmoat.operators.triage import apply_feedback
from logmoat.primitives.lookup import join_lookup
from logmoat.rules.endpoint import EndpointRule
from logmoat.scratch import materialize
from logmoat.sinks import tables
from logmoat.sinks.files import write_json
from logmoat.sinks.store import Store

TELEMETRY_FEED = "telemetry"

_OUTBOX = "outbox"
_EVIDENCE_COLUMNS = (
    "event_id",
    "ts",
    "source",
    "actor",
    "action",
    "name",
    "pid",
    "parent_name",
    "exe",
    "cmdline",
    "remote_ip",
    "remote_port",
)


def import_alerts(store: Store, external_alerts: DataFrame) -> None:
    """Import external alerts, skipping any whose ID is already in the store."""
    new_alerts = external_alerts.join(
        store.read(tables.ALERTS), "alert_id", "left_anti"
    )
    store.commit({tables.ALERTS: new_alerts.withColumn("outcome", F.lit(alerts.KEPT))})


def merge_detections(
    store: Store, events: DataFrame, rules: Sequence[EndpointRule] | None = None
) -> None:
    """Run detection on raw telemetry, then update ongoing alerts and insert new ones.

    The IDs of merged hits are recorded, which makes the upsert idempotent.
    """
    scored = alerts.with_evidence(
        redact_commands(score_events(events, rules)), _EVIDENCE_COLUMNS
    )
    detail_columns = (
        "event_id",
        "ts",
        "score",
        "severity",
        "reasons_json",
        "evidence_json",
    )
    hits = materialize(
        alerts.select_endpoint_hits(scored)
        .join(store.read(tables.MERGED_HITS), "event_id", "left_anti")
        .select(*alerts.ALERT_KEYS, *detail_columns)
    )
    incoming = alerts.sessionize_alerts(hits, ["event_id"]).withColumns(
        {
            "feed": F.lit(TELEMETRY_FEED),
            "origin_id": F.col("event_id"),
            "item_no": F.lit(1),
        }
    )
    stored = store.read(tables.ALERTS)
    max_id = store.highest(tables.ALERTS, "alert_id")
    upserts = alerts.alert_changes(
        stored, alerts.match_latest_alerts(stored, incoming), max_id
    )
    store.commit({tables.ALERTS: upserts, tables.MERGED_HITS: hits})


def merge_feedback(store: Store, feedback: DataFrame) -> None:
    """Apply new feedback to the alerts and append it to their history.

    Status is derived from an alert's full history, so late-arriving feedback cannot override a
    newer decision. Feedback for unknown alerts goes to the unmatched feedback table.
    """
    stored = store.read(tables.ALERTS)
    history = store.read(tables.FEEDBACK_HISTORY)
    new_feedback = feedback.join(history, "feedback_id", "left_anti")
    affected = materialize(
        stored.join(new_feedback.select("alert_id").distinct(), "alert_id")
    )
    known_ids = affected.select("alert_id", F.lit(True).alias("is_known"))
    flagged_feedback = join_lookup(new_feedback, known_ids, ["alert_id"])
    matched = flagged_feedback.filter("is_known").select(*history.columns)
    unmatched = flagged_feedback.filter(F.isnull("is_known")).join(
        store.read(tables.UNMATCHED_FEEDBACK), "feedback_id", "left_anti"
    )
    store.commit(
        {
            tables.ALERTS: apply_feedback(affected, history.unionByName(matched)),
            tables.FEEDBACK_HISTORY: matched,
            tables.UNMATCHED_FEEDBACK: unmatched,
        }
    )


def write_outbox(stored_alerts: DataFrame, outbox_path: str) -> DataFrame:
    """Write the notifications that pass the rate limit as JSON; return all urgent alerts."""
    decisions = materialize(
        notifications.throttle(notifications.urgent_alerts(stored_alerts))
    )
    outgoing = (
        decisions.filter("sent")
        .drop("sent")
        .withColumn("message", notifications.message())
    )
    write_json(outgoing, outbox_path)
    return decisions


def send_notifications(
    store: Store, urgent_alerts: DataFrame, outbox_path: str
) -> None:
    """Send or suppress a notification for each urgent alert that has not been processed yet.

    Rate limiting resumes from the last notification sent by any earlier call, so alerts older than
    that are suppressed. Decisions are committed first. Messages are then published atomically as
    a new ``delivery=N`` directory of JSON in the outbox. If a call fails between these steps, the
    next one completes the delivery, so each message is written exactly once.
    """
    _flush_outbox(store, outbox_path)
    processed = store.read(tables.NOTIFIED, matching=urgent_alerts.select("alert_id"))
    pending = materialize(urgent_alerts.join(processed, "alert_id", "left_anti"))
    if pending.isEmpty():
        return
    decisions = notifications.throttle(
        pending, last_sent=store.highest(tables.NOTIFIED, "sent_micros")
    )
    delivery_columns = {
        "delivery": F.when(
            F.col("sent"), (store.highest(tables.NOTIFIED, "delivery") or 0) + 1
        ),
        "sent_micros": F.when(F.col("sent"), F.unix_micros("ts")),
    }
    store.commit({tables.NOTIFIED: decisions.withColumns(delivery_columns)})
    _flush_outbox(store, outbox_path)


def _flush_outbox(store: Store, outbox_path: str) -> None:
    """Write the latest delivery to the outbox if it has not been written yet."""
    delivery_id = store.highest(tables.NOTIFIED, "delivery")
    if delivery_id is None or delivery_id <= store.last_batch(_OUTBOX):
        return
    delivery_path = f"{outbox_path}/delivery={delivery_id}"
    if not filesystem.exists(store.spark, delivery_path):
        outgoing = store.read(tables.NOTIFIED, F.col("delivery") == delivery_id)
        message = notifications.message().alias("message")
        staging_path = f"{outbox_path}/_draft-{uuid.uuid4().hex}"
        write_json(
            outgoing.select(*tables.NOTIFICATIONS.columns, message), staging_path
        )
        filesystem.rename(store.spark, staging_path, delivery_path)
    store.commit({}, progress={_OUTBOX: delivery_id})
