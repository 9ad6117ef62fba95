"""Ingest posted batches and analysed uploads into the store.

Every load is atomic and idempotent, and records the inputs it processed. It can be rerun on the
whole inbox, or interrupted at any point, without losing or duplicating rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.scores import SEVERITY_THRESHOLDS
from logmoat.functions.text import trim_column
from logmoat.jobs import recording
from logmoat.jobs.uploads import analyze_lines
from logmoat.ml.bundle import Bundle, ScoringBundle, with_model_outputs
from logmoat.operators import alerts
from logmoat.operators.cleaning import with_url_parts
from logmoat.operators.endpoint_scores import HEARTBEAT, score_rule_hits
from logmoat.operators.hosts import build_host_upserts
from logmoat.operators.labelling import BENIGN
from logmoat.operators.notifications import urgent_alerts
from logmoat.operators.novelty import (
    BASELINE_KEYS,
    build_first_seen_baseline,
    with_novelty,
)
from logmoat.operators.request_features import with_request_features
from logmoat.operators.scoring import POSTED_RULE_SEVERITY, score_requests
from logmoat.operators.telemetry import redact_commands
from logmoat.primitives.lookup import semi_join
from logmoat.rules.web import Signature
from logmoat.scratch import materialize, stage
from logmoat.session import run_concurrently
from logmoat.sinks import tables
from logmoat.sinks.files import write_parquet
from logmoat.sinks.store import Store, Table, pushdown_predicate
from logmoat.sources import posted_batches as posted
from logmoat.sources.records import REQUEST_FIELDS

UPLOAD_FEED = "upload"
UPLOAD_HOST = "uploaded-server"

_ORIGIN_COLUMNS = ("origin_id", "item_no")
_BATCH_TO_ORIGIN_COLUMNS = {"batch_id": "origin_id", "event_no": "item_no"}
_AGENT_EVIDENCE_COLUMNS = (
    "sent_ts",
    "source",
    "host",
    "agent_id",
    "actor",
    "action",
    "target",
    "name",
    "pid",
    "ppid",
    "parent_name",
    "exe",
    "cmdline",
    "remote_ip",
    "remote_port",
    "attrs_json",
    "rule_hits",
)
_WEB_SCORE_COLUMNS = ("rule_id", "ml_prob", "anomaly", "score", "severity", "reasons")
_WEB_EVIDENCE_COLUMNS = (
    "actor",
    "action",
    "target",
    "status",
    "ua",
    "label",
    "rule_ids",
)


def split_batches(batches: DataFrame, output_path: str) -> DataFrame:
    """Write rejected batches and the typed events of accepted ones; return each batch's verdict."""
    validated = _validate_and_materialize(batches)
    outputs = {
        f"{output_path}/quarantine": posted.get_rejected_batches(validated),
        f"{output_path}/agent_events": posted.agent_events(validated),
        f"{output_path}/weblog_records": posted.weblog_records(validated),
    }
    writes = {path: partial(write_parquet, df, path) for path, df in outputs.items()}
    run_concurrently(batches.sparkSession, writes)
    return validated.select("batch_id", "route", "verdict", "event_count")


def upsert_hosts(store: Store, batches: DataFrame) -> None:
    """Upsert hosts from posted agent batches, leaving the other tables unchanged."""
    events = posted.agent_events(posted.validate_batches(batches))
    store.commit({tables.HOSTS: build_host_upserts(store.read(tables.HOSTS), events)})


def ingest_agent_batches(store: Store, batches: DataFrame) -> None:
    """Ingest new agent batches, updating hosts, baselines, events, alerts and notifications."""
    validated = _pending_batches(store, batches, posted.AGENT_ROUTE)
    received = materialize(redact_commands(posted.agent_events(validated)))
    events = received.withColumnsRenamed(_BATCH_TO_ORIGIN_COLUMNS).filter(
        F.col("action") != HEARTBEAT
    )
    hosts = received.select("host")
    new_baseline_items = find_new_baseline_items(store, events, _ORIGIN_COLUMNS)
    scored = score_rule_hits(
        with_novelty(events, new_baseline_items, _ORIGIN_COLUMNS)
    ).withColumns({"label": endpoint_label(), "feed": F.lit(posted.AGENT_ROUTE)})
    hits = alerts.select_endpoint_hits(
        alerts.with_evidence(scored, _AGENT_EVIDENCE_COLUMNS)
    )
    alert_upserts = recording.build_alert_upserts(store, hits)
    new_alerts = recording.inserted(alert_upserts).withColumn("ts", F.col("first_ts"))
    store.commit(
        {
            **_batch_records(validated),
            tables.HOSTS: build_host_upserts(
                store.read(tables.HOSTS, matching=hosts), received
            ),
            tables.HOST_BASELINES: new_baseline_items,
            tables.EVENTS: recording.with_opens_alert(scored, alert_upserts),
            tables.ALERTS: alert_upserts,
            tables.NOTIFICATIONS: urgent_alerts(new_alerts),
        }
    )


def find_new_baseline_items(
    store: Store, events: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return first-seen items in materialized events that are not yet in their host's baseline."""
    existing = store.read(tables.HOST_BASELINES, matching=events.select("host"))
    first_seen = build_first_seen_baseline(events, id_columns)
    return materialize(first_seen.join(existing, list(BASELINE_KEYS), "left_anti"))


def endpoint_label() -> Column:
    """Label an endpoint event as an attack if it scores at least HIGH, otherwise as benign."""
    return F.when(F.col("score") >= SEVERITY_THRESHOLDS["HIGH"], "attack").otherwise(
        BENIGN
    )


def ingest_weblog_batches(
    store: Store, batches: DataFrame, bundle: ScoringBundle = None
) -> None:
    """Ingest new web-log batches, using the labels and rule ids supplied by the sender."""
    validated = _pending_batches(store, batches, posted.WEBLOG_ROUTE)
    records = posted.weblog_records(validated).withColumnsRenamed(
        _BATCH_TO_ORIGIN_COLUMNS
    )
    changes = web_record_changes(store, records, posted.WEBLOG_ROUTE, bundle)
    store.commit({**_batch_records(validated), **changes})


def ingest_batches(
    store: Store, batches: DataFrame, bundle: ScoringBundle = None
) -> None:
    """Ingest new batches from both the agent and web-log routes."""
    ingest_agent_batches(store, batches)
    ingest_weblog_batches(store, batches, bundle)


def web_record_changes(
    store: Store, records: DataFrame, feed: str, bundle: ScoringBundle = None
) -> dict[Table, DataFrame]:
    """Score labelled web-log records and return the event and alert rows to commit.

    Features are computed here from URL, method and status, so senders need not post any. A record
    with an ``event_key`` replaces the stored event with the same key.
    """
    events = _as_web_events(records, "weblog").withColumn("feed", F.lit(feed))
    requests = events.withColumnRenamed("raw_url", "url").withColumn(
        "method", F.upper(trim_column("method"))
    )
    predicted = with_model_outputs(
        with_request_features(with_url_parts(requests)), bundle
    )
    scored = materialize(
        score_requests(predicted, POSTED_RULE_SEVERITY).select(
            *events.columns, *_WEB_SCORE_COLUMNS
        )
    )
    uncounted = scored
    if "event_key" in scored.columns:
        scored = recording.with_stored_version(store, scored)
        uncounted = scored.filter(recording.is_uncounted(SEVERITY_THRESHOLDS["HIGH"]))
    hits = alerts.select_web_hits(
        alerts.with_evidence(uncounted, _WEB_EVIDENCE_COLUMNS)
    )
    upserts = recording.build_alert_upserts(store, hits)
    return {
        tables.EVENTS: recording.with_opens_alert(scored, upserts),
        tables.ALERTS: upserts,
    }


def ingest_uploads(
    store: Store,
    lines: DataFrame,
    bundle: Bundle | None = None,
    signatures: Sequence[Signature] | None = None,
) -> None:
    """Incrementally ingest uploaded log lines, with one alert per file name, rule and client.

    A changed file is reanalysed in full, since duplicates and bursts can span loads. New requests
    are then inserted, and existing ones are replaced only if they now match different rules.
    A request is keyed by its file, line number and fields.
    """
    fingerprints = materialize(
        lines.groupBy("log_file").agg(
            F.bit_xor(F.xxhash64("line_no", "line")).alias("fingerprint")
        )
    )
    loaded = store.read(tables.LOADED_UPLOADS, matching=fingerprints)
    pending_files = fingerprints.join(loaded, fingerprints.columns, "left_anti")
    analysis = analyze_lines(
        semi_join(lines, pending_files.select("log_file")), bundle, signatures
    )
    key = recording.event_key("log_file", "line_no", *REQUEST_FIELDS).alias("event_key")
    requests = analysis.requests.join(
        analysis.outcomes.select("line_id", key), "line_id"
    )
    origin = {
        "feed": F.lit(UPLOAD_FEED),
        "origin_id": F.col("line_id"),
        "item_no": F.lit(1),
    }
    events = _as_web_events(
        requests, "weblog_upload", F.col("log_file").alias("filename")
    )
    events = stage(events.withColumns({"host": F.lit(UPLOAD_HOST), **origin}))
    changed = recording.with_stored_version(store, events).filter(
        "NOT reasons <=> stored.reasons"
    )

    uncounted = changed.filter(recording.is_uncounted(SEVERITY_THRESHOLDS["HIGH"]))
    events_with_evidence = alerts.with_evidence(
        uncounted, ("log_file", *_WEB_EVIDENCE_COLUMNS)
    )
    hits = alerts.select_web_hits(events_with_evidence, UPLOAD_HOST)
    incoming = alerts.aggregate_alerts_by_scope(
        hits, ["log_file"], recording.ORIGIN_COLUMNS
    )
    predicate = (
        pushdown_predicate(pending_files, "log_file")
        if store.has(tables.ALERTS)
        else None
    )
    existing = store.read(tables.ALERTS, predicate)
    join_keys = ["log_file", *alerts.ALERT_KEYS]
    matched = incoming.join(existing.select(*join_keys, "alert_id"), join_keys, "left")
    upserts = alerts.alert_changes(
        existing, matched, store.highest(tables.ALERTS, "alert_id")
    )
    store.commit(
        {
            tables.LOADED_UPLOADS: pending_files,
            tables.EVENTS: recording.with_opens_alert(changed, upserts),
            tables.ALERTS: upserts,
        }
    )


def _validate_and_materialize(batches: DataFrame) -> DataFrame:
    body_if_rejected = F.when(F.col("verdict") != posted.ACCEPTED, F.col("body"))
    return materialize(
        posted.validate_batches(batches).withColumn("body", body_if_rejected)
    )


def _pending_batches(store: Store, batches: DataFrame, route: str) -> DataFrame:
    """Validate the route's new batches. Unknown routes are handled by whichever load runs first."""
    other_routes = [name for name in posted.BATCH_LIMITS if name != route]
    pending = batches.filter(~F.col("route").isin(other_routes))
    if store.has(tables.LOADED_BATCHES):
        loaded = store.read(
            tables.LOADED_BATCHES, pushdown_predicate(pending, "batch_id")
        )
        pending = pending.join(loaded, "batch_id", "left_anti")
    return _validate_and_materialize(pending)


def _batch_records(validated: DataFrame) -> dict[Table, DataFrame]:
    return {
        tables.LOADED_BATCHES: validated,
        tables.QUARANTINE: posted.get_rejected_batches(validated),
    }


def _as_web_events(requests: DataFrame, source: str, *attrs: Column) -> DataFrame:
    return requests.withColumns(
        {
            "source": F.lit(source),
            "actor": F.col("ip"),
            "action": F.concat_ws(" ", "method", "path"),
            "target": F.col("raw_url"),
            "attrs_json": F.to_json(F.struct("status", "ua", *attrs)),
        }
    )
