"""Queries on endpoint telemetry and raw collector output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.jobs.fleet import alert_on_fleet, detect_on_fleet
from logmoat.operators import polls
from logmoat.operators.churn import churn_bursts
from logmoat.operators.endpoint_rules import deduplicate_events, with_rule_hits
from logmoat.operators.endpoint_scores import apply_allowlist, score_events
from logmoat.operators.hosts import compute_host_health
from logmoat.operators.telemetry import redact_commands
from logmoat.plans.catalog import query
from logmoat.reports import endpoint_views
from logmoat.sinks.store import create_scratch_store
from logmoat.sinks.tables import ALERTS, TELEMETRY
from logmoat.sources.security_events import parse_security_events
from logmoat.sources.tables import read_table

_EVENT_COLUMNS = ("event_id", "host", "ts", "action", "rule_ids")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_events")


def _read_polls(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "host_polls", spread)


@query
def security_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logon, account and process audit events from security event log XML."""
    return parse_security_events(_read_polls(spark, data_dir, spread=True))


@query
def watched_security_events(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Return the new logon, account and audit events from each poll, newest first."""
    return endpoint_views.get_watched_events(
        security_event_parse(spark, data_dir).drop("attrs"), limit
    )


@query
def new_process_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processes started between consecutive host snapshots, with their parent processes.

    A host's first snapshot is only used as a baseline. Secrets in command lines are masked.
    """
    return polls.find_new_processes(_read_polls(spark, data_dir))


@query
def connection_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return established connections with the name of the owning process.

    The name comes from the host's latest process snapshot as of the connection time.
    """
    return polls.attribute_connections(_read_polls(spark, data_dir))


@query
def autorun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry Run key entries, flagging suspicious or newly added ones."""
    return polls.audit_autoruns(_read_polls(spark, data_dir))


@query
def process_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ancestor chain for every process in each snapshot.

    Traversal stops at a missing parent or when a cycle is detected.
    """
    return polls.build_process_lineages(_read_polls(spark, data_dir, spread=True))


@query
def file_churn_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of 40 file changes on one host within ten seconds.

    This rate is typical of ransomware. The count resets after each burst.
    """
    return churn_bursts(read_table(spark, data_dir, "file_events"))


@query
def endpoint_agent_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine events from all collectors into one feed, tagged with rule hits.

    Process starts, connections, security events, autoruns and file churn are derived from raw
    polls, matched against the endpoint rules and stored with secrets masked.
    """
    store = create_scratch_store(spark)
    detect_on_fleet(
        store, _read_polls(spark, data_dir), read_table(spark, data_dir, "file_events")
    )
    return store.read(TELEMETRY).select(
        "source",
        "origin_id",
        "item_no",
        "host",
        "ts",
        "action",
        "target",
        "rule_ids",
        "local_severity",
    )


@query
def endpoint_polls_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from raw collector output, each with its MITRE ATT&CK technique.

    Runs the full endpoint pipeline in one batch: events are derived, matched, scored and stored,
    and repeated hits within ten minutes are grouped into one alert.
    """
    store = create_scratch_store(spark)
    alert_on_fleet(
        store, _read_polls(spark, data_dir), read_table(spark, data_dir, "file_events")
    )
    return (
        store.read(ALERTS)
        .withColumnsRenamed({"feed": "source", "ts": "last_ts"})
        .select(
            "source",
            "origin_id",
            "item_no",
            "host",
            "rule_id",
            "mitre",
            "target",
            "first_ts",
            "last_ts",
            "hit_count",
            "novel",
            "score",
            "severity",
        )
    )


@query
def cmdline_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask secrets and truncate long command lines in process start events."""
    process_starts = _read_events(spark, data_dir).filter(
        F.col("action") == "process_start"
    )
    redacted = deduplicate_events(redact_commands(process_starts))
    return redacted.select("event_id", "host", "cmdline", "secrets_masked", "truncated")


@query
def endpoint_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the endpoint rules it matches."""
    return with_rule_hits(_read_events(spark, data_dir)).select(
        *_EVENT_COLUMNS, "local_severity"
    )


@query
def endpoint_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event based on its rule hits and per-host novelty."""
    scored = score_events(_read_events(spark, data_dir))
    return scored.select(*_EVENT_COLUMNS, "novel", "score", "severity")


@query
def allowlist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule hit scores before and after applying the allowlist of trusted programs.

    Use this to preview what the allowlist would suppress before enabling it.
    """
    hits = score_events(_read_events(spark, data_dir)).filter(
        F.col("rule_id").isNotNull()
    )
    return apply_allowlist(hits).select(
        "event_id",
        "host",
        "rule_id",
        "allowlisted",
        "score_before",
        "score",
        "severity",
    )


@query
def endpoint_activity_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process, connection and file churn events with attributes flattened into columns."""
    return endpoint_views.build_activity_views(_read_events(spark, data_dir))


@query
def recent_events_feed(
    spark: SparkSession,
    data_dir: str,
    limit: int = 50,
    min_score: float = 0.0,
    host: str | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Return the latest scored events per host for the live view."""
    scored = score_events(_read_events(spark, data_dir))
    return endpoint_views.get_latest_events_per_host(
        scored, limit, min_score, host, after_id
    )


@query
def latest_endpoint_events(
    spark: SparkSession, data_dir: str, limit: int = 200, min_score: float = 0.0
) -> DataFrame:
    """Return the latest scored events across all hosts."""
    scored = endpoint_event_scores(spark, data_dir)
    return endpoint_views.get_latest_events(scored, limit, min_score).select(
        "place", *scored.columns
    )


@query
def fleet_health(
    spark: SparkSession, data_dir: str, report_time: datetime | None = None
) -> DataFrame:
    """Classify hosts as online, stale or offline, and flag agents over their resource budget.

    Inactivity is measured as of ``report_time``, which defaults to the latest event timestamp
    across all hosts.
    """
    return compute_host_health(_read_events(spark, data_dir), report_time)
