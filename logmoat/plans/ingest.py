"""Queries that ingest posted batches or uploads into a new store and return its contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.jobs import ingest
from logmoat.operators.hosts import detect_host_changes
from logmoat.plans.access_logs import log_lines
from logmoat.plans.catalog import query
from logmoat.plans.models import train_archive_bundle_async, archive_scoring_bundle
from logmoat.scratch import scratch_path
from logmoat.sinks import tables
from logmoat.sinks.store import Store, create_scratch_store
from logmoat.sources.posted_batches import agent_events, validate_batches
from logmoat.sources.tables import read_table

_WEB_EVENT_COLUMNS = (
    "host",
    "actor",
    "action",
    "target",
    "label",
    "rule_id",
    "ml_prob",
    "anomaly",
    "score",
    "opens_alert",
)


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_batches", spread=True)


def _build_agent_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark)
    ingest.ingest_agent_batches(store, _read_batches(spark, data_dir))
    return store


def with_batch_position(df: DataFrame) -> DataFrame:
    """Add the source ``batch_id`` and ``event_no`` to stored events or alerts."""
    position_columns = {
        "batch_id": F.col("origin_id"),
        "event_no": F.col("item_no").cast("int"),
    }
    return df.withColumns(position_columns)


def get_alerts_with_batch_position(store: Store) -> DataFrame:
    """Return stored alerts, identified by the batch ID and position of their triggering event."""
    alerts = with_batch_position(store.read(tables.ALERTS)).withColumnRenamed(
        "ts", "last_ts"
    )
    return alerts.select(
        "batch_id",
        "event_no",
        "host",
        "rule_id",
        "target",
        "first_ts",
        "last_ts",
        "hit_count",
        "score",
        "severity",
        "status",
    )


@query
def ingest_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each posted batch.

    A batch is rejected if any of its events is invalid. Rejected batches are quarantined with their
    request body, and events from valid batches are written as typed rows.
    """
    return ingest.split_batches(
        _read_batches(spark, data_dir), scratch_path(spark, "batches")
    )


@query
def agent_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted telemetry and return the scored events.

    Scores are based on the sender's rule hits and per-host novelty. Heartbeats update the host
    table and are not stored as events.
    """
    events = _build_agent_store(spark, data_dir).read(tables.EVENTS)
    return with_batch_position(events).select(
        "batch_id",
        "event_no",
        "ts",
        "source",
        "host",
        "actor",
        "action",
        "target",
        "novel",
        "score",
        "label",
        "reasons",
    )


@query
def agent_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted telemetry and return the resulting alerts.

    Repeated hits within ten minutes are merged into the active alert. New urgent alerts are also
    added to the notification feed.
    """
    return get_alerts_with_batch_position(_build_agent_store(spark, data_dir))


@query
def host_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hosts from posted telemetry and return the current record for each.

    Any event counts as a liveness signal; load and system details come from the latest heartbeats.
    """
    store = create_scratch_store(spark)
    ingest.upsert_hosts(store, _read_batches(spark, data_dir))
    return store.read(tables.HOSTS).select(*tables.HOST_COLUMNS)


@query
def host_change_feed(
    spark: SparkSession, data_dir: str, seconds: int = 3, after: datetime | None = None
) -> DataFrame:
    """Return a change feed of hosts that registered or sent events since the previous poll.

    ``seconds`` is the host table's polling interval. If ``after`` is set, only changes from later
    polls are returned.
    """
    return detect_host_changes(
        agent_events(validate_batches(_read_batches(spark, data_dir))), seconds, after
    )


@query
def weblog_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted web log records and return scored events, flagging those that open an alert.

    The sender's labels and rule hits are combined with scores from models trained on the archive.
    """
    store = create_scratch_store(spark)
    with train_archive_bundle_async(spark, data_dir) as bundle_future:
        ingest.ingest_weblog_batches(
            store, _read_batches(spark, data_dir), bundle_future
        )
    events = with_batch_position(store.read(tables.EVENTS))
    return events.select("batch_id", "event_no", *_WEB_EVENT_COLUMNS)


@query
def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded logs and return scored events, flagging those that open an alert.

    Uploads contain historical data, so only one alert is raised per file, rule and client.
    """
    store = create_scratch_store(spark)
    bundle = archive_scoring_bundle(spark, data_dir)
    ingest.ingest_uploads(store, log_lines(spark, data_dir), bundle)
    events = store.read(tables.EVENTS).withColumnRenamed("origin_id", "line_id")
    return events.select("line_id", "log_file", "source", *_WEB_EVENT_COLUMNS)
