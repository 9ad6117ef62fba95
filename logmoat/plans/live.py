"""Queries that run a streaming job over all available input and return its output."""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logmoat.plans.catalog import query
from logmoat.plans.ingest import with_batch_position, get_alerts_with_batch_position
from logmoat.plans.models import train_archive_bundle_async
from logmoat.scratch import scratch_path
from logmoat.sinks.store import Store, Table, create_scratch_store
from logmoat.sinks.tables import ALERTS, EVENTS, LIVE_BASELINES, NOTIFIED
from logmoat.sources.tables import stream_table
from logmoat.streaming import alerts, endpoint, ingest, web


def _catch_up(
    job: Callable[[DataFrame, Store], StreamingQuery], stream: DataFrame, output: Table
) -> DataFrame:
    store = create_scratch_store(stream.sparkSession)
    job(stream, store).awaitTermination()
    return store.read(output)


@query
def access_log_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, label and enrich log lines as they arrive.

    The stream appends to a Parquet directory with exactly-once semantics.
    """
    lines = stream_table(spark, data_dir, "log_lines", spread=True)
    output_dir = scratch_path(spark, "followed")
    web.forward_requests(lines, output_dir).awaitTermination()
    return spark.read.parquet(output_dir)


@query
def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access logs into the store and return the events, flagging those that open an alert.

    Lines are labelled by signatures and login bursts, and scored by models trained on the archive.
    """
    lines = stream_table(spark, data_dir, "log_lines", spread=True)
    with train_archive_bundle_async(spark, data_dir) as bundle_future:
        events = _catch_up(
            partial(ingest.watch_access_log, bundle=bundle_future), lines, EVENTS
        )
    return events.withColumnRenamed("origin_id", "line_id").select(
        "line_id",
        "ts",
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


@query
def stream_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posted batches into the store and return the endpoint and web alerts.

    Web records are scored with models trained on the archive.
    """
    store = create_scratch_store(spark)
    batches = stream_table(spark, data_dir, "ingest_batches", spread=True)
    with train_archive_bundle_async(spark, data_dir) as bundle_future:
        ingest.watch_posted_batches(
            batches, store, bundle=bundle_future
        ).awaitTermination()
    return get_alerts_with_batch_position(store)


@query
def stream_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent alerts raised by posted telemetry, with their notification status.

    At most one notification is written to the outbox every five seconds, with no duplicates. Input
    files are not ordered by arrival time, so the entire backlog is read in the first micro-batch.
    """
    store = create_scratch_store(spark)
    batches = stream_table(
        spark, data_dir, "ingest_batches", spread=True, batch_bytes=sys.maxsize
    )
    ingest.watch_urgent_alerts(batches, store).awaitTermination()
    positions = with_batch_position(store.read(ALERTS)).select(
        "alert_id", "batch_id", "event_no"
    )
    return (
        store.read(NOTIFIED)
        .join(positions, "alert_id")
        .select(
            "batch_id",
            "event_no",
            "ts",
            "host",
            "rule_id",
            "target",
            "score",
            "severity",
            "top_reasons",
            "sent",
        )
    )


@query
def stream_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of login attempts per client and minute.

    A detection is emitted on the fifth distinct attempt and updated as more arrive.
    """
    requests = stream_table(spark, data_dir, "web_requests")
    return _catch_up(web.watch_brute_force, requests, web.BRUTE_FORCE_VERDICTS)


@query
def stream_client_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume, error rates and distinct paths per client and five-minute window."""
    requests = stream_table(spark, data_dir, "web_requests")
    return _catch_up(web.watch_clients, requests, web.CLIENT_BUCKETS)


@query
def stream_host_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each host's known programs and remote addresses, and when each was first seen."""
    events = stream_table(spark, data_dir, "agent_events")
    return _catch_up(endpoint.watch_baselines, events, LIVE_BASELINES)


@query
def stream_logon_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifth and subsequent failed logons on a host within a one-minute window."""
    events = stream_table(spark, data_dir, "agent_events")
    return _catch_up(endpoint.watch_logons, events, endpoint.LOGON_BURSTS)


@query
def stream_file_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of 40 file changes on one host within ten seconds.

    If a late-arriving event shifts a burst, the previously emitted burst is retracted.
    """
    file_events = stream_table(spark, data_dir, "file_events")
    return _catch_up(endpoint.watch_churn, file_events, endpoint.CHURN_BURSTS)


@query
def stream_endpoint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deduplicated alerts from telemetry using rules, novelty detection and scoring.

    An alert is emitted on its first hit. Late-arriving events can update, merge or retract it.
    """
    events = stream_table(spark, data_dir, "agent_events")
    return _catch_up(alerts.watch_alerts, events, alerts.LIVE_ALERTS)
