"""Streaming ingestion into the store's event, host and alert tables.

Analysts refer to stored alerts by ID, so alerts are never split or retracted: a late hit is merged
into the alert that was active at its event time. Run only one of these jobs per store at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmoat.functions.times import MINUTE, time_bucket_index
from logmoat.jobs.alert_store import send_notifications
from logmoat.jobs.ingest import ingest_agent_batches, ingest_batches, web_record_changes
from logmoat.jobs.recording import event_key
from logmoat.ml.bundle import ScoringBundle
from logmoat.operators import labelling
from logmoat.operators.cleaning import normalize_fields, with_url_parts
from logmoat.primitives.columns import compute_once
from logmoat.primitives.lookup import join_lookup, semi_join
from logmoat.rules.web import Signature
from logmoat.scratch import materialize
from logmoat.sinks.store import Store, Table, around
from logmoat.sinks.tables import NOTIFICATIONS, NOTIFIED
from logmoat.sources.access_log import parse_access_lines
from logmoat.sources.posted_batches import WEB_HOST
from logmoat.sources.records import REQUEST_FIELDS, select_parsed_requests
from logmoat.streaming.runner import Changes, start_foreach_batch, start_updates

ACCESS_LOG_FEED = "access_log"
# Login attempts from a streamed log, with their initial labels. Duplicates share a request hash.
LOGIN_ATTEMPTS = Table(
    "login_attempts",
    """origin_id bigint, event_key string, request bigint, minute bigint, ts timestamp, ip string,
    method string, raw_url string, path string, status int, ua string, label string,
    rule_ids array<string>""",
    time_column="ts",
)

_BURST_KEYS = ["ip", "minute"]


def watch_posted_batches(
    batches: DataFrame,
    store: Store,
    interval: str | None = None,
    bundle: ScoringBundle = None,
) -> StreamingQuery:
    """Ingest posted batches as they arrive. Ingestion is idempotent, so replays are safe."""

    def process_batch(micro_batch: DataFrame, _: int) -> None:
        ingest_batches(store, micro_batch, bundle)

    return start_foreach_batch(
        batches, store, "posted_batches", process_batch, interval
    )


def watch_urgent_alerts(
    batches: DataFrame,
    store: Store,
    interval: str | None = None,
    outbox: str | None = None,
) -> StreamingQuery:
    """Ingest posted telemetry as it arrives, and send one notification per new urgent alert.

    Messages go to ``outbox``, by default a directory in the store; see :func:`send_notifications`.
    """

    def process_batch(micro_batch: DataFrame, _: int) -> None:
        ingest_agent_batches(store, micro_batch)
        is_pending = F.col("alert_id") > (store.highest(NOTIFIED, "alert_id") or 0)
        pending = store.read(NOTIFICATIONS, is_pending)
        send_notifications(store, pending, outbox or f"{store.root}/outbox")

    return start_foreach_batch(batches, store, "urgent_alerts", process_batch, interval)


def watch_access_log(
    lines: DataFrame,
    store: Store,
    interval: str | None = None,
    bundle: ScoringBundle = None,
    signatures: Sequence[Signature] | None = None,
) -> StreamingQuery:
    """Label and score each incoming access-log line, store it as an event and raise alerts.

    Login bursts are counted across micro-batches. On a client's fifth distinct attempt in the same
    minute, the stored events for its earlier attempts are also relabelled as brute force.
    """
    requests = normalize_fields(select_parsed_requests(parse_access_lines(lines)))
    # Parsing and labelling in one codegen stage yields a method too large for the JVM to compile.
    requests = with_url_parts(
        compute_once(requests, "request", F.xxhash64(*REQUEST_FIELDS))
    )
    is_attempt = labelling.is_auth_post() & F.isnotnull("ts")
    records = labelling.apply_signatures(requests, signatures).withColumns(
        {
            "origin_id": F.col("line_id"),
            "minute": time_bucket_index("ts", MINUTE),
            "event_key": F.when(is_attempt, event_key("line_id", "request")),
        }
    )

    def compute_changes(micro_batch: DataFrame) -> Changes:
        constants = {"item_no": F.lit(1), "host": F.lit(WEB_HOST)}
        labelled = _relabel_login_bursts(store, micro_batch).withColumns(constants)
        changes = web_record_changes(store, labelled, ACCESS_LOG_FEED, bundle)
        return {LOGIN_ATTEMPTS: micro_batch.filter(F.isnotnull("event_key")), **changes}

    projected = records.select(*LOGIN_ATTEMPTS.columns)
    return start_updates(projected, store, ACCESS_LOG_FEED, compute_changes, interval)


def _relabel_login_bursts(store: Store, micro_batch: DataFrame) -> DataFrame:
    """Return the micro-batch with final labels, plus the stored attempts whose label changes."""
    is_attempt = F.isnotnull("event_key")
    attempts = micro_batch.filter(is_attempt)
    history = store.read(
        LOGIN_ATTEMPTS, around(attempts, MINUTE), attempts.select(_BURST_KEYS)
    )
    all_attempts = attempts.unionByName(
        history.withColumn("is_old", F.lit(True)), allowMissingColumns=True
    )
    threshold = labelling.BRUTE_FORCE_POSTS
    bursts = materialize(
        all_attempts.groupBy(*_BURST_KEYS, "request")
        .agg(F.count("*").alias("lines"), F.max("is_old").alias("is_old"))
        .groupBy(*_BURST_KEYS)
        .agg(
            F.sum("lines").alias("lines"),
            (F.count("*") >= threshold).alias("in_burst"),
            (F.count("is_old") < threshold).alias("is_new_burst"),
        )
        .filter("in_burst")
    )
    to_relabel = semi_join(history, bursts.filter("is_new_burst").select(_BURST_KEYS))
    flagged = join_lookup(
        micro_batch.unionByName(to_relabel), bursts, _BURST_KEYS, is_attempt, "lines"
    )
    return labelling.relabel_brute_force(flagged, F.col("in_burst")).select(
        *micro_batch.columns
    )
