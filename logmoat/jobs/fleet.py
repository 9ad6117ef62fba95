"""Fleet-wide detection on raw collector output.

Secrets are masked before anything is written, including intermediate results. Polls may be
replayed or arrive late: bursts are counted across both stored and new events, and a stored event
is replaced if its rule hits change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.redaction import truncate_command, mask_secrets
from logmoat.functions.scores import SEVERITY_THRESHOLDS
from logmoat.functions.times import time_bucket_index
from logmoat.jobs import recording
from logmoat.jobs.ingest import endpoint_label, find_new_baseline_items
from logmoat.operators import alerts
from logmoat.operators.endpoint_rules import resolve_hits, with_matched_rules
from logmoat.operators.endpoint_scores import score_rule_hits
from logmoat.operators.novelty import with_novelty
from logmoat.operators.telemetry import AUTORUN_SOURCE, build_telemetry_feed
from logmoat.primitives.lookup import semi_join
from logmoat.rules.endpoint import EndpointRule, load_endpoint_rules
from logmoat.scratch import stage
from logmoat.sinks import tables
from logmoat.sinks.store import Store, around

_HAS_NEW_HITS = "NOT rule_ids <=> stored_rule_ids"
_EVIDENCE_COLUMNS = (
    "source",
    "origin_id",
    "item_no",
    "ts",
    "host",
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


def detect_on_fleet(
    store: Store,
    polls: DataFrame,
    file_changes: DataFrame,
    rules: Sequence[EndpointRule] | None = None,
) -> None:
    """Upsert collector events, tagged with rule hits, into the telemetry table."""
    detected = _detect_rule_hits(store, polls, file_changes, rules)
    store.commit({tables.TELEMETRY: detected.filter(_HAS_NEW_HITS)})


def alert_on_fleet(
    store: Store,
    polls: DataFrame,
    file_changes: DataFrame,
    rules: Sequence[EndpointRule] | None = None,
) -> None:
    """Like :func:`detect_on_fleet`, but also score events and raise alerts in the same commit.

    Each alert includes its rule's MITRE technique. A program or address is flagged as novel at its
    earliest occurrence in the first batch where it appears on a host.
    """
    detected = stage(_detect_rule_hits(store, polls, file_changes, rules))
    key_columns = {
        "feed": F.col("source"),
        "event_key": recording.event_key(*tables.TELEMETRY.keys),
    }
    events = detected.withColumns(key_columns)
    new_items = find_new_baseline_items(store, events, recording.ORIGIN_COLUMNS)
    enriched = with_novelty(
        recording.with_stored_version(store, events),
        new_items,
        recording.ORIGIN_COLUMNS,
    )
    event_upserts = (
        score_rule_hits(
            enriched.withColumn("novel", F.coalesce("stored.novel", "novel"))
        )
        .withColumns({"label": endpoint_label(), "mitre": F.get("rule_hits.mitre", 0)})
        .filter("NOT reasons <=> stored.reasons")
    )
    uncounted = event_upserts.filter(
        recording.is_uncounted(SEVERITY_THRESHOLDS["MEDIUM"])
    )
    hits = alerts.select_endpoint_hits(
        alerts.with_evidence(uncounted, _EVIDENCE_COLUMNS)
    )
    alert_upserts = recording.build_alert_upserts(
        store, hits, details=["novel", "mitre"]
    )
    store.commit(
        {
            tables.TELEMETRY: detected.filter(_HAS_NEW_HITS),
            tables.HOST_BASELINES: new_items,
            tables.EVENTS: recording.with_opens_alert(event_upserts, alert_upserts),
            tables.ALERTS: alert_upserts,
        }
    )


def _detect_rule_hits(
    store: Store,
    polls: DataFrame,
    file_changes: DataFrame,
    rules: Sequence[EndpointRule] | None,
) -> DataFrame:
    """Return incoming events and the stored events they may affect, with their rule hits and any
    ``stored_rule_ids``.

    Time buckets are as wide as the longest burst window, so an event affects its own bucket and
    the next. Counting bursts in those buckets requires one more bucket of lookback.
    """
    rules = load_endpoint_rules() if rules is None else rules
    evaluated = with_matched_rules(build_telemetry_feed(polls, file_changes), rules)
    command = F.col("cmdline")
    masked = F.when(
        F.col("source") == AUTORUN_SOURCE, truncate_command(mask_secrets(command))
    )
    batch = stage(evaluated.withColumn("cmdline", masked.otherwise(command)))
    if not store.has(tables.TELEMETRY):
        null_rule_ids = F.lit(None).cast("array<string>")
        return resolve_hits(batch, rules).withColumn("stored_rule_ids", null_rule_ids)

    seconds = max((rule.burst.seconds for rule in rules if rule.burst), default=1)
    bucket = time_bucket_index("ts", seconds)
    join_keys = list(tables.TELEMETRY.keys)

    def filter_to_buckets(offset: int, df: DataFrame) -> DataFrame:
        buckets = batch.select(
            "host", F.explode(F.sequence(bucket + offset, bucket + 1)).alias("slot")
        )
        return semi_join(df.withColumn("slot", bucket), buckets).drop("slot")

    nearby = stage(
        filter_to_buckets(-1, store.read(tables.TELEMETRY, around(batch, 2 * seconds)))
    )
    stored = nearby.select(*batch.columns, F.col("rule_ids").alias("stored_rule_ids"))
    events = stored.unionByName(
        batch.join(stored, join_keys, "left_anti"), allowMissingColumns=True
    )
    return resolve_hits(filter_to_buckets(0, events), rules, history=events)
