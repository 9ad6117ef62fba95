"""Streaming endpoint alerts that remain correct when events arrive late.

An event can change other events' scores in two ways: it may complete a burst for those shortly
after it, and it may replace a later event as the first occurrence in the novelty baseline. Each
micro-batch therefore rescores the affected ten-minute time buckets (slots), replaces their alert
fragments, and re-merges the fragments of the affected alerts. An alert is published on its first
hit.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmoat.functions.times import add_seconds, time_bucket_index
from logmoat.operators import alerts
from logmoat.operators.alerts import ALERT_KEYS, SUPPRESSION_SECONDS
from logmoat.operators.endpoint_rules import (
    counts_towards_burst,
    resolve_hits,
    with_matched_rules,
)
from logmoat.operators.endpoint_scores import HEARTBEAT, score_rule_hits
from logmoat.operators.novelty import (
    BASELINE_KEYS,
    build_first_seen_baseline,
    with_novelty,
)
from logmoat.primitives.lookup import semi_join
from logmoat.rules.endpoint import EndpointRule, load_endpoint_rules
from logmoat.scratch import materialize
from logmoat.sinks.store import Store, Table, around, build_replacement_changes
from logmoat.sinks.tables import LIVE_BASELINES
from logmoat.streaming.runner import Changes, start_updates, deduplicate_against_history

_ALERT_COLUMNS = """event_id bigint, host string, rule_id string, target string,
    first_ts timestamp, last_ts timestamp, hit_count bigint, score double, severity string"""

LIVE_ALERTS = Table(
    "live_alerts",
    _ALERT_COLUMNS,
    keys=(*ALERT_KEYS, "event_id"),
    looked_up_by=("target",),
)
FRAGMENTS = Table(
    "alert_fragments",
    f"{_ALERT_COLUMNS}, slot bigint",
    keys=(*ALERT_KEYS, "slot"),
    looked_up_by=("target", "slot"),
)
BASELINES = replace(LIVE_BASELINES, name="alert_baselines")
EVENT_HISTORY = Table(
    "event_history",
    """event_id bigint, host string, ts timestamp, action string, target string, name string,
    remote_ip string, passed_rules array<string>""",
    time_column="ts",
)


def watch_alerts(
    events: DataFrame,
    store: Store,
    interval: str | None = None,
    rules: Sequence[EndpointRule] | None = None,
) -> StreamingQuery:
    """Maintain :data:`LIVE_ALERTS` from a stream of raw telemetry."""
    rules = load_endpoint_rules() if rules is None else rules
    is_relevant = (F.col("action") != HEARTBEAT) | counts_towards_burst(rules)
    evaluated = with_matched_rules(
        events.filter(F.col("ts").isNotNull() & is_relevant), rules
    )
    compute_changes = partial(_compute_changes, store, rules)
    return start_updates(
        evaluated.select(*EVENT_HISTORY.columns),
        store,
        LIVE_ALERTS.name,
        compute_changes,
        interval,
    )


def _compute_changes(
    store: Store, rules: Sequence[EndpointRule], arrived: DataFrame
) -> Changes:
    new_events = deduplicate_against_history(
        arrived, store.read(EVENT_HISTORY, around(arrived)), "event_id"
    )
    baseline_updates = _compute_baseline_updates(store, new_events)
    superseded = baseline_updates.select(
        "host", F.col("earlier.first_seen").alias("ts")
    ).dropna()
    affected = new_events.select("host", "ts").unionByName(superseded)

    lookback_seconds = max(
        (rule.burst.seconds for rule in rules if rule.burst), default=0
    )
    slots = materialize(
        _slots_between(
            affected, _slot("ts"), _slot(add_seconds("ts", lookback_seconds))
        )
    )
    history = store.read(
        EVENT_HISTORY, around(affected, lookback_seconds + SUPPRESSION_SECONDS)
    )
    events = _events_with_lookback(slots, history, lookback_seconds).unionByName(
        new_events
    )
    fragments = _rescore(
        slots, events, _lookup_baseline(events, store, baseline_updates), rules
    )
    return {
        EVENT_HISTORY: new_events,
        BASELINES: baseline_updates,
        **_rebuild_alerts(store, slots, fragments),
    }


def _compute_baseline_updates(store: Store, new_events: DataFrame) -> DataFrame:
    """Return baseline entries that are new or predate the stored entry, included as ``earlier``."""
    keys = list(BASELINE_KEYS)
    occurrence = F.struct("first_seen", "event_id")
    candidates = build_first_seen_baseline(new_events)
    stored = store.read(BASELINES, matching=candidates.select(keys))
    joined = candidates.join(
        stored.select(*keys, occurrence.alias("earlier")), keys, "left"
    )
    return materialize(
        joined.filter(F.isnull("earlier") | (occurrence < F.col("earlier")))
    )


def _lookup_baseline(events: DataFrame, store: Store, updates: DataFrame) -> DataFrame:
    """Return the baseline entries for the events' programs and addresses, with updates applied."""
    keys = list(BASELINE_KEYS)
    stored = store.read(
        BASELINES, matching=build_first_seen_baseline(events).select(keys)
    )
    return stored.join(updates, keys, "left_anti").unionByName(updates.drop("earlier"))


def _events_with_lookback(
    slots: DataFrame, history: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Return the stored events in the slots and in the lookback window for burst detection."""
    slot = F.col("slot")
    extended_slots = _slots_between(
        slots, slot - math.ceil(lookback_seconds / SUPPRESSION_SECONDS), slot
    )
    return _filter_to_slots(extended_slots, history)


def _rescore(
    slots: DataFrame,
    events: DataFrame,
    baseline: DataFrame,
    rules: Sequence[EndpointRule],
) -> DataFrame:
    """Rescore the events in the given slots and return their alert fragments."""
    affected = _filter_to_slots(
        slots, resolve_hits(events, rules).filter(F.col("action") != HEARTBEAT)
    )
    hits = alerts.select_endpoint_hits(
        score_rule_hits(with_novelty(affected, baseline))
    )
    return materialize(alerts.alert_fragments(hits, ["event_id"]))


def _rebuild_alerts(store: Store, slots: DataFrame, fragments: DataFrame) -> Changes:
    """Replace the slots' fragments and rebuild alerts for every key in the old or new fragments."""
    outdated = store.read(FRAGMENTS, matching=slots)
    affected_keys = outdated.select(*ALERT_KEYS).unionByName(
        fragments.select(*ALERT_KEYS)
    )
    unchanged = store.read(FRAGMENTS, matching=affected_keys).join(
        slots, slots.columns, "left_anti"
    )
    merged = alerts.merge_fragments(unchanged.unionByName(fragments))
    return {
        FRAGMENTS: build_replacement_changes(FRAGMENTS, outdated, fragments),
        LIVE_ALERTS: build_replacement_changes(
            LIVE_ALERTS, store.read(LIVE_ALERTS, matching=affected_keys), merged
        ),
    }


def _filter_to_slots(slots: DataFrame, events: DataFrame) -> DataFrame:
    return semi_join(events.withColumn("slot", _slot("ts")), slots).drop("slot")


def _slot(ts: Column | str) -> Column:
    return time_bucket_index(ts, SUPPRESSION_SECONDS)


def _slots_between(df: DataFrame, first: Column, last: Column) -> DataFrame:
    return df.select(
        "host", F.explode(F.sequence(first, last)).alias("slot")
    ).distinct()
