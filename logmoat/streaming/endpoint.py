"""Streaming jobs on endpoint telemetry: host baselines, logon bursts and file churn.

A late event can change the results for events that were already processed. Correcting them with
per-host state would require a host's entire history in one task. These jobs instead store the
history in day-partitioned tables and run the batch operators on the time range that each
micro-batch affects.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmoat.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
)
from logmoat.operators.churn import BURST_SECONDS, churn_bursts
from logmoat.operators.endpoint_rules import (
    FAILED_LOGON_BURST,
    find_burst_members,
    select_burst_triggers,
)
from logmoat.operators.novelty import build_first_seen_baseline
from logmoat.primitives.lookup import join_lookup, semi_join
from logmoat.rules.endpoint import Burst
from logmoat.scratch import materialize
from logmoat.sinks.store import Store, Table, around, build_replacement_changes
from logmoat.sinks.tables import LIVE_BASELINES
from logmoat.sources.tables import SCHEMAS
from logmoat.streaming.runner import (
    Changes,
    start_updates,
    start_upserts,
    deduplicate_against_history,
)

FAILED_LOGONS = Table(
    "failed_logons",
    "event_id bigint, host string, ts timestamp, actor string",
    time_column="ts",
)
LOGON_BURSTS = Table(
    "logon_bursts",
    f"{FAILED_LOGONS.schema}, failures bigint, window_first_ts timestamp",
    keys=("event_id",),
)
FILE_CHANGES = Table("file_changes", SCHEMAS["file_events"], time_column="ts")
CHURN_BURSTS = Table(
    "churn_bursts",
    "change_id bigint, host string, ts timestamp, first_ts timestamp, target string",
    keys=("change_id",),
    time_column="ts",
)


def watch_baselines(
    events: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`LIVE_BASELINES`.

    Entries are written immediately and updated if a late event has an earlier timestamp.
    """
    return start_upserts(
        build_first_seen_baseline(events), store, LIVE_BASELINES, interval
    )


def watch_logons(
    events: DataFrame,
    store: Store,
    interval: str | None = None,
    burst: Burst = FAILED_LOGON_BURST,
) -> StreamingQuery:
    """Maintain :data:`LOGON_BURSTS`: the failed logons that complete a burst on their host."""
    failures = select_burst_triggers(events, burst).select(*FAILED_LOGONS.columns)
    compute_changes = partial(_compute_logon_changes, store, burst)
    return start_updates(failures, store, LOGON_BURSTS.name, compute_changes, interval)


def _compute_logon_changes(store: Store, burst: Burst, arrived: DataFrame) -> Changes:
    """Recompute logon bursts in the slots affected by new failures.

    A failure affects its own slot and the next. Their windows look back one slot, so the
    preceding slot is read too.
    """
    history = store.read(FAILED_LOGONS, around(arrived, 2 * burst.seconds))
    new_failures = deduplicate_against_history(arrived, history, "event_id")
    slot = time_bucket_index("ts", burst.seconds)

    def filter_to_slots(start_offset: int, df: DataFrame) -> DataFrame:
        slots = new_failures.select(
            "host", F.explode(F.sequence(slot + start_offset, slot + 1)).alias("slot")
        )
        return semi_join(df.withColumn("slot", slot), slots).drop("slot")

    flagged = find_burst_members(
        filter_to_slots(-1, history).unionByName(new_failures), burst
    )
    return {FAILED_LOGONS: new_failures, LOGON_BURSTS: filter_to_slots(0, flagged)}


def watch_churn(
    changes: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`CHURN_BURSTS`. Bursts invalidated by a late file change are retracted."""
    file_changes = changes.filter("NOT is_directory").select(*FILE_CHANGES.columns)
    return start_updates(
        file_changes,
        store,
        CHURN_BURSTS.name,
        partial(_compute_churn_changes, store),
        interval,
    )


def _compute_churn_changes(store: Store, arrived: DataFrame) -> Changes:
    """Replay each affected activity session, starting from its earliest new file change.

    Earlier bursts are unchanged. The replay also includes the changes still pending at that point:
    those in the preceding ten seconds that follow the last unchanged burst. The time range read
    is widened until it covers the end of every affected session.
    """
    new_events = deduplicate_against_history(
        arrived, store.read(FILE_CHANGES, around(arrived)), "change_id"
    )
    margin_seconds = HOUR
    while True:
        time_range = around(new_events, margin_seconds + 2 * BURST_SECONDS)
        history = store.read(FILE_CHANGES, time_range)
        session_slots = materialize(_affected_session_slots(history, new_events))
        if session_slots.filter(
            F.col("slots_since_new") * BURST_SECONDS >= margin_seconds
        ).isEmpty():
            break
        margin_seconds *= 8

    def join_sessions(df: DataFrame) -> DataFrame:
        with_slot = df.withColumn("slot", time_bucket_index("ts", BURST_SECONDS))
        return join_lookup(with_slot, session_slots, ["host", "slot"]).filter(
            F.isnotnull("spell")
        )

    sort_key = F.struct("ts", "change_id")
    session_keys = ["host", "spell"]
    published = join_sessions(store.read(CHURN_BURSTS, time_range))
    unchanged = published.filter(F.col("ts") < F.col("replay_from"))
    last_burst = unchanged.groupBy(session_keys).agg(
        F.max(sort_key).alias("last_burst")
    )
    replay_events = (
        join_lookup(join_sessions(history), last_burst, session_keys)
        .filter(
            micros_between("ts", "replay_from") <= BURST_SECONDS * MICROS_PER_SECOND
        )
        .filter(F.isnull("last_burst") | (sort_key > F.col("last_burst")))
        .select(*FILE_CHANGES.columns)
    )
    bursts = churn_bursts(replay_events.unionByName(new_events))
    outdated = published.filter(F.col("ts") >= F.col("replay_from"))
    return {
        FILE_CHANGES: new_events,
        CHURN_BURSTS: build_replacement_changes(CHURN_BURSTS, outdated, bursts),
    }


def _affected_session_slots(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the ten-second slots of every session that contains a new file change.

    A session (the ``spell`` column) is a run of consecutive slots in which a host has changes. An
    empty slot means a gap of more than ten seconds, across which no change can affect a burst.
    """
    changes = new_events.select("host", "ts", F.col("ts").alias("new_ts")).unionByName(
        history.select("host", "ts"), allowMissingColumns=True
    )
    slot = F.col("slot")
    session_window = Window.partitionBy("host", "spell")
    latest_new_slot = F.max(F.when(F.isnotnull("new_ts"), slot)).over(
        session_window.orderBy(slot)
    )
    return (
        changes.groupBy("host", time_bucket_index("ts", BURST_SECONDS).alias("slot"))
        .agg(F.min("new_ts").alias("new_ts"))
        .withColumn(
            "spell",
            slot - F.row_number().over(Window.partitionBy("host").orderBy(slot)),
        )
        .withColumn("replay_from", F.min("new_ts").over(session_window))
        .select(
            "host",
            slot,
            "spell",
            "replay_from",
            (slot - latest_new_slot).alias("slots_since_new"),
        )
        .filter(F.isnotnull("replay_from"))
    )
