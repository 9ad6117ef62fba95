"""Aggregation of scored hits into alerts, merging repeated hits to suppress duplicate alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmoat.functions.scores import SEVERITY_THRESHOLDS
from logmoat.functions.text import null_if_empty
from logmoat.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket_index,
)
from logmoat.primitives.ordering import number_rows
from logmoat.scratch import materialize
from logmoat.sources.posted_batches import WEB_HOST

ALERT_KEYS = ("host", "rule_id", "target")
SUPPRESSION_SECONDS = 600
OPEN = "open"
KEPT = "kept"
CONTINUED = "continued"
INSERTED = "inserted"

_SPAN_COLUMNS = ("first_ts", "last_ts", "hit_count")


def select_web_hits(scored: DataFrame, host: str = WEB_HOST) -> DataFrame:
    """Select request rule hits scored HIGH or above, using the client IP as the target."""
    hits = _filter_hits_by_min_severity(scored, "HIGH")
    return hits.withColumns({"host": F.lit(host), "target": F.col("ip")})


def select_endpoint_hits(scored: DataFrame) -> DataFrame:
    """Select event rule hits scored MEDIUM or above. A missing target defaults to the action."""
    hits = _filter_hits_by_min_severity(scored, "MEDIUM")
    return hits.withColumn("target", F.coalesce(null_if_empty("target"), "action"))


def _filter_hits_by_min_severity(scored: DataFrame, severity: str) -> DataFrame:
    return scored.filter(
        F.isnotnull("rule_id") & (F.col("score") >= SEVERITY_THRESHOLDS[severity])
    )


def with_evidence(scored: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialise ``reasons`` to ``reasons_json`` and ``fields`` to ``evidence_json`` for alerts."""
    return scored.withColumns(
        {
            "reasons_json": F.to_json("reasons"),
            "evidence_json": F.to_json(F.struct(*fields)),
        }
    )


def sessionize_alerts(
    hits: DataFrame, id_columns: Sequence[str], gap_seconds: int = SUPPRESSION_SECONDS
) -> DataFrame:
    """Return one alert per session of hits with the same key and gaps of at most ``gap_seconds``.

    An alert takes its ids, score, severity and any evidence from its first hit. ``alert_no``
    numbers each key's alerts from 1. Hits with a null timestamp are dropped.
    """
    return merge_fragments(alert_fragments(hits, id_columns, gap_seconds), gap_seconds)


def alert_fragments(
    hits: DataFrame, id_columns: Sequence[str], gap_seconds: int = SUPPRESSION_SECONDS
) -> DataFrame:
    """Pre-aggregate hits by key and time bucket (``slot``) of length ``gap_seconds``.

    A key's hits in one bucket always belong to the same alert. Bursts are therefore reduced before
    the shuffle, leaving at most one row per key and bucket regardless of hit volume.
    """
    evidence_columns = [
        name for name in ("reasons_json", "evidence_json") if name in hits.columns
    ]
    first_hit = F.struct(
        F.col("ts").alias("first_ts"),
        *id_columns,
        "score",
        "severity",
        *evidence_columns,
    )
    return (
        hits.filter(F.col("ts").isNotNull())
        .groupBy(*ALERT_KEYS, time_bucket_index("ts", gap_seconds).alias("slot"))
        .agg(
            F.min(first_hit).alias("opening"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("hit_count"),
        )
        .select(*ALERT_KEYS, "slot", "opening.*", "last_ts", "hit_count")
    )


def merge_fragments(
    fragments: DataFrame, gap_seconds: int = SUPPRESSION_SECONDS
) -> DataFrame:
    """Merge the partial aggregates from :func:`alert_fragments` into alerts."""
    detail_columns = [
        name
        for name in fragments.columns
        if name not in (*ALERT_KEYS, "slot", *_SPAN_COLUMNS)
    ]
    key_window = Window.partitionBy(*ALERT_KEYS).orderBy("slot")
    is_continuation = _within_gap(F.lag("last_ts").over(key_window), gap_seconds)
    return (
        fragments.withColumn("opens", F.when(is_continuation, 0).otherwise(1))
        .withColumn("alert_no", F.sum("opens").over(key_window))
        .groupBy(*ALERT_KEYS, "alert_no")
        .agg(
            F.min(F.struct("first_ts", *detail_columns)).alias("opening"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hit_count").alias("hit_count"),
        )
        .select(*ALERT_KEYS, "alert_no", "opening.*", "last_ts", "hit_count")
    )


def aggregate_alerts_by_scope(
    hits: DataFrame, scope: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return one alert per key within each ``scope``, regardless of the gaps between hits.

    Null timestamps sort last when selecting the first hit.
    """
    detail_columns = (*id_columns, "score", "severity", "reasons_json", "evidence_json")
    first_hit = F.min_by(
        F.struct(*detail_columns), F.struct(F.isnull("ts"), "ts", *id_columns)
    )
    return (
        hits.groupBy(*scope, *ALERT_KEYS)
        .agg(
            first_hit.alias("opening"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("hit_count"),
        )
        .select(*scope, *ALERT_KEYS, "opening.*", *_SPAN_COLUMNS)
    )


def _within_gap(previous_ts: Column, gap_seconds: int) -> Column:
    return micros_between(previous_ts, "first_ts") <= gap_seconds * MICROS_PER_SECOND


def match_latest_alerts(
    stored: DataFrame, incoming: DataFrame, gap_seconds: int = SUPPRESSION_SECONDS
) -> DataFrame:
    """Add the matching stored ``alert_id``, or null, to the output of :func:`sessionize_alerts`.

    A key's earliest incoming alert matches its latest stored alert, regardless of status, if it
    starts at most ``gap_seconds`` after that alert's last hit. Use this when only the last hit of
    each stored alert is known.
    """
    latest = stored.groupBy(*ALERT_KEYS).agg(
        F.max(F.struct("ts", "alert_id")).alias("latest"), F.lit(1).alias("alert_no")
    )
    matched_id = F.when(
        _within_gap(F.col("latest.ts"), gap_seconds), F.col("latest.alert_id")
    )
    matched = incoming.join(latest, [*ALERT_KEYS, "alert_no"], "left")
    return matched.withColumn("alert_id", matched_id).drop("latest")


def match_overlapping_alerts(
    stored: DataFrame, incoming: DataFrame, gap_seconds: int = SUPPRESSION_SECONDS
) -> DataFrame:
    """Match alerts like :func:`match_latest_alerts`, allowing for late-arriving hits.

    Each incoming alert matches the earliest stored alert with the same key whose time range is
    within ``gap_seconds`` of its own. In descending time order, the candidate is the last stored
    alert whose padded end time is at or after the incoming alert's start.
    """
    padded_start = add_seconds(F.coalesce("first_ts", "ts"), -gap_seconds).alias(
        "start"
    )
    padded_spans = stored.select(
        *ALERT_KEYS,
        add_seconds("ts", gap_seconds).alias("first_ts"),
        F.struct("alert_id", padded_start).alias("span"),
    )
    latest_first = [F.desc("first_ts"), F.asc_nulls_last("span")]
    descending_window = Window.partitionBy(*ALERT_KEYS).orderBy(*latest_first)
    overlaps = F.col("last_ts") >= F.col("nearest.start")
    return (
        incoming.unionByName(padded_spans, allowMissingColumns=True)
        .withColumn("nearest", F.last("span", ignorenulls=True).over(descending_window))
        .filter(F.isnull("span"))
        .select(
            *incoming.columns,
            F.when(overlaps, F.col("nearest.alert_id")).alias("alert_id"),
        )
    )


def alert_changes(
    stored: DataFrame, matched: DataFrame, last_id: int | None
) -> DataFrame:
    """Return the rows to upsert into the alert table, each with its ``outcome``.

    ``matched`` holds the incoming alerts with their matching ``alert_id``, or null, and identifies
    each alert's first hit by ``feed``, ``origin_id`` and ``item_no``. New ids follow ``last_id``.
    """
    matched = materialize(matched)
    increments = matched.groupBy("alert_id").agg(
        F.struct(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hit_count").alias("hit_count"),
        ).alias("added")
    )
    earliest_ts = F.least("first_ts", "added.first_ts")
    updated_columns = {
        "first_ts": F.when(F.isnotnull("first_ts"), earliest_ts),
        "ts": F.greatest("ts", "added.last_ts"),
        "hit_count": F.col("hit_count") + F.col("added.hit_count"),
        "outcome": F.lit(CONTINUED),
    }
    updates = (
        stored.join(increments, "alert_id").withColumns(updated_columns).drop("added")
    )
    inserts = build_new_alert_rows(matched.filter(F.isnull("alert_id")), last_id)
    return updates.unionByName(inserts, allowMissingColumns=True)


def build_new_alert_rows(incoming: DataFrame, last_id: int | None) -> DataFrame:
    """Build open alerts, assigning ids after ``last_id`` in chronological order.

    Null timestamps default to the current time.
    """
    timestamps = {
        name: F.coalesce(name, F.current_timestamp())
        for name in ("first_ts", "last_ts")
    }
    sort_keys = ["first_ts", "origin_id", "item_no", "feed"]
    numbered = number_rows(incoming.withColumns(timestamps), sort_keys, "alert_id")
    alert_id = F.col("alert_id") + ((last_id or 0) + 1)
    return numbered.withColumnRenamed("last_ts", "ts").withColumns(
        {"alert_id": alert_id, "status": F.lit(OPEN), "outcome": F.lit(INSERTED)}
    )
