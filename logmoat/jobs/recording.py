"""Build upserts for the event and alert tables from a load's scored events.

Late-arriving data can reclassify a stored event, as when a fifth login completes a burst. Such
events are upserted by ``event_key``. Alerts are extended but never merged or deleted, since
analysts refer to their ids: a late hit that bridges two alerts is assigned to the earlier one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.text import or_default
from logmoat.functions.times import MICROS_PER_SECOND
from logmoat.operators import alerts
from logmoat.scratch import materialize
from logmoat.sinks import tables
from logmoat.sinks.files import DAY_COLUMN
from logmoat.sinks.store import Store, around

ORIGIN_COLUMNS = ("feed", "origin_id", "item_no")


def event_key(*columns: Column | str) -> Column:
    """Return a 128-bit hash key of the columns that identify an event."""
    return F.md5(F.to_json(F.struct(*columns), {"timeZone": "UTC"}))


def with_stored_version(store: Store, events: DataFrame) -> DataFrame:
    """Add ``stored``, the existing version of the event with the same key, or null if none exists.

    ``events`` is read several times, so it should be materialized first.
    """
    keyed = events.filter(F.isnotnull("event_key"))
    time_filter = (
        around(keyed) | F.isnull(DAY_COLUMN) if store.has(tables.EVENTS) else None
    )
    existing = store.read(
        tables.EVENTS, time_filter, matching=keyed.select("event_key")
    )
    version = F.struct("rule_id", "score", "reasons", "novel", "opens_alert").alias(
        "stored"
    )
    joined = keyed.join(existing.select("event_key", version), "event_key", "left")
    return joined.unionByName(
        events.filter(F.isnull("event_key")), allowMissingColumns=True
    )


def is_uncounted(min_score: int) -> Column:
    """Return true unless the ``stored`` version was a rule hit scoring at least ``min_score``."""
    return F.isnull("stored.rule_id") | (F.col("stored.score") < min_score)


def build_alert_upserts(
    store: Store, hits: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Return the alerts to insert or update. A new alert takes ``details`` from its first hit.

    Stored alerts whose suppression window ended before the earliest hit are not read.
    """
    incoming = alerts.sessionize_alerts(hits, [*ORIGIN_COLUMNS, *details])
    last_id = store.highest(tables.ALERTS, "alert_id")
    if last_id is None:
        return alerts.build_new_alert_rows(incoming, last_id)
    incoming = materialize(incoming)
    (earliest,) = incoming.agg(F.min(F.unix_micros("first_ts"))).first()
    cutoff = (
        F.lit(earliest).cast("bigint") - alerts.SUPPRESSION_SECONDS * MICROS_PER_SECOND
    )
    active = store.read(tables.ALERTS, F.col("ts") >= F.timestamp_micros(cutoff))
    return alerts.alert_changes(
        active, alerts.match_overlapping_alerts(active, incoming), last_id
    )


def inserted(alert_upserts: DataFrame) -> DataFrame:
    """Return only the newly inserted alerts."""
    return alert_upserts.filter(F.col("outcome") == alerts.INSERTED)


def with_opens_alert(events: DataFrame, alert_upserts: DataFrame) -> DataFrame:
    """Flag each event that opened an alert, either in this load or in its ``stored`` version."""
    triggers = inserted(alert_upserts).select(
        *ORIGIN_COLUMNS, F.lit(True).alias("opens_alert")
    )
    flag_columns = [
        "opens_alert",
        *(["stored.opens_alert"] if "stored" in events.columns else []),
    ]
    joined = events.join(triggers, list(ORIGIN_COLUMNS), "left")
    return joined.withColumn(
        "opens_alert", or_default(F.coalesce(*flag_columns), False)
    )
