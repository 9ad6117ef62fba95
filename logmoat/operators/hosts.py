"""Host health and host registry state for the monitored fleet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions import json_values as js
from logmoat.functions.logic import first_matching_case, floor_div
from logmoat.functions.text import or_default
from logmoat.functions.times import MICROS_PER_SECOND, micros_between
from logmoat.operators.endpoint_scores import HEARTBEAT
from logmoat.primitives.columns import compute_once
from logmoat.primitives.ordering import with_preceding_aggregates

# Maximum seconds since a host's last event for each state. Past these, the host is offline.
HEARTBEAT_TIMEOUTS = {"online": 60, "stale": 180}
# Resource limits for the agent on each host.
CPU_BUDGET_PERCENT = 2
RAM_BUDGET_MB = 100

_LATEST_REPORTS = ("heartbeat_agent", "cpu_report", "ram_report", "os_report")


def _with_heartbeat_attrs(events: DataFrame) -> DataFrame:
    attrs = F.when(
        F.col("action") == HEARTBEAT, js.parse_json_variant(F.col("attrs_json"))
    )
    return compute_once(events, "attrs", attrs)


def _ordered_report_struct(value: Column, *order_by: str) -> Column:
    """Wrap a value in a struct led by its sort keys so ``max`` picks the latest; null stays null."""
    return F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))


def compute_host_health(
    events: DataFrame, report_time: datetime | None = None
) -> DataFrame:
    """Compute each host's time since its last event and whether its agent is over budget.

    ``report_time`` defaults to the latest event timestamp across all hosts.
    """

    def latest_metric(field: str) -> Column:
        value = js.as_number(js.get_field("attrs", field))
        return F.max(_ordered_report_struct(value, "ts", "event_id"))["value"].alias(
            field
        )

    now = (
        events.agg(F.max("ts")).scalar() if report_time is None else F.lit(report_time)
    )
    silent_seconds = F.col("silent_seconds")
    states = [
        (silent_seconds <= timeout, name)
        for name, timeout in HEARTBEAT_TIMEOUTS.items()
    ]
    over_budget = (F.col("cpu_percent") > CPU_BUDGET_PERCENT) | (
        F.col("ram_mb") > RAM_BUDGET_MB
    )
    timestamped_attrs = F.when(F.col("ts").isNotNull(), F.col("attrs_json"))
    return (
        _with_heartbeat_attrs(events.withColumn("attrs_json", timestamped_attrs))
        .groupBy("host")
        .agg(
            F.max("ts").alias("last_seen"),
            latest_metric("cpu_percent"),
            latest_metric("ram_mb"),
        )
        .withColumn(
            "silent_seconds", micros_between("last_seen", now) / MICROS_PER_SECOND
        )
        .select(
            "host",
            "last_seen",
            silent_seconds,
            first_matching_case(states, "offline").alias("state"),
            "cpu_percent",
            "ram_mb",
            or_default(over_budget, False).alias("over_budget"),
        )
    )


def build_host_upserts(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Build the registry rows to upsert for the hosts in the posted ``events``.

    The registry stores the source report alongside each current value. Merging therefore needs
    only min and max aggregations, so loads are idempotent and can arrive out of order.
    """
    reports = _extract_reports(events)
    merged = (
        reports.withColumn("in_load", F.lit(True))
        .unionByName(registry.select(*reports.columns), allowMissingColumns=True)
        .groupBy("host")
        .agg(*_report_aggregations(), F.max("in_load").alias("in_load"))
    )
    return _with_current_values(merged.filter("in_load"))


def detect_host_changes(
    events: DataFrame, seconds: int, after: datetime | None = None
) -> DataFrame:
    """Return the changes observed by polling the registry at every multiple of ``seconds``.

    Emits one row per poll and host that has ``registered`` or sent a new ``heartbeat``, with the
    host's values as of that poll. ``after`` keeps only later polls. Events are pre-aggregated per
    poll and running aggregates are computed over ranges, which spreads a skewed host across tasks.
    """
    micros = seconds * MICROS_PER_SECOND
    seen_at = F.timestamp_micros(
        -floor_div(-F.unix_micros("last_heartbeat"), micros) * micros
    )
    per_poll = (
        _extract_reports(events)
        .groupBy("host", seen_at.alias("seen_at"))
        .agg(*_report_aggregations())
    )
    running = with_preceding_aggregates(
        per_poll,
        ["host"],
        ["seen_at"],
        maxima={
            f"old_{name}": F.col(name) for name in ("last_heartbeat", *_LATEST_REPORTS)
        },
        minima={"old_first_agent": F.col("first_agent")},
    )
    forward_filled = {name: F.coalesce(name, f"old_{name}") for name in _LATEST_REPORTS}
    forward_filled["first_agent"] = F.coalesce("old_first_agent", "first_agent")
    previous = F.col("old_last_heartbeat")
    changes = _with_current_values(running.withColumns(forward_filled)).select(
        "host",
        "seen_at",
        F.when(previous.isNull(), "registered")
        .otherwise("heartbeat")
        .alias("change_type"),
        "last_heartbeat",
        previous.alias("previous_heartbeat"),
        "agent_id",
        "cpu_percent",
        "ram_mb",
    )
    return changes if after is None else changes.filter(F.col("seen_at") > after)


def _extract_reports(events: DataFrame) -> DataFrame:
    order_by = ("ts", "batch_id", "event_no")
    is_heartbeat = F.col("action") == HEARTBEAT
    return _with_heartbeat_attrs(events).select(
        "host",
        F.col("ts").alias("last_heartbeat"),
        F.struct(*order_by, F.col("agent_id").alias("value")).alias("first_agent"),
        _ordered_report_struct(
            F.when(is_heartbeat, F.col("agent_id")), *order_by
        ).alias("heartbeat_agent"),
        _ordered_report_struct(
            js.as_number(js.get_field("attrs", "cpu_percent")), *order_by
        ).alias("cpu_report"),
        _ordered_report_struct(
            js.as_number(js.get_field("attrs", "ram_mb")), *order_by
        ).alias("ram_report"),
        _ordered_report_struct(
            js.as_string(js.get_field("attrs", "os")), *order_by
        ).alias("os_report"),
    )


def _report_aggregations() -> list[Column]:
    latest = [F.max(name).alias(name) for name in ("last_heartbeat", *_LATEST_REPORTS)]
    return [F.min("first_agent").alias("first_agent"), *latest]


def _with_current_values(merged: DataFrame) -> DataFrame:
    return merged.withColumns(
        {
            "agent_id": F.coalesce("heartbeat_agent.value", "first_agent.value"),
            "status": F.lit("active"),
            "cpu_percent": F.col("cpu_report.value"),
            "ram_mb": F.col("ram_report.value"),
            "os": F.col("os_report.value"),
        }
    )
