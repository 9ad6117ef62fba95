"""Unified telemetry feed built from the raw output of all collectors."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions import redaction
from logmoat.functions.text import or_default
from logmoat.operators.churn import BURST_SECONDS, churn_bursts
from logmoat.operators.polls import (
    audit_autoruns,
    find_new_processes,
    attribute_connections,
)
from logmoat.session import run_concurrently
from logmoat.sources.security_events import parse_security_events

AUTORUN_SOURCE = "agent_persist"


def build_telemetry_feed(polls: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Union process starts, connections, security events, autoruns and file churn into one schema.

    Rows are keyed by ``source``, ``origin_id`` (the poll or change ID) and ``item_no``. Autorun
    commands are not yet masked, because rules must match against the full command.
    """
    builders = {
        "process": partial(_process_events, polls),
        "network": partial(_connection_events, polls),
        "security": partial(_security_events, polls),
        "autorun": partial(_autorun_events, polls),
        "churn": partial(_churn_events, file_changes),
    }
    feeds = run_concurrently(polls.sparkSession, builders).values()
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)


def _to_feed_schema(
    df: DataFrame, source: str, *passthrough: str, **derived: object
) -> DataFrame:
    derived = {"origin_id": F.col("poll_id"), "item_no": F.col("item_no"), **derived}
    derived["item_no"] = F.lit(derived["item_no"]).cast("bigint")
    columns = [F.lit(value).alias(name) for name, value in derived.items()]
    return df.select(
        F.lit(source).alias("source"), "host", "ts", "target", *passthrough, *columns
    )


def _process_events(polls: DataFrame) -> DataFrame:
    columns = ("actor", "name", "pid", "ppid", "parent_name", "exe", "cmdline")
    return _to_feed_schema(
        find_new_processes(polls),
        "agent_process",
        *columns,
        action="process_start",
        item_no=F.col("pid")
    )


def _connection_events(polls: DataFrame) -> DataFrame:
    return _to_feed_schema(
        attribute_connections(polls),
        "agent_net",
        "pid",
        "remote_ip",
        "remote_port",
        action="conn_open",
        actor=F.col("process_name"),
        attrs_json=F.to_json(F.struct("laddr")),
    )


def _security_events(polls: DataFrame) -> DataFrame:
    # Audit events include full command lines, so mask secrets in their attribute values too.
    names = F.array_distinct("attrs.name")
    values = F.transform(
        names,
        lambda name: redaction.mask_secrets(
            F.element_at(
                "attrs.value", F.array_position("attrs.name", name).cast("int")
            )
        ),
    )
    attrs = F.to_json(F.map_from_arrays(names, values))
    return _to_feed_schema(
        parse_security_events(polls), "agent_auth", "action", "actor", attrs_json=attrs
    )


def _autorun_events(polls: DataFrame) -> DataFrame:
    return _to_feed_schema(
        audit_autoruns(polls),
        AUTORUN_SOURCE,
        action=F.when(F.col("is_new"), "persistence_add").otherwise(
            "persistence_entry"
        ),
        cmdline=F.col("command"),
        attrs_json=F.to_json(F.struct("is_suspicious")),
    )


def _churn_events(file_changes: DataFrame) -> DataFrame:
    attrs = F.struct(
        F.col("event_count").alias("count"),
        F.lit(float(BURST_SECONDS)).alias("window_seconds"),
        F.map_from_entries("breakdown").alias("event_breakdown"),
    )
    return _to_feed_schema(
        churn_bursts(file_changes),
        "agent_file",
        action="file_churn",
        origin_id=F.col("change_id"),
        item_no=1,
        attrs_json=F.to_json(attrs),
    )


def redact_commands(events: DataFrame) -> DataFrame:
    """Mask secrets in ``cmdline`` and truncate it; add ``secrets_masked`` and ``truncated``."""
    command = or_default("cmdline", "")
    masked = F.col("cmdline")
    return events.withColumns(
        {
            "cmdline": redaction.mask_secrets(command),
            "secrets_masked": redaction.secret_count(command),
        }
    ).withColumns(
        {
            "cmdline": redaction.truncate_command(masked),
            "truncated": F.length(masked) > redaction.MAX_COMMAND_LENGTH,
        }
    )
