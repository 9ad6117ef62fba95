"""Views of endpoint events for investigations and live feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions import json_values as js
from logmoat.functions.logic import first_matching_case
from logmoat.functions.text import or_default
from logmoat.operators.endpoint_rules import deduplicate_events
from logmoat.operators.polls import UNKNOWN_PROCESS
from logmoat.primitives.ordering import top_n_per_group, top_n_rows

VIEW_BY_ACTION = {
    "process_start": "process",
    "conn_open": "network",
    "file_churn": "churn",
}
# Minimum score for each display band above Low.
BAND_THRESHOLDS = {"High": 60, "Med": 40}
MAX_FEED_LENGTH = 500
SHORT_TARGET_LENGTH = 60


def build_activity_views(events: DataFrame) -> DataFrame:
    """Return agent process, network and churn events with JSON attributes extracted to columns."""
    action = F.col("action")

    def select_by_view(**columns_by_view: Column) -> Column:
        return first_matching_case(
            [(F.col("view_name") == v, value) for v, value in columns_by_view.items()],
            None,
        )

    agent_events = events.filter(
        F.col("source").startswith("agent_") & action.isin(*VIEW_BY_ACTION)
    )
    view_name = first_matching_case(
        [(action == name, view) for name, view in VIEW_BY_ACTION.items()], None
    )
    process_name = or_default("name", UNKNOWN_PROCESS)
    view_columns = {
        "process_name": select_by_view(process=process_name, network=F.col("actor")),
        "parent_name": select_by_view(
            process=or_default("parent_name", UNKNOWN_PROCESS)
        ),
        "detail": select_by_view(
            process=F.col("cmdline"),
            network=js.as_string(js.get_field("attrs", "laddr")),
            churn=F.col("target"),
        ),
        "remote_ip": select_by_view(network=F.col("remote_ip")),
        "remote_port": select_by_view(network=F.col("remote_port")),
        "change_count": select_by_view(
            churn=js.as_number(js.get_field("attrs", "count"), "bigint")
        ),
        "window_seconds": select_by_view(
            churn=js.as_number(js.get_field("attrs", "window_seconds"))
        ),
    }
    return (
        deduplicate_events(agent_events)
        .withColumns(
            {
                "view_name": view_name,
                "attrs": js.parse_json_variant(F.col("attrs_json")),
            }
        )
        .withColumns(view_columns)
        .select("event_id", "view_name", "host", "ts", *view_columns)
    )


def get_watched_events(security_events: DataFrame, limit: int = 200) -> DataFrame:
    """Return the latest ``watched`` security events per poll, with their rank in ``place``."""
    watched_events = security_events.filter("watched").drop("watched")
    return top_n_per_group(
        watched_events, ["poll_id"], [F.desc("ts"), "item_no"], limit
    )


def _wanted(
    scored: DataFrame, limit: int, min_score: float, host: str | None
) -> DataFrame:
    if not 1 <= limit <= MAX_FEED_LENGTH:
        raise ValueError(f"limit must be between 1 and {MAX_FEED_LENGTH}")
    filtered_events = scored.filter(F.col("score") >= min_score)
    return (
        filtered_events
        if host is None
        else filtered_events.filter(F.col("host") == host)
    )


def get_latest_events(
    scored: DataFrame,
    limit: int = 50,
    min_score: float = 0.0,
    host: str | None = None,
    order_columns: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Return the latest scored events across all hosts, ranked by ``order_columns`` descending."""
    order_by = [F.desc(name) for name in order_columns]
    return top_n_rows(_wanted(scored, limit, min_score, host), order_by, limit)


def get_latest_events_per_host(
    scored: DataFrame,
    limit: int = 50,
    min_score: float = 0.0,
    host: str | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Return the latest scored events per host. Use ``after_id`` to skip events already fetched."""
    score = F.col("score")
    filtered_events = _wanted(scored, limit, min_score, host)
    if after_id is not None:
        filtered_events = filtered_events.filter(F.col("event_id") > after_id)
    return top_n_per_group(
        filtered_events, ["host"], [F.desc("event_id")], limit
    ).select(
        "host",
        "place",
        "event_id",
        "ts",
        "action",
        F.substring(or_default("target", ""), 1, SHORT_TARGET_LENGTH).alias(
            "short_target"
        ),
        score,
        first_matching_case(
            [(score >= threshold, name) for name, threshold in BAND_THRESHOLDS.items()],
            "Low",
        ).alias("band"),
    )
