"""Tests for file churn detection, the combined telemetry feed and the live views."""

import random
from operator import itemgetter

import pytest

from logmoat.jobs.fleet import detect_on_fleet
from logmoat.operators.churn import churn_bursts
from logmoat.operators.endpoint_rules import find_burst_members
from logmoat.operators.polls import find_new_processes, build_process_lineages
from logmoat.plans import endpoints
from logmoat.rules.endpoint import load_endpoint_rules
from logmoat.sinks.store import Store
from logmoat.sinks.tables import TELEMETRY
from logmoat.sources.tables import read_table
from tests import brute_force
from tests.builders import at, make_df, read_table_rows
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql


def test_churn_count_resets_after_each_burst(spark):
    rows = [{"host": f"h{count}"} for count in (39, 40, 80) for _ in range(count)]
    rows += [{"host": "in-time"}] * 39 + [{"host": "in-time", "ts": at(10)}]
    rows += [{"host": "too-slow"}] * 39 + [{"host": "too-slow", "ts": at(10.000001)}]
    bursts = churn_bursts(make_df("file_events", rows)).groupBy("host").count()
    assert dict(bursts.collect()) == {"h40": 1, "h80": 2, "in-time": 1}


def test_churn_on_continuously_active_host_matches_brute_force(spark, as_if_large):
    seconds = [i // 4 + i // 5_003 * 3 for i in range(30_000)]
    changes = make_df(
        "file_events", [{"ts": at(second)} for second in reversed(seconds)]
    )
    trigger_ids = sorted(row.change_id for row in churn_bursts(changes).collect())
    assert trigger_ids == sorted(brute_force.churn_trigger_ids(collect_rows(changes)))


def test_failed_logon_bursts_match_brute_force(spark, as_if_large):
    rng = random.Random(6)
    seconds = [rng.randrange(0, 240, 30) + rng.randrange(40) / 1e6 for _ in range(400)]
    rows = [{"action": "logon_failed", "ts": at(second)} for second in seconds]
    failures = make_df("agent_events", rows).select("event_id", "host", "ts")
    expected = []
    for event in collect_rows(failures):
        window = [
            row["ts"]
            for row in rows
            if 0 <= (event["ts"] - row["ts"]).total_seconds() <= 60
        ]
        if len(window) >= 5:
            expected.append(
                {**event, "failures": len(window), "window_first_ts": min(window)}
            )
    assert_same_rows(find_burst_members(failures), expected)


def test_process_lineage_fully_traverses_chains_and_cycles(spark):
    sizes = range(1, 19)
    chains = [[{"pid": pid, "ppid": pid + 1} for pid in range(size)] for size in sizes]
    cycles = [
        [{"pid": pid, "ppid": (pid + 1) % size} for pid in range(size)]
        for size in sizes
    ]
    polls = [
        {"collector": "process", "processes": processes}
        for processes in chains + cycles
    ]
    lineages = (
        build_process_lineages(make_df("host_polls", polls))
        .filter("pid = 0")
        .orderBy("poll_id")
    )
    assert (
        lineages.select("depth", "root_pid").collect()
        == [(n - 1, n - 1) for n in sizes] * 2
    )


def test_large_snapshot_with_duplicate_pid_is_fully_processed(spark):
    tree = [
        {"pid": pid, "ppid": pid // 2, "name": f"p{pid}"} for pid in range(1, 2**14)
    ]
    random.Random(7).shuffle(tree)
    reused_pid_process = {"pid": 9_000, "ppid": 1, "name": "New", "create_time": 5.0}
    snapshots = [tree, [*tree, None, reused_pid_process]]
    polls = make_df(
        "host_polls",
        [{"collector": "process", "processes": snapshot} for snapshot in snapshots],
    )
    new_processes = find_new_processes(polls).select("pid", "name", "parent_name")
    assert new_processes.collect() == [(9_000, "new", "p1")]
    depths = dict(
        build_process_lineages(polls)
        .filter("poll_id = 2")
        .select("pid", "depth")
        .collect()
    )
    assert depths == {entry["pid"]: entry["pid"].bit_length() - 1 for entry in tree} | {
        9_000: 1
    }


def expected_feed(data_dir):
    """Yield the expected events of all five collectors from their reference implementations."""
    for row in run_reference_sql("new_process_detection", data_dir):
        yield {
            **row,
            "source": "agent_process",
            "action": "process_start",
            "item_no": row["pid"],
        }
    for row in run_reference_sql("connection_owners", data_dir):
        yield {**row, "source": "agent_net", "action": "conn_open"}
    for row in brute_force.security_events(read_table_rows(data_dir, "host_polls")):
        yield {**row, "source": "agent_auth"}
    for row in run_reference_sql("autorun_audit", data_dir):
        action = "persistence_add" if row["is_new"] else "persistence_entry"
        yield {
            **row,
            "source": "agent_persist",
            "action": action,
            "cmdline": row["command"],
        }
    for row in run_reference_sql("file_churn_bursts", data_dir):
        origin = {"poll_id": row["change_id"], "item_no": 1}
        yield {**row, **origin, "source": "agent_file", "action": "file_churn"}


def test_fleet_feed_combines_collector_events_with_rule_hits(spark, tables, data_dir):
    events = list(expected_feed(data_dir))
    expected = run_reference_sql("endpoint_rule_hits", tables(agent_events=events))
    for row in expected:
        event = events[row.pop("event_id") - 1]
        row |= {name: event[name] for name in ("source", "item_no", "target")}
        row["origin_id"] = event["poll_id"]
    assert_same_rows(endpoints.endpoint_agent_detection(spark, data_dir), expected)


def test_fleet_alerts_match_reference_alerts_for_collector_events(
    spark, tables, data_dir
):
    events = sorted(
        expected_feed(data_dir), key=itemgetter("ts", "source", "poll_id", "item_no")
    )
    expected = run_reference_sql(
        "stream_endpoint_alerts", events_dir := tables(agent_events=events)
    )
    novel_ids = {
        row["event_id"] for row in run_reference_sql("stream_host_novelty", events_dir)
    }
    techniques = {rule.rule_id: rule.mitre for rule in load_endpoint_rules()}
    for row in expected:
        row |= {
            "novel": row["event_id"] in novel_ids,
            "mitre": techniques[row["rule_id"]],
        }
        event = events[row.pop("event_id") - 1]
        row.update(
            source=event["source"], origin_id=event["poll_id"], item_no=event["item_no"]
        )
    assert expected
    assert_same_rows(endpoints.endpoint_polls_to_alerts(spark, data_dir), expected)


def test_telemetry_load_redacts_secrets_and_is_idempotent(spark, awkward_dir, tmp_path):
    inputs = [
        read_table(spark, awkward_dir, name) for name in ("host_polls", "file_events")
    ]
    store = Store(spark, tmp_path)
    detect_on_fleet(store, *inputs)
    stored_rows = collect_rows(store.read(TELEMETRY))
    assert "REDACTED" in str(stored_rows) and "made-up" not in str(stored_rows)
    detect_on_fleet(store, *inputs)
    assert_same_rows(store.read(TELEMETRY), stored_rows)


def test_recent_events_feed_applies_filters_and_validates_limit(spark, tables):
    actions = ["file_churn", "x"] * 3
    events = [{"host": host, "action": action} for host in "ab" for action in actions]
    data_dir = tables(agent_events=events)
    feed = endpoints.recent_events_feed(
        spark, data_dir, min_score=40, host="a", after_id=1
    )
    assert sorted(feed.select("place", "event_id").collect()) == [(1, 5), (2, 3)]
    with pytest.raises(ValueError, match="500"):
        endpoints.recent_events_feed(spark, data_dir, limit=501)


def test_host_state_thresholds_are_inclusive(spark, tables):
    idle_seconds = {"online": 60, "stale": 180, "offline": 180.000001}
    events = [
        {"host": state, "action": "x", "ts": at(-age)}
        for state, age in idle_seconds.items()
    ]
    health = endpoints.fleet_health(
        spark, tables(agent_events=events), report_time=at(0)
    )
    assert {row.host: row.state for row in health.collect()} == {
        state: state for state in idle_seconds
    }
