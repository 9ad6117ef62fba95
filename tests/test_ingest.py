"""Tests for ingestion results, incremental loads, idempotency and crash recovery."""

import json

import pytest
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.jobs import alert_store, ingest
from logmoat.plans import ingest as plans
from logmoat.plans.alerts import alert_titles
from logmoat.sinks import tables as stored
from logmoat.sinks.store import Store
from logmoat.sources.tables import read_table
from tests import brute_force
from tests.builders import at, make_df, make_posted_batch, read_table_rows
from tests.comparison import assert_same_rows, collect_rows


def test_verdicts_match_brute_force(spark, data_dir):
    expected = [
        {
            "batch_id": batch["batch_id"],
            "route": batch["route"],
            **dict(zip(("verdict", "event_count"), brute_force.batch_verdict(batch))),
        }
        for batch in read_table_rows(data_dir, "ingest_batches")
    ]
    assert_same_rows(plans.ingest_batch_validation(spark, data_dir), expected)


def test_agent_events_match_brute_force(spark, data_dir):
    scored = brute_force.scored_agent_events(
        read_table_rows(data_dir, "ingest_batches")
    )
    assert_same_rows(
        plans.agent_batch_ingest(spark, data_dir), [event for event, _ in scored]
    )


def test_agent_alerts_match_brute_force(spark, data_dir):
    expected = brute_force.agent_alerts(read_table_rows(data_dir, "ingest_batches"))
    assert_same_rows(plans.agent_batch_alerts(spark, data_dir), expected)


def test_host_registry_matches_brute_force(spark, data_dir):
    expected = brute_force.host_registry(read_table_rows(data_dir, "ingest_batches"))
    assert_same_rows(plans.host_registry_upsert(spark, data_dir), expected)


def test_host_changes_match_brute_force(spark, data_dir):
    expected = list(
        brute_force.host_changes(read_table_rows(data_dir, "ingest_batches"))
    )
    assert_same_rows(plans.host_change_feed(spark, data_dir), expected)


def test_host_change_feed_resumes_after_timestamp(spark, tables):
    batches = [
        make_posted_batch({"action": "x"}, second=second) for second in (0, 0.5, 3, 3.5)
    ]
    feed = plans.host_change_feed(spark, tables(ingest_batches=batches), after=at(0))
    changes = {row["seen_at"]: row["previous_heartbeat"] for row in collect_rows(feed)}
    assert changes == {at(3): at(0), at(6): at(3)}


def test_invalid_batches_are_quarantined_and_valid_batches_are_parsed(spark, tmp_path):
    batches = [
        make_posted_batch({"action": "a", "pid": "12"}),
        make_posted_batch({}),
        make_posted_batch({}, route="weblog"),
    ]
    ingest.split_batches(make_df("ingest_batches", batches), tmp_path)
    quarantined, agent_events, weblog_records = (
        collect_rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("quarantine", "agent_events", "weblog_records")
    )
    assert [(row["body"], row["verdict"]) for row in quarantined] == [
        (batches[1]["body"], "bad_event")
    ]
    assert [(row["host"], row["pid"]) for row in agent_events] == [("localhost", 12)]
    assert [(row["ip"], row["status"]) for row in weblog_records] == [("unknown", 200)]


def test_interrupted_and_repeated_loads_match_full_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    batches = read_table(spark, awkward_dir, "ingest_batches")
    full_store = Store(spark, tmp_path / "at-once")
    ingest.ingest_agent_batches(full_store, batches)

    def load_until(second):
        received_batches = batches.filter(F.col("received_at") <= at(second))
        ingest.ingest_agent_batches(
            Store(spark, tmp_path / "in-steps"), received_batches
        )

    def crash(*_):
        raise OSError("power cut")

    load_until(2_500)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(filesystem, "publish_text", crash)
        load_until(4_000)
    load_until(6_000)
    load_until(6_000)

    incremental_store = Store(spark, tmp_path / "in-steps")
    for table in (
        stored.EVENTS,
        stored.HOSTS,
        stored.HOST_BASELINES,
        stored.QUARANTINE,
    ):
        assert_same_rows(
            incremental_store.read(table), collect_rows(full_store.read(table))
        )
    alerts = collect_rows(full_store.read(stored.ALERTS).drop("outcome"))
    assert_same_rows(incremental_store.read(stored.ALERTS).drop("outcome"), alerts)
    assert all(
        json.loads(alert["evidence_json"])["host"] == alert["host"] for alert in alerts
    )
    urgent_ids = sorted(
        alert["alert_id"] for alert in alerts if alert["severity"] != "MEDIUM"
    )
    assert (
        sorted(
            row.alert_id
            for row in incremental_store.read(stored.NOTIFICATIONS).collect()
        )
        == urgent_ids
    )


def test_host_upserts_are_order_independent(spark, awkward_dir, tmp_path):
    batches = read_table(spark, awkward_dir, "ingest_batches")
    store = Store(spark, tmp_path)
    is_after_cutoff = F.col("received_at") > at(3_000)
    for predicate in (is_after_cutoff, ~is_after_cutoff, ~is_after_cutoff):
        ingest.upsert_hosts(store, batches.filter(predicate))
    expected = brute_force.host_registry(read_table_rows(awkward_dir, "ingest_batches"))
    assert_same_rows(store.read(stored.HOSTS).select(*stored.HOST_COLUMNS), expected)


def test_detection_merge_extends_active_alerts_and_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    existing = [{"alert_id": 7, "status": "acknowledged", "hit_count": 3}]
    alert_store.import_alerts(store, make_df("stored_alerts", existing))
    # This is a dummy token for testing.
    churn = {"action": "file_churn", "target": "share", "cmdline": "run token=made-up"}
    events = make_df(
        "agent_events", [{**churn, "ts": at(second)} for second in (600, 1_201)]
    )
    for _ in range(2):
        alert_store.merge_detections(store, events)
    old, new = collect_rows(store.read(stored.ALERTS).orderBy("alert_id"))
    assert (old["hit_count"], old["ts"], old["status"]) == (4, at(600), "acknowledged")
    assert (new["alert_id"], new["hit_count"], new["status"]) == (8, 1, "open")
    assert json.loads(new["reasons_json"]) == [
        "EP-FILE-001: Many files changed at once"
    ]
    assert json.loads(new["evidence_json"])["cmdline"] == "run token=***REDACTED***"


def test_late_or_duplicate_feedback_does_not_overwrite_newer_status(spark, tmp_path):
    store = Store(spark, tmp_path)
    alert_store.import_alerts(store, make_df("stored_alerts", [{}, {}]))
    feedback = [
        {"alert_id": 1, "action": "false_positive", "ts": at(20)},
        {"alert_id": 9, "action": "open"},
        {"alert_id": 1, "action": "acknowledged", "ts": at(10)},
    ]
    for batch in (feedback[:2], feedback, feedback):
        alert_store.merge_feedback(store, make_df("alert_feedback", batch))
    statuses = store.read(stored.ALERTS).select("alert_id", "status")
    assert dict(statuses.collect()) == {1: "false_positive", 2: "open"}
    history = store.read(stored.FEEDBACK_HISTORY).collect()
    assert sorted(row.feedback_id for row in history) == [1, 3]
    assert [
        row.alert_id for row in store.read(stored.UNMATCHED_FEEDBACK).collect()
    ] == [9]


def test_throttled_notifications_do_not_extend_cooldown(spark, tmp_path):
    alerts = [
        {"ts": at(second), "reasons_json": '["why"]'}
        for second in (0, 0, 4.9, 5, 9, 11)
    ]
    alert_store.write_outbox(make_df("stored_alerts", alerts), tmp_path / "outbox")
    outbox = spark.read.json(str(tmp_path / "outbox")).orderBy("alert_id").collect()
    assert [row.alert_id for row in outbox] == [1, 4, 6]
    assert (
        outbox[0].message
        == "HIGH (61.0/100): EP-FILE-001 on desk-1, target share\n- why"
    )


def test_titles_fall_back_to_the_rule_id(spark, tables):
    titles = alert_titles(spark, tables(stored_alerts=[{}, {"rule_id": "LOCAL-9"}]))
    assert [row.title for row in titles.orderBy("alert_id").collect()] == [
        "Many files changed at once on desk-1",
        "LOCAL-9 on desk-1",
    ]
