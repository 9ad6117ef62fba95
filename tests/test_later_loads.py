"""Test that incremental loads match a full load, preserve alert IDs and scan few stored rows."""

import json

import pytest
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.jobs import alert_store, fleet, ingest
from logmoat.operators.notifications import urgent_alerts
from logmoat.sinks.store import Store
from logmoat.sinks.tables import ALERTS, EVENTS, NOTIFIED, TELEMETRY
from tests.builders import make_access_line, at, make_df, log_lines, make_posted_batch
from tests.comparison import assert_same_rows, capture_parquet_scans, collect_rows

ATTACK = "/item?id=1'+or+1=1+union+select+name+from+users--"
HIT = {"action": "file_churn", "rule_hits": [{"id": "R", "severity": 90}]}


def test_late_hits_merge_only_into_alert_active_at_event_time(spark, tmp_path):
    store, batches = Store(spark, tmp_path), []
    for seconds in ([20_000], [0, 20_010], [-600, 10_000, 19_400]):
        batches += [make_posted_batch(HIT, second=second) for second in seconds]
        ingest.ingest_agent_batches(store, make_df("ingest_batches", batches))
    alerts = store.read(ALERTS).select("alert_id", "first_ts", "ts", "hit_count")
    assert sorted(tuple(row.values()) for row in collect_rows(alerts)) == [
        (1, at(19_400), at(20_010), 3),
        (2, at(-600), at(0), 2),
        (3, at(10_000), at(10_000), 1),
    ]
    opening_events = collect_rows(store.read(EVENTS).filter("opens_alert"))
    assert sorted(event["ts"] for event in opening_events) == [
        at(0),
        at(10_000),
        at(20_000),
    ]


def test_appended_upload_ingests_new_lines_and_completes_bursts(
    spark, scoring_bundle, tmp_path
):
    logins = [
        make_access_line("/login", method="POST", second=second) for second in range(5)
    ]
    lines = [
        make_access_line(ATTACK),
        make_access_line(),
        *logins,
        make_access_line(ATTACK, second=9_000),
    ]
    incremental_store = Store(spark, tmp_path / "in-steps")
    full_store = Store(spark, tmp_path / "at-once")
    for store, count in (
        (incremental_store, 5),
        (incremental_store, len(lines)),
        (full_store, len(lines)),
    ):
        upload = make_df("log_lines", log_lines(log=lines[:count]))
        ingest.ingest_uploads(store, upload, scoring_bundle)
    events = collect_rows(incremental_store.read(EVENTS))
    assert [event["label"] for event in events].count("brute_force") == 5
    assert_same_rows(full_store.read(EVENTS), events)
    alerts = collect_rows(
        incremental_store.read(ALERTS).drop("outcome").orderBy("alert_id")
    )
    assert (alerts[0]["rule_id"], alerts[0]["hit_count"]) == ("WEB-SQLI-001", 2)
    assert_same_rows(full_store.read(ALERTS).drop("outcome"), alerts)


def test_late_poll_completes_burst_with_stored_events(spark, tmp_path):
    def make_poll(poll_id, *seconds):
        events = [
            "<Event><System><EventID>4625</EventID>"
            f'<TimeCreated SystemTime="{at(second):%Y-%m-%dT%H:%M:%SZ}"/></System></Event>'
            for second in seconds
        ]
        return {
            "poll_id": poll_id,
            "collector": "eventlog",
            "event_xml": "".join(events),
        }

    earlier = make_poll(1, 55, 56, 57)
    later = make_poll(2, 65, 66, 67)
    store = Store(spark, tmp_path)
    for polls in ([later], [earlier], [earlier, later]):
        fleet.alert_on_fleet(
            store, make_df("host_polls", polls), make_df("file_events", [])
        )
    hits = [
        event["rule_ids"] for event in collect_rows(store.read(TELEMETRY).orderBy("ts"))
    ]
    assert hits == [[]] * 4 + [["EP-AUTH-001"]] * 2
    events = store.read(EVENTS).orderBy("ts").select("score", "opens_alert").collect()
    assert events == [(0, False)] * 4 + [(42, True), (42, False)]
    (alert,) = collect_rows(store.read(ALERTS))
    assert (alert["hit_count"], alert["mitre"], alert["status"]) == (2, "T1110", "open")
    assert json.loads(alert["evidence_json"])["item_no"] == 2


def test_notifications_are_sent_exactly_once_after_interrupted_delivery(
    spark, tmp_path, monkeypatch
):
    def notify(*seconds):
        alerts = make_df("stored_alerts", [{"ts": at(second)} for second in seconds])
        store = Store(spark, tmp_path / "store")
        alert_store.send_notifications(
            store, urgent_alerts(alerts), tmp_path / "outbox"
        )
        files = (tmp_path / "outbox").glob("delivery=*/*.json")
        lines = [line for file in files for line in file.read_text().splitlines()]
        return sorted(json.loads(line)["alert_id"] for line in lines)

    def crash(*_):
        raise OSError("power cut")

    assert notify(0, 1) == notify(0, 1) == [1]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(alert_store, "write_json", crash)
        notify(0, 1, 4.9, 5, 9)
    assert notify(0, 1, 4.9, 5, 9) == [1, 4]
    assert Store(spark, tmp_path / "store").read(NOTIFIED).count() == 5
    assert filesystem.list_names(spark, tmp_path / "outbox") == [
        "delivery=1",
        "delivery=2",
    ]


def test_incremental_load_scan_size_is_independent_of_history_size(spark, tmp_path):
    def count_scanned_rows(num_batches):
        store = Store(spark, tmp_path / str(num_batches))
        history = spark.range(num_batches).select(
            F.col("id").alias("batch_id"),
            F.lit("agent").alias("route"),
            F.timestamp_seconds(F.col("id") * 1_000).alias("received_at"),
            F.lit(make_posted_batch(HIT)["body"]).alias("body"),
        )
        ingest.ingest_agent_batches(store, history)
        new_batch = make_df(
            "ingest_batches", [{**make_posted_batch(HIT), "batch_id": 10**6}]
        )
        with capture_parquet_scans(spark) as scans:
            ingest.ingest_agent_batches(store, new_batch)
        assert store.highest(ALERTS, "alert_id") == num_batches + 1
        return sum(scan.rows for scan in scans)

    assert count_scanned_rows(200) == count_scanned_rows(2_000) < 20
