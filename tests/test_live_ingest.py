"""Tests for streaming ingestion into the store."""

from pathlib import Path

import pyarrow.parquet as pq

from logmoat.plans.ingest import get_alerts_with_batch_position
from logmoat.plans.live import stream_alert_notifications
from logmoat.sinks.store import Store
from logmoat.sinks.tables import ALERTS, EVENTS, LOADED_BATCHES
from logmoat.sources.growing_files import follow_log_lines
from logmoat.sources.tables import stream_table, table_path
from logmoat.streaming.ingest import (
    watch_access_log,
    watch_posted_batches,
    watch_urgent_alerts,
)
from tests import brute_force
from tests.builders import (
    make_access_line,
    make_arrow_table,
    at,
    make_posted_batch,
    read_table_rows,
)
from tests.comparison import assert_same_rows


def test_posted_batches_are_loaded_once_across_restarts(spark, awkward_dir, tmp_path):
    batches = read_table_rows(awkward_dir, "ingest_batches")
    early_batches = [batch for batch in batches if batch["received_at"] < at(3_000)]
    source_dir = Path(table_path(tmp_path, "ingest_batches"))
    source_dir.mkdir()
    for name, rows in {"early": early_batches, "all": batches}.items():
        pq.write_table(
            make_arrow_table("ingest_batches", rows), source_dir / f"{name}.parquet"
        )
        store = Store(spark, tmp_path / "store")
        batch_stream = stream_table(spark, tmp_path, "ingest_batches")
        watch_posted_batches(batch_stream, store).awaitTermination()
    assert_same_rows(
        get_alerts_with_batch_position(store), brute_force.agent_alerts(batches)
    )
    verdicts = {
        batch["batch_id"]: brute_force.batch_verdict(batch)[0] for batch in batches
    }
    loaded = store.read(LOADED_BATCHES).select("batch_id", "verdict").collect()
    assert sorted(loaded) == sorted(verdicts.items())


def test_tailed_log_extends_active_alert_across_restarts(
    spark, scoring_bundle, tmp_path
):
    log_path = tmp_path / "access.log"
    attack_url = "/item?id=1'+or+1=1+union+select+name+from+users--"
    line_batches = [
        [make_access_line(attack_url), make_access_line(), "not a request"],
        [
            make_access_line(attack_url, second=600),
            make_access_line(attack_url, second=1_201),
        ],
    ]
    for lines in line_batches:
        with log_path.open("a") as file:
            print(*lines, sep="\n", file=file)
        store = Store(spark, tmp_path / "store")
        line_stream = follow_log_lines(spark, log_path)
        watch_access_log(line_stream, store, bundle=scoring_bundle).awaitTermination()
    assert dict(store.read(EVENTS).groupBy("label").count().collect()) == {
        "sqli": 3,
        "benign": 1,
    }
    assert dict(store.read(ALERTS).select("alert_id", "hit_count").collect()) == {
        1: 2,
        2: 1,
    }


def test_login_burst_is_detected_across_micro_batches_and_restarts(spark, tmp_path):
    log_path = tmp_path / "access.log"
    expected_by_batch = {
        (0, 1, 1, 1, 2): {"benign": 5},
        (3, 4, 60): {"benign": 1, "brute_force": 7},
    }
    for seconds, expected in expected_by_batch.items():
        with log_path.open("a") as file:
            for second in seconds:
                print(
                    make_access_line("/login", method="POST", second=second), file=file
                )
        store = Store(spark, tmp_path / "store")
        watch_access_log(follow_log_lines(spark, log_path), store).awaitTermination()
        assert dict(store.read(EVENTS).groupBy("label").count().collect()) == expected


def test_notifications_match_brute_force(spark, data_dir):
    expected = list(
        brute_force.alert_notifications(read_table_rows(data_dir, "ingest_batches"))
    )
    assert expected
    assert_same_rows(stream_alert_notifications(spark, data_dir), expected)


def test_notification_rate_limit_persists_across_restarts(spark, tmp_path):
    def make_urgent_batch(host, second):
        event = {"host": host, "action": "x", "rule_hits": [{"severity": 100}]}
        return {**make_posted_batch(event, second=second), "batch_id": second}

    source_dir = Path(table_path(tmp_path, "ingest_batches"))
    source_dir.mkdir()
    micro_batches = [
        [make_urgent_batch("a", 0)],
        [
            make_urgent_batch("b", 4),
            make_urgent_batch("c", 5),
            make_urgent_batch("a", 20),
        ],
    ]
    for i, rows in enumerate(micro_batches):
        pq.write_table(
            make_arrow_table("ingest_batches", rows), source_dir / f"{i}.parquet"
        )
        batch_stream = stream_table(spark, tmp_path, "ingest_batches")
        watch_urgent_alerts(
            batch_stream, Store(spark, tmp_path / "store")
        ).awaitTermination()
    outbox = spark.read.json(str(tmp_path / "store" / "outbox"))
    assert sorted(outbox.select("delivery", "host").collect()) == [(1, "a"), (2, "c")]
