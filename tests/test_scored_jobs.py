"""Tests for jobs that score with a saved model bundle and for the reports built on their scores."""

import json
from collections import Counter, defaultdict

import pytest

from logmoat.jobs import ingest, uploads
from logmoat.jobs.scanning import scan_urls
from logmoat.plans.scoring import hybrid_request_scoring
from logmoat.reports.upload_reports import build_replay_batches
from logmoat.sinks.store import Store
from logmoat.sinks.tables import ALERTS, EVENTS
from logmoat.sources.posted_batches import validate_batches, weblog_records
from logmoat.sources.tables import read_table
from tests import brute_force
from tests.builders import make_access_line, at, make_df, log_lines, read_table_rows
from tests.comparison import collect_rows, run_reference_sql


def assert_fused_scores(rows, rule_severity, rule_column):
    assert rows
    for row in rows:
        assert 0 <= row["ml_prob"] <= 1 and 0.5 < row["anomaly"] <= 1
        severity = rule_severity if row[rule_column] else None
        expected = brute_force.fused_score(severity, row["ml_prob"], row["anomaly"])
        assert (row["score"], row["severity"]) == (
            expected,
            brute_force.score_to_level(expected),
        )


def test_hybrid_scores_combine_rules_and_models(spark, small_dir):
    scored_df = hybrid_request_scoring(spark, small_dir)
    rows = collect_rows(scored_df)
    assert_fused_scores(rows, 85, "rule_ids")
    labels = {
        row["request_id"]: row["label"]
        for row in run_reference_sql("request_labels", small_dir)
    }
    assert {row["request_id"]: row["label"] for row in rows} == labels
    means = dict(
        scored_df.groupBy(scored_df.label != "benign").avg("ml_prob").collect()
    )
    assert means[True] > 0.5 > means[False]


def test_scan_urls_deduplicates_and_ignores_other_columns(spark, scoring_bundle):
    urls_df = make_df(
        "web_requests",
        [{"url": url, "ua": "sqlmap"} for url in ("/a#b?cd", "/.env") * 2],
    )
    rows = collect_rows(scan_urls(urls_df, scoring_bundle).orderBy("url"))
    assert_fused_scores(rows, 85, "rule_ids")
    findings = [(row["rule_ids"], row["query_length"]) for row in rows]
    assert findings == [(["WEB-PROBE-001"], 0), ([], 2)]


def test_posted_records_open_one_alert_per_hit_session(
    spark, awkward_dir, scoring_bundle, tmp_path
):
    store = Store(spark, tmp_path)
    batches_df = read_table(spark, awkward_dir, "ingest_batches")
    for input_df in (batches_df.filter(batches_df.received_at < at(3_000)), batches_df):
        ingest.ingest_weblog_batches(store, input_df, scoring_bundle)
    events = collect_rows(store.read(EVENTS).orderBy("ts", "origin_id", "item_no"))
    assert_fused_scores(events, 70, "rule_id")
    accepted = brute_force.accepted_events(
        read_table_rows(awkward_dir, "ingest_batches"), "weblog"
    )
    assert [
        (e["origin_id"], e["item_no"], e["actor"], e["target"]) for e in events
    ] == [
        (
            batch["batch_id"],
            item_no,
            record.get("ip", "unknown"),
            record.get("raw_url", ""),
        )
        for batch, _, item_no, record in accepted
    ]

    hit_times = defaultdict(list)
    for event in events:
        is_hit = event["rule_id"] is not None and event["score"] >= 60
        prior_hits = hit_times[event["rule_id"], event["actor"]]
        is_new_session = (
            not prior_hits or event["ts"] - prior_hits[-1] > brute_force.TEN_MINUTES
        )
        assert event["opens_alert"] == (is_hit and is_new_session)
        prior_hits += [event["ts"]] * is_hit
    alerts = store.read(ALERTS).collect()
    assert 0 < len(alerts) == sum(event["opens_alert"] for event in events)
    assert sum(alert.hit_count for alert in alerts) == sum(map(len, hit_times.values()))


def test_upload_opens_one_alert_per_file_rule_and_client(
    spark, scoring_bundle, tmp_path
):
    attack = "/item?id=1'+or+1=1+union+select+name+from+users--"
    line_without_ts = json.dumps({"ip": "198.18.0.1", "url": attack})
    lines = [
        line_without_ts,
        make_access_line(attack, second=9_000),
        make_access_line(attack),
        make_access_line(),
    ]
    store = Store(spark, tmp_path)
    for files in ({"first": lines}, {"second": [line_without_ts], "first": lines}):
        ingest.ingest_uploads(
            store, make_df("log_lines", log_lines(**files)), scoring_bundle
        )
    events = collect_rows(store.read(EVENTS).orderBy("log_file", "origin_id"))
    assert_fused_scores(events, 85, "rule_id")
    assert [event["opens_alert"] for event in events] == [
        False,
        False,
        True,
        False,
        True,
    ]
    attrs = json.loads(events[3]["attrs_json"])
    assert attrs == {"status": 200, "ua": "Browser/1", "filename": "first"}
    assert dict(store.read(ALERTS).select("alert_id", "hit_count").collect()) == {
        1: 3,
        2: 1,
    }


def test_analysis_is_written_for_every_file(
    spark, awkward_dir, scoring_bundle, tmp_path
):
    analysis = uploads.analyze_lines(
        read_table(spark, awkward_dir, "log_lines"), scoring_bundle
    )
    documents_df = uploads.write_analyses(analysis.stored(), tmp_path / "analyses")
    summaries = {row["log_file"]: row for row in collect_rows(documents_df)}
    formats = {
        name: summaries[name]["detected_format"]
        for name in ("table", "header_only", "prices")
    }
    assert formats == {"table": "csv", "header_only": "combined", "prices": "none"}
    assert (
        summaries["blank"]["problem"]
        and summaries["blank"]["verdict"] == "BENIGN / INFORMATIONAL"
    )

    attack_counts = Counter(
        row["log_file"] for row in run_reference_sql("threat_replay_feed", awkward_dir)
    )
    for counts in run_reference_sql("upload_reject_report", awkward_dir):
        summary = summaries[counts["log_file"]]
        assert summary["parsed_rows"] == counts["parsed"]
        assert summary["rejected_lines"] == counts["rejected"]
        assert summary["total_attacks"] == attack_counts[counts["log_file"]]
        min_score, max_score = (51, 96) if summary["total_attacks"] else (0, 35)
        assert min_score <= summary["peak_score"] <= max_score


@pytest.fixture(scope="module")
def hostile_upload(spark):
    # The third client value simulates an attempt to inject a command into the report.
    clients = ["198.18.0.1", "2001:db8::1", "1.1.1.1; reboot"]
    lines = [json.dumps({"ip": ip, "url": "/a|b?<script>"}) for ip in clients]
    benign_line = '1.2.3.4 - - [10/Mar/2025:00:00:00 +0000] "GET /" 200 1'
    rows = log_lines(hostile=lines, plain=[benign_line], empty=["?"])
    return uploads.analyze_lines(make_df("log_lines", rows)).stored()


def test_audit_reports_escape_untrusted_input(hostile_upload, tmp_path):
    reports_df = uploads.write_audit_reports(hostile_upload, tmp_path / "audits")
    empty, hostile, plain = reports_df.orderBy("log_file").collect()
    assert hostile.block_commands == [
        "iptables -A INPUT -s 198.18.0.1 -j DROP",
        "ip6tables -A INPUT -s 2001:db8::1 -j DROP",
    ]
    assert (
        "| xss | 3 | T1059.007 |" in hostile.report
        and "| MEDIUM | 3 |" in hostile.report
    )
    assert r"/a\|b?\<script\>" in hostile.report and "<script>" not in hostile.report
    assert (
        "Format: common" in plain.report
        and "no line in a supported format" in empty.report
    )
    (report_path,) = (tmp_path / "audits").glob("log=hostile-*/*.txt")
    assert report_path.read_text() == hostile.report + "\n"


def test_block_list_contains_only_valid_ip_addresses(spark, hostile_upload, tmp_path):
    uploads.write_block_list(hostile_upload, tmp_path / "blocked")
    blocked_rows = spark.read.text(str(tmp_path / "blocked")).collect()
    assert sorted(row.value for row in blocked_rows) == ["198.18.0.1", "2001:db8::1"]


def test_replay_feed_writes_full_batches_that_pass_ingest_validation(spark, tmp_path):
    lines = log_lines(log=[make_access_line(f'/.env?"{i}') for i in range(4_001)])
    analysis = uploads.analyze_lines(make_df("log_lines", lines)).stored()
    uploads.write_replay_feed(analysis, tmp_path / "replay")
    bodies = spark.read.text(str(tmp_path / "replay")).collect()
    batches = [{"route": "weblog", "body": row.value} for row in bodies]
    validated_df = validate_batches(make_df("ingest_batches", batches))
    batch_sizes = sorted(
        row.event_count for row in validated_df.select("event_count").collect()
    )
    assert batch_sizes == [1, 2_000, 2_000]
    assert weblog_records(validated_df).select("raw_url").distinct().count() == 4_001
    assert (
        build_replay_batches(analysis.requests).filter("batch_no = 3").first().line_id
        == 4_001
    )
