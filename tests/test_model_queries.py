"""Test columns, keys, bounds and consistency on real data for queries with no reference SQL."""

import pytest

from logmoat.jobs import uploads
from logmoat.plans.models import archive_scoring_bundle
from logmoat.sources.tables import read_table
from tests import brute_force
from tests.builders import read_table_rows
from tests.comparison import assert_same_rows, collect_rows, run_selected_queries

PREDICTION = "y split probability prediction"
METRICS = "accuracy precision_score recall_score f1_score roc_auc"
WEIGHTED = "precision_weighted recall_weighted f1_weighted"
WEB_EVENT = "host actor action target label rule_id ml_prob anomaly score opens_alert"
# Query name -> (key columns, non-key columns).
COLUMNS = {
    "balancing_comparison": (
        "method",
        f"train_samples test_samples {WEIGHTED} is_best",
    ),
    "boosted_attack_model": ("request_id", PREDICTION),
    "cross_corpus_evaluation": (
        "model",
        f"test_rows attacks tp fp fn tn {METRICS} pr_auc",
    ),
    "log_line_sample": ("log_file slot", "line_no line"),
    "logistic_attack_model": ("request_id", PREDICTION),
    "model_fine_tuning": ("corpus", f"train_rows test_rows {METRICS}"),
    "model_suite_training": ("model", f"train_rows test_rows {METRICS} pr_auc"),
    "stream_batch_ingest": (
        "batch_id event_no",
        "host rule_id target first_ts last_ts hit_count score severity status",
    ),
    "upload_analysis": (
        "log_file",
        """detected_format total_lines parsed_rows rejected_lines total_attacks success_pct
        attack_pct peak_score verdict""",
    ),
    "upload_audit_report": (
        "log_file",
        "verdict peak_score total_attacks block_commands report",
    ),
    "upload_ingest": ("line_id", f"log_file source {WEB_EVENT}"),
    "upload_scored_search": (
        "line_id",
        "log_file ip ts method decoded_url status label rule_ids ml_prob anomaly score presets",
    ),
    "upload_top_events": (
        "log_file place",
        "line_id ts ip method raw_url decoded_url status ua rule_ids label score",
    ),
    "url_threat_scan": (
        "url",
        "decoded_url rule_ids url_length query_length url_entropy ml_prob anomaly score severity",
    ),
    "weblog_batch_ingest": ("batch_id event_no", WEB_EVENT),
}
SHARES = f"probability ml_prob anomaly {METRICS} pr_auc {WEIGHTED}"
UPPER_BOUNDS = dict.fromkeys(SHARES.split(), 1) | {"score": 100, "peak_score": 100}


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.mark.parametrize("name", COLUMNS)
def test_output_has_expected_columns_unique_keys_and_bounded_values(results, name):
    key_columns, value_columns = (names.split() for names in COLUMNS[name])
    rows = results[name].result()
    assert rows and set(rows[0]) == {*key_columns, *value_columns}
    assert len({tuple(row[key] for key in key_columns) for row in rows}) == len(rows)
    for column in UPPER_BOUNDS.keys() & value_columns:
        assert all(0 <= row[column] <= UPPER_BOUNDS[column] for row in rows), column
    if "anomaly" in value_columns:
        assert all(
            row["anomaly"] > 0 for row in rows
        ), "the models should have been applied"


@pytest.mark.parametrize("name", ["boosted_attack_model", "logistic_attack_model"])
def test_standalone_model_auc_matches_suite_auc(results, name):
    test_rows = [row for row in results[name].result() if row["split"] == "test"]
    standalone_auc = brute_force.roc_auc(test_rows, "probability")
    assert standalone_auc > 0.8
    if "model_suite_training" in results:
        suite_aucs = {
            row["model"]: row["roc_auc"]
            for row in results["model_suite_training"].result()
        }
        assert standalone_auc == pytest.approx(suite_aucs[name.split("_")[0]], abs=1e-4)


@pytest.mark.parametrize("name", ["stream_batch_ingest"])
def test_posted_batches_open_both_web_and_endpoint_alerts(results, small_dir, name):
    batches = read_table_rows(small_dir, "ingest_batches")
    agent_batch_ids = {
        batch["batch_id"] for batch in batches if batch["route"] == "agent"
    }
    endpoint_alerts = [
        row for row in results[name].result() if row["batch_id"] in agent_batch_ids
    ]
    assert_same_rows(endpoint_alerts, brute_force.agent_alerts(batches))
    assert len(endpoint_alerts) < len(results[name].result())


@pytest.fixture(scope="module")
def analysis(spark, small_dir):
    lines = read_table(spark, small_dir, "log_lines")
    return uploads.analyze_lines(
        lines, archive_scoring_bundle(spark, small_dir)
    ).stored()


@pytest.mark.parametrize("name", ["upload_top_events"])
def test_top_events_match_analysis_documents(results, analysis, name):
    actual = results[name].result()
    documents = collect_rows(analysis.documents())
    expected = [
        {**document, **event}
        for document in documents
        for event in document["top_events"]
    ]
    assert_same_rows(
        actual, [{column: event[column] for column in actual[0]} for event in expected]
    )


@pytest.mark.parametrize("name", ["upload_scored_search"])
def test_search_covers_all_scored_requests(results, analysis, name):
    actual, expected = results[name].result(), []
    for row in collect_rows(analysis.requests):
        preset_matches = {
            "attacks": row["label"] != "benign",
            "critical": row["score"] >= 80,
            "high": 60 <= row["score"] < 80,
            "sqli": row["label"] == "sqli",
            "xss": row["label"] == "xss",
            "traversal": row["label"] == "path_traversal",
            "errors": row["status"] >= 400,
        }
        row["presets"] = [
            preset for preset, is_match in preset_matches.items() if is_match
        ]
        if any(
            "shop" in row[key].lower()
            for key in ("ip", "method", "raw_url", "decoded_url")
        ):
            expected.append({column: row[column] for column in actual[0]})
    assert_same_rows(actual, expected)
