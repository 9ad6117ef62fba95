"""Tests for loading, validating and applying rules from files and tables."""

import json

import pytest

from logmoat.jobs import uploads
from logmoat.operators.cleaning import clean_requests
from logmoat.operators.endpoint_rules import with_rule_hits
from logmoat.operators.endpoint_scores import apply_allowlist, score_events
from logmoat.operators.labelling import apply_signatures
from logmoat.operators.noise import drop_noise
from logmoat.operators.site_rules import validate_site_rules, label_with_site_rules
from logmoat.rules.allowlist import load_allowlist
from logmoat.rules.endpoint import load_endpoint_rules
from logmoat.rules.files import RuleError
from logmoat.rules.web import load_signatures
from logmoat.sources.tables import read_table
from tests.builders import make_access_line, at, make_df, log_lines


@pytest.fixture
def rule_file(spark, tmp_path):
    def write(**content):
        (tmp_path / "rules.json").write_text(json.dumps(content))
        return str(tmp_path / "rules.json")

    return write


def test_signatures_from_yaml_rank_by_severity(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "web.yaml").write_text(
        "rules:\n"
        "  - {id: LOW, label: nosy, severity: 1, regex: admin}\n"
        "  - {id: HIGH, label: robot, severity: 9, target: ua, regex: '(?i)^browser'}\n"
    )
    requests_df = clean_requests(make_df("web_requests", [{"url": "/%61dmin"}]))
    row = apply_signatures(requests_df, load_signatures(tmp_path / "web.yaml")).first()
    assert (row.label, row.rule_ids, row.signature_severity) == (
        "robot",
        ["HIGH", "LOW"],
        9,
    )


def test_requests_are_benign_without_signatures(rule_file):
    requests_df = clean_requests(make_df("web_requests", [{"url": "/.env"}]))
    row = apply_signatures(requests_df, load_signatures(rule_file(rules=[]))).first()
    assert (row.label, row.rule_ids) == ("benign", [])


@pytest.mark.parametrize(
    "load, rule, complaint",
    [
        (load_signatures, {"id": "A", "label": "a", "regex": "("}, "invalid regex"),
        (
            load_signatures,
            {"id": "A", "label": "a", "regex": "a", "target": "body"},
            "target",
        ),
        (load_signatures, {"id": "A", "regex": "a"}, "lacks: label"),
        (load_endpoint_rules, {"id": "A", "when": {"nmae_in": ["a"]}}, "nmae_in"),
        (
            load_endpoint_rules,
            {"id": "A", "when": {"cmdline_regex": "["}},
            "invalid regex",
        ),
        (
            load_endpoint_rules,
            {"id": "A", "when": {"event": "a", "count_gte": 0}},
            "positive",
        ),
    ],
)
def test_invalid_rules_are_rejected(rule_file, load, rule, complaint):
    with pytest.raises(RuleError, match=complaint):
        load(rule_file(rules=[rule]))


def test_invalid_site_rules_are_reported(spark, awkward_dir, caplog):
    validation = validate_site_rules(read_table(spark, awkward_dir, "site_rules"))
    assert list(validation.usable) == [1, 2, 7, 8, 3, 6]
    assert (
        "invalid regex" in validation.problems[4] and "cookie" in validation.problems[5]
    )
    assert "S-3" in caplog.text


def test_thousands_of_site_rules_are_all_evaluated(spark):
    rules = [
        {
            "rule_id": f"R{i}",
            "label": f"l{i}",
            "severity": 1,
            "regex": rf"(?i)\bword{i}\b",
        }
        for i in range(5_001)
    ]
    rules += [
        {"rule_id": "NO-WORD", "label": "last", "target": "referrer", "regex": "^$"}
    ]
    requests = [
        {"url": "/WORD5000/word3/word2100"},
        {"url": "/word50000", "referrer": "x"},
    ]
    cleaned_df = clean_requests(make_df("web_requests", requests))
    labelled_df = label_with_site_rules(
        cleaned_df, make_df("site_rules", rules)
    ).orderBy("request_id")
    assert labelled_df.select("label", "severity", "rule_ids").collect() == [
        ("l3", 1, ["R3", "R2100", "R5000", "NO-WORD"]),
        ("benign", 0, []),
    ]


def test_audit_report_includes_mitre_technique_of_custom_rule(rule_file, tmp_path):
    rule = {
        "id": "A",
        "name": "Web shell",
        "label": "shell",
        "regex": "c99",
        "mitre": "T1505.003",
    }
    lines_df = make_df("log_lines", log_lines(log=[make_access_line("/c99.php")]))
    analysis = uploads.analyze_lines(
        lines_df, signatures=load_signatures(rule_file(rules=[rule]))
    )
    report = (
        uploads.write_audit_reports(analysis.stored(), tmp_path / "audits")
        .first()
        .report
    )
    assert "| shell | 1 | T1505.003 | Web shell |" in report


def test_burst_condition_combines_with_other_conditions(rule_file):
    burst = {"event": "logon_failed", "count_gte": 2, "within_seconds": 5}
    rules = [
        {"id": "ANY", "when": burst},
        {"id": "GOT-IN", "when": {**burst, "action": "logon"}},
    ]
    timeline = [
        (4, "logon_failed"),
        (6, "logon_failed"),
        (9, "logon"),
        (9.000001, "logon"),
    ]
    df = make_df(
        "agent_events",
        [{"ts": at(second), "action": action} for second, action in timeline],
    )
    hits_df = with_rule_hits(df, load_endpoint_rules(rule_file(rules=rules))).orderBy(
        "event_id"
    )
    assert [row.rule_ids for row in hits_df.collect()] == [
        [],
        ["ANY"],
        ["ANY", "GOT-IN"],
        [],
    ]


def test_allowlist_file_controls_suppression(rule_file):
    path = rule_file(
        private_subnets=["198.18.0.0/31"],
        allowed_crawlers=[{"ua_regex": "^Monitor"}],
        trusted_url_patterns=["^/health$"],
        trusted_processes=["backup.exe"],
    )
    requests = [
        {"ip": "198.18.0.1"},
        {"ip": "10.0.0.1", "ua": "Monitor/1"},
        {"ip": "10.0.0.1", "url": "/health"},
        {"ip": "10.0.0.1", "ua": "Googlebot"},
    ]
    filtered_df = drop_noise(make_df("web_requests", requests), load_allowlist(path))
    assert [row.request_id for row in filtered_df.collect()] == [4]

    events = [
        {"action": "file_churn", "name": name} for name in ("BACKUP.exe", "git.exe")
    ]
    scored_df = apply_allowlist(
        score_events(make_df("agent_events", events)), load_allowlist(path)
    )
    assert {row.name: row.score for row in scored_df.collect()} == {
        "BACKUP.exe": 0,
        "git.exe": 54,
    }
