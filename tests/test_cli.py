"""End-to-end CLI tests, from input files to output files."""

import ipaddress
import json

import pytest

from logmoat.cli import main
from logmoat.cli.traffic import REPORTS, REPORTS_BY_LABEL
from logmoat.sinks.store import Store
from logmoat.sinks.tables import ALERTS, TELEMETRY
from logmoat.sources.tables import table_path
from tests.builders import make_access_line, at, write_tables


@pytest.fixture
def run(spark, capsys):
    def invoke(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return invoke


@pytest.fixture
def log(tmp_path):
    lines = [
        make_access_line("/login", second=second, method="POST") for second in range(5)
    ]
    lines += [
        make_access_line("/.env", ip="198.18.0.2"),
        make_access_line(),
        make_access_line(),
        "# note",
        "junk",
    ]
    (tmp_path / "access.log").write_text("\n".join(lines) + "\n")
    return tmp_path / "access.log"


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("features")
    client_ips = ["198.18.0.1", "198.18.0.2", "10.0.0.1"]
    lines = [
        make_access_line(f"/page{i}", ip=ip) for ip in client_ips for i in range(3)
    ]
    lines.append(
        make_access_line(
            "/item?id=1'+or+1=1+union+select+name+from+users--", status=500
        )
    )
    (base_dir / "access.log").write_text("\n".join(lines))
    assert (
        main(
            [
                "features",
                str(base_dir / "access.log"),
                "--output",
                str(base_dir / "table"),
            ]
        )
        == 0
    )
    return base_dir / "table"


def test_features_writes_summary_and_rerun_overwrites_output(spark, run, log, tmp_path):
    output = tmp_path / "features"
    summary_path = tmp_path / "summary.json"
    run("features", log, "--output", output, "--summary", summary_path)
    summary = json.loads(summary_path.read_text())
    assert [
        summary[f"total_{name}"] for name in ("parsed_rows", "rejects", "attacks")
    ] == [7, 1, 6]
    assert summary["label_distribution"]["brute_force"] == 5
    assert (summary["input_path"], summary["output_path"]) == (str(log), str(output))

    ground_truth_path = tmp_path / "attacks.csv"
    ground_truth_path.write_text(
        "attacker_ip,start_ts,end_ts\n198.18.0.2,2025-03-10 00:00,2025-03-10 01:00\n"
    )
    assert "|  1|  5|  0|  1|" in run("check-labels", output, ground_truth_path)

    log.write_text(make_access_line("/later", second=100_000))
    run("features", log, "--output", output, "--summary", summary_path)
    assert [row.path for row in spark.read.parquet(str(output)).collect()] == ["/later"]
    assert json.loads(summary_path.read_text())["total_parsed_rows"] == 1


def test_missing_inputs_fail_before_anything_is_written(run, log, tmp_path):
    output = tmp_path / "features"
    assert "absent.log" in run(
        "features", tmp_path / "absent.log", "--output", output, status=1
    )
    rules_args = ("--rules", "absent.toml")
    assert "absent.toml" in run(
        "features", log, "--output", output, *rules_args, status=1
    )
    assert not output.exists()


def test_follow_mode_forwards_every_request(spark, run, log, tmp_path):
    run("features", log, "--follow", "--once", "--output", tmp_path / "live")
    assert spark.read.parquet(str(tmp_path / "live")).count() == 8


def test_logs_can_be_profiled_parsed_and_analysed(spark, run, log, tmp_path):
    assert "combined" in run("profile", log)
    run("parse", log, "--output", tmp_path / "parsed")
    assert (
        spark.read.parquet(str(tmp_path / "parsed" / "rejects")).first().entry
        == "Line 10: junk"
    )
    assert "MEDIUM" in run("analyze", log, "--output", tmp_path / "reports")
    report_names = {path.name for path in (tmp_path / "reports").iterdir()}
    assert report_names == {"analyses", "audits", "block_list", "replay"}


def test_reports_apply_traffic_filters(spark, run, features, tmp_path):
    def run_report(name, *filters):
        output = tmp_path / f"{name}-{len(filters)}"
        run("report", name, features, "--output", output, *filters)
        return spark.read.parquet(str(output)).collect()

    first_client_ip = int(ipaddress.ip_address("198.18.0.1"))
    write_tables(
        tmp_path,
        geo_ranges=[{"ip_from": 0, "ip_to": first_client_ip, "country": "Low"}],
    )
    country_args = (
        "--country",
        "Low",
        "--geo-ranges",
        table_path(tmp_path, "geo_ranges"),
    )
    assert run_report("kpis") == [(10, 1, 1, 3, 10.0)]
    assert run_report("kpis", "--perimeter") == [(7, 1, 1, 2, 14.3)]
    assert run_report("kpis", *country_args) == [(4, 1, 1, 1, 25.0)]
    assert [
        (row.benign, row.sqli) for row in run_report("hourly", "--label", "sqli")
    ] == [(0, 1)]
    assert "--geo-ranges" in run(
        "report", "kpis", features, "--country", "Low", status=1
    )


@pytest.mark.parametrize("name", [*REPORTS, *REPORTS_BY_LABEL])
def test_every_report_runs_on_a_feature_table(run, features, name):
    assert run("report", name, features).count("\n|") > 1


def test_feature_table_can_be_scored_and_searched(
    spark, run, features, trained, tmp_path
):
    scored_dir = tmp_path / "scored"
    score_output = run(
        "score", features, "--bundle", trained.bundle_path, "--output", scored_dir
    )
    assert "|WEB-SQLI-001|    1|" in score_output
    assert {path.name for path in scored_dir.iterdir()} == {
        "requests",
        "alerts",
        "evidence",
    }
    attack = (
        spark.read.parquet(str(scored_dir / "requests"))
        .filter("label = 'sqli'")
        .first()
    )
    assert attack.severity in ("HIGH", "CRITICAL")
    for preset in ("high", "critical"):
        search_output = run(
            "search", scored_dir / "requests", "USERS", "--preset", preset
        )
        assert ("union select" in search_output) == (attack.severity == preset.upper())
    assert "scored table" in run("search", features, "--preset", "critical", status=1)


def test_matrix_exports_balanced_training_table(spark, run, features, tmp_path):
    run("matrix", features, "--resample", "smote", "--output", tmp_path / "out")
    matrix_df = spark.read.parquet(str(tmp_path / "out" / "matrix"))
    assert dict(matrix_df.groupBy("y").count().collect()) == {0: 9, 1: 9}


def test_url_list_can_be_scanned(run, tmp_path):
    (tmp_path / "urls.txt").write_text("/.env\n\n/.env\n")
    assert "MEDIUM|    1" in run(
        "scan", tmp_path / "urls.txt", "--output", tmp_path / "scanned"
    )


def test_store_can_be_populated_and_queried(run, small_dir, log, tmp_path):
    store_args = ("--store", tmp_path / "store")
    for command in (
        ["import-alerts"],
        ["ingest"],
        ["feedback"],
        ["watch", "baselines"],
    ):
        run(*command, *store_args, "--data", small_dir)
    run("ingest-logs", log, *store_args)
    assert "/.env" in run(
        "events", *store_args, "--host", "uploaded-server", "--min-score", 50
    )
    assert "CRITICAL" in run("alerts", *store_args, "--status", "acknowledged")
    assert "active" in run("hosts", *store_args, "--since", "2025-03-01")
    assert "active" not in run("hosts", *store_args, "--since", "2025-04-01")


def read_outbox_messages(outbox):
    files = sorted(outbox.glob("delivery=*/*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_notify_sends_each_urgent_alert_once(run, tmp_path):
    store_args = ("--store", tmp_path / "store")
    outbox = tmp_path / "outbox"
    input_dir = write_tables(
        tmp_path, stored_alerts=[{"ts": at(second)} for second in (0, 1, 60)]
    )
    run("import-alerts", *store_args, "--data", input_dir)
    for _ in range(2):
        run("notify", *store_args, "--outbox", outbox)
        assert sorted(
            message["alert_id"] for message in read_outbox_messages(outbox)
        ) == [1, 3]


def test_watch_notify_does_not_resend_after_restart(run, small_dir, tmp_path):
    outbox = tmp_path / "outbox"
    watch_args = ("watch", "notify", "--store", tmp_path / "store", "--data", small_dir)
    run(*watch_args, "--outbox", outbox)
    sent_messages = read_outbox_messages(outbox)
    assert (
        len({message["alert_id"] for message in sent_messages})
        == len(sent_messages)
        > 0
    )
    run(*watch_args, "--outbox", outbox)
    assert read_outbox_messages(outbox) == sent_messages
    assert "does not take max_lateness" in run(
        *watch_args, "--max-lateness", "1 hour", status=1
    )


@pytest.mark.parametrize(
    "flags, expected", [([], []), (["--alerts"], [("EP-AUTH-001", 2)])]
)
def test_detect_raises_alerts_only_with_alerts_flag(
    spark, run, tmp_path, flags, expected
):
    # Six synthetic failed logon events.
    failed_logons_xml = "".join(
        "<Event><System><EventID>4625</EventID>"
        f'<TimeCreated SystemTime="{at(second):%Y-%m-%dT%H:%M:%SZ}"/></System></Event>'
        for second in range(6)
    )
    input_dir = write_tables(
        tmp_path, host_polls=[{"collector": "eventlog", "event_xml": failed_logons_xml}]
    )
    run("detect", "--store", tmp_path / "store", "--data", input_dir, *flags)
    store = Store(spark, tmp_path / "store")
    assert store.read(TELEMETRY).count() == 6
    assert store.read(ALERTS).select("rule_id", "hit_count").collect() == expected


def test_named_queries_are_listed_and_run(run, small_dir):
    assert "fleet_health" in run("queries")
    assert "total_hosts" in run("query", "platform_kpis", "--data", small_dir)


def test_query_options_can_be_set(run, small_dir):
    assert "--set report_time=" in run("queries", "fleet_health")
    query_args = ("query", "fleet_health", "--data", small_dir)
    assert "online" in run(*query_args)
    assert "online" not in run(*query_args, "--set", "report_time=2026-01-01")
    assert "no option 'colour'" in run(*query_args, "--set", "colour=red", status=1)
