"""Tests for request labels, windows, scores and approximate aggregates against known results."""

import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logmoat.operators.alerts import sessionize_alerts
from logmoat.operators.cleaning import clean_requests
from logmoat.operators.client_windows import WINDOW_FEATURES, with_window_features
from logmoat.operators.ground_truth import (
    attach_ground_truth,
    match_timestamps_to_windows,
    with_ground_truth,
)
from logmoat.operators.labelling import label_requests, detect_sliding_login_bursts
from logmoat.operators.scoring import score_requests
from logmoat.operators.search import search_requests, select_traffic
from logmoat.plans.sql import statement
from logmoat.plans.traffic import approx_distinct_clients, approx_feature_quantiles
from logmoat.reports.log_files import sample_lines
from logmoat.reports.traffic import estimate_distinct
from tests.builders import at, make_df, log_lines
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)


def make_clean_requests(rows):
    return clean_requests(make_df("web_requests", rows))


def column(df, name):
    return [row[name] for row in collect_rows(df.orderBy("request_id"))]


def make_login_requests(*seconds, url="/login"):
    return [{"method": "POST", "url": url, "ts": at(second)} for second in seconds]


def test_labels_each_attack_type(spark):
    expected = {
        "/find?q=union+station": "benign",
        "/item?id=1%2527%2520or%25201=1": "sqli",
        "/get?file=%2e%2e%2fsecret": "path_traversal",
        "/say?text=%3CScript%3E": "xss",
        "/ping?host=a;+cat+../../etc/passwd": "cmd_injection",
        "/.git/config": "sensitive_probe",
    }
    labelled_df = label_requests(
        make_clean_requests([{"url": url} for url in expected] + [{"ua": "Nikto/2"}])
    )
    assert column(labelled_df, "label") == [*expected.values(), "scanner"]
    assert column(labelled_df, "rule_ids")[4] == ["WEB-CMD-001", "WEB-TRAV-001"]


def test_login_burst_overrides_signature_labels_and_excludes_other_requests(spark):
    rows = (
        make_login_requests(0, 1, 2, 59)
        + make_login_requests(3, url="/login?x=--")
        + make_login_requests(4, url="/cart")
    )
    labelled_df = label_requests(make_clean_requests(rows))
    assert column(labelled_df, "label") == ["brute_force"] * 5 + ["benign"]
    assert column(labelled_df, "rule_ids")[4] == ["WEB-SQLI-001", "BEH-AUTH-BF"]


def test_only_sliding_window_detects_burst_across_minute_boundary(spark):
    requests_df = make_clean_requests(
        make_login_requests(57, 58, 59, 59, 59, 60, 61, 62, 118)
    )
    assert set(column(label_requests(requests_df), "label")) == {"benign"}
    bursts_df = detect_sliding_login_bursts(requests_df)
    assert column(bursts_df, "posts_in_window") == [5, 6, 5]
    assert not any(column(bursts_df, "caught_by_minute"))


def test_windows_include_tied_timestamps_and_exclude_lower_bound(spark):
    rows = [
        {"ts": at(0), "url": "/a", "status": 404},
        {"ts": at(100), "url": "/b", "status": 403},
        {"ts": at(100), "url": "/B/"},
        {"ts": at(300), "url": "/c"},
        {"ts": at(150), "ip": "198.18.0.2"},
        {"ts": None},
    ]
    features_df = (
        with_window_features(make_clean_requests(rows))
        .orderBy("request_id")
        .select(*WINDOW_FEATURES)
    )
    tied_features = [3, 1 / 3, 2 / 3, 100 / 3, statistics.stdev([0, 100, 0]), 2, 2 / 3]
    assert [list(row) for row in features_df.collect()] == [
        [0, 1, 1, 1, 0, 0, 2, 2],
        pytest.approx([100, *tied_features]),
        pytest.approx([0, *tied_features]),
        pytest.approx([200, 3, 0, 1 / 3, 100, 100, 1, 1 / 3]),
        [0, 1, 0, 0, 0, 0, 1, 1],
        [None] * 8,
    ]


def test_gap_stddev_is_zero_for_evenly_spaced_requests_after_long_gap(spark):
    rows = [{"ts": at(-1.7e9)}] + [{"ts": at(step * 10.000001)} for step in range(40)]
    assert (
        column(with_window_features(make_clean_requests(rows)), "win_gap_std")[-1] == 0
    )


def test_last_recorded_attack_window_takes_precedence(spark):
    windows = [
        {
            "attacker_ip": "198.18.0.1",
            "start_ts": at(start),
            "end_ts": at(end),
            "attack_type": attack_type,
        }
        for start, end, attack_type in [
            (10, 900, "sqli"),
            (0, 300, None),
            (900, 0, "reversed"),
        ]
    ]
    requests_df = make_clean_requests(
        [{"ts": at(second)} for second in (0, 300, 301, 900, 901)]
    )
    ground_truth_df = with_ground_truth(requests_df, make_df("attack_windows", windows))
    assert column(ground_truth_df, "ground_truth") == [
        "attack",
        "attack",
        "sqli",
        "sqli",
        "benign",
    ]


def test_range_join_matches_any_window_length_without_partitioning_by_ip_alone(
    spark, as_if_large
):
    rng = random.Random(1)
    epoch_offset = -int(at(0).timestamp())
    starts = [
        base + rng.randint(-(10**7), 10**7)
        for base in (0, epoch_offset)
        for _ in range(30)
    ]
    intervals = [(start, start + int(10 ** rng.uniform(0, 11))) for start in starts]
    intervals.sort(key=lambda interval: interval[0] - interval[1])
    seconds = sorted(
        {
            bound + delta
            for interval in intervals
            for bound in interval
            for delta in (-1, 0, 1)
        }
    )
    windows = [
        {"attacker_ip": "198.18.0.1", "start_ts": at(start), "end_ts": at(end)}
        for start, end in intervals
    ]
    requests_df = make_clean_requests([{"ts": at(second)} for second in seconds])
    matched_df = match_timestamps_to_windows(
        requests_df, make_df("attack_windows", windows)
    )
    assert not re.search(
        r"hashpartitioning\(ip#\d+, \d+\)", get_physical_plan(matched_df)
    )
    assert column(attach_ground_truth(requests_df, matched_df), "window_id") == [
        max(
            (
                window_id
                for window_id, (start, end) in enumerate(intervals, 1)
                if start <= second <= end
            ),
            default=None,
        )
        for second in seconds
    ]


def test_gap_of_exactly_ten_minutes_extends_alert_session(spark):
    hits_df = make_df(
        "stored_alerts", [{"ts": at(second)} for second in (1_200.000001, 600, 0)]
    )
    alerts_df = sessionize_alerts(hits_df, ["alert_id"]).orderBy("first_ts")
    assert [(row.alert_id, row.hit_count) for row in alerts_df.collect()] == [
        (3, 2),
        (1, 1),
    ]


def test_scored_requests_can_be_searched_by_severity(spark):
    labelled_df = label_requests(
        make_clean_requests([{"url": "/É/.env"}, {"url": "/é?x=`id`"}, {"url": "/é"}])
    )
    predictions_df = labelled_df.withColumn("ml_prob", F.lit(1.0))
    scored_df = score_requests(
        predictions_df, rule_severity=F.col("signature_severity")
    )
    assert column(scored_df, "score") == [74.0, 86.0, 25.0]
    assert column(search_requests(scored_df, "É", "high"), "request_id") == [1]
    assert column(select_traffic(scored_df, labels=["benign"]), "request_id") == [3]
    with pytest.raises(ValueError, match="Unknown preset"):
        search_requests(labelled_df, preset="critical")


def test_line_sampling_is_uniform_and_deterministic(spark):
    files = {f"log{i}": ["same"] * 20 + [" \t"] for i in range(300)}
    lines_df = make_df("log_lines", log_lines(short=["# a", "", "b"], **files))
    sampled_rows = collect_rows(sample_lines(lines_df).orderBy("log_file", "slot"))
    assert [(row["slot"], row["line_no"]) for row in sampled_rows[3_000:]] == [
        (1, 1),
        (2, 3),
    ]
    sample_counts = Counter(row["line_no"] for row in sampled_rows[:3_000])
    assert set(sample_counts) == set(range(1, 21))
    assert all(110 < count < 190 for count in sample_counts.values())
    assert_same_rows(sample_lines(lines_df.repartition(5)), sampled_rows)
    assert (
        collect_rows(sample_lines(lines_df, seed=1).orderBy("log_file", "slot"))
        != sampled_rows
    )


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        f"""SELECT grain, to_timestamp(min(epoch(ts)::bigint // size) * size) AS period_start,
            count(*) AS requests, count(DISTINCT ip) AS unique_ips,
            count(DISTINCT path) AS unique_paths
        FROM ({statement("normalized_requests")}),
            (VALUES ('hour', 3600), ('day', 86400), ('all', 86400)) AS grains(grain, size)
        WHERE ts IS NOT NULL
        GROUP BY grain, size, if(grain = 'all', 0, floor(epoch(ts) / size))"""
    )
    estimates_df = approx_distinct_clients(spark, awkward_dir)
    assert_same_rows(estimates_df, expected.to_arrow_table().to_pylist())


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    requests_df = spark.range(200_000).selectExpr(
        "timestamp_seconds(id % 7200) AS ts",
        "string(id) AS ip",
        "string(id % 50000) AS path",
    )
    baseline, with_duplicates = (
        estimate_distinct(df).filter("grain = 'all'").first()
        for df in (requests_df, requests_df.union(requests_df).repartition(3))
    )
    assert (
        baseline.unique_ips
        == with_duplicates.unique_ips
        == pytest.approx(200_000, rel=0.03)
    )
    assert (
        baseline.unique_paths
        == with_duplicates.unique_paths
        == pytest.approx(50_000, rel=0.03)
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium_dir):
    reference = connect_duckdb(medium_dir).sql(
        f"""SELECT label, {{url_entropy: list_sort(list(url_entropy)),
            url_length: list_sort(list(url_length))}}
        FROM ({statement("request_labels")}) JOIN ({statement("url_shape_features")})
        USING (request_id) GROUP BY label"""
    )
    sorted_values = dict(reference.fetchall())
    estimates = approx_feature_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 2 * len(sorted_values)
    for row in estimates:
        values = sorted_values[row.label][row.feature]
        assert row.requests == len(values)
        assert [row.min_value, row.max_value] == pytest.approx([values[0], values[-1]])
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            lower_bound = values[
                max(math.floor((quantile - 0.01) * len(values)) - 1, 0)
            ]
            upper_bound = values[
                min(math.ceil((quantile + 0.01) * len(values)), len(values) - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
