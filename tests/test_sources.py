"""Tests for source readers and parsers."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest

from logmoat.jobs.access_logs import write_reject_log
from logmoat.plans.access_logs import http_capture_parse
from logmoat.plans.endpoints import security_event_parse, watched_security_events
from logmoat.sources.access_log import parse_access_lines
from logmoat.sources.attack_record import read_attack_windows
from logmoat.sources.csv_log import parse_csv_lines
from logmoat.sources.http_captures import parse_captures, read_capture_files
from logmoat.sources.text_files import read_log_lines, scan_log_lines
from logmoat.sources.uploads import parse_uploads
from tests import brute_force
from tests.builders import make_access_line, at, make_df, log_lines, read_table_rows
from tests.comparison import assert_same_rows, collect_rows


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}" if i % 7 else "" for i in range(500)]
    (tmp_path / "a b+c.log").write_text("\r\n".join(lines))
    # The invalid UTF-8 byte is deliberate.
    (tmp_path / "z.log.gz").write_bytes(gzip.compress(b"caf\xff\n  last\n"))
    expected = log_lines(
        **{
            str(tmp_path / "a b+c.log"): lines,
            str(tmp_path / "z.log.gz"): ["caf\ufffd", "  last"],
        }
    )
    expected_with_ids = [
        {"line_id": line_id, **row} for line_id, row in enumerate(expected, start=1)
    ]
    assert_same_rows(read_log_lines(spark, tmp_path), expected_with_ids)

    scanned = collect_rows(scan_log_lines(spark, tmp_path))
    assert len({row.pop("line_id") for row in scanned}) == len(expected)
    assert_same_rows(
        scanned, [{"log_file": r["log_file"], "line": r["line"]} for r in expected]
    )


def test_missing_log_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.log"):
        read_log_lines(spark, [tmp_path, tmp_path / "absent.log"])


def test_access_log_parser_distinguishes_missing_and_empty_fields(spark):
    prefix = '2001:db8::1 - eve [10/Mar/2025:05:30:00 +0530] "GET /a"b'
    lines = [
        f'{prefix}" 200 -',
        f'{prefix} " 200 5 "" ""',
        f'{prefix} HTTP/2 x" 200 5x "r s" "u" more',
    ]
    parsed_df = parse_access_lines(make_df("log_lines", log_lines(log=lines)))
    fields = [
        (r["url"], r["proto"], r["bytes"], r["referrer"], r["ua"])
        for r in collect_rows(parsed_df)
    ]
    assert fields == [
        ('/a"b', "-", 0, "-", "-"),
        ('/a"b', "", 5, "", ""),
        ('/a"b', "HTTP/2 x", 0, "r s", "u"),
    ]
    assert {row["ts"] for row in collect_rows(parsed_df)} == {at(0)}


def test_csv_fields_round_trip(spark):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('a,"\\ é', k=6)) for _ in range(2)] for _ in range(300)
    ]
    records.append(['"' * 40_000, "," * 40_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["user_agent", "URI"], *records])
    parsed_df = parse_csv_lines(
        make_df("log_lines", log_lines(log=buffer.getvalue().splitlines()))
    )
    sorted_rows = collect_rows(
        parsed_df.filter("outcome = 'parsed'").orderBy("line_no")
    )
    assert [[row["ua"], row["url"]] for row in sorted_rows] == records


def test_malformed_quote_handling_matches_stdlib_csv(spark):
    lines = ['a"b""c,x', '"a"b""c,x', '"""a""",""b', '"a""""b"" ", "x"']
    parsed_df = parse_csv_lines(make_df("log_lines", log_lines(log=["url,ua", *lines])))
    sorted_rows = collect_rows(
        parsed_df.filter("outcome = 'parsed'").orderBy("line_no")
    )
    assert [[row["url"], row["ua"]] for row in sorted_rows] == list(csv.reader(lines))


def test_every_uploaded_line_gets_one_outcome(spark):
    files = {
        "csv": ["url,status", "/a,200", "/b,none", '{"url": "/c", "ip": "d"}', ""],
        "not_csv_after_all": ["url,status", make_access_line("/a,b")],
        "mixed": ['{"url": "/a"}', 'lb 1.2.3.4 "GET /b" 200', "# note", "noise"],
    }
    parsed = collect_rows(
        parse_uploads(make_df("log_lines", log_lines(**files))).orderBy("line_id")
    )
    outcomes = [
        row["line_format" if row["outcome"] == "parsed" else "outcome"]
        for row in parsed
    ]
    assert outcomes[:5] == ["skipped", "csv", "rejected", "rejected", "skipped"]
    assert outcomes[5:] == [
        "rejected",
        "standard",
        "json",
        "loose",
        "skipped",
        "rejected",
    ]


def test_captures_match_brute_force(spark, data_dir):
    expected = brute_force.captured_requests(read_table_rows(data_dir, "http_captures"))
    assert_same_rows(http_capture_parse(spark, data_dir), expected)


def test_capture_parsing_is_independent_of_file_splits(
    spark, awkward_dir, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    content = (
        "".join(row["content"] for row in read_table_rows(awkward_dir, "http_captures"))
        * 5
    )
    (tmp_path / "corpus.txt").write_bytes(content.encode())
    unsplit_df = make_df("http_captures", [{"label": "attack", "content": content}])
    split_df = read_capture_files(spark, tmp_path / "corpus.txt", "attack")
    expected = collect_rows(parse_captures(unsplit_df).drop("capture_id", "request_no"))
    assert_same_rows(
        parse_captures(split_df).drop("capture_id", "request_no"), expected
    )


def test_returns_latest_watched_events_per_poll(spark, data_dir):
    events = brute_force.security_events(read_table_rows(data_dir, "host_polls"))
    rank_by_poll, expected = Counter(), []
    for event in sorted(
        events, key=lambda event: (-event["ts"].timestamp(), event["item_no"])
    ):
        del event["attrs"]
        if event.pop("watched") and rank_by_poll[event["poll_id"]] < 2:
            rank_by_poll[event["poll_id"]] += 1
            expected.append({**event, "place": rank_by_poll[event["poll_id"]]})
    assert_same_rows(watched_security_events(spark, data_dir, limit=2), expected)


def test_security_events_match_brute_force(spark, data_dir):
    expected = brute_force.security_events(read_table_rows(data_dir, "host_polls"))
    assert_same_rows(security_event_parse(spark, data_dir), expected)


def test_attack_windows_are_numbered_in_file_order_and_parsed_as_utc(spark, tmp_path):
    (tmp_path / "runs.csv").write_text(
        "end_ts,attacker_ip,start_ts\n"
        "2025-03-10 00:01:00,1.1.1.1,2025-03-10T01:00:00+01:00\n"
        "later,0.0.0.0,\n"
    )
    rows = collect_rows(
        read_attack_windows(spark, tmp_path / "runs.csv").orderBy("window_id")
    )
    assert [list(row.values()) for row in rows] == [
        [1, "1.1.1.1", at(0), at(60), None],
        [2, "0.0.0.0", None, None, None],
    ]


def test_reject_log_includes_file_name_and_line_number(spark, tmp_path):
    lines_df = make_df(
        "log_lines", log_lines(log=[make_access_line(), "# note", "cut", "junk é"])
    )
    write_reject_log(lines_df, tmp_path / "trail")
    written = spark.read.text(str(tmp_path / "trail")).collect()
    assert sorted(row.value for row in written) == [
        "log\tLine 3: cut",
        "log\tLine 4: junk é",
    ]
