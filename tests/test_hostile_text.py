"""Test that parsers handle adversarial input correctly, without truncation or excessive runtime."""

import random
import re
import time

from logmoat.functions import patterns
from logmoat.operators.cleaning import clean_requests
from logmoat.operators.site_rules import label_with_site_rules
from logmoat.sources.mixed_log import parse_mixed_lines
from logmoat.sources.security_events import parse_security_events
from tests.builders import make_df, log_lines

# Backtracking reference regex for the loose log format.
LOOSE_FORMAT = re.compile(
    r"(\b(?:\d{1,3}\.){3}\d{1,3}\b|[a-fA-F0-9:]{3,})\s+.*?"
    r'"([A-Z]{3,7})\s+(\S+)(?:\s+[A-Z0-9./]+)?"\s+(\d{3})',
    re.ASCII,
)


def parsed(lines):
    return (
        parse_mixed_lines(make_df("log_lines", log_lines(log=lines)))
        .orderBy("line_id")
        .collect()
    )


def test_rules_with_repeated_groups_match_very_long_urls(spark):
    regexes = [
        r"(?i)union(.|\n)*(select|$)",
        r"q=(?:un|ion|ab?)+END",
        r"q=(?:\p{L}|-)*STOP",
    ]
    rules = [
        {"rule_id": str(i), "label": "x", "regex": regex}
        for i, regex in enumerate(regexes)
    ]
    urls = [
        f"/?q=union{'a' * length}{suffix}"
        for length in (3, 100_000)
        for suffix in ("END", "STOP")
    ]
    urls.append("/" + "a" * 9_000)
    requests = clean_requests(make_df("web_requests", [{"url": url} for url in urls]))
    labelled = label_with_site_rules(requests, make_df("site_rules", rules)).orderBy(
        "request_id"
    )
    assert [row.rule_ids for row in labelled.collect()] == [
        ["0", "1"],
        ["0", "2"],
    ] * 2 + [[]]


def test_literal_extraction_returns_empty_without_syntax_parser(monkeypatch):
    monkeypatch.setattr(patterns, "regex_syntax", None)
    assert patterns.extract_required_literals("admin") == []


def test_large_malformed_lines_are_rejected_in_linear_time(spark):
    size = 2**20
    malformed_lines = [
        "a" * size + ' "GET /cut',
        '"GET /" 200' + "a" * size,
        "abc " * (size // 4) + '"GET /',
    ]
    malformed_lines += ['x"GET /" 200x ' + 'abc "GET ' * (size // 9)]
    parsed(["warm up"])
    start = time.monotonic()
    assert {row.outcome for row in parsed(malformed_lines)} == {"rejected"}
    assert time.monotonic() - start < 30


def test_linear_loose_parser_finds_leftmost_match(spark):
    rng = random.Random(3)
    tokens = [
        "1.2.3.4",
        "x1.2.3.45",
        "1.2.3.4567",
        "ab",
        "face::1",
        "zabc",
        " ",
        " ",
        " ",
        "\t",
    ]
    tokens += ['"GET /a" 200', '"PUT /b"c HTTP/1.1"  404 7', '"GET ', '"']
    lines = ["x" + "".join(rng.choices(tokens, k=9)) + "x" for _ in range(3_000)]
    for line, row in zip(lines, parsed(lines), strict=True):
        match = LOOSE_FORMAT.search(line)
        expected = (*match.groups()[:3], int(match[4])) if match else (None,) * 4
        assert (row.ip, row.method, row.url, row.status) == expected, line


def test_json_parser_validates_status_and_normalizes_nested_values(spark):
    statuses = {
        "404": 404,
        '"404"': 404,
        "404.0": None,
        "4e2": None,
        '"4e2"': None,
        "0.0": 200,
    }
    rows = parsed(
        [f'{{"status": {status}, "ua": {{"b": 1, "a": [2]}}}}' for status in statuses]
    )
    assert [row.status for row in rows] == list(statuses.values())
    assert rows[0].ua == '{"a":[2],"b":1}'


def test_event_xml_parser_rejects_wrapper_injection_and_joins_text_across_comments(
    spark,
):
    def make_event_xml(text):
        return f'<Event><System/><EventData><Data Name="b">{text}</Data></EventData></Event>'

    expected = {
        make_event_xml("p<!--c-->q"): "pq",
        make_event_xml("p<?note x?>q<![CDATA[<!--r-->]]>"): "pq<!--r-->",
        make_event_xml("p") + "</PolledEvents><broken": None,
        make_event_xml("p") + "<Seal>0</Seal></PolledEvents>": None,
        make_event_xml("p<!-- a -- b -->q"): None,
    }
    polls = make_df(
        "host_polls", [{"collector": "eventlog", "event_xml": xml} for xml in expected]
    )
    actual = {
        row.poll_id: row.attrs[0].value
        for row in parse_security_events(polls).collect()
    }
    assert [actual.get(poll_id) for poll_id in range(1, len(expected) + 1)] == list(
        expected.values()
    )
