"""Test column functions against the Python standard library and handwritten test vectors."""

import ipaddress
import math
import random
import re
from collections import Counter
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from logmoat.functions import addresses, features, redaction, scores, text, times, urls
from logmoat.functions import json_values as js
from logmoat.functions.logic import floor_div
from logmoat.functions.patterns import (
    matches,
    get_pattern_error,
    extract_required_literals,
)
from logmoat.rules.web import load_signatures
from tests.builders import at
from tests.comparison import collect_rows


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            row["out"]
            for row in collect_rows(df.select(function(F.col("value")).alias("out")))
        ]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_outputs(function, expected, data_type="string"):
        assert dict(zip(expected, apply(function, expected, data_type))) == expected

    return assert_outputs


def generate_random_strings(tokens, count=1_500, longest=8):
    rng = random.Random(3)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest + 1))) for _ in range(count)
    ]


def test_url_decoding_matches_stdlib(check):
    tokens = "% %25 25 2B + %2e %C3 %a9 %ED %A0 %80 %F0 %9F %99 %82 %ff %c0 %z é 🙂 a -1".split()
    decoded, depths = {}, {}
    for url in generate_random_strings(tokens):
        layers = [url]
        for _ in range(3):
            layers.append(unquote_plus(layers[-1]))
        decoded[url], depths[url] = layers[-1], len(set(layers)) - 1
    check(urls.decode_url, decoded)
    check(urls.encoding_depth, depths)


def test_urls_split_into_path_and_query(check):
    expected = {
        "/a?b=1?c#d?e": ["/a", "b=1?c"],
        "/a#b?c": ["/a", ""],
        " \x01ht\ttp://host/p?q\n": ["/p", "q"],
        "//api///v1": ["///v1", ""],
        "javascript:go()": ["go()", ""],
        "http://[broken?x": ["", "x"],
        "": ["", ""],
    }
    check(lambda url: F.array(urls.url_path(url), urls.url_query(url)), expected)


def test_paths_are_normalized(check):
    expected = {
        "": "/",
        "///": "/",
        " /API//V1/É/ ": "/api/v1/é",
        "/Default.ASPX": "/",
        "/index.html/": "/index.html",
        "/docs/index.html": "/docs/index.html",
        "/a/\x00/b/\x7f/": "/a//b",
        "/a/../b": "/a/../b",
    }
    check(urls.normalize_path, expected)


def test_normalization_fast_path_matches_full_normalization(apply):
    tokens = "/ / /a /index .html /default.aspx ? # A é : . -".split()
    samples = generate_random_strings(
        [*tokens, " ", "\n", "\x7f"], 4_000, longest=5
    ) + ["/a" * 50_000]
    expected = apply(lambda url: urls.normalize_path(urls.url_path(url)), samples)
    assert apply(urls.normalized_url_path, samples) == expected


def test_only_ascii_characters_are_counted(check):
    samples = generate_random_strings(
        [*"aAZ09'\"<>;%()=-_É٣🙂", "\x00"], count=300, longest=20
    )
    char_classes = features.COUNTED_CHARACTERS.values()
    expected = {
        s: [sum(char in chars for char in s) for chars in char_classes] for s in samples
    }
    check(lambda url: F.array(*features.character_counts(url).values()), expected)


def test_entropy_counts_code_points(apply):
    samples = generate_random_strings([*"aAbé🙂🙃/\x00\n\r"], count=200, longest=30) + [
        "a" * 100_000 + "b"
    ]
    distributions = [
        [count / len(sample) for count in Counter(sample).values()]
        for sample in samples
    ]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert apply(features.entropy, samples) == pytest.approx(expected, abs=1e-12)
    assert apply(features.entropy, ["", "aaaaaaa"]) == [0.0, 0.0]


@pytest.mark.filterwarnings("ignore:Possible:FutureWarning")
def test_patterns_follow_python_ascii_regex_semantics(check):
    patterns = [signature.regex for signature in load_signatures()]
    patterns += [r"\Bnion\b", r"\bu?nion", r"[[&&]\b", r"{{(?P<the_sum>1|or){2}"]
    patterns += [r"(ls|)cat+", "Or"]
    tokens = "union UNION select é _ ; ls cat ' or Or 1 = ` {{ [ & <script > .. / K niKto".split()
    samples = generate_random_strings(
        [*tokens, " ", "\r", "\n", "\u0301", "\u2028", "\u212a", "\xa0"], 3_000
    )
    expected = {s: [bool(re.search(p, s, re.ASCII)) for p in patterns] for s in samples}
    check(
        lambda value: F.array(*[matches(value, pattern) for pattern in patterns]),
        expected,
    )


@pytest.mark.parametrize(
    "pattern, words",
    [
        (r"(?i)\bUnion\s+(all\s+)?select|--", ["--", "select"]),
        (r"=\s*(cat|whoami)", ["cat", "whoami"]),
        (r";\s*(cat|whoami)", [";"]),
        (r"colou?r", ["colo"]),
        (r"cat|\d+", []),
        (r"(?!admin)\w+", []),
        (r"\p{L}+word", []),
    ],
)
def test_required_literals_never_exclude_a_match(pattern, words):
    assert extract_required_literals(pattern) == words


def test_invalid_patterns_return_an_error_message(spark):
    assert "Unclosed group" in get_pattern_error(spark, "(open")
    assert get_pattern_error(spark, r"\${lookup") is None


def try_parse_address(candidate):
    try:
        return ipaddress.ip_address(candidate)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "networks",
    [addresses.INTERNAL_NETWORKS, ["172.0.0.0/9", "fe80::/10", "::/112"], []],
)
def test_network_membership_matches_stdlib(check, networks):
    rng = random.Random(5)
    octets = [
        "10",
        "172",
        "16",
        "31",
        "32",
        "192",
        "168",
        "127",
        "0",
        "255",
        "256",
        "01",
        "",
        "1 ",
    ]
    groups = [
        "",
        "",
        "0",
        "0",
        "0000",
        "1",
        "0001",
        "00001",
        "FE80",
        "febf",
        "g",
        "0.0.0.1",
    ]
    samples = [
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 4, 5])))
        for _ in range(1_500)
    ]
    samples += [
        ":".join(rng.choices(groups, k=rng.randrange(2, 10))) for _ in range(4_000)
    ]
    samples += ["::1", "0:0:0:0:0:0:0:1", "::0:0:0:0:0:0:1", "::0:0:0:0:0:0:0:1"]
    samples += ["::1%lo", "::0.0.0.1%lo", "::1%", "::", "1:2:3:4:5:6:7::", "10.0.0.1\n"]
    subnets = [ipaddress.ip_network(network) for network in networks]
    parsed = {sample: try_parse_address(sample) for sample in samples}
    expected = {
        s: ip is not None and any(ip in net for net in subnets)
        for s, ip in parsed.items()
    }
    check(lambda ip: addresses.in_networks(ip, networks), expected)
    check(
        addresses.is_address,
        {s: ip is not None and "%" not in s for s, ip in parsed.items()},
    )


def test_log_timestamps_require_timezone_and_valid_date(check):
    expected = {
        "10/Mar/2025:05:30:01 +0530": at(1),
        "2025-03-10T00:00:01.2345678Z": at(1.234567),
        "2025-03-09T17:01-07:00": at(60),
        "2025-03-10T01:00:00+0100": at(0),
        "2025-03-10T00:00:00": None,
        "2025-02-30T00:00:00Z": None,
        "30/Feb/2025:00:00:00 +0000": None,
        "10/Mar/2025:25:00:00 +0000": None,
        "now": None,
    }
    check(times.log_time, expected)
    check(
        times.utc_time,
        {"2025-03-10 00:00:05": at(5), "2025-03-10T01:00:05+01:00": at(5)},
    )


def test_json_must_be_exactly_one_value(check):
    expected = {
        ' {"a": 1} ': '{"a":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        '{"a": 1} x': None,
        '{"a": 1}, 2]': None,
        '{"a": 1}, 2': None,
        "{'a': 1}": None,
        "": None,
        None: None,
    }
    check(lambda value: F.to_json(js.parse_json_variant(value)), expected)
    check(
        js.string_list, {'["a", "1"]': ["a", "1"], '["a", 1]': [], '"a"': [], None: []}
    )


def test_secrets_are_masked_before_truncation(check):
    # These are dummy credentials for testing.
    expected = {
        "run --Password = one APIKEY:two": "run --Password=***REDACTED*** APIKEY=***REDACTED***",
        "run token=": "run token=",
        "é" * 500: "é" * 500,
        "é" * 494 + " key=three": "é" * 494 + " key=*...[TRUNCATED]",
    }
    check(
        lambda command: redaction.truncate_command(redaction.mask_secrets(command)),
        expected,
    )


def test_severity_lower_bounds_are_inclusive(check):
    expected = {
        19.9: "INFO",
        20.0: "LOW",
        40.0: "MEDIUM",
        60.0: "HIGH",
        80.0: "CRITICAL",
    }
    check(scores.severity_level, expected, "double")


def test_user_agent_class_prioritizes_tool_over_bot(check):
    expected = {
        "EMPTY_UA": "empty",
        "CURL bot": "tool",
        "Slurp": "bot",
        "ni\u212ato": "browser",
    }
    check(features.agent_class, expected)


def test_sizes_round_half_up_in_the_largest_unit(check):
    expected = {0: "0.00 B", 1_023: "1023.00 B", 1_152: "1.13 KB", 2**50: "1024.00 TB"}
    check(text.size_text, expected, "bigint")


def test_floor_division_is_exact(check):
    check(
        lambda n: floor_div(n, 7),
        {n: n // 7 for n in (-8, -7, -1, 0, 2**62 + 2)},
        "bigint",
    )
