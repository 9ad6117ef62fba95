"""Indexed URL rule matching returns the same verdicts as brute-force evaluation."""

from itertools import product

from logmoat.llm import queries, statements
from logmoat.llm.url_filter import (
    RULE_SCHEMA,
    find_candidate_rules,
    index_rules,
    apply_url_rules,
)
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import make_df

RULES = [
    *(tuple(rule.values()) for rule in queries.URL_RULES),
    ("block", "ads*.example.net", ""),
    ("block", "*", "/*track*/"),
    ("allow", "example.net", "/a+b(/é"),
    ("block", "example.net", "/*.gif"),
    ("allow", "example.net", "/*.gif"),
]
HOSTS = (
    "org",
    "WWW.Example.ORG",
    "notexample.org",
    "example.org.com",
    "example.org:80",
    "É.com",
)
HOSTS += ("example.net", "ads7.example.net", "a.ads.x.example.net", "exampleXnet", "")
PATHS = (
    "",
    "/",
    "/en/1",
    "/en/165.html?x=/es/",
    "/en/2",
    "/ES/",
    "/es/#a",
    "/fr/",
    "/de/\nx",
)
PATHS += (
    "/de",
    "?/de/",
    "/x/untracked/y",
    "/a+b(/éé",
    "/p/q.gif",
    "/go/http://example.org/es/",
)


def test_verdicts_match_brute_force(spark, as_if_large):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [None, "", "example.org/es/", "://", "http://a.com/de/" + "x/" * 20_000]
    urls += ["http://hot.example.com/de/1"] * 1_500
    pages_df = make_df(
        spark, "url string, host int, token string", [(url, 1, "own") for url in urls]
    )
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [*RULES, *RULES, ("unknown", "com", "/"), (None, None, None)],
    )
    verdicts = {url: brute_force.url_verdict(url, RULES) for url in set(urls)}
    expected = [{"url": url, "token": "own", **verdicts[url]} for url in urls]
    assert_same_rows(apply_url_rules(pages_df, rules_df), expected)


def test_candidate_rules_are_selected_by_rare_tokens_only(spark):
    sites = [f"s{i}.example.com" for i in range(2_000)]
    rules_df = make_df(
        spark, RULE_SCHEMA, [("block", site, "/articles/") for site in sites]
    )
    urls_df = make_df(
        spark, "host string, path string", [(s, "/articles/1") for s in sites[:500]]
    )
    assert find_candidate_rules(urls_df, index_rules(rules_df, urls_df)).count() == 500


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    pages_df = make_df(spark, "url string", [("http://a/b",)])
    rules_df = make_df(spark, RULE_SCHEMA, RULES)
    (row,) = collect_rows(apply_url_rules(pages_df, rules_df.limit(0), default="block"))
    assert (row["rule"], row["verdict"]) == (None, "block")
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = (
        connect_duckdb(medium_dir)
        .sql(statements.URL_VERDICTS)
        .to_arrow_table()
        .to_pylist()
    )
    assert {row["verdict"] for row in expected} == {"allow", "block"}
    assert_same_rows(queries.get_url_verdicts(spark, medium_dir), expected)
