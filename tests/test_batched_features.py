"""Features computed on Arrow batches exactly match those computed in the JVM."""

from logmoat.operators.request_features import (
    with_flags,
    with_request_features,
    with_shape_features,
)
from tests.comparison import get_physical_plan
from tests.test_functions import generate_random_strings


def test_single_pass_batched_features_match_jvm(spark):
    fragments = "UNION select ſleep benchmarK *leep <SCRIPT onload ../ ..\\ %2E%2e win.ini cat ID".split()
    fragments += [
        *";|_'\"<>()=-7é🙂İ \t\n\x0b\x0c\x00\x1c\x85\xa0",
        "&&",
        "whoami",
        "benchmarK",
    ]
    urls = [
        *generate_random_strings(fragments, 6_000, 5),
        ";\x0bcat",
        "benchmar*",
        "\x7fleep",
        "A" * 500,
        "A(" * 251,
    ]
    # Include synthetic invalid UTF-8 sequences.
    values = [None, b"\xffdrop\xff", b"\xe2A1(", b"\xf0;id", b"/" * 600 + b"union"]
    values += [url.encode() for url in urls]
    requests_df = spark.createDataFrame(
        [(value,) for value in values], "url binary"
    ).selectExpr(
        "url",
        "string(url) AS decoded_url",
        "'' AS query",
        "'GET' AS method",
        "200 AS status",
        "'curl' AS ua",
    )
    batched_df = with_request_features(requests_df).drop("decoded_url")
    jvm_df = with_shape_features(with_flags(requests_df)).drop("decoded_url")
    plan = get_physical_plan(batched_df)
    assert plan.count("+- ArrowEvalPython") == plan.count("counts_and_flags(") == 1
    assert batched_df.schema == jvm_df.schema
    assert batched_df.collect() == jvm_df.collect()
