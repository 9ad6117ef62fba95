"""Entropy computed on Arrow batches is bit-for-bit identical to the JVM result."""

from pyspark.sql import functions as F

from logmoat.functions.features import entropy
from logmoat.operators.cleaning import with_url_parts
from logmoat.operators.request_features import with_request_features
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.test_functions import generate_random_strings


def test_batched_entropy_matches_jvm(spark):
    texts = generate_random_strings(
        [*"aAb/%\x00\n\x7f"], 600, 60
    ) + generate_random_strings([*"abé🙂"], 200, 20)
    texts += ["", "a" * 500, "a" * 500 + "b", "ab" * 50_000]
    # Include a synthetic invalid UTF-8 sequence.
    values = [None, b"aa\xff\xff", *(text.encode() for text in texts), None]
    df = spark.createDataFrame([(value,) for value in values], "value binary")
    text = F.col("value").cast("string")
    batched_entropy, jvm_entropy = zip(
        *df.select(entropy(text, batched=True), entropy(text)).collect()
    )
    assert batched_entropy == jvm_entropy


def test_request_features_use_batched_character_counts(spark):
    features_df = with_request_features(
        with_url_parts(make_df("web_requests", [{"url": "/a/b"}]))
    )
    assert "repeat_counts" in get_physical_plan(features_df)
    assert features_df.first().url_entropy == 1.5
