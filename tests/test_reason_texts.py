"""Tests that score reasons from the lookup table match format_string output."""

import math

from pyspark.sql import functions as F

from logmoat.functions.logic import empty_array
from logmoat.functions.scores import ANOMALY_REASON, CLASSIFIER_REASON, score_reasons


def test_reason_lookup_matches_format_string_rounding(spark):
    values = [step / 10_000 for step in range(7_001, 10_101)]
    values += [
        math.nextafter(value, direction) for value in values for direction in (0, 2)
    ]
    values += [0.7, 1e300, math.inf, math.nan]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    score_col = F.col("x")
    reasons = score_reasons(empty_array(), score_col, score_col, F.lit(False))
    formatted = [
        F.format_string(reason, score_col)
        for reason in (CLASSIFIER_REASON, ANOMALY_REASON)
    ]
    actual, expected = zip(
        *df.select(reasons.alias("reasons"), F.array(*formatted)).collect()
    )
    assert actual == expected
    assert ANOMALY_REASON % 0.83 in str(reasons)
