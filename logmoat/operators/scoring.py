"""Scores, severities and reasons for web requests and endpoint events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.scores import score_reasons, severity_level, threat_score

# Severity assigned to any web rule hit in analysed logs and in externally posted records.
ANALYSIS_RULE_SEVERITY = 85
POSTED_RULE_SEVERITY = 70


def with_score(df: DataFrame, rule_severity: Column, rule_reasons: Column) -> DataFrame:
    """Add ``score``, ``severity`` and ``reasons``.

    ``rule_severity`` is null where no rule fired. The columns ``ml_prob``, ``anomaly`` and
    ``novel`` contribute to the score if present.
    """
    defaults = {"ml_prob": 0.0, "anomaly": 0.0, "novel": False}
    signals = [
        F.col(name) if name in df.columns else F.lit(value)
        for name, value in defaults.items()
    ]
    scored = df.withColumns(
        {
            "score": threat_score(rule_severity, *signals),
            "reasons": score_reasons(rule_reasons, *signals),
        }
    )
    return scored.withColumn("severity", severity_level(F.col("score")))


def score_requests(
    requests: DataFrame, rule_severity: int | Column = ANALYSIS_RULE_SEVERITY
) -> DataFrame:
    """Score requests from their ``rule_ids`` and model outputs, and add the first ``rule_id``.

    Pass the ``signature_severity`` column to weight each request by its matching signature.
    """
    with_rule_id = requests.withColumn("rule_id", F.get("rule_ids", 0))
    reasons = F.transform(
        "rule_ids", lambda rule_id: F.concat(rule_id, F.lit(": Rule "), rule_id)
    )
    return with_score(
        with_rule_id, F.when(F.array_size("rule_ids") > 0, rule_severity), reasons
    )


def with_shape_estimates(requests: DataFrame) -> DataFrame:
    """Estimate ``ml_prob`` from special characters and ``anomaly`` from length, without a model."""
    return requests.withColumns(
        {
            "ml_prob": F.least("special_chars", F.lit(10)) / 10,
            "anomaly": F.least("url_length", F.lit(100)) / 100,
        }
    )
