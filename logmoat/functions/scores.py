"""The explainable 0-100 threat score and its severity levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.logic import (
    all_matching_cases,
    literal_array,
    first_matching_case,
)
from logmoat.functions.text import or_default

# Weights of the score's components.
RULE_WEIGHT = 0.6
CLASSIFIER_POINTS = 25.0
ANOMALY_POINTS = 10.0
NOVELTY_POINTS = 5.0
AGREEMENT_POINTS = 10.0
# A model output at or above this threshold counts as a standalone finding.
MODEL_ALERT_THRESHOLD = 0.7

# Minimum score for each severity level.
SEVERITY_THRESHOLDS = {"CRITICAL": 80, "HIGH": 60, "MEDIUM": 40, "LOW": 20}

# Explanations shown to analysts.
CLASSIFIER_REASON = "ML Classifier high attack probability (%.2f)"
ANOMALY_REASON = "Unsupervised statistical outlier (%.2f)"
NOVELTY_REASON = "Novel activity: first time seen on this endpoint"
AGREEMENT_REASON = (
    "Convergence bonus: Rule signature and ML prediction independently agree"
)
ROUTINE_REASON = "Routine benign activity"
ALLOWLIST_REASON = "Silenced because the program is trusted"


def threat_score(
    rule_severity: Column, ml_prob: Column, anomaly: Column, novel: Column
) -> Column:
    """Combine all signals into one score. ``rule_severity`` is null where no rule fired."""
    has_agreement = rule_severity.isNotNull() & (ml_prob >= MODEL_ALERT_THRESHOLD)
    raw_score = (
        or_default(rule_severity * RULE_WEIGHT, 0.0)
        + ml_prob * CLASSIFIER_POINTS
        + anomaly * ANOMALY_POINTS
        + or_default(F.when(novel, NOVELTY_POINTS), 0.0)
        + or_default(F.when(has_agreement, AGREEMENT_POINTS), 0.0)
    )
    return F.round(F.least(F.greatest(raw_score, F.lit(0.0)), F.lit(100.0)), 1)


def score_reasons(
    rule_reasons: Column, ml_prob: Column, anomaly: Column, novel: Column
) -> Column:
    """Return the reasons for a row's score: the rules that fired, then the other signals."""
    is_confident = ml_prob >= MODEL_ALERT_THRESHOLD
    is_outlier = anomaly >= MODEL_ALERT_THRESHOLD
    has_rule_hit = F.array_size(rule_reasons) > 0
    cases = [
        (is_confident, _format_reason(CLASSIFIER_REASON, ml_prob)),
        (is_outlier, _format_reason(ANOMALY_REASON, anomaly)),
        (novel, NOVELTY_REASON),
        (has_rule_hit & is_confident, AGREEMENT_REASON),
        (~(has_rule_hit | is_confident | is_outlier | novel), ROUTINE_REASON),
    ]
    return F.concat(rule_reasons, all_matching_cases(cases))


def _format_reason(template: str, value: Column) -> Column:
    """Format a reason template with ``value`` to two decimal places.

    Java's formatter is slow, and values from 0 to 1 produce only 101 distinct strings, so those
    are precomputed. Only out-of-range values and those near a rounding tie use the formatter.
    """
    lookup_table = literal_array(
        [template % (step / 100) for step in range(101)], "string"
    )
    index = F.rint(value * 100)
    can_use_lookup = value.between(0, 1) & (F.abs(value * 100 - index) < 0.499)
    precomputed = F.when(can_use_lookup, F.get(lookup_table, index.cast("int")))
    return F.coalesce(precomputed, F.format_string(template, value))


def severity_level(score: Column, lowest: str = "INFO") -> Column:
    """Map a score to its severity level, using ``lowest`` for scores below LOW."""
    return first_matching_case(
        [
            (score >= threshold, level)
            for level, threshold in SEVERITY_THRESHOLDS.items()
        ],
        lowest,
    )
