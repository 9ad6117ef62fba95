"""Scoring of endpoint events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.scores import ALLOWLIST_REASON, severity_level
from logmoat.functions.text import equals_any
from logmoat.operators.endpoint_rules import with_rule_hits
from logmoat.operators.novelty import build_first_seen_baseline, with_novelty
from logmoat.operators.scoring import with_score
from logmoat.rules.allowlist import Allowlist, load_allowlist
from logmoat.rules.endpoint import EndpointRule

HEARTBEAT = "heartbeat"


def score_rule_hits(events: DataFrame) -> DataFrame:
    """Score events from their ``rule_hits`` and ``novel``, and add the first hit's ``rule_id``."""
    reasons = F.transform(
        "rule_hits", lambda hit: F.concat_ws(": ", hit["id"], hit["name"])
    )
    with_rule_id = events.withColumn("rule_id", F.get("rule_hits.id", 0))
    return with_score(with_rule_id, F.array_max("rule_hits.severity"), reasons)


def score_events(
    events: DataFrame, rules: Sequence[EndpointRule] | None = None
) -> DataFrame:
    """Score raw telemetry by rule hits and novelty, dropping duplicates and heartbeats."""
    matched = with_rule_hits(
        events.filter(F.col("action") != HEARTBEAT), rules, history=events
    )
    return score_rule_hits(with_novelty(matched, build_first_seen_baseline(events)))


def apply_allowlist(scored: DataFrame, allowlist: Allowlist | None = None) -> DataFrame:
    """Set the score to 0 for events from allowlisted processes.

    Adds an ``allowlisted`` flag and keeps the original score in ``score_before``.
    """
    is_allowlisted = F.col("allowlisted")
    processes = (allowlist or load_allowlist()).processes
    score = F.when(is_allowlisted, 0.0).otherwise(F.col("score"))
    return scored.withColumn(
        "allowlisted", equals_any(F.col("name"), processes)
    ).withColumns(
        {
            "score_before": F.col("score"),
            "score": score,
            "severity": severity_level(score),
            "reasons": F.when(is_allowlisted, F.lit([ALLOWLIST_REASON])).otherwise(
                F.col("reasons")
            ),
        }
    )
