"""Request labelling with a site-specific signature table of any size.

The first rules are compiled into the query plan, which is fastest per row. A plan with thousands
of rules would take minutes to compile, so the rest are passed as array literals, in chunks that
are each evaluated by a single expression.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import all_matching_cases, literal_array, number_array
from logmoat.functions.patterns import (
    to_java_pattern,
    has_repeated_group,
    extract_required_literals,
)
from logmoat.functions.text import null_if_empty, or_default
from logmoat.operators.labelling import BENIGN
from logmoat.primitives.columns import compute_once
from logmoat.rules.web import DEFAULT_TARGET, SEARCHABLE_FIELDS, Signature

COMPILED_RULES = 64

_CHUNK_RULES = 2_000
_RULE_TYPE = "struct<rank: int, words: array<string>, pattern: string>"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedRules:
    """Usable rules in order of precedence and errors for the rest, both keyed by ``rule_no``."""

    usable: dict[int, Signature]
    problems: dict[int, str]


def validate_site_rules(rules: DataFrame) -> ValidatedRules:
    """Validate every rule before any request is scanned, and log those that can never match."""
    result = ValidatedRules({}, {})
    for row in sorted(
        rules.toLocalIterator(), key=lambda row: (-(row.severity or 0), row.rule_no)
    ):
        target = DEFAULT_TARGET if row.target is None else row.target
        severity = row.severity or 0
        signature = Signature(
            row.rule_id, row.label, row.regex, severity, target, mitre=row.mitre
        )
        if error := signature.problem(rules.sparkSession):
            logger.warning(
                "Site rule %s (%s) is unusable: %s", row.rule_no, row.rule_id, error
            )
            result.problems[row.rule_no] = error
        else:
            result.usable[row.rule_no] = signature
    return result


def with_matching_ranks(
    requests: DataFrame, signatures: Sequence[Signature]
) -> DataFrame:
    """Add ``ranks``: the sorted zero-based indices of all signatures that a request matches."""
    compiled = []
    rules_by_target = {target: [] for target in SEARCHABLE_FIELDS}
    for rank, rule in enumerate(signatures):
        if rank < COMPILED_RULES or has_repeated_group(rule.regex):
            compiled.append((rule.condition(), rank))
        else:
            words = extract_required_literals(rule.regex) or [""]
            pattern = to_java_pattern(rule.regex)
            rules_by_target[rule.target].append(
                {"rank": rank, "words": words, "pattern": pattern}
            )
    chunk_ranks = [
        _match_rule_chunk(or_default(target, ""), chunk)
        for target, rules in rules_by_target.items()
        for chunk in batched(rules, _CHUNK_RULES)
    ]
    ranks = F.sort_array(F.concat(all_matching_cases(compiled, "int"), *chunk_ranks))
    return compute_once(requests, "ranks", ranks)


def _match_rule_chunk(text: Column, rules: Sequence[dict]) -> Column:
    def get_matching_ranks(variants: Column) -> Column:
        def is_match(rule: Column) -> Column:
            has_word = F.exists(
                rule["words"], lambda word: variants["lowered"].contains(word)
            )
            return has_word & F.regexp_like(variants["text"], rule["pattern"])

        return F.filter(literal_array(rules, _RULE_TYPE), is_match)["rank"]

    precomputed_text = F.array(
        F.struct(text.alias("text"), F.lower(text).alias("lowered"))
    )
    return F.flatten(F.transform(precomputed_text, get_matching_ranks))


def label_with_site_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``label``, ``severity`` and ``rule_ids`` to cleaned requests using a rule table."""
    signatures = list(validate_site_rules(rules).usable.values())

    def get_rule_field(field: str, data_type: str, rank: Column) -> Column:
        return F.get(
            literal_array([getattr(rule, field) for rule in signatures], data_type),
            rank,
        )

    first_rank = F.get("ranks", 0)
    label_columns = {
        "label": or_default(get_rule_field("label", "string", first_rank), BENIGN),
        "severity": or_default(get_rule_field("severity", "int", first_rank), 0),
        "rule_ids": F.transform(
            "ranks", lambda rank: get_rule_field("rule_id", "string", rank)
        ),
    }
    return (
        with_matching_ranks(requests, signatures)
        .withColumns(label_columns)
        .drop("ranks")
    )


def summarize_site_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate hits, label-deciding hits, distinct clients and first/last hit time per rule."""
    usable_rules = validate_site_rules(rules).usable
    hits = (
        with_matching_ranks(requests, list(usable_rules.values()))
        .select("ip", "ts", F.posexplode("ranks").alias("place", "rank"))
        .groupBy(F.get(number_array(usable_rules), F.col("rank")).alias("rule_no"))
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("place") == 0).alias("deciding_hits"),
            F.count_distinct("ip").alias("clients"),
            F.min("ts").alias("first_hit"),
            F.max("ts").alias("last_hit"),
        )
    )
    display_name = F.coalesce(null_if_empty("name"), "rule_id").alias("display_name")
    return (
        rules.select("rule_no", "rule_id", display_name, "mitre")
        .join(hits, "rule_no", "left")
        .fillna(0, ["hits", "deciding_hits", "clients"])
    )
