"""Detection rules for endpoint telemetry."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.logic import all_of
from logmoat.functions.patterns import matches, get_pattern_error
from logmoat.functions.text import equals_any
from logmoat.rules.files import RuleError, read_rule_file, require_keys

DEFAULT_SEVERITY = 50

_PREDICATE_BUILDERS: dict[str, Callable[[Any], Column]] = {
    "action": lambda action: F.col("action") == action,
    "name_in": lambda names: equals_any(F.col("name"), names),
    "parent_name_in": lambda names: equals_any(F.col("parent_name"), names),
    "cmdline_regex": lambda regex: matches(F.col("cmdline"), regex),
    "exe_path_regex": lambda regex: matches(F.col("exe"), regex),
    "path_regex": lambda regex: matches(F.col("target"), regex)
    | matches(F.col("cmdline"), regex),
    "remote_port_in": lambda ports: F.col("remote_port").isin(list(ports)),
}


@dataclass(frozen=True)
class Burst:
    """At least ``count`` events of one action on a host within a trailing window of ``seconds``."""

    action: str
    count: int
    seconds: int


@dataclass(frozen=True)
class EndpointRule:
    """Predicates on a single event, optionally combined with a per-host burst threshold."""

    rule_id: str
    name: str
    severity: int
    mitre: str
    tests: Mapping[str, Any]
    burst: Burst | None = None

    def condition(self) -> Column:
        """Return whether an event matches all predicates, ignoring the burst threshold."""
        return all_of(
            _PREDICATE_BUILDERS[predicate](argument)
            for predicate, argument in self.tests.items()
        )


def load_endpoint_rules(path: str | None = None) -> list[EndpointRule]:
    """Load and validate a rule file (the built-in one by default), preserving rule order."""
    rules = [
        _parse_rule(entry)
        for entry in read_rule_file(path, "endpoint.toml").get("rules", ())
    ]
    if len({rule.rule_id for rule in rules}) < len(rules):
        raise RuleError(f"{path}: two rules have the same id")
    return rules


def _parse_rule(entry: dict) -> EndpointRule:
    require_keys(entry, "id", "when")
    predicates = dict(entry["when"])
    burst = None
    if "event" in predicates and "count_gte" in predicates:
        burst = Burst(
            predicates.pop("event"),
            predicates.pop("count_gte"),
            predicates.pop("within_seconds", 60),
        )
        if burst.count < 1 or burst.seconds < 1:
            raise RuleError(
                f"Rule {entry['id']}: a burst needs a positive count and duration"
            )
    for predicate, argument in predicates.items():
        # Ignoring a misspelt predicate would silently broaden the rule.
        if predicate not in _PREDICATE_BUILDERS:
            raise RuleError(
                f"Rule {entry['id']}: unknown or incomplete test {predicate!r}"
            )
        if predicate.endswith("_regex") and (
            error := get_pattern_error(SparkSession.active(), argument)
        ):
            raise RuleError(f"Rule {entry['id']}: invalid regex: {error}")
    return EndpointRule(
        rule_id=entry["id"],
        name=entry.get("name") or entry["id"],
        severity=entry.get("severity", DEFAULT_SEVERITY),
        mitre=entry.get("mitre", ""),
        tests=predicates,
        burst=burst,
    )
