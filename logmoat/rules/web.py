"""Web attack signatures."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logmoat.functions.patterns import matches, get_pattern_error
from logmoat.functions.text import or_default
from logmoat.rules.files import RuleError, read_rule_file, require_keys

DEFAULT_TARGET = "decoded_url"
SEARCHABLE_FIELDS = (
    DEFAULT_TARGET,
    "raw_url",
    "path",
    "query",
    "method",
    "referrer",
    "ua",
)


@dataclass(frozen=True)
class Signature:
    """A regex applied to one request field, and the label assigned to matching requests."""

    rule_id: str
    label: str
    regex: str
    severity: int = 0
    target: str = DEFAULT_TARGET
    name: str | None = None
    mitre: str | None = None
    owasp: str | None = None

    def condition(self) -> Column:
        """Return whether a request matches, treating a null field as an empty string."""
        return matches(or_default(F.col(self.target), ""), self.regex)

    def problem(self, spark: SparkSession) -> str | None:
        """Return a validation error message, or None if the signature is valid."""
        if self.target not in SEARCHABLE_FIELDS:
            return f"unknown target {self.target!r}"
        error = get_pattern_error(spark, self.regex)
        return error and f"invalid regex: {error}"


def load_signatures(path: str | None = None) -> list[Signature]:
    """Load and validate a rule file (the built-in one by default), sorted by descending severity."""
    signatures = [
        _parse_signature(entry)
        for entry in read_rule_file(path, "web.toml").get("rules", ())
    ]
    if path is not None:
        for signature in signatures:
            if error := signature.problem(SparkSession.active()):
                raise RuleError(f"{path}: rule {signature.rule_id}: {error}")
    return sorted(signatures, key=lambda signature: -signature.severity)


def _parse_signature(entry: dict) -> Signature:
    require_keys(entry, "id", "label", "regex")
    return Signature(
        rule_id=entry["id"],
        label=entry["label"],
        regex=entry["regex"],
        severity=entry.get("severity") or 0,
        target=entry.get("target") or DEFAULT_TARGET,
        name=entry.get("name"),
        mitre=entry.get("mitre"),
        owasp=entry.get("owasp"),
    )
