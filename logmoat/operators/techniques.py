"""Mapping of labels and rule hits to MITRE ATT&CK techniques and OWASP categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import literal_array
from logmoat.operators.labelling import BRUTE_FORCE, BRUTE_FORCE_RULE
from logmoat.operators.site_rules import validate_site_rules, with_matching_ranks
from logmoat.rules.web import Signature, load_signatures

# MITRE ATT&CK technique (ID, name) for each attack label.
TECHNIQUES = {
    "sqli": ("T1190", "Exploit Public-Facing Application"),
    "xss": ("T1059.007", "Command and Scripting Interpreter: JavaScript"),
    "path_traversal": ("T1083", "File and Directory Discovery"),
    "brute_force": ("T1110.001", "Brute Force: Password Guessing"),
    "cmd_injection": ("T1059", "Command and Scripting Interpreter"),
    "scanner": ("T1595", "Active Scanning"),
    "sensitive_probe": ("T1595", "Active Scanning"),
}
OTHER_TECHNIQUE = ("T1000", "Unclassified web attack")

_HIT_TYPE = "struct<origin: string, rule_id: string, label: string, owasp: string, mitre: string>"


def map_labels_to_techniques(
    signatures: Sequence[Signature] = (),
) -> dict[str, tuple[str, str]]:
    """Return :data:`TECHNIQUES` plus, for each other label, the first technique its rules set."""
    rule_techniques = {
        rule.label: (rule.mitre, rule.name or rule.rule_id)
        for rule in reversed(signatures)
        if rule.mitre
    }
    return rule_techniques | TECHNIQUES


def map_rule_hits_to_techniques(
    labelled: DataFrame,
    site_rules: DataFrame,
    signatures: Sequence[Signature] | None = None,
) -> DataFrame:
    """Return one row per labelled request and matching rule, with ``owasp`` and ``mitre`` codes.

    Hits in ``rule_ids``, produced by ``signatures``, come first with ``origin`` set to ``builtin``,
    followed by ``site`` hits. A rule without a technique falls back to its label's technique.
    """
    builtin = [*(load_signatures() if signatures is None else signatures)]
    builtin.append(Signature(BRUTE_FORCE_RULE, BRUTE_FORCE, regex=""))
    site = list(validate_site_rules(site_rules).usable.values())
    builtin_metadata = _rule_metadata_array("builtin", builtin)
    site_metadata = _rule_metadata_array("site", site)

    def lookup_builtin(rule_id: Column) -> Column:
        position = F.array_position(builtin_metadata["rule_id"], rule_id).cast("int")
        return F.get(builtin_metadata, position - 1)

    hits = F.concat(
        F.transform("rule_ids", lookup_builtin),
        F.transform("ranks", lambda rank: site_metadata[rank]),
    )
    return (
        with_matching_ranks(labelled, site)
        .select("request_id", "ip", "ts", F.posexplode(hits).alias("index", "hit"))
        .select("request_id", (F.col("index") + 1).alias("hit_no"), "ip", "ts", "hit.*")
    )


def _rule_metadata_array(origin: str, rules: Sequence[Signature]) -> Column:
    metadata = [
        {
            "origin": origin,
            "rule_id": rule.rule_id,
            "label": rule.label,
            "owasp": rule.owasp,
            "mitre": rule.mitre or TECHNIQUES.get(rule.label, OTHER_TECHNIQUE)[0],
        }
        for rule in rules
    ]
    return literal_array(metadata, _HIT_TYPE)
