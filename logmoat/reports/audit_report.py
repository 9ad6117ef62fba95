"""Build a Markdown incident report for each analysed log.

All values taken from a log are attacker-controlled. They are escaped for Markdown, and only valid
IP addresses are used in firewall commands.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.addresses import is_address
from logmoat.functions.logic import first_matching_case
from logmoat.functions.scores import SEVERITY_THRESHOLDS
from logmoat.functions.text import null_if_empty, or_default, truncate_text
from logmoat.reports.upload_reports import BENIGN_LABEL

EVIDENCE_ROWS = 15
# Recommended mitigation for each attack category.
COUNTERMEASURES = {
    "sqli": "Bind query parameters instead of building SQL from request text.",
    "xss": "Encode output for its context and send a Content-Security-Policy.",
    "path_traversal": "Resolve requested paths and refuse those outside the document root.",
    "cmd_injection": "Never pass request text to a shell; call programs with argument lists.",
    "brute_force": "Rate-limit login routes and require a second factor.",
    "scanner": "Throttle or block scanning tools at the proxy.",
    "sensitive_probe": "Keep configuration, backups and repositories out of the document root.",
}

_ATTACKER_ROWS = 10
_PATH_ROWS = 8
_MAX_DISPLAY_URL_LENGTH = 60


def build_audit_reports(analyses: DataFrame) -> DataFrame:
    """Return the verdict, ``block_commands`` and full ``report`` for each file analysis."""
    blocked_clients = F.filter(
        "top_attackers", lambda client: client["blocked"] & is_address(client["ip"])
    )
    commands = F.transform(blocked_clients["ip"], _block_command)
    sections = {
        "Summary": _summary_section(),
        "Severities": _severity_section(),
        "Techniques": _format_table(
            F.col("techniques"),
            lambda row: {
                "Category": row["category"],
                "Hits": row["hits"],
                "ATT&CK": row["mitre_id"],
                "Technique": row["technique"],
            },
        ),
        "Attackers": _format_table(
            F.slice("top_attackers", 1, _ATTACKER_ROWS),
            lambda row: {
                "Client": _quoted(row["ip"]),
                "Requests": row["total_requests"],
                "Attacks": row["attack_count"],
                "Peak score": row["max_score"],
                "Severity": row["highest_severity"],
                "Categories": F.array_join(row["attack_types"], ", "),
            },
        ),
        "Targets": _format_table(
            F.slice("top_paths", 1, _PATH_ROWS),
            lambda row: {
                "Path": _quoted(row["path"]),
                "Hits": row["hits"],
                "Attacks": row["attacks"],
                "Categories": F.array_join(row["attack_types"], ", "),
            },
        ),
        "Evidence": _format_table(
            F.slice("top_events", 1, EVIDENCE_ROWS),
            lambda row: {
                "Line id": row["line_id"],
                "Time": F.date_format(row["ts"], "yyyy-MM-dd HH:mm:ssXXX"),
                "Client": _quoted(row["ip"]),
                "Method": _quoted(row["method"]),
                "URL": _quoted(
                    truncate_text(row["raw_url"], _MAX_DISPLAY_URL_LENGTH, "…")
                ),
                "Status": row["status"],
                "Score": row["score"],
                "Severity": row["severity"],
            },
        ),
        "Containment": _containment_section(),
        "Hardening": _hardening_section(),
    }
    title = F.concat(F.lit("# Incident audit: "), _quoted(F.col("log_file")))
    body = [
        F.concat(F.lit(f"## {heading}\n\n"), text) for heading, text in sections.items()
    ]
    return analyses.withColumn("block_commands", commands).select(
        "log_file",
        "verdict",
        "peak_score",
        "total_attacks",
        "block_commands",
        F.concat_ws("\n\n", title, *body).alias("report"),
    )


def _block_command(ip: Column) -> Column:
    executable = F.when(ip.contains(":"), "ip6tables").otherwise("iptables")
    return F.format_string("%s -A INPUT -s %s -j DROP", executable, ip)


def _quoted(text: Column) -> Column:
    printable = F.regexp_replace(text, r"[\x00-\x1f\x7f]", "\ufffd")
    return F.regexp_replace(printable, r"[\\`*_\[\]<>|&]", r"\\$0")


def _format_lines(lines: Column, before: str = "", after: str = "") -> Column:
    text = F.concat(F.lit(before), F.array_join(lines, "\n"), F.lit(after))
    return F.when(F.array_size(lines) > 0, text).otherwise("None.")


def _format_table(
    rows: Column, get_cells: Callable[[Column], dict[str, Column]]
) -> Column:
    def format_row(row: Column) -> Column:
        cell_texts = [
            or_default(null_if_empty(cell.cast("string")), "-")
            for cell in get_cells(row).values()
        ]
        return F.format_string("| %s |", F.concat_ws(" | ", *cell_texts))

    headings = list(get_cells(rows[0]))
    header = f"| {' | '.join(headings)} |\n|{' --- |' * len(headings)}\n"
    return _format_lines(F.transform(rows, format_row), before=header)


def _summary_section() -> Column:
    stats_text = F.format_string(
        "- Verdict: **%s** (peak score %.1f of 100)\n"
        "- Format: %s\n"
        "- Lines: %d, of which %d parsed (%.1f%%) and %d rejected\n"
        "- Attacks: %d (%.1f%% of parsed lines)",
        "verdict",
        "peak_score",
        "detected_format",
        "total_lines",
        "parsed_rows",
        "success_pct",
        "rejected_lines",
        "total_attacks",
        "attack_pct",
    )
    return F.concat_ws("\n\n", "problem", stats_text)


def _severity_section() -> Column:
    counts = F.filter("distributions", lambda row: row["dimension"] == "severity")
    levels = F.lit([*SEVERITY_THRESHOLDS, BENIGN_LABEL])

    def get_rank(row: Column) -> Column:
        return F.array_position(levels, row["dimension_value"]).cast("int")

    return _format_table(
        F.array_sort(counts, lambda left, right: get_rank(left) - get_rank(right)),
        lambda row: {"Severity": row["dimension_value"], "Requests": row["requests"]},
    )


def _containment_section() -> Column:
    return _format_lines(F.col("block_commands"), before="```sh\n", after="\n```")


def _hardening_section() -> Column:
    def get_countermeasure(category: Column) -> Column:
        cases = [
            (category == label, f"- {text}") for label, text in COUNTERMEASURES.items()
        ]
        return first_matching_case(cases, None)

    return _format_lines(
        F.array_compact(F.transform("techniques.category", get_countermeasure))
    )
