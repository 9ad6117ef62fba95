"""Allowlist of known benign activity."""

from dataclasses import dataclass

from logmoat.functions.addresses import INTERNAL_NETWORKS
from logmoat.rules.files import read_rule_file


@dataclass(frozen=True)
class Allowlist:
    """Trusted networks, crawlers, URLs and processes that should not be flagged."""

    networks: tuple[str, ...] = INTERNAL_NETWORKS
    crawler_patterns: tuple[str, ...] = ()
    url_patterns: tuple[str, ...] = ()
    processes: tuple[str, ...] = ()


def load_allowlist(path: str | None = None) -> Allowlist:
    """Load the allowlist from ``path``, defaulting to the built-in file."""
    config = read_rule_file(path, "allowlist.toml")
    return Allowlist(
        networks=tuple(config.get("private_subnets", INTERNAL_NETWORKS)),
        crawler_patterns=tuple(
            crawler["ua_regex"] for crawler in config.get("allowed_crawlers", ())
        ),
        url_patterns=tuple(config.get("trusted_url_patterns", ())),
        processes=tuple(config.get("trusted_processes", ())),
    )
