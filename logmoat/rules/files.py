"""Helpers for reading and validating rule files."""

import json
import tomllib
from importlib import resources

from pyspark.sql import SparkSession

from logmoat import filesystem

try:
    import yaml
except ImportError:
    yaml = None


class RuleError(ValueError):
    """Raised when a rule file or rule table is invalid or cannot be loaded."""


def read_rule_file(path: str | None, default_resource: str) -> dict:
    """Parse the rule file at ``path``, or the packaged ``default_resource`` if no path is given."""
    if path is None:
        return tomllib.loads(
            resources.files(__package__).joinpath(default_resource).read_text("utf-8")
        )
    text = filesystem.read_text(SparkSession.active(), path)
    suffix = str(path).rpartition(".")[2].lower()
    if suffix == "toml":
        config = tomllib.loads(text)
    elif suffix == "json":
        config = json.loads(text)
    elif yaml is None:
        raise RuleError(
            f"{path}: reading YAML needs PyYAML; install it or use TOML or JSON"
        )
    else:
        config = yaml.safe_load(text)
    if not isinstance(config, dict):
        raise RuleError(f"{path}: expected a mapping at the top level")
    return config


def require_keys(entry: dict, *keys: str) -> None:
    """Raise :class:`RuleError` if any of the given keys is missing or null in a rule."""
    missing_keys = [key for key in keys if entry.get(key) is None]
    if missing_keys:
        raise RuleError(
            f"Rule {entry.get('id', '(no id)')} lacks: {', '.join(missing_keys)}"
        )
