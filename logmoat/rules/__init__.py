"""Detection rules and allowlists, read from TOML, YAML or JSON files."""
