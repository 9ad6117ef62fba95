"""Masking of secrets in command lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.text import truncate_text

# A secret is the value that follows one of these keywords and a colon or equals sign.
SECRET_PATTERN = r"(?i)(password|token|secret|key|passwd|apikey)\s*[:=]\s*\S+"
SECRET_MASK = "=***REDACTED***"
MAX_COMMAND_LENGTH = 500
TRUNCATION_MARKER = "...[TRUNCATED]"


def mask_secrets(command: Column) -> Column:
    """Mask every secret value, keeping its keyword."""
    return F.regexp_replace(command, SECRET_PATTERN, f"$1{SECRET_MASK}")


def secret_count(command: Column) -> Column:
    """Count the secrets that :func:`mask_secrets` replaces."""
    return F.regexp_count(command, F.lit(SECRET_PATTERN))


def truncate_command(masked_command: Column) -> Column:
    """Truncate a long command. Mask secrets first so that truncation cannot hide a keyword."""
    return truncate_text(masked_command, MAX_COMMAND_LENGTH, TRUNCATION_MARKER)
