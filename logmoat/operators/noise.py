"""Filtering of allowlisted traffic that is irrelevant to perimeter monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.addresses import in_networks
from logmoat.functions.logic import any_of
from logmoat.functions.patterns import matches
from logmoat.functions.text import or_default
from logmoat.primitives.columns import filter_without_pushdown
from logmoat.rules.allowlist import Allowlist, load_allowlist


def drop_noise(requests: DataFrame, allowlist: Allowlist | None = None) -> DataFrame:
    """Drop raw or cleaned requests matching internal networks, allowed crawlers or trusted URLs."""
    allowlist = allowlist or load_allowlist()
    url = F.col("raw_url" if "raw_url" in requests.columns else "url")
    is_allowed = any_of(
        [
            *(matches(F.col("ua"), pattern) for pattern in allowlist.crawler_patterns),
            *(matches(url, pattern) for pattern in allowlist.url_patterns),
        ]
    )
    is_noise = in_networks(F.col("ip"), allowlist.networks) | or_default(
        is_allowed, False
    )
    return filter_without_pushdown(requests, ~is_noise)
