"""Normalisation, deduplication and URL decoding of typed requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions import urls
from logmoat.functions.features import EMPTY_USER_AGENT
from logmoat.functions.text import or_default, trim_column
from logmoat.sources.records import MISSING_VALUE, REQUEST_FIELDS


def normalize_fields(requests: DataFrame) -> DataFrame:
    """Trim and uppercase HTTP methods, and standardise each field's missing values."""
    user_agent = trim_column("ua")
    return requests.withColumns(
        {
            "method": F.upper(trim_column("method")),
            "referrer": F.when(
                ~F.col("referrer").isin(MISSING_VALUE, ""), F.col("referrer")
            ),
            "ua": F.when(~user_agent.isin(MISSING_VALUE, ""), user_agent).otherwise(
                EMPTY_USER_AGENT
            ),
            "remote_user": or_default("remote_user", MISSING_VALUE),
            "proto": or_default("proto", MISSING_VALUE),
        }
    )


def with_url_parts(requests: DataFrame) -> DataFrame:
    """Rename ``url`` to ``raw_url`` and add its decoded form, encoding depth, path and query."""
    raw_url = F.col("raw_url")
    decoded_url = F.col("decoded_url")
    decoded_columns = {
        "decoded_url": urls.decode_url(raw_url),
        "encoding_depth": urls.encoding_depth(raw_url),
    }
    url_parts = {
        "path_raw": urls.url_path(decoded_url),
        "query": urls.url_query(decoded_url),
        "path": urls.normalized_url_path(decoded_url),
    }
    return (
        requests.withColumnRenamed("url", "raw_url")
        .withColumns(decoded_columns)
        .withColumns(url_parts)
    )


def clean_requests(
    requests: DataFrame, id_column: str = "request_id", scope: Sequence[str] = ()
) -> DataFrame:
    """Normalise requests, deduplicate them keeping the lowest id, and decode URLs.

    ``copies`` is the number of input rows per output row. The ``scope`` columns are added to the
    deduplication key. Map-side aggregation reduces any number of duplicates to one shuffled row
    per task. URLs are decoded after the shuffle, so derived columns are never shuffled.
    """
    deduplicated = (
        normalize_fields(requests)
        .groupBy(*scope, *REQUEST_FIELDS)
        .agg(F.min(id_column).alias(id_column), F.count("*").alias("copies"))
    )
    return with_url_parts(deduplicated)
