"""Structured Streaming jobs for web traffic.

The aggregation jobs keep their state in Spark's state store. By default there is no watermark,
so state is never evicted. Set ``max_lateness``, such as ``"12 hours"``, to bound it. Rows that
arrive later than that are excluded from the aggregates and counted in :data:`LATE_ROWS`.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmoat.functions.times import MINUTE, time_bucket_start
from logmoat.operators.cleaning import normalize_fields, with_url_parts
from logmoat.operators.client_windows import WINDOW_SECONDS
from logmoat.operators.labelling import (
    BRUTE_FORCE_POSTS,
    apply_signatures,
    select_timestamped_auth_posts,
)
from logmoat.operators.request_features import (
    FLAG_FEATURES,
    SHAPE_FEATURES,
    with_request_features,
)
from logmoat.primitives.columns import compute_once
from logmoat.rules.web import Signature
from logmoat.sinks.store import Store, Table
from logmoat.sources.access_log import parse_access_lines
from logmoat.sources.records import REQUEST_FIELDS, select_parsed_requests
from logmoat.streaming.runner import Changes, start_updates, start_upserts, with_trigger

FORWARDED_COLUMNS = (
    "line_id",
    "ip",
    "ts",
    "method",
    "raw_url",
    "decoded_url",
    "path",
    "status",
    "ua",
    "label",
    "rule_ids",
    *SHAPE_FEATURES,
    *FLAG_FEATURES,
)
BRUTE_FORCE_VERDICTS = Table(
    "brute_force_verdicts",
    "ip string, minute_start timestamp, auth_posts bigint, first_ts timestamp, last_ts timestamp",
    keys=("ip", "minute_start"),
)
CLIENT_BUCKETS = Table(
    "client_buckets",
    """ip string, bucket_start timestamp, requests bigint, unique_paths bigint, ratio_404 double,
    ratio_4xx double""",
    keys=("ip", "bucket_start"),
)
# Late row counts for each micro-batch, by output table and time window.
LATE_ROWS = Table(
    "late_rows", "output string, period_start timestamp, late_rows bigint"
)


def enrich_lines(
    lines: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Parse, label and add features to each log line independently, dropping unparsed lines."""
    requests = normalize_fields(select_parsed_requests(parse_access_lines(lines)))
    # Fusing parsing and labelling would generate a method too large for the JVM to compile.
    requests = with_url_parts(compute_once(requests, "url", F.col("url")))
    return with_request_features(apply_signatures(requests, signatures)).select(
        *FORWARDED_COLUMNS
    )


def forward_requests(
    lines: DataFrame,
    output_path: str,
    signatures: Sequence[Signature] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of log lines and append the requests to a Parquet directory exactly once."""
    writer = enrich_lines(lines, signatures).writeStream.format("parquet")
    checkpoint = f"{output_path}/_checkpoint"
    return with_trigger(writer, interval).start(
        str(output_path), checkpointLocation=checkpoint
    )


def watch_brute_force(
    requests: DataFrame,
    store: Store,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`BRUTE_FORCE_VERDICTS`: IPs with five or more distinct logins in a minute."""
    auth_posts = (
        select_timestamped_auth_posts(with_url_parts(normalize_fields(requests)))
        .withColumnRenamed("raw_url", "url")
        .select(*REQUEST_FIELDS, time_bucket_start("ts", MINUTE).alias("minute_start"))
    )
    verdicts = (
        _deduplicate_stream(auth_posts, "minute_start", max_lateness)
        .groupBy(*BRUTE_FORCE_VERDICTS.keys)
        .agg(
            F.count("*").alias("auth_posts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("auth_posts") >= BRUTE_FORCE_POSTS)
    )
    return _start_aggregation_sink(
        verdicts,
        auth_posts.select("minute_start"),
        store,
        BRUTE_FORCE_VERDICTS,
        interval,
        max_lateness,
    )


def watch_clients(
    requests: DataFrame,
    store: Store,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`CLIENT_BUCKETS`: five-minute volume, errors and distinct paths per client.

    Streaming does not support exact distinct counts, and a set per bucket would grow with every
    path a scanner probes. Instead, each path's first occurrence is counted as an extra row in
    its bucket.
    """
    keys = CLIENT_BUCKETS.keys
    status = F.col("status")
    bucketed_requests = with_url_parts(
        requests.filter(F.col("ts").isNotNull())
    ).withColumn("bucket_start", time_bucket_start("ts", WINDOW_SECONDS))
    responses = _with_optional_watermark(
        bucketed_requests.select(*keys, status), "bucket_start", max_lateness
    )
    distinct_paths = _deduplicate_stream(
        bucketed_requests.select(*keys, "path"), "bucket_start", max_lateness
    )
    request_count = F.count_if(F.isnull("path"))
    bucket_metrics = (
        responses.unionByName(distinct_paths, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            request_count.alias("requests"),
            F.count("path").alias("unique_paths"),
            (F.count_if(status == 404) / request_count).alias("ratio_404"),
            (F.count_if(status.between(400, 499)) / request_count).alias("ratio_4xx"),
        )
    )
    return _start_aggregation_sink(
        bucket_metrics,
        bucketed_requests.select("bucket_start"),
        store,
        CLIENT_BUCKETS,
        interval,
        max_lateness,
    )


def _start_aggregation_sink(
    updates: DataFrame,
    window_starts: DataFrame,
    store: Store,
    table: Table,
    interval: str | None,
    max_lateness: str | None,
) -> StreamingQuery:
    """Upsert an aggregation into a table. ``window_starts`` holds each input row's window start.

    If ``max_lateness`` is set, rows are also counted per window under the same watermark. A window
    with rows in a micro-batch but no update to that count is closed, so those rows were late.
    """
    if not max_lateness:
        return start_upserts(updates, store, table, interval)
    input_windows = window_starts.toDF("period_start")
    accepted_counts = (
        _with_optional_watermark(input_windows, "period_start", max_lateness)
        .groupBy("period_start")
        .count()
    )
    lateness_tracking = accepted_counts.unionByName(
        input_windows, allowMissingColumns=True
    )

    def build_changes(batch_df: DataFrame) -> Changes:
        late_counts = (
            batch_df.filter(F.isnotnull("period_start"))
            .groupBy(F.lit(table.name).alias("output"), "period_start")
            .agg(F.count("*").alias("late_rows"), F.max("count").alias("accepted"))
            .filter(F.isnull("accepted"))
        )
        return {
            table: batch_df.filter(F.isnull("period_start")),
            LATE_ROWS: late_counts,
        }

    combined = updates.unionByName(lateness_tracking, allowMissingColumns=True)
    return start_updates(combined, store, table.name, build_changes, interval)


def _with_optional_watermark(
    stream: DataFrame, time_column: str, max_lateness: str | None
) -> DataFrame:
    return stream.withWatermark(time_column, max_lateness) if max_lateness else stream


def _deduplicate_stream(
    stream: DataFrame, time_column: str, max_lateness: str | None
) -> DataFrame:
    """Deduplicate rows across micro-batches.

    Streaming deduplication shuffles every row, which sends all duplicates of a row to one task.
    To limit this skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    return _with_optional_watermark(
        locally_deduplicated, time_column, max_lateness
    ).dropDuplicates()
