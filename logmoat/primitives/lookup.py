"""Left joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from logmoat.functions.logic import any_of
from logmoat.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.logmoat.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Minimum row count for a hot key, and the fraction to sample when no counts are provided.
_HOT_KEY_MIN_ROWS = 1_000
_SAMPLE_FRACTION = 0.01
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_KEY_BUCKETS = 2**16
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 2_048
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    candidates: Column | None = None,
    row_count: str | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have at most one row per key.

    The lookup is materialised eagerly and its size estimated. If it fits the broadcast limit, it
    is broadcast and ``df`` is not shuffled; otherwise :func:`join_salted` is used. Call that
    directly when the lookup is about as large as ``df``.

    ``row_count`` names a lookup column with the number of rows per key. It avoids sampling ``df``
    for hot keys and is dropped from the output. If ``candidates`` is given, only rows that satisfy
    it can match. The rest bypass the shuffle; this reads ``df`` twice, so materialise it first.
    """
    keys, spark = list(keys), df.sparkSession
    materialized_lookup = materialize(lookup)
    key_counts = (
        materialized_lookup.select(*keys, F.col(row_count).alias("count"))
        if row_count
        else None
    )
    lookup = materialized_lookup.drop(row_count) if row_count else materialized_lookup
    # Read the lookup with one task per core, regardless of its shuffle partition count.
    coalesced_lookup = lookup.coalesce(spark.sparkContext.defaultParallelism)
    broadcast_limit = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    can_broadcast = (
        broadcast_limit >= 0
        and _estimate_size_in_bytes(coalesced_lookup) <= broadcast_limit
    )
    if candidates is None:
        if can_broadcast:
            return df.join(F.broadcast(coalesced_lookup), keys, "left")
        return join_salted(df, lookup, keys, key_counts)

    df = df.withColumn("_candidate", F.coalesce(candidates, F.lit(False)))
    if can_broadcast:
        broadcast_lookup = F.broadcast(
            coalesced_lookup.withColumn("_candidate", F.lit(True))
        )
        return df.join(broadcast_lookup, [*keys, "_candidate"], "left").drop(
            "_candidate"
        )
    joined_df = join_salted(df.filter("_candidate"), lookup, keys, key_counts)
    non_candidate_df = df.filter("NOT _candidate")
    return joined_df.unionByName(non_candidate_df, allowMissingColumns=True).drop(
        "_candidate"
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df`` using :func:`join_lookup`."""
    lookup = keys_df.distinct().withColumn("_wanted", F.lit(True))
    return (
        join_lookup(df, lookup, keys_df.columns).filter("_wanted").select(*df.columns)
    )


def derive_per_distinct_key(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct ``keys`` and join the derived columns back to ``df``.

    Use this when the transform is expensive and ``df``, which is read twice, is materialised. Keys
    must not be null.
    """
    return join_lookup(df, transform(df.select(*keys).distinct()), keys)


def _estimate_size_in_bytes(lookup: DataFrame) -> int:
    """Estimate the lookup's uncompressed size, deliberately overestimating fixed-width fields."""
    size_exprs = [f"{16 * (len(lookup.columns) + 1)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in lookup.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return lookup.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0] or 0


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a left shuffle join, salting hot keys and replicating their lookup rows for each salt.

    ``key_counts`` holds the row ``count`` per key and defaults to an estimate from a sample of
    ``df``. It affects only partitioning, never the result; any hot key it omits is left to Spark's
    adaptive skew join. Null keys never match, so they are salted too.
    """
    is_hot = _is_hot(
        estimate_key_counts(df, keys) if key_counts is None else key_counts, keys
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(num_partitions * _SALTS_PER_PARTITION, _MAX_SALTS)
    needs_salt = any_of([is_hot, *map(F.isnull, keys)])
    row_salt = F.when(
        needs_salt, F.pmod(_salt_source(df, keys), F.lit(num_salts))
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", row_salt)
        .join(
            lookup.withColumn("_salt", lookup_salt).hint("merge"),
            [*keys, "_salt"],
            "left",
        )
        .drop("_salt")
    )


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the row ``count`` of each frequent key from a sample."""
    sample_df = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    return sample_df.groupBy(*keys).agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("count")
    )


def may_be_hot(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate on ``keys`` that is false only for low-frequency keys in ``df``.

    It is based on a sample, so it should affect only partitioning, not results. It matches hash
    buckets instead of keys, which bounds the expression size regardless of how many keys are hot.
    """
    bucket_expr = f"pmod(hash({', '.join(f'`{key}`' for key in keys)}), {_KEY_BUCKETS})"
    hot_keys = estimate_key_counts(df, keys).filter(F.col("count") >= _HOT_KEY_MIN_ROWS)
    hot_buckets = ", ".join(
        str(row[0]) for row in hot_keys.selectExpr(bucket_expr).distinct().collect()
    )
    return F.expr(f"{bucket_expr} IN ({hot_buckets})") if hot_buckets else F.lit(False)


def _is_hot(key_counts: DataFrame, keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*keys)
    hot_keys = key_counts.filter(F.col("count") >= _HOT_KEY_MIN_ROWS).select(
        key_hash, "count"
    )
    top_keys = hot_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    return key_hash.isin([row[0] for row in top_keys])


def _salt_source(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a retry-safe value that varies within a key: a row id hash, or else the partition id."""
    non_key_dtypes = df.drop(*keys).dtypes
    id_columns = [
        name
        for name, data_type in non_key_dtypes
        if name.endswith("_id") and data_type == "bigint"
    ]
    return F.hash(*id_columns) if id_columns else F.spark_partition_id()
