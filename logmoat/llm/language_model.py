"""Score texts with a probabilistic suffix tree trained on the whole corpus.

N-grams are counted in one pass per level. An n-gram is skipped if a Bloom filter shows that either
of its two (n-1)-grams is below the minimum count. Each task pre-aggregates its counts, so a common
word produces one row per task.

The tree is built and stored as tables, regardless of its size. Only n-grams that make up at least
``min_share`` of the corpus are also collected and broadcast, which bounds them to ``1 / min_share``
per level. Scoring looks these up during the scan and fetches rarer words and n-grams with a join.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.llm.arrays import balanced_ranges, lengths_to_offsets, row_sums
from logmoat.llm.batches import (
    annotate,
    to_binary_array,
    resolve_passthrough_columns,
    to_list_array,
    map_batches,
    named,
    text_batches,
    get_text_buffers,
)
from logmoat.llm.key_filter import KeyFilter
from logmoat.llm.suffix_tree import (
    BOUNDARY,
    Materializer,
    SuffixTree,
    Tokens,
    collect_tree,
    find_ngram_extensions,
    combine_ngram_keys,
    compute_ngram_keys,
    build_tree,
    token_positions,
    tokenize,
)
from logmoat.scratch import scratch_path, stage

PSEUDO_COUNT = 0.5

_OUTPUT_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "context_words")
_NGRAM_COUNT_COLUMNS = ("context", "ending", "count")
_AGGREGATION_BATCH_SIZE = 2**22
_OUTPUT_BATCH_SIZE = 2**16
_TOKENS_PER_RANGE = 2**18
_MIN_FRACTION = 1e-7
# Rare keys are joined in this many slices, so that only one slice's shuffle is on disk at a time.
_KEY_SLICES = 3
# Rare keys take more space than the texts, so they are materialized one chunk of texts at a time.
_TEXT_CHUNKS = 2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Controls which contexts the tree retains; see :mod:`logmoat.llm.suffix_tree`.

    A context has at most ``max_depth`` words. It lists a next word if the resulting n-gram occurs
    at least ``min_count`` times. A ``penalty`` of 0.5 makes the divergence test equivalent to the
    Bayesian information criterion. N-grams whose count is at least ``min_share`` of all tokens are
    broadcast and the rest are joined, which affects the cost of scoring but not the scores.
    """

    max_depth: int = 3
    min_count: int = 4
    min_share: float = 5e-7
    discount: float = 0.75
    penalty: float = 0.5

    def __post_init__(self) -> None:
        if self.min_share < _MIN_FRACTION or not 0 < self.discount < self.min_count:
            raise ValueError(f"Not a usable growth: {self}")


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree of frequent n-grams, a table of rare ones by hash ``key``, and token totals.

    In ``rare_grams``, a retained context has its own row in addition to the word or n-gram row.
    ``rare_filter`` is a Bloom filter over the keys of all ``rare_grams`` longer than one word.
    """

    tree: SuffixTree
    rare_grams: DataFrame
    rare_filter: KeyFilter
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, config: TreeGrowthConfig = TreeGrowthConfig(), text: str = "text"
) -> LanguageModel:
    """Fit a model on all rows. Tokens are words (A-Z lower-cased) plus one end token per text.

    A null or empty text contributes only its end token, and duplicate rows are counted each time.
    Empty input yields a model with no vocabulary that assigns probability 1 to every text.
    """
    texts = docs.select(named(text).cast("string").alias("text"))
    with _scratch_store(docs.sparkSession, "fit") as materialize:
        word_counts = materialize(_count_words(texts))
        n_tokens, n_distinct = word_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        min_frequent_count = max(
            config.min_count, math.ceil(config.min_share * n_tokens)
        )
        level_counts = [word_counts]
        for level in range(1, config.max_depth + 1):
            frequent_keys = _frequent_keys(level_counts[-1], min_frequent_count)
            counts = _count_ngrams_at_level(
                texts,
                level,
                level_counts[-1],
                frequent_keys,
                config.min_count,
                n_tokens,
            )
            level_counts.append(materialize(counts))

        def unigram_prob(count: Column) -> Column:
            return (count + PSEUDO_COUNT) / _root_total(n_tokens, n_distinct)

        tree_df = build_tree(
            level_counts,
            unigram_prob,
            config.min_count,
            config.discount,
            config.penalty,
            materialize,
        )
        is_frequent = F.col("count") >= min_frequent_count
        affects_score = F.expr(
            "level = 0 OR listed_step IS NOT NULL OR unlisted_step IS NOT NULL"
        )
        tree_df = stage(tree_df.where(is_frequent | affects_score))
        tree = collect_tree(tree_df.where(is_frequent), config.max_depth)
        rare_df = tree_df.where(~is_frequent)
        rare_filter = KeyFilter.of(rare_df.where("level > 0"))
    return LanguageModel(tree, rare_df, rare_filter, n_tokens, n_distinct)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the log10 probability of each row's text, along with supporting statistics.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` those seen in training.
    ``base_score`` is the unigram log10 probability, treating all unknown words as the same token;
    ``score`` is the log10 probability under the tree. ``context_words`` is the mean context length.

    A null or empty text is scored as a single end token. Duplicate rows are each scored. Columns in
    ``keep`` (default: all) are passed through, unless their name collides with an output column.
    They are shuffled, so omit the text column if it is not needed. Scans ``docs`` twice.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.tree, model.rare_filter))

    def score_batch(texts: pa.Array) -> list:
        (tree, rare_filter), tokens = model_bc.value, tokenize(texts)
        ngram_ids = tree.grams.numbers(tokens)
        depths, gains = tree.walk(ngram_ids, tokens)
        is_frequent = (ngram_ids[0] >= 0) & tokens.is_predicted
        log_counts = np.log10(
            tree.word_counts[ngram_ids[0][is_frequent]] + PSEUDO_COUNT
        )
        return [
            np.diff(tokens.offsets) - 1,
            row_sums(log_counts, lengths_to_offsets(is_frequent)[tokens.offsets]),
            row_sums(gains, tokens.offsets),
            row_sums(depths, tokens.offsets),
            row_sums(tokens.is_predicted & ~is_frequent, tokens.offsets),
            _rare_keys(tokens, ngram_ids, rare_filter),
        ]

    passthrough, aliases = resolve_passthrough_columns(docs, keep, _OUTPUT_COLUMNS)
    df = docs.select(*map(named, passthrough), named(text)).toDF(*aliases, "text")
    partial_schema = (
        "n_tokens bigint, weight double, gain double, depth bigint, rare bigint"
    )

    def score_chunk(chunk_idx: int) -> DataFrame:
        chunk_col = F.pmod(
            F.xxhash64(F.col("text").cast("string")), F.lit(_TEXT_CHUNKS)
        )
        chunk_df = df.where(chunk_col == chunk_idx)
        scanned = annotate(
            chunk_df,
            "text",
            f"{partial_schema}, keys array<bigint>",
            score_batch,
            keep=aliases,
        )
        with _scratch_store(docs.sparkSession, "score") as materialize:
            scanned = materialize(
                scanned.withColumn("row", F.monotonically_increasing_id())
            )
            return stage(
                scanned.drop("keys").join(_rare_sums(scanned, model), "row", "left")
            )

    scored_df = reduce(DataFrame.union, map(score_chunk, range(_TEXT_CHUNKS)))
    base_score = (
        F.col("weight")
        + F.col("rare") * math.log10(PSEUDO_COUNT)
        + F.zeroifnull("over_unknown")
        - F.col("n_tokens") * math.log10(_root_total(model.n_tokens, model.n_distinct))
    )
    return scored_df.select(
        *aliases,
        "n_tokens",
        F.col("n_tokens") - F.col("rare") + F.zeroifnull("known"),
        base_score,
        base_score + F.col("gain") + F.zeroifnull("rare_gain"),
        (F.col("depth") + F.zeroifnull("rare_depth")) / F.col("n_tokens"),
    ).toDF(*passthrough, *_OUTPUT_COLUMNS)


def _root_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + PSEUDO_COUNT * (n_distinct + 1)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete each query's shuffle files as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def _scratch_store(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a new scratch directory. To limit disk
    usage, shuffle files are cleaned up after each write and the directory is deleted on exit.
    """
    scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, purpose))
    fs = scratch_dir.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(scratch_dir)

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with _shuffle_cleanup_enabled(spark):
            yield materialize
    finally:
        fs.delete(scratch_dir, True)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes,) in _iter_hash_chunks(
            batches, lambda tokens: [tokens.hashes[tokens.is_predicted]]
        ):
            counts = pa.table(np.unique(hashes, return_counts=True), ["key", "count"])
            yield from counts.to_batches(max_chunksize=_OUTPUT_BATCH_SIZE)

    # Repartition first to avoid a redundant map-side aggregation of already distinct keys.
    partial_counts = map_batches(
        texts, count_partition, "key bigint, count bigint"
    ).repartition("key")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _frequent_keys(ngram_counts: DataFrame, min_count: int) -> pd.Index:
    """Return the keys that occur at least ``min_count`` times, most frequent first.

    ``BOUNDARY`` is the only key that is itself a small integer, so its rank always equals its value.
    """
    frequent_df = ngram_counts.where(
        (F.col("count") >= min_count) & (F.col("key") != BOUNDARY)
    )
    ranked = (
        frequent_df.select("key", "count").toArrow().sort_by([("count", "descending")])
    )
    return pd.Index(np.insert(ranked["key"].to_numpy(), BOUNDARY, BOUNDARY))


def _keys_to_ranks(keys: np.ndarray, frequent_keys: pd.Index) -> np.ndarray:
    """Replace each frequent key with its rank, leaving other keys unchanged."""
    ranks = frequent_keys.get_indexer(keys)
    return np.where(ranks < 0, keys, ranks)


def _ranks_to_keys(values: np.ndarray, frequent_keys: pd.Index) -> np.ndarray:
    """Invert :func:`_keys_to_ranks`."""
    is_rank = (values >= 0) & (values < len(frequent_keys))
    return np.where(is_rank, frequent_keys.to_numpy().take(values, mode="clip"), values)


def _count_ngrams_at_level(
    texts: DataFrame,
    level: int,
    previous_counts: DataFrame,
    frequent_keys: pd.Index,
    min_count: int,
    n_tokens: int,
) -> DataFrame:
    """Count a level's n-grams that occur at least ``min_count`` times, given the previous level.

    An n-gram is never more frequent than its (n-1)-grams, so the count threshold also removes Bloom
    filter false positives. Most candidates fall below the threshold, so they are packed by key
    range instead of being shuffled as individual rows. A larger corpus gets more ranges, not larger
    ones. Keys in ``frequent_keys`` are encoded as ranks, which unlike hashes compress in the shuffle.
    """
    eligible_df = previous_counts.where(F.col("count") >= min_count)
    filter_bc = texts.sparkSession.sparkContext.broadcast(KeyFilter.of(eligible_df))
    frequent_keys_bc = texts.sparkSession.sparkContext.broadcast(frequent_keys)
    n_ranges = n_tokens // _TOKENS_PER_RANGE + 1

    def find_candidates(tokens: Tokens) -> list[np.ndarray]:
        keys = compute_ngram_keys(tokens, level)[-1]
        ends = find_ngram_extensions(
            filter_bc.value.admits(keys) & (token_positions(tokens) >= level - 1),
            tokens,
        )
        return [keys[ends - 1], keys[ends]]

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for contexts, suffixes in _iter_hash_chunks(batches, find_candidates):
            *columns, keys = _aggregate_ngram_counts(
                contexts, suffixes, np.broadcast_to(1, len(contexts))
            )
            for key_column in columns[:2]:
                key_column[:] = _keys_to_ranks(key_column, frequent_keys_bc.value)
            range_ids, sizes = np.unique(
                (keys >> 32) * n_ranges >> 32, return_counts=True
            )
            offsets = lengths_to_offsets(sizes)
            packed = [
                to_binary_array(column, offsets).cast(pa.binary()) for column in columns
            ]
            batch = pa.record_batch(
                [range_ids, *packed], ["range", *_NGRAM_COUNT_COLUMNS]
            )
            for start, stop in balanced_ranges(offsets, _OUTPUT_BATCH_SIZE):
                yield batch[start:stop]

    def merge_counts(packed: pa.Table) -> pa.Table:
        columns = [
            get_text_buffers(packed[name].combine_chunks())[0].view(np.int64)
            for name in _NGRAM_COUNT_COLUMNS
        ]
        key_columns = [
            _ranks_to_keys(column, frequent_keys_bc.value) for column in columns[:2]
        ]
        ngrams = pa.table(
            _aggregate_ngram_counts(*key_columns, columns[2]),
            [*_NGRAM_COUNT_COLUMNS, "key"],
        )
        return ngrams.filter(ngrams["count"].to_numpy() >= min_count)

    return (
        map_batches(
            texts,
            pack_partial_counts,
            "range bigint, context binary, ending binary, count binary",
        )
        .groupBy("range")
        .applyInArrow(
            merge_counts, "context bigint, ending bigint, count bigint, key bigint"
        )
    )


def _iter_hash_chunks(
    batches: Iterator[pa.RecordBatch],
    extract_hashes: Callable[[Tokens], list[np.ndarray]],
) -> Iterator[np.ndarray]:
    """Yield the hash columns extracted from a partition's texts, in chunks of bounded size."""
    buffer = []
    for _, batch in text_batches(batches, "text"):
        buffer.append(np.stack(extract_hashes(tokenize(batch))))
        if sum(columns.size for columns in buffer) >= _AGGREGATION_BATCH_SIZE:
            chunk, buffer = np.concatenate(buffer, axis=1), []
            yield chunk
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _aggregate_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the context, suffix, total count and key of each distinct n-gram, sorted by key."""
    keys = combine_ngram_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys, group_sizes = np.unique(keys, return_counts=True)
    offsets = lengths_to_offsets(group_sizes)
    first_rows = order[offsets[:-1]]
    return [
        contexts[first_rows],
        suffixes[first_rows],
        np.diff(lengths_to_offsets(counts[order])[offsets]),
        keys,
    ]


def _rare_keys(
    tokens: Tokens, ngram_ids: list[np.ndarray], rare_filter: KeyFilter
) -> pa.Array:
    """Return, per text, a join key for each occurrence of a rare word or n-gram that may be known.

    The suffix of a known n-gram is also known, so each level only checks positions that passed the
    previous level.
    """
    keys = compute_ngram_keys(tokens, len(ngram_ids))
    positions = token_positions(tokens)
    needs_lookup = np.zeros(keys.shape, bool)
    needs_lookup[0] = (ngram_ids[0] < 0) & tokens.is_predicted
    for level in range(1, len(ngram_ids)):
        has_suffix = needs_lookup[level - 1] | (ngram_ids[level - 1] >= 0)
        ends = np.flatnonzero(
            has_suffix & (ngram_ids[level] < 0) & (positions >= level)
        )
        needs_lookup[level][ends] = rare_filter.admits(keys[level][ends])
    return to_list_array(
        keys.T[needs_lookup.T],
        lengths_to_offsets(needs_lookup.sum(axis=0))[tokens.offsets],
    )


def _rare_sums(scanned: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate, per row, the number of known rare tokens, their log10 probability ratio to unknown
    tokens, and the gain and depth that rare n-grams add to the tree traversal.

    Each occurrence of a retained context adds its ``unlisted_step``, which a listed n-gram then
    replaces. The suffixes of a retained context are also retained, so the steps sum to the longest
    context's score. Frequent n-grams are broadcast, so no join key was a hot key in training.
    """
    occurrences = scanned.select("row", F.explode("keys").alias("key"))
    gain = F.zeroifnull("unlisted_step") + F.zeroifnull(
        F.expr("listed_step - replaced_step")
    )
    is_word = F.expr("level = 0 AND unlisted_step IS NULL")
    contributions = model.rare_grams.select(
        "key",
        F.when(is_word, F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("lead"),
        gain.alias("gain"),
        F.isnotnull("unlisted_step").alias("is_retained"),
    )
    aggregations = {
        "known": F.count("lead"),
        "over_unknown": F.sum("lead"),
        "rare_gain": F.sum("gain"),
        "rare_depth": F.count_if("is_retained"),
    }
    # Each join task emits a partial sum per row, so divide the shuffle partitions among the slices.
    spark = scanned.sparkSession
    partitions_per_slice = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _KEY_SLICES
    )
    n_partitions = max(partitions_per_slice, spark.sparkContext.defaultParallelism)

    def aggregate_slice(slice_idx: int) -> DataFrame:
        in_slice = F.pmod("key", F.lit(_KEY_SLICES)) == slice_idx
        joined = occurrences.where(in_slice).join(contributions.where(in_slice), "key")
        by_row = joined.coalesce(n_partitions).groupBy("row")
        return stage(
            by_row.agg(*[expr.alias(name) for name, expr in aggregations.items()])
        )

    with _shuffle_cleanup_enabled(spark):
        partial_sums = reduce(DataFrame.union, map(aggregate_slice, range(_KEY_SLICES)))
    return partial_sums.groupBy("row").agg(
        *[F.sum(name).alias(name) for name in aggregations]
    )
