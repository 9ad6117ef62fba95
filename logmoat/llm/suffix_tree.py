"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context: the words preceding the word to predict. Its parent is the same context
without the first word. The root is the empty context and holds the unigram frequencies.

* **Smoothing.** A node lists its frequent next words with discounted counts. The remaining
  probability mass backs off to the parent distribution over the unlisted words.
* **Pruning.** A node is retained if its count times the Kullback-Leibler divergence from its
  parent exceeds the cost of its parameters, or if a descendant is retained.
* **Prediction** uses the longest retained suffix of the preceding text. Contexts do not extend
  past the start-of-text boundary, which counts as a word.

The tree is stored as one level per n-gram order. Above unigrams, an n-gram is keyed by a hash of
its (n-1)-gram prefix (``context``) and suffix (``ending``). The full tree is a table of n-grams,
and :class:`SuffixTree` holds the frequent ones in memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmoat.llm.arrays import hash_uint64
from logmoat.llm.words import lower_case_words

BOUNDARY = 0

_ABSENT = -1
_SUFFIX_COLUMNS = ("ending", "ending_count")
_DELTA_COLUMNS = ("listed_step", "replaced_step", "unlisted_step")
# Any context outside the 1,000 most frequent precedes less than 0.1% of the tokens.
_BROADCAST_CONTEXTS = 1_000

Materializer = Callable[[DataFrame], DataFrame]


class Tokens(NamedTuple):
    """Word hashes with boundary tokens around each text. The leading boundary is not predicted."""

    hashes: np.ndarray
    offsets: np.ndarray
    is_predicted: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize a batch of texts into word hashes and boundary tokens."""
    words = lower_case_words(texts)
    hashes = np.insert(
        words.hashes.view(np.int64), np.repeat(words.offsets, 2)[1:-1], BOUNDARY
    )
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    is_predicted = np.ones(len(hashes), bool)
    is_predicted[offsets[:-1]] = False
    return Tokens(hashes, offsets, is_predicted)


def combine_ngram_keys(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their (n-1)-gram prefixes and suffixes."""
    return hash_uint64(
        hash_uint64(~prefixes.view(np.uint64)) + suffixes.view(np.uint64)
    ).view(np.int64)


def compute_ngram_keys(tokens: Tokens, n_levels: int) -> np.ndarray:
    """Compute the key of the n-gram ending at each token, for each level.

    A key is only valid where the n-gram fits within the token's text.
    """
    keys = np.zeros((n_levels, len(tokens.hashes)), np.int64)
    keys[0] = tokens.hashes
    for level in range(1, n_levels):
        keys[level, 1:] = combine_ngram_keys(keys[level - 1, :-1], keys[level - 1, 1:])
    return keys


def token_positions(tokens: Tokens) -> np.ndarray:
    """Return each token's position in its text, which is the highest n-gram level ending there."""
    return np.arange(len(tokens.hashes)) - np.repeat(
        tokens.offsets[:-1], np.diff(tokens.offsets)
    )


def find_ngram_extensions(is_known: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return the end positions of (n+1)-grams whose prefix and suffix are both known n-grams."""
    return np.flatnonzero(is_known[:-1] & is_known[1:] & tokens.is_predicted[1:]) + 1


@dataclass(frozen=True)
class NGramIndex:
    """Frequent n-gram keys by level. An n-gram's id is its index within its level."""

    levels: Sequence[np.ndarray]

    def numbers(self, tokens: Tokens) -> list[np.ndarray]:
        """Look up the id of the n-gram ending at each token for each level, or -1 if absent."""
        ngram_ids = [self._indexes[0].get_indexer(tokens.hashes)]
        for prev_keys, index in zip(self.levels, self._indexes[1:]):
            ends = find_ngram_extensions(ngram_ids[-1] != _ABSENT, tokens)
            keys = combine_ngram_keys(
                prev_keys[ngram_ids[-1][ends - 1]], prev_keys[ngram_ids[-1][ends]]
            )
            ngram_ids.append(np.full(len(tokens.hashes), _ABSENT))
            ngram_ids[-1][ends] = index.get_indexer(keys)
        return ngram_ids

    @cached_property
    def _indexes(self) -> list[pd.Index]:
        return [pd.Index(keys) for keys in self.levels]


@dataclass(frozen=True)
class SuffixTree:
    """In-memory tree of frequent contexts, stored as parent-to-child log10 probability deltas.

    ``retained[n]`` flags the n-grams of level ``n`` that are retained contexts of ``n + 1`` words.
    Descending into a context adds ``listed_steps[n]`` for the n-gram formed with the next word, or
    the context's backoff weight in ``unlisted_steps[n]`` if that word is not listed.
    """

    grams: NGramIndex
    word_counts: np.ndarray
    retained: Sequence[np.ndarray]
    listed_steps: Sequence[np.ndarray]
    unlisted_steps: Sequence[np.ndarray]

    def walk(
        self, ngram_ids: list[np.ndarray], tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the depth of each token's longest retained context, and the log10 ratio of the
        token's probability in that context to its unigram probability."""
        depths = np.zeros(len(tokens.hashes), np.int64)
        log_ratios = np.zeros(len(tokens.hashes))
        active = np.flatnonzero(tokens.is_predicted)
        for level, retained in enumerate(self.retained):
            active = active[ngram_ids[level][active - 1] != _ABSENT]
            active = active[retained[ngram_ids[level][active - 1]]]
            deltas = self.unlisted_steps[level][ngram_ids[level][active - 1]]
            next_ids = ngram_ids[level + 1][active]
            deltas[next_ids != _ABSENT] = self.listed_steps[level][
                next_ids[next_ids != _ABSENT]
            ]
            log_ratios[active] += deltas
            depths[active] += 1
        return depths, log_ratios


def build_tree(
    levels: Sequence[DataFrame],
    unigram_prob: Callable[[Column], Column],
    min_count: int,
    discount: float,
    penalty: float,
    materialize: Materializer,
) -> DataFrame:
    """Build the tree table by smoothing and pruning contexts.

    ``levels`` holds the ``key`` and ``count`` of all unigrams, followed by the higher-order n-grams
    that occur at least ``min_count`` times, with their ``context`` and ``ending``. ``unigram_prob``
    converts a word count to a probability, and ``materialize`` persists intermediate results.

    Each listed word costs ``penalty`` times the log of its context's count. The output has one row
    per n-gram. If its context is retained, the row has a ``listed_step``, and the context's backoff
    weight as ``replaced_step``. A retained context gets a second row with only ``unlisted_step``.

    Levels are processed from the highest order down, so a context's retained children are known
    when it is tested. Each n-gram is therefore shuffled once to join with its suffix, and at most
    once to join with its context.
    """
    unigrams = levels[0].where(F.col("count") >= min_count)
    joined = [
        unigrams.withColumns(dict.fromkeys(_SUFFIX_COLUMNS, F.lit(None).cast("bigint")))
    ]
    for ngrams in levels[1:]:
        joined.append(
            materialize(
                ngrams.join(
                    joined[-1].select("key", "count").toDF(*_SUFFIX_COLUMNS), "ending"
                )
            )
        )

    prob = (F.col("count") - discount) / F.col("total")
    suffix_prob = (F.col("ending_count") - discount) / F.col("parent_total")
    null_deltas = dict.fromkeys(_DELTA_COLUMNS, F.lit(None).cast("double"))
    tree_df = levels[0].withColumns({"level": F.lit(0), **null_deltas})
    parents = unigrams.select(F.col("key").alias("context")).limit(0)
    for level in reversed(range(1, len(levels))):
        parent_prob = unigram_prob(F.col("ending_count")) if level == 1 else suffix_prob
        deltas = materialize(
            _compute_log_prob_deltas(
                joined[level], joined[level - 1], parents, prob, parent_prob, penalty
            )
        )
        retained = deltas.where("is_first AND replaced_step IS NOT NULL")
        parents = retained.select(F.col("parent").alias("context")).distinct()
        ngrams = deltas.select("key", "count", "listed_step", "replaced_step")
        contexts = retained.selectExpr(
            "context AS key", "total AS count", "replaced_step AS unlisted_step"
        )
        for df, output_level in ((ngrams, level), (contexts, level - 1)):
            level_df = df.withColumn("level", F.lit(output_level))
            tree_df = tree_df.unionByName(level_df, allowMissingColumns=True)
    return tree_df


def collect_tree(frequent_df: DataFrame, depth: int) -> SuffixTree:
    """Collect :func:`build_tree` rows, already filtered by minimum count, into an in-memory tree."""
    delta_aggs = [F.max(name).alias(name) for name in ("listed_step", "unlisted_step")]
    ngrams = frequent_df.groupBy("level", "key", "count").agg(*delta_aggs)
    levels = [
        ngrams.where(F.col("level") == level).toArrow() for level in range(depth + 1)
    ]
    return SuffixTree(
        NGramIndex([level["key"].to_numpy() for level in levels]),
        levels[0]["count"].to_numpy(),
        [level["unlisted_step"].is_valid().to_numpy() for level in levels[:-1]],
        [level["listed_step"].to_numpy() for level in levels[1:]],
        [level["unlisted_step"].to_numpy() for level in levels[:-1]],
    )


def _compute_log_prob_deltas(
    ngrams: DataFrame,
    lower_ngrams: DataFrame,
    parents: DataFrame,
    prob: Column,
    parent_prob: Column,
    penalty: float,
) -> DataFrame:
    """Compute the log10 probability deltas for one level of n-grams.

    Deltas are null unless the context passes the divergence test or is in ``parents``.
    ``is_first`` flags one n-gram per context.

    A frequent context may list most of the vocabulary, which would skew a single task. A fixed
    number of hot contexts are therefore broadcast, and their n-grams are aggregated map-side.
    """
    hot_keys = (
        lower_ngrams.orderBy(F.desc("count")).limit(_BROADCAST_CONTEXTS).select("key")
    )
    is_hot = F.col("context").isin([row.key for row in hot_keys.collect()])
    contexts = (
        lower_ngrams.select("key", "count", *_SUFFIX_COLUMNS)
        .toDF("context", "total", "parent", "parent_total")
        .join(parents.withColumn("is_parent", F.lit(True)), "context", "left")
    )
    aggs = {
        "own_sum": F.sum(prob),
        "inherited_sum": F.sum(parent_prob),
        "listed_divergence": F.sum(prob * F.log(prob / parent_prob)),
        "n_listed": F.count("*"),
        "first_key": F.min("key"),
    }
    hot_ngrams = ngrams.join(F.broadcast(contexts.where(is_hot)), "context")
    hot_stats = hot_ngrams.groupBy("context").agg(
        *[aggs[name].alias(name) for name in aggs]
    )
    with_stats = (
        ngrams.where(~is_hot)
        .join(contexts, "context")
        .withColumns(
            {name: aggs[name].over(Window.partitionBy("context")) for name in aggs}
        )
        .unionByName(hot_ngrams.join(F.broadcast(hot_stats), "context"))
    )

    total = F.col("total")
    backoff_mass = 1 - F.col("own_sum")
    backoff_weight = backoff_mass / (1 - F.col("inherited_sum"))
    divergence = F.col("listed_divergence") + backoff_mass * F.log(backoff_weight)
    diverges = total * divergence > penalty * F.col("n_listed") * F.log(total)
    is_retained = diverges | F.col("is_parent")
    return with_stats.select(
        "key",
        "count",
        "context",
        "total",
        "parent",
        (F.col("key") == F.col("first_key")).alias("is_first"),
        F.when(is_retained, F.log10(prob / parent_prob)).alias("listed_step"),
        F.when(is_retained, F.log10(backoff_weight)).alias("replaced_step"),
    )
