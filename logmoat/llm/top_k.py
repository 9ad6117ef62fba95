"""Exact top-k inner-product search using the three-phase uniform threshold (Cao and Wang, 2004).

The dimensions are split into ``m`` slices. For a given query, each slice produces one partial score
per row, and a row's total score is the sum of its ``m`` partial scores.

1. Each task selects its local top ``k`` rows per slice and computes their total scores. The
   ``k``-th best across all tasks is a cutoff: a lower bound on the true top ``k`` scores.
2. The cutoffs are broadcast. A row that reaches a cutoff has a partial score of at least
   ``cutoff / m``, so only those partial scores are kept. Substituting that threshold for the rest
   gives an upper bound on the row's score, and rows whose bound is below the cutoff are pruned.
3. The remaining candidates are scored in exact integer arithmetic and ranked.

Rows are scanned twice per query block and never shuffled: a task has all slices of its rows, so it
scores its candidates locally and emits at most ``k`` rows per query.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.llm.batches import map_batches, named
from logmoat.primitives.ordering import number_rows, top_n_per_group
from logmoat.scratch import scratch_path

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_TILE_QUERIES = 128
_TILE_ROWS = 4_096
_EXACT_COMPONENTS = 2**20
_INT64_LIMITS = np.iinfo(np.int64)
_ROUNDING_TOLERANCE = 4 * np.finfo(np.float64).eps

Selector = Callable[[np.ndarray, slice], np.ndarray]


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    slices: int = 2,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Return up to ``k`` highest-scoring rows per query, with schema :data:`RESULT_SCHEMA`.

    Both inputs have integer ids and integer vectors. A query never matches a row with its own id.
    Ties are broken by the smaller id. Queries are broadcast in blocks of at most ``block_bytes``.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded. Duplicate
    corpus rows are separate candidates, while queries are deduplicated by id, keeping the smallest
    vector. Scores are clamped to the int64 range. Other columns are ignored.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1.")
    spark = corpus_df.sparkSession
    candidates_df = _prepare_vectors(corpus_df, id_col, vector_col)
    valid_df = _prepare_vectors(queries_df, id_col, vector_col).filter(
        "forall(vector, x -> x IS NOT NULL)"
    )
    numbered_df = number_rows(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), ["id"], "no"
    )
    num_queries, dim = numbered_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_queries:
        return spark.createDataFrame([], RESULT_SCHEMA)

    output_dir = scratch_path(spark, "top-k")
    queries_per_block = max(block_bytes // (8 * (dim + 3 * k)), 1)
    for start in range(0, num_queries, queries_per_block):
        block_df = numbered_df.filter(
            F.col("no").between(start, start + queries_per_block - 1)
        )
        block_bc = spark.sparkContext.broadcast(
            _to_vector_matrix(block_df.toArrow().sort_by("id"))
        )
        _search_block(block_bc, candidates_df, k, slices).write.mode("append").parquet(
            output_dir
        )
        block_bc.unpersist()
    return spark.read.schema(RESULT_SCHEMA).parquet(output_dir)


def local_top_k_mask(partial_scores: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: return a (query, row) mask of the rows in the top ``k`` of any slice."""
    mask = np.zeros(partial_scores.shape, bool)
    kth = max(partial_scores.shape[2] - k, 0)
    np.put_along_axis(
        mask, np.argpartition(partial_scores, kth, axis=2)[:, :, kth:], True, axis=2
    )
    return mask.any(axis=0)


def threshold_candidate_mask(
    partial_scores: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Phase 2: return a (query, row) mask of the rows whose upper bound reaches the cutoff."""
    min_scores = (
        cutoffs - np.abs(cutoffs) * _ROUNDING_TOLERANCE * len(partial_scores)
    )[:, None]
    threshold = min_scores / len(partial_scores)
    mask = partial_scores >= threshold
    return mask.any(axis=0) & (
        np.where(mask, partial_scores, threshold).sum(axis=0) >= min_scores
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        named(id_col).cast("bigint"), named(vector_col).cast("array<bigint>")
    )
    return typed_df.toDF("id", "vector").filter("id IS NOT NULL")


def _search_block(
    block_bc: Broadcast, candidates_df: DataFrame, k: int, slices: int
) -> DataFrame:
    def rank_candidates(selector: Selector) -> DataFrame:
        scored_df = map_batches(
            candidates_df,
            lambda batches: _top_k_per_partition(
                batches, block_bc.value, selector, k, slices
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )
        return top_n_per_group(
            scored_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    phase1_df = rank_candidates(lambda scores, _: local_top_k_mask(scores, k))
    kth_best = phase1_df.filter(
        (F.col("rank") == k) & (F.col("score") > _INT64_LIMITS.min)
    ).toArrow()
    cutoffs = np.full(len(block_bc.value.ids), -np.inf)
    cutoffs[np.searchsorted(block_bc.value.ids, kth_best["query_id"])] = kth_best[
        "score"
    ]
    cutoffs_bc = candidates_df.sparkSession.sparkContext.broadcast(cutoffs)
    top_k_df = rank_candidates(
        lambda scores, tile: threshold_candidate_mask(scores, cutoffs_bc.value[tile])
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch],
    queries: _Vectors,
    selector: Selector,
    k: int,
    slices: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` rows by exact score, among those chosen by ``selector``."""
    query_starts = range(0, len(queries.ids), _TILE_QUERIES)
    top_k = {query_start: np.zeros((3, 0), np.int64) for query_start in query_starts}
    for batch in batches:
        for offset in range(0, len(batch), _TILE_ROWS):
            rows = _to_vector_matrix(
                pa.table(batch[offset : offset + _TILE_ROWS]), queries.matrix.shape[1]
            )
            for query_start in query_starts if len(rows.ids) else ():
                tile = slice(query_start, query_start + _TILE_QUERIES)
                query_ids = queries.ids[tile]
                query_matrix = queries.matrix[tile]
                is_self_match = query_ids[:, None] == rows.ids
                partial_scores = _compute_partial_scores(
                    query_matrix, rows.matrix, slices
                )
                partial_scores[:, is_self_match] = -np.inf
                query_idx, row_idx = np.nonzero(
                    selector(partial_scores, tile) & ~is_self_match
                )
                scores = _compute_exact_scores(
                    query_matrix, rows.matrix, query_idx, row_idx
                )
                entries = np.stack([query_ids[query_idx], rows.ids[row_idx], scores])
                top_k[query_start] = _top_k_per_query(
                    np.hstack([top_k[query_start], entries]), k
                )
    for entries in top_k.values():
        yield pa.record_batch(list(entries), ["query_id", "vec_id", "score"])


def _to_vector_matrix(table: pa.Table, dim: int | None = None) -> _Vectors:
    """Stack null-free vectors into a matrix, padded or truncated to ``dim`` (default: longest)."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    components = vectors.flatten()
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    is_complete = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_complete[row_idx[components.is_null().to_numpy(zero_copy_only=False)]] = False
    col_idx = np.arange(len(row_idx)) - (np.cumsum(lengths) - lengths)[row_idx]
    matrix = np.zeros(
        (len(vectors), lengths.max(initial=0) if dim is None else dim), np.int64
    )
    in_bounds = col_idx < matrix.shape[1]
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = components.fill_null(0).to_numpy()[
        in_bounds
    ]
    return _Vectors(table["id"].to_numpy()[is_complete], matrix[is_complete])


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, slices: int
) -> np.ndarray:
    """Compute float partial scores by (slice, query, row), plus the worst-case rounding error."""
    queries = queries.astype(np.float64)
    rows = rows.astype(np.float64)
    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1))
    parts = zip(
        np.array_split(queries, slices, axis=1), np.array_split(rows, slices, axis=1)
    )
    return np.stack([left @ right.T for left, right in parts]) + norms * (
        rows.shape[1] * _ROUNDING_TOLERANCE
    )


def _compute_exact_scores(
    queries: np.ndarray, rows: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Phase 3: compute each pair's inner product, using Python ints if int64 could overflow."""
    max_norms = [np.linalg.norm(matrix, axis=1).max() for matrix in (queries, rows)]
    if max_norms[0] * max_norms[1] >= 2.0**62:
        queries, rows = queries.astype(object), rows.astype(object)
    scores = np.zeros(len(query_idx), np.int64)
    chunk_size = _EXACT_COMPONENTS // (rows.shape[1] + 1) + 1
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products = (queries[query_idx[chunk]] * rows[row_idx[chunk]]).sum(axis=1)
        scores[chunk] = dot_products.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
    return scores


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, vec_ids, scores = entries
    sorted_entries = entries[:, np.lexsort((vec_ids, ~scores, query_ids))]
    ranks = np.arange(len(scores)) - np.searchsorted(
        sorted_entries[0], sorted_entries[0]
    )
    return np.ascontiguousarray(sorted_entries[:, ranks < k])
