"""Threshold-based top-k search exactly matches brute-force scoring of all pairs."""

import random

import numpy as np
import pytest

from logmoat.llm import queries, statements
from logmoat.llm.top_k import quantize, top_k_inner_products, threshold_candidate_mask
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, score string"


def table(spark, rows):
    return make_df(spark, VECTORS_SCHEMA, [(*row, "own") for row in rows])


@pytest.mark.parametrize("slices, block_bytes", [(2, 2**20), (9, 20_000)])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, slices, block_bytes):
    rng = random.Random(16)
    rows = [(i, [rng.randint(-3, 3) for _ in range(7)]) for i in range(400)]
    rows += [(i, [2, -1, 0, 3, 1, 1, -2]) for i in range(400, 600)]
    rows += [(-4, []), (-8, [5, 5]), (-12, [1] * 9), (-16, [0] * 7), rows[1], rows[401]]
    query_rows = [row for row in rows if row[0] % 4 == 0]
    invalid_rows = [(None, [9] * 7), (700, None), (704, [9, None])]
    result_df = top_k_inner_products(
        table(spark, query_rows * 2 + invalid_rows),
        table(spark, rows + invalid_rows),
        5,
        slices=slices,
        block_bytes=block_bytes,
    )
    assert_same_rows(result_df, brute_force.top_k(query_rows, rows, 5))


def test_scores_are_exact_beyond_float_precision_and_k_can_exceed_row_count(spark):
    rows = [(i, [2**60 + i, -(2**60), i % 2]) for i in range(1, 6)]
    query_rows = [(0, [3, 3, -4]), (9, [-1, 0, 0])]
    for k in (2, 10):
        result_df = top_k_inner_products(
            table(spark, query_rows), table(spark, rows), k
        )
        assert_same_rows(result_df, brute_force.top_k(query_rows, rows, k))


def test_empty_queries_or_corpus_return_no_rows(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert top_k_inner_products(empty_df, single_row_df, 3).isEmpty()
    assert top_k_inner_products(single_row_df, empty_df, 3).isEmpty()


def test_threshold_mask_prunes_most_candidates_without_false_negatives():
    partial_scores = np.random.default_rng(17).normal(size=(2, 20, 5_000))
    totals = partial_scores.sum(axis=0)
    cutoffs = np.sort(totals, axis=1)[:, -10]
    mask = threshold_candidate_mask(partial_scores, cutoffs)
    assert mask[totals >= cutoffs[:, None]].all() and mask.mean() < 0.1


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = make_df(
        spark, "v array<float>", [([0.5, -0.0001, float("nan"), float("-inf"), None],)]
    )
    (row,) = collect_rows(vectors_df.select(quantize("v", 1_024).alias("v")))
    assert row["v"] == [512, -1, None, None, None]


def test_query_matches_reference_sql(spark, medium_dir):
    expected = (
        connect_duckdb(medium_dir).sql(statements.NEAREST_EMBEDDINGS).to_arrow_table()
    )
    assert len(expected)
    assert_same_rows(
        queries.find_nearest_embeddings(spark, medium_dir), expected.to_pylist()
    )
