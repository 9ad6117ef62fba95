"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from logmoat.llm import overlap_bounds, queries
from logmoat.llm.arrays import lengths_to_offsets
from logmoat.llm.components import connected_components
from logmoat.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from logmoat.llm.sketches import EMPTY_BIN, compute_similarity_sketches
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
)


def compute_sketches(sets, num_bins):
    lengths = np.array([len(members) for members in sets])
    return compute_similarity_sketches(
        np.concatenate(sets).astype(np.uint64), lengths_to_offsets(lengths), num_bins
    )


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = rng.choice(["one", "other"])
    return edited


def test_sketches_fill_all_bins_for_nonempty_sets_and_are_batch_independent():
    sets = [np.arange(count) for count in (1, 2, 30, 50_000, 0)]
    batched = compute_sketches(sets, 128)
    assert (batched[:-1] != EMPTY_BIN).all() and (batched[-1] == EMPTY_BIN).all()
    assert all(
        (compute_sketches([members], 128)[0] == sketch).all()
        for members, sketch in zip(sets, batched)
    )


@pytest.mark.parametrize("union", [5, 100, 2_000])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(union):
    supersets = [np.arange(union) + trial * union for trial in range(400)]
    subsets = [superset[: union * 4 // 5] for superset in supersets]
    estimates = (compute_sketches(supersets, 64) == compute_sketches(subsets, 64)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.var() < 1.15 * 0.8 * 0.2 / 64


def test_groups_match_brute_force_on_dense_clusters_and_edge_cases(spark, as_if_large):
    rng = random.Random(3)
    base = generate_words(rng, 90)
    shared_prefix = generate_words(rng, 60)
    window_source = generate_words(rng, 400)
    long_text = generate_words(rng, 30_000)
    word_lists = [
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(250)),
        *(shared_prefix + generate_words(rng, rng.randint(5, 30)) for _ in range(80)),
        *(window_source[start : start + 100] for start in range(0, 300, 10)),
        *[generate_words(rng, 20)] * 200,
        *(list("abcdefghijklm"[:count]) for count in (6, 7, 8, 11, 13)),
        long_text,
        long_text[:20_000] + generate_words(rng, 10_000),
        generate_words(rng, 1_000) + long_text[1_000:],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    actual = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(actual, brute_force.near_duplicates(dict(enumerate(texts)), 4, 80))


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_shared_quotes(spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(120)]
    shared_quote_sets = [
        {*range(100, 130), *range(1_000 * n, 1_000 * n + 10)} for n in range(1, 30)
    ]
    rows = [
        (node, node // 2, sorted(members))
        for node, members in enumerate(sets + shared_quote_sets)
    ]
    shingles_df = make_df(
        spark, "node bigint, component bigint, shingles array<bigint>", rows
    )
    postings = overlap_bounds.filter_candidate_postings(
        overlap_bounds.build_prefix_postings(shingles_df, 80)
    )
    candidate_pairs = {
        frozenset(row.values())
        for row in collect_rows(overlap_bounds.remaining_pairs(postings))
    }
    similar_pairs = {
        frozenset((a, b))
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if a // 2 < b // 2 and 5 * len(left & right) >= 4 * len(left | right)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert all(node < len(sets) for pair in candidate_pairs for node in pair)


def test_connected_components_when_edges_exceed_task_limit(spark):
    rng = random.Random(5)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
    ] * 2
    rng.shuffle(edges)
    edges_df = make_df(spark, "a bigint, b bigint", [*edges, (None, 3)])
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    expected = [
        {"node": node, "component": root}
        for node, root in roots.items()
        if node != root
    ]
    assert_same_rows(connected_components(edges_df, task_links=30), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = (
        " ".join(generate_words(random.Random(seed), 100)) for seed in (6, 7)
    )
    expected = [
        (1, text, "a", None),
        (3, None, "b", 1),
        (4, "", None, 2),
        (None, text, "c", 3),
    ]
    expected += [(5, other_text, "d", 4), (5, "the same id with another text", "e", 5)]
    rows = [
        *expected,
        expected[0],
        (2, text + " more", "f", 6),
        (6, other_text.replace("a", "A"), "g", 7),
    ]
    docs = make_df(spark, "doc_id bigint, text string, kept string, node int", rows)
    assert_same_rows(
        drop_near_duplicates(docs), [dict(zip(docs.columns, row)) for row in expected]
    )


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = brute_force.near_duplicates(texts, 4, 80)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicate_components(spark, small_dir), expected)
    assert SimilarityConfig().miss_probability() < 3e-6
