"""Test the suffix-tree language model against a dictionary-based reference implementation."""

import random
import re
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from logmoat.llm import language_model, queries
from logmoat.llm.language_model import TreeGrowthConfig, fit_language_model, score_texts
from logmoat.llm.suffix_tree import BOUNDARY, tokenize
from logmoat.scratch import checkpoint_root, stage
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    capture_shuffles,
)
from tests.llm.brute_force import SuffixModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
)

# Synthetic phrases whose last word depends on up to three preceding words.
PHRASES = (
    "red fox runs far",
    "old fox runs home",
    "old hen sits",
    "and",
    "so",
    "the",
    "The fox",
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(15)
    lengths = [rng.randint(1, 12) for _ in range(300)] + [8_000]
    phrases = [*PHRASES * 40, *generate_words(rng, 60)]
    return [
        *(" ".join(rng.choices(phrases, k=n)) for n in lengths),
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_language_model(documents(spark, texts))


def test_scores_match_reference_model(spark, texts, model, as_if_large):
    config = TreeGrowthConfig()
    reference = SuffixModel(texts, config.max_depth, config.min_count, config.discount)
    assert (b"old", b"fox", b"runs") in reference.retained and (
        b"and",
        b"so",
    ) not in reference.retained
    assert (
        sum(level.sum() for level in model.tree.retained) == len(reference.retained) - 1
    )

    eval_texts = [*texts, "never seen before", "red fox runs home " * 50]
    rows = [(None, text, "old", 1) for text in eval_texts]
    docs = make_df(spark, "doc_id bigint, text string, score string, row int", rows)
    expected = [
        {"doc_id": None, "text": t, "row": 1, **reference.score(t)} for t in eval_texts
    ]
    assert_same_rows(score_texts(docs, model), expected)


@pytest.mark.parametrize("min_share, filters_are_full", [(0.01, False), (1.0, True)])
def test_learns_ngrams_too_rare_to_broadcast(
    spark, texts, monkeypatch, min_share, filters_are_full
):
    if filters_are_full:
        monkeypatch.setattr("logmoat.llm.key_filter._MAX_SLOTS", 1)
    # Synthetic phrase that occurs just often enough to meet min_count.
    train_texts = [*texts, *["the quiet heron wades upstream"] * 4]
    config = TreeGrowthConfig(min_share=min_share)
    reference = SuffixModel(
        train_texts, config.max_depth, config.min_count, config.discount
    )
    assert (b"heron",) in reference.retained

    eval_texts = [*train_texts, "old heron wades home", "never seen before"]
    expected = [{"text": text, **reference.score(text)} for text in eval_texts]
    fitted_model = fit_language_model(documents(spark, train_texts), config)
    assert_same_rows(
        score_texts(documents(spark, eval_texts), fitted_model, keep=["text"]), expected
    )


def test_mixed_broadcast_and_shuffled_contexts_match_reference(
    spark, texts, monkeypatch
):
    monkeypatch.setattr("logmoat.llm.suffix_tree._BROADCAST_CONTEXTS", 3)
    # Synthetic phrases whose last word is determined by the first, not by the two in between.
    train_texts = [*texts, None, "", *["left gate arm up", "right gate arm down"] * 20]
    config = TreeGrowthConfig(min_share=0.001)
    reference = SuffixModel(
        train_texts, config.max_depth, config.min_count, config.discount
    )
    assert {(b"left", b"gate", b"arm"), (b"gate", b"arm")} <= reference.retained

    docs = documents(spark, train_texts)
    expected = [{"text": text, **reference.score(text)} for text in train_texts]
    assert_same_rows(
        score_texts(docs, fit_language_model(docs, config), keep=["text"]), expected
    )


def test_training_shuffles_bounded_rows_per_ngram(spark, as_if_large):
    # Use distinct synthetic words so that every tree level has one n-gram per word.
    words = [f"word{number}" for number in range(5_000)]
    config = TreeGrowthConfig(min_share=1.0)
    with capture_shuffles(spark) as shuffles:
        fit_language_model(
            documents(spark, [" ".join(words)] * config.min_count), config
        )
    join_or_agg_pattern = re.compile(r"\((key|context|ending)#.*ENSURE_REQUIREMENTS")
    row_count = sum(
        step.rows for step in shuffles if join_or_agg_pattern.search(step.description)
    )
    # Each n-gram is shuffled twice to join with its sub-grams, twice as a sub-gram, once as a parent.
    assert 0 < row_count <= 5 * config.max_depth * len(words)


@pytest.mark.parametrize("ends", [1, 100])
def test_rank_encoding_of_frequent_keys_round_trips(spark, ends):
    counts = [(BOUNDARY, ends), (-(2**60), 10), (2**61, 50), (2**62, 9), (-(2**63), 9)]
    frequent = language_model._frequent_keys(
        make_df(spark, "key bigint, count bigint", counts), 10
    )
    keys = np.array([key for key, _ in counts])
    encoded = language_model._keys_to_ranks(keys, frequent)
    assert encoded.tolist() == [BOUNDARY, 2, 1, 2**62, -(2**63)]
    assert language_model._ranks_to_keys(encoded, frequent).tolist() == keys.tolist()


def test_rare_keys_are_joined_in_batches_with_shuffle_cleanup(
    spark, model, monkeypatch
):
    conf_key = language_model._SHUFFLE_CLEANUP_CONF
    cleanup_values = []

    def stage_spy(df):
        if "Join" in get_physical_plan(df):
            cleanup_values.append(spark.conf.get(conf_key))
        return stage(df)

    monkeypatch.setattr(language_model, "stage", stage_spy)
    original_value = spark.conf.get(conf_key)
    scored_df = score_texts(documents(spark, PHRASES), model)
    assert len(cleanup_values) > 1 and set(cleanup_values) == {"true"}
    assert (
        "explode" not in get_physical_plan(scored_df)
        and spark.conf.get(conf_key) == original_value
    )


def test_rare_keys_are_staged_one_document_batch_at_a_time(
    spark, texts, model, monkeypatch
):
    scratch_dir = Path(urlparse(checkpoint_root(spark)).path)
    original_rare_sums = language_model._rare_sums
    batch_sizes = []

    def rare_sums_spy(batch_df, fitted_model):
        assert len(list(scratch_dir.glob("score-*"))) == 1
        batch_sizes.append(batch_df.count())
        return original_rare_sums(batch_df, fitted_model)

    monkeypatch.setattr(language_model, "_rare_sums", rare_sums_spy)
    scored_df = score_texts(documents(spark, texts), model)
    assert max(batch_sizes) < sum(batch_sizes) == scored_df.count() == len(texts)
    assert not list(scratch_dir.glob("score-*"))


@pytest.mark.parametrize(
    "history", ["", "and", "old fox", "red fox runs", "unknown fox"]
)
def test_next_word_probabilities_sum_to_one(texts, model, history):
    unigram = SuffixModel(texts, 0, 1, 0.0)
    candidates = [*unigram.counts, b"unknown"]
    tokens = tokenize(
        pa.array([f"{history} {(word or b'').decode()}" for word in candidates])
    )
    _, gains = model.tree.walk(model.tree.grams.numbers(tokens), tokens)
    next_gains = gains[tokens.offsets[:-1] + 1 + len(history.split())]
    total = sum(
        unigram.probability((), word) * 10**gain
        for word, gain in zip(candidates, next_gains)
    )
    assert total == pytest.approx(1)


def test_empty_model_assigns_probability_one(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df)
    (row,) = collect_rows(score_texts(documents(spark, ["some words"]), empty_model))
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, pytest.approx(0))
    assert score_texts(empty_df, empty_model).count() == 0


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    docs = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs}
    reference = SuffixModel(
        [text for doc_id, text in docs.items() if not held_out[doc_id]], 3, 4, 0.75
    )
    totals = {"train_tokens": reference.counts.total()}
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out[doc_id],
            **totals,
            **reference.score(text),
        }
        for doc_id, text in docs.items()
    ]
    assert_same_rows(queries.language_model_scores(spark, small_dir), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in expected if row["held_out"]) > 0
    )
