"""Test the linear-chain CRF against brute force and the classifier on held-out documents."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from logmoat.llm import quality, queries
from logmoat.llm.crf import forward_backward
from logmoat.llm.line_features import extract_line_features
from logmoat.llm.quality import TrainingConfig, score_quality, train_quality_model
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def good_line(generator):
    return (
        " ".join(generate_words(generator, generator.randint(5, 40))).capitalize() + "."
    )


def bad_line(generator):
    """Generate a synthetic low-quality line."""
    return "!!! ".join(generate_words(generator, generator.randint(5, 40))).upper()


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(11)
    line_factories = [(bad_line, good_line)[i % 2] for i in range(200)]
    texts = [
        "\n".join(make_line(rng) for _ in range(rng.randint(1, 4)))
        for make_line in line_factories
    ]
    labels = [(i, i % 2) for i in range(200)] * 2 + [
        (None, 1),
        (200, 1),
        (201, 0),
        (203, None),
    ]
    return documents(spark, [*texts, *EDGE_CASE_TEXTS]), make_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(12)
    offsets = np.array([0, 1, 1, 4, 12, 17])
    scores = rng.normal(0, 3, offsets[-1])
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    counts = np.zeros((2, 2))
    log_partition = 0.0
    for emissions in filter(len, np.split(scores, offsets[1:-1])):
        label_seqs = np.array(list(product((0, 1), repeat=len(emissions))))
        transition_scores = transitions[label_seqs[:, :-1], label_seqs[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(label_seqs @ emissions + transition_scores)
        log_partition += np.log(weights.sum())
        marginals += list(weights @ label_seqs / weights.sum())
        for labels, weight in zip(label_seqs, weights / weights.sum()):
            for pair in pairwise(labels):
                counts[pair] += weight
    actual = forward_backward(scores, transitions, offsets)
    assert actual.marginals == pytest.approx(marginals)
    assert actual.transition_counts == pytest.approx(counts)
    assert actual.log_partition == pytest.approx(log_partition)


def test_line_features_are_batch_independent():
    texts = [*EDGE_CASE_TEXTS[1:], "a a b\n\n \nEnd. \r\na a b", "b", "b"]
    batched = extract_line_features(pa.array(texts))
    per_text = [extract_line_features(pa.array([text])) for text in texts]
    assert np.isfinite(batched.features).all()
    assert batched.features == pytest.approx(
        np.vstack([lines.features for lines in per_text])
    )
    assert (per_text[-3].numbers.tolist(), per_text[-3].lengths.tolist()) == (
        [0, 3, 4],
        [3, 4, 3],
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(13)
    line_factories = [good_line] * 4 + [bad_line] * 3 + [good_line] * 3
    docs = documents(spark, ["\n".join(make_line(rng) for make_line in line_factories)])
    (row,) = collect_rows(score_quality(docs, model, with_lines=True))
    assert [line["good"] > 0.5 for line in row["lines"]] == [
        make_line is good_line for make_line in line_factories
    ]
    line_scores, lengths = (
        [line[name] for line in row["lines"]] for name in ("good", "length")
    )
    assert row["score"] == pytest.approx(np.average(line_scores, weights=lengths))
    assert (row["n_lines"], row["n_bad_lines"]) == (10, 3)


def test_edge_cases_are_scored_and_filtering_preserves_columns(spark, model):
    rng = random.Random(14)
    low_quality_text = "\n".join(
        [good_line(rng)] + [bad_line(rng) for _ in range(5_000)]
    )
    rows = [
        (None, text, "own")
        for text in (*EDGE_CASE_TEXTS, low_quality_text, good_line(rng))
    ] * 2
    docs = make_df(spark, "doc_id bigint, text string, score string", rows)
    scored = collect_rows(score_quality(docs, model))
    scores = {row["text"]: row["score"] for row in scored}
    assert len(scored) == len(rows)
    assert all(0 <= row["score"] == scores[row["text"]] <= 1 for row in scored)
    assert [scores[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0] and scores[
        low_quality_text
    ] < 0.05

    filtered_df = quality.drop_low_quality(docs, model, 0.3)
    assert sorted(map(tuple, filtered_df.collect())) == sorted(
        r for r in rows if scores[r[1]] >= 0.3
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert score_quality(docs.limit(0), model).count() == 0


def test_training_is_order_independent_and_respects_max_lines(examples, model):
    docs, labels = examples
    retrained = train_quality_model(
        docs.union(docs).repartition(3), labels.repartition(2)
    )
    assert retrained.weights.tolist() == model.weights.tolist()
    assert not train_quality_model(
        docs, labels, TrainingConfig(max_lines=0)
    ).weights.any()


def test_model_save_load_round_trip(spark, model, tmp_path):
    quality.save_quality_model(spark, model, str(tmp_path / "model.json"))
    loaded = quality.load_quality_model(spark, str(tmp_path / "model.json"))
    assert (loaded.weights == model.weights).all()
    assert (loaded.transitions == model.transitions).all()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    scored = collect_rows(queries.quality_scores(spark, medium_dir))
    assert len(scored) == len(read_table_rows(medium_dir, "documents"))
    for label in (0, 1):
        held_out = [
            r for r in scored if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.95
