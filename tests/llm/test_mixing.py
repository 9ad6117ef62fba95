"""Test budget allocation, inclusion probabilities and Pareto sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logmoat.llm import queries
from logmoat.llm.mixing import plan_mixture, repeat_rows, allocate_budget, source_sizes
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import make_df, read_table_rows

DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def mixed(docs, epochs, **options):
    targets = source_sizes(docs).withColumn("target", F.col("source_size") * epochs)
    return plan_mixture(docs, targets, **options).assign_copies(docs)


def shared_out(sizes, weights, budget):
    targets = {
        key: budget * weights[key] / sum(weights[other] for other in sizes)
        for key in sizes
    }
    capped = {key: 2.0 * size for key, size in sizes.items() if targets[key] > 2 * size}
    uncapped = {key: size for key, size in sizes.items() if key not in capped}
    return (
        capped | shared_out(uncapped, weights, budget - sum(capped.values()))
        if capped
        else targets
    )


def test_redistributes_excess_budget_until_no_target_exceeds_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 200, 3.0),
        ("c", 500, 1.0),
        (None, 0, 1.0),
        ("e", 90, None),
    ]
    sources = make_df(spark, "source string, source_size bigint, weight double", rows)
    for ratio, expected_c in ((1.5, 780), (9.0, 1_000)):
        targets = {
            row["source"]: row["target"]
            for row in collect_rows(allocate_budget(sources, ratio, 2))
        }
        assert targets == pytest.approx(
            {"a": 20, "b": 400, "c": expected_c, None: 0, "e": 0}
        )


def test_samples_have_fixed_size_and_match_inclusion_probabilities(spark):
    sizes = (8, 16, 16, 32, 32, 64, 64, 128, 128, 4_096)
    num_sources = 600
    rows = [
        (s * 10 + i, str(s), size)
        for s in range(num_sources)
        for i, size in enumerate(sizes)
    ]
    # With a scale of 3 / 488, the inclusion probabilities of the nine smaller documents sum to 3.
    remainder = 4_096 + sum(size * size for size in sizes[:-1]) * 3 / 488
    result = collect_rows(
        mixed(make_df(spark, DOCS_SCHEMA, rows), 1 + remainder / sum(sizes), draws=1)
    )
    sampled = [row for row in result if row["copies"] == 2]
    assert {row["copies"] for row in result} == {1, 2}
    assert (
        list(Counter(row["source"] for row in sampled).values())
        == [1 + 3] * num_sources
    )
    sample_counts = Counter(row["doc_id"] % 10 for row in sampled)
    for row in result:
        assert row["inclusion"] == pytest.approx(min(row["size"] * 3 / 488, 1))
        frequency = sample_counts[row["doc_id"] % 10] / num_sources
        assert frequency == pytest.approx(row["inclusion"], abs=0.06)


def test_mixture_is_order_independent_with_skew_and_edge_cases(spark, as_if_large):
    rng = random.Random(10)
    sources = ["hot"] * 4 + ["other", None]
    rows = [
        (doc_id, rng.choice(sources), rng.randint(1, 500)) for doc_id in range(3_000)
    ]
    rows += [
        (None, "hot", 40),
        (-1, "hot", None),
        (-2, "hot", -3),
        (-3, "blank", 0),
        *rows[:5],
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"copies": F.lit("old"), "odds": F.lit("own")}
    )
    result = collect_rows(mixed(docs, 0.4))
    assert_same_rows(mixed(docs.repartition(3, "size"), 0.4), result)

    assert len(result) == len(rows) and {row["odds"] for row in result} == {"own"}
    sampled_words = Counter()
    copies = defaultdict(set)
    for row in result:
        sampled_words[row["target"]] += max(row["size"] or 0, 0) * row["copies"]
        copies[row["doc_id"]].add(row["copies"])
    assert all(
        words == pytest.approx(target, rel=0.005)
        for target, words in sampled_words.items()
    )
    assert all(len(counts) == 1 for counts in copies.values())
    assert copies[-1] == copies[-2] == copies[-3] == {0}


def test_repeat_rows_emits_one_row_per_copy(spark):
    repeated_df = repeat_rows(make_df(spark, "copies int", [(0,), (1,), (2,), (None,)]))
    assert sorted(map(tuple, repeated_df.collect())) == [(1, 0), (2, 0), (2, 1)]


def test_query_meets_every_target(spark, medium_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(medium_dir, "documents")}
    sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(brute_force.words(doc["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = shared_out(sizes, weights, 1.5 * sizes.total())

    result = collect_rows(queries.get_source_mixture(spark, medium_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(docs)
    for row in result:
        doc = docs[row["doc_id"]]
        assert row["size"] == len(brute_force.words(doc["text"]))
        assert row["source_size"] == sizes[doc["source"]]
        assert row["target"] == pytest.approx(targets[doc["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[doc["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, rel=0.02)
