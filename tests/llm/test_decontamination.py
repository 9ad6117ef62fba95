"""Test benchmark decontamination against a brute-force edit-distance reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from logmoat.llm import queries
from logmoat.llm.decontamination import drop_contaminated, find_contamination
from logmoat.llm.edit_distance import MyersPattern
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark question.
QUESTION = "Which of the nine rivers of Zembla runs north, and how long is it?"


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_myers_matches_brute_force(pattern, text):
    assert MyersPattern(pattern).best_match(text) == brute_force.best_match(
        pattern, text
    )


def test_finds_exactly_the_matches_within_max_edit_distance(spark):
    rng = random.Random(8)
    vocabulary = sorted(set(generate_words(rng, 12)))
    items = [
        rng.choices(vocabulary, k=count) for count in (7, 8, 9, 10, 15, 23, 40, 70)
    ]
    texts = []
    for item in items * 15:
        edited = list(item)
        for _ in range(rng.randint(0, len(item) // 3 + 1)):
            position = rng.randrange(len(edited))
            inserted = rng.choices(vocabulary, k=rng.randint(0, 1))
            edited[position : position + rng.randint(0, 1)] = inserted
        padding = [rng.choices(vocabulary, k=rng.choice([0, 30])) for _ in "<>"]
        texts.append(padding[0] + edited + padding[1])

    expected = []
    for doc_id, text in enumerate(texts):
        best_matches = [
            (*brute_force.best_match(item, text), len(item)) for item in items
        ]
        matches = [
            {"item_id": item_id, "distance": distance, "end_word": end}
            for item_id, (distance, end, size) in enumerate(best_matches)
            if distance <= min(size // 5, size - 8)
        ]
        expected.append(
            {"doc_id": doc_id, "contaminated": bool(matches), "matches": matches}
        )
        expected[-1]["short_matches"] = [
            {"item_id": item_id, "distance": distance, "end_word": end}
            for item_id, (distance, end, size) in enumerate(best_matches)
            if size - 8 < distance <= size // 5
        ]
    assert 30 < sum(row["contaminated"] for row in expected) < 100
    docs = documents(spark, map(" ".join, texts))
    benchmark = make_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))) * 2)
    for index_bytes in (10**6, 1_000):
        actual = find_contamination(
            docs, benchmark, keep=["doc_id"], index_bytes=index_bytes
        )
        assert_same_rows(actual, expected)


def test_short_matches_are_reported_separately(spark):
    # Synthetic benchmark items with one, four, eight and zero words.
    items = [
        "Zembla",
        "Name the northern river.",
        "how long is the ninth river in miles",
        "?",
    ]
    edited = items[2].replace("ninth", "old")
    texts = ["So name the NORTHERN river of Zembla", edited, items[2], "?"]
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    actual = find_contamination(documents(spark, texts), benchmark, keep=["doc_id"])
    assert sorted(map(tuple, actual.collect())) == [
        (0, False, [], [(0, 0, 7), (1, 0, 5)]),
        (1, False, [], [(2, 1, 8)]),
        (2, True, [(2, 0, 8)], []),
        (3, False, [], []),
    ]


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    filler = " ".join(generate_words(random.Random(9), 50_000))
    cjk_item = "九条河流之中哪一条向北流"
    contaminated = [
        f"{filler} “{QUESTION.upper()}”",
        QUESTION.replace(" ", " —\n"),
        f"问：{cjk_item}？",
    ]
    clean = [*EDGE_CASE_TEXTS, filler, QUESTION[:34], QUESTION[34:]] * 2
    rows = [(None, text, "kept") for text in contaminated + clean]
    docs = make_df(spark, "doc_id bigint, text string, contaminated string", rows)
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(None, QUESTION), *enumerate([None, "", "one", cjk_item])]
    )
    filtered_df = drop_contaminated(docs, benchmark)
    assert_same_rows(
        filtered_df,
        [{"doc_id": None, "text": t, "contaminated": "kept"} for t in clean],
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [row["text"] for row in read_table_rows(medium_dir, "benchmark")]
    docs = read_table_rows(medium_dir, "documents")
    exact_match_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    actual = collect_rows(queries.benchmark_contamination(spark, medium_dir))
    flagged_ids = {row["doc_id"] for row in actual if row["contaminated"]}
    assert (
        len(actual) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) <= 1.1 * len(exact_match_ids)
