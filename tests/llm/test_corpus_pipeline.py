"""End-to-end tests that each pipeline stage's output propagates to the token files."""

from collections import Counter

import pytest

import corpus_pipeline
from logmoat.llm.tables import SCHEMAS, read_table
from logmoat.scratch import stage
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, read_table_rows


def run_stages(spark, docs, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, data_dir))
        results[name] = collect_rows(docs)
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return run_stages(spark, read_table(spark, small_dir, "documents"), small_dir)


def test_quality_filter_agrees_with_labels(results, small_dir):
    retained_ids = ids(results["quality"])
    labels = read_table_rows(small_dir, "labels")
    assert sum(
        retained_ids[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.97 * len(labels)


def test_deduplication_keeps_one_document_per_group(results):
    texts = {row["doc_id"]: row["text"] for row in results["quality"]}
    expected = ids(
        row for row in brute_force.near_duplicates(texts, 5, 80) if row["kept"]
    )
    assert ids(results["near_duplicates"]) == expected and len(expected) < len(texts)


def test_decontamination_drops_exactly_the_contaminated_documents(results, small_dir):
    items = [row["text"] for row in read_table_rows(small_dir, "benchmark")]
    input_rows = results["near_duplicates"]
    clean_rows = [
        row for row in input_rows if not any(item in row["text"] for item in items)
    ]
    assert len(clean_rows) < len(input_rows)
    assert_same_rows(results["decontamination"], clean_rows)


def test_mixing_upsamples_whole_documents_and_all_are_tokenized(results, small_dir):
    words_before, words_after = (
        sum(len(brute_force.words(row["text"])) for row in results[name])
        for name in ("decontamination", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert all(row in results["decontamination"] for row in results["mixing"])
    assert list(results["mixing"][0]) == list(
        read_table_rows(small_dir, "documents")[0]
    )
    assert set(ids(results["mixing"]).values()) == {1, 2}
    assert ids(results["token_files"]) == ids(results["mixing"])


def test_all_stages_handle_edge_cases_and_column_name_collisions(
    spark, results, small_dir
):
    clean_texts = [row["text"] for row in results["decontamination"]]
    texts = [*EDGE_CASE_TEXTS, "\n".join(clean_texts[12:]), *clean_texts[:12]]
    rows = [
        (i, text, None, ("a", None)[i % 2], None, "own", 1)
        for i, text in enumerate(texts)
    ]
    rows += [rows[-1], (None, *rows[-2][1:])]
    docs = make_df(spark, f"{SCHEMAS['documents']}, size string, row int", rows)
    outputs = run_stages(spark, docs, small_dir)
    retained_ids = ids(outputs["decontamination"])
    assert not retained_ids.keys() & {0, 1, 2}
    assert all(
        retained_ids[doc_id] == 1
        for doc_id in (None, *range(len(EDGE_CASE_TEXTS), len(texts)))
    )
    assert {tuple(row.values()) for row in outputs["mixing"]} <= set(rows)
    assert ids(outputs["token_files"]) == ids(outputs["mixing"])


def test_empty_tables_produce_empty_export(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, SCHEMAS[name], []).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
