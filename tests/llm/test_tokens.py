"""Token counts and token files match the tokenizer libraries' output for unsplit texts."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logmoat.llm import pfor, queries, tokenizer
from logmoat.llm.arrays import lengths_to_offsets
from logmoat.llm.batches import get_text_buffers
from logmoat.llm.piece_cache import PieceCache
from logmoat.llm.token_counts import count_tokens
from logmoat.llm.token_files import read_token_files, write_token_files
from logmoat.llm.token_format import TokenFile, TokenFileBuilder
from logmoat.llm.tokenizer import Encoder, Vocabulary
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
)

WORD_BPE = queries.TOKENIZER_FILE
BOUNDARIES = {
    WORD_BPE: tokenizer.after_words,
    "byte_bpe_50k.json": tokenizer.before_lone_spaces,
    "piece_bpe_32k.model": tokenizer.before_lone_spaces,
}
FRAGMENTS = [*"aZs .,'^\n\t1é\u0301\u00a0▁中Σ", "the", " ", "<|endoftext|>", "</s>"]


@cache
def library_encoder(name):
    path = str(Path(os.environ[tokenizer.TOKENIZER_DIR_ENV_VAR]) / name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    hf_tokenizer = Tokenizer.from_file(path)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_encoder(name):
    return Encoder(Vocabulary.read(name))


def assert_encodes_like_the_library(name, texts):
    expected = [library_encoder(name)(text) for text in texts]
    ids, offsets = own_encoder(name).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    assert own_encoder(name).lengths(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


def stream_rows(docs):
    start, rows = 0, []
    for doc_id, text in docs:
        ids = [*library_encoder(WORD_BPE)(text or ""), queries.END_ID]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        rows.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    return rows


@pytest.mark.parametrize("name", BOUNDARIES)
def test_splitting_long_texts_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_WINDOW_BYTES", 500)
    assert own_encoder(name).boundaries is BOUNDARIES[name]
    long_text = ", ".join(generate_words(random.Random(1), 2_000))
    assert_encodes_like_the_library(name, [*EDGE_CASE_TEXTS[1:], long_text])


@pytest.mark.parametrize("name", BOUNDARIES)
@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_batch_encoding_matches_library(name, texts):
    assert_encodes_like_the_library(name, texts)


def test_piece_cache_handles_slot_collisions():
    pieces = get_text_buffers(pa.array(["a", "a\x00", "b" * 23, "b" * 24, "c"]))
    counts = np.array([1, 2, 3, 1, 11])
    ids = np.repeat(np.arange(5, dtype=np.uint32), counts)
    for slots, expected_hits in ((1, [0]), (2**12, [0, 1, 2])):
        piece_cache = PieceCache(slots)
        piece_cache.store(*pieces, ids, lengths_to_offsets(counts))
        is_hit, cached_ids, _ = piece_cache.find(*pieces)
        assert np.flatnonzero(is_hit).tolist() == expected_hits
        assert (
            cached_ids.tolist()
            == np.repeat(expected_hits, counts[expected_hits]).tolist()
        )


@pytest.mark.parametrize("large_id", [65_535, 65_536, 2**31])
def test_piece_cache_preserves_entries_when_ids_exceed_16_bits(large_id):
    piece_cache = PieceCache(2**12)
    for piece, ids in (("a", [0, 65_534]), ("b", [large_id])):
        ids_and_offsets = np.array(ids, np.uint32), np.array([0, len(ids)])
        piece_cache.store(*get_text_buffers(pa.array([piece])), *ids_and_offsets)
    _, cached_ids, counts = piece_cache.find(*get_text_buffers(pa.array(["a", "b"])))
    assert (cached_ids.tolist(), counts.tolist()) == ([0, 65_534, large_id], [2, 1])


def test_count_tokens_handles_edge_cases_and_replaces_conflicting_columns(spark):
    rows = [(None, text, "old", 7) for text in EDGE_CASE_TEXTS] * 2
    docs_df = make_df(
        spark, "doc_id bigint, text string, N_TOKENS string, `a.b` int", rows
    )
    counts_df = count_tokens(docs_df, Vocabulary.read(WORD_BPE), batch_bytes=64)
    encode = library_encoder(WORD_BPE)
    sizes = [
        (len((text or "").encode()), len(encode(text or "")))
        for text in EDGE_CASE_TEXTS
    ]
    expected = [
        {
            "doc_id": None,
            "text": text,
            "a.b": 7,
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
        }
        for text, (n_bytes, n_tokens) in zip(EDGE_CASE_TEXTS, sizes)
    ]
    assert_same_rows(counts_df, expected * 2)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_rows(count_tokens(docs_df.limit(0), Vocabulary.read(WORD_BPE))) == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    (row,) = collect_rows(count_tokens(invalid_df, Vocabulary.read(WORD_BPE), keep=[]))
    assert row["n_tokens"] == len(library_encoder(WORD_BPE)("a\ufffdb"))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.integers(1, 12),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, repeats, percentile):
    values = np.repeat(np.array(values, np.uint32), repeats)
    data, offsets = pfor.encode_blocks(values, percentile)
    assert (
        pfor.decode_blocks(data, offsets[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 40_000 + np.arange(pfor.BLOCK) % 8
    values[[5, 77]] = 2**31
    data, offsets = pfor.encode_blocks(values)
    assert pfor.read_headers(data, offsets[:-1]).tolist() == [(40_000, 3, 2, 4)]
    assert len(data) == pfor.HEADER.itemsize + 3 * pfor.BLOCK // 8 + 2 * 5


def test_token_file_supports_range_reads_and_rejects_truncated_files(tmp_path):
    ids = np.random.default_rng(0).integers(0, 50_000, 1_000).astype(np.uint32)
    builder = TokenFileBuilder()
    path = tmp_path / "with space.pfor"
    builder.add(pa.array([None, 4]), ids[:300], np.array([0, 1, 300]))
    builder.add(pa.array([9]), ids[300:], np.array([0, 700]))
    assert builder.save(f"file:{path}") == path.stat().st_size
    with TokenFile(str(path)) as file:
        assert file.doc_ids.to_pylist() == [None, 4, 9]
        assert file.offsets.tolist() == [0, 1, 300, 1_000]
        for start, stop in (
            (0, 1_000),
            (127, 129),
            (128, 256),
            (999, 1_000),
            (256, 256),
        ):
            assert file.read(start, stop).tolist() == ids[start:stop].tolist()
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="Not a complete"):
        TokenFile(str(path))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, as_if_large):
    long_text = " ".join(generate_words(random.Random(2), 20_000))
    docs = [
        (None, "no id"),
        (-5, long_text),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", docs[::-1]).withColumn(
        "start", F.lit("x")
    )
    export_dir = str(tmp_path / "export")
    vocabulary = Vocabulary.read(WORD_BPE)
    manifest = collect_rows(
        write_token_files(
            docs_df, export_dir, vocabulary, queries.END_ID, file_tokens=20
        )
    )
    stored_rows = sorted(
        collect_rows(read_token_files(spark, export_dir)), key=lambda row: row["start"]
    )
    assert [row.pop("ids")[:-1] for row in stored_rows] == [
        library_encoder(WORD_BPE)(text or "") for _, text in docs
    ]
    assert stored_rows == stream_rows(docs)
    assert len(manifest) == len(list((tmp_path / "export" / "tokens").iterdir())) > 3
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, export_dir, vocabulary, queries.END_ID)


def test_empty_input_produces_empty_export(spark):
    assert collect_rows(queries.export_tokens(documents(spark, []))) == []


def test_token_queries_match_library(spark, small_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    expected = stream_rows(docs)
    assert_same_rows(queries.token_export(spark, small_dir), expected)
    expected_counts = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": n,
            "over_limit": n > 2_048,
        }
        for (doc_id, text), n in zip(docs, (row["n_tokens"] - 1 for row in expected))
    ]
    assert_same_rows(queries.document_token_counts(spark, small_dir), expected_counts)
