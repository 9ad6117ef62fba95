"""Detect benchmark contamination in documents using approximate matching.

An item that may differ by ``k`` word edits is split into ``k + 1`` pieces. Each edit affects at
most one piece, so any match within the edit budget contains at least one piece unchanged. A single
vectorised pass finds all exact piece matches, and only the surrounding text is verified with Myers'
algorithm. There are no false negatives within the budget, and the documents are never shuffled.

Words are runs of letters, marks and digits, compared in lower case. Each Han or kana character
counts as a separate word.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.llm.arrays import span_indices
from logmoat.llm.batches import (
    annotate,
    resolve_passthrough_columns,
    filter_by,
    named,
    get_text_buffers,
)
from logmoat.llm.edit_distance import MyersPattern
from logmoat.llm.words import Words, hash_sequences, split_words
from logmoat.scratch import stage

MATCHES_TYPE = "array<struct<item_id: bigint, distance: int, end_word: bigint>>"

_OUTPUT_COLUMNS = ("contaminated", "matches", "short_matches")
# Matches non-ASCII characters that are either single-character words (captured) or separators.
_CJK_OR_SEPARATOR = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_FILTER_SLOTS_PER_PIECE = 64

Match = tuple[int | None, int, int]


@dataclass(frozen=True)
class EditBudget:
    """Maximum word-level edit distance of a match, as a fraction (``share``) of the item's length.

    A match counts as contamination if at least ``min_words`` remain after subtracting the edits.
    Shorter matches may just be common phrases, so they are reported separately.
    """

    share: float = 0.2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.share < 1 or self.min_words < 1:
            raise ValueError(f"Not a usable budget: {self}")

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each item length."""
        return np.minimum(
            np.floor(word_counts * self.share + 1e-9).astype(int), word_counts - 1
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    text: str = "text",
    keep: Sequence[str] | None = None,
    index_bytes: int = 2**24,
) -> DataFrame:
    """Add ``contaminated``, ``matches`` and ``short_matches`` columns by matching each document
    against a benchmark with ``item_id`` and ``text`` columns.

    ``matches`` lists each matched item, sorted by id, with its minimum edit distance and the end
    offset, in words, of the first match at that distance. Items are indexed and broadcast in
    blocks of about ``index_bytes`` of text; a larger benchmark takes one pass per block.

    ``short_matches`` has the same schema and lists items whose length minus edit distance is below
    ``budget.min_words``. These are excluded from ``matches`` and do not set ``contaminated``.

    Null and empty texts never match, on either side. Benchmark items are deduplicated; documents
    are not. Items without an id are reported with a null id. Columns in ``keep`` (default: all)
    are passed through, unless their name collides with an output column.
    """
    item_text = F.make_valid_utf8("text").alias("text")
    items = benchmark.filter("text <> ''").select(
        F.col("item_id").cast("bigint"), item_text
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / index_bytes)

    passthrough, aliases = resolve_passthrough_columns(docs, keep, _OUTPUT_COLUMNS)
    df, match_cols = (
        docs.select(*map(named, passthrough), named(text)).toDF(*aliases, "text"),
        [],
    )
    text_alias = aliases[passthrough.index(text)] if text in passthrough else "text"
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        index_bc = docs.sparkSession.sparkContext.broadcast(
            PieceIndex(block_items.distinct().toArrow(), budget)
        )
        is_last = block == n_blocks - 1
        block_cols = [f"found_{block}", f"short_{block}"]
        df = annotate(
            stage(df) if block else df,
            text_alias,
            ", ".join(f"{name} {MATCHES_TYPE}" for name in block_cols),
            lambda texts, index_bc=index_bc: index_bc.value.search(texts),
            keep=aliases
            + match_cols
            + ([] if is_last or text in passthrough else ["text"]),
        )
        match_cols += block_cols
    matches, short_matches = (
        F.sort_array(F.concat(*cols)) for cols in (match_cols[::2], match_cols[1::2])
    )
    return df.select(*aliases, F.size(matches) > 0, matches, short_matches).toDF(
        *passthrough, *_OUTPUT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""

    def flag_contamination(df: DataFrame, text_col: str) -> DataFrame:
        return find_contamination(df, benchmark, budget, text_col)

    return filter_by(docs, text, flag_contamination, ~F.col("contaminated"))


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lower-case words, ignoring punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _CJK_OR_SEPARATOR, r" \1 "
    )
    data, offsets = get_text_buffers(normalized)
    return split_words(data, offsets, _IS_WORD_BYTE[data])


class PieceIndex:
    """Hash index over the pieces of one block of benchmark items."""

    def __init__(self, items: pa.Table, budget: EditBudget):
        self._item_ids = items["item_id"].to_pylist()
        self._words = extract_normalized_words(items["text"].combine_chunks())
        word_counts = np.diff(self._words.offsets)
        self._edits = budget.edits(word_counts)
        self._spare_words = word_counts - budget.min_words

        n_pieces = np.maximum(self._edits + 1, 0)
        item_indices = np.repeat(np.arange(len(word_counts)), n_pieces)
        piece_indices = span_indices(np.zeros_like(n_pieces), n_pieces)
        offsets = piece_indices * word_counts[item_indices] // n_pieces[item_indices]
        lengths = (piece_indices + 1) * word_counts[item_indices] // n_pieces[
            item_indices
        ] - offsets
        starts = self._words.offsets[item_indices] + offsets
        self._lengths = np.unique(lengths).tolist() or [1]
        hashes = np.zeros(len(starts), np.uint64)
        for length in self._lengths:
            has_length = lengths == length
            hashes[has_length] = hash_sequences(
                self._words.hashes, starts[has_length], length
            )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_indices[order]
        self._places = offsets[order]

        # A bitset of piece prefixes rules out most positions with a single lookup.
        self._filter_bits = (
            max(len(starts) * _FILTER_SLOTS_PER_PIECE, 2**16).bit_length() - 1
        )
        self._filter = np.zeros(2**self._filter_bits, bool)
        self._filter[self._filter_slots(self._words.hashes, starts)] = True

    def search(self, texts: pa.Array) -> tuple[list[list[Match]], list[list[Match]]]:
        """Return the contaminating matches and the short matches for each text, as
        ``(item_id, distance, end_word)`` tuples."""
        words = extract_normalized_words(texts)
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        short_matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for doc_idx, hits in self._piece_hits(words).items():
            doc_hashes = words.hashes[
                words.offsets[doc_idx] : words.offsets[doc_idx + 1]
            ]
            for item_idx, starts in self._alignments(hits):
                distance, end = self._nearest_copy(item_idx, doc_hashes, starts)
                if distance <= self._edits[item_idx]:
                    target = (
                        matches
                        if distance <= self._spare_words[item_idx]
                        else short_matches
                    )
                    target[doc_idx].append((self._item_ids[item_idx], distance, end))
        return matches, short_matches

    def _filter_slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_hashes = hash_sequences(hashes, starts, self._lengths[0])
        return (prefix_hashes >> np.uint64(64 - self._filter_bits)).view(np.int64)

    def _piece_hits(self, words: Words) -> dict[int, dict[int, list[int]]]:
        """Return word offsets of exact hits, keyed by document and the piece's first index entry."""
        starts = np.arange(len(words.hashes) - self._lengths[0] + 1)
        starts = starts[self._filter[self._filter_slots(words.hashes, starts)]]
        doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        hits: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for length in self._lengths:
            in_bounds = starts + length <= words.offsets[doc_indices + 1]
            starts = starts[in_bounds]
            doc_indices = doc_indices[in_bounds]
            hashes = hash_sequences(words.hashes, starts, length)
            entries = np.searchsorted(self._hashes, hashes).clip(
                max=len(self._hashes) - 1
            )
            candidates = np.stack(
                [doc_indices, entries, starts - words.offsets[doc_indices]], axis=1
            )
            for doc_idx, entry, start in candidates[
                self._hashes[entries] == hashes
            ].tolist():
                hits[doc_idx][entry].append(start)
        return hits

    def _alignments(
        self, hits: dict[int, list[int]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item with a hit and its sorted candidate start offsets, assuming no edits."""
        hits_by_item = defaultdict(list)
        for first_entry, starts in hits.items():
            end_entry = np.searchsorted(
                self._hashes, self._hashes[first_entry], side="right"
            )
            for entry in range(first_entry, end_entry):
                hits_by_item[self._owners[entry]].append((starts, self._places[entry]))
        for item_idx, item_hits in hits_by_item.items():
            yield item_idx, np.unique(
                np.concatenate([np.subtract(*hit) for hit in item_hits])
            )

    def _nearest_copy(
        self, item_idx: int, doc_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[int, int]:
        """Return the best ``(distance, end)`` near ``starts``, merging overlapping windows."""
        item_start, item_end = self._words.offsets[item_idx : item_idx + 2]
        pattern = MyersPattern(self._words.hashes[item_start:item_end].tolist())
        max_edits = int(self._edits[item_idx])
        split_points = (
            np.flatnonzero(np.diff(starts) > pattern.length + 2 * max_edits) + 1
        )
        best = (pattern.length, 0)
        for group in np.split(starts, split_points):
            start = max(int(group[0]) - max_edits, 0)
            stop = group[-1] + pattern.length + max_edits
            distance, end = pattern.best_match(doc_hashes[start:stop].tolist())
            best = min(best, (distance, start + end))
        return best
