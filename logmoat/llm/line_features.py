"""Vocabulary-free line-level features for a batch of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logmoat.llm.arrays import lengths_to_offsets, row_numbers, row_sums, hash_uint64
from logmoat.llm.batches import get_text_buffers
from logmoat.llm.crf import chain_start_mask
from logmoat.llm.words import Words, is_word_byte, split_words

RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "stuttered_words",
)
FEATURES = (
    "present",
    "length",
    "word_length",
    "ends_sentence",
    "repeated_line",
    *RATIO_FEATURES,
    *(f"{feature}_by_length" for feature in RATIO_FEATURES),
)

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SENTENCE_ENDS = np.frombuffer(b".?!\"'", np.uint8)
# Byte classes for the first four ratio features, then whitespace and UTF-8 continuation bytes.
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
    string.whitespace.encode() + bytes(range(0x80, 0xC0)),
)
_OTHER_CLASS = len(_CHARACTER_CLASSES)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CHARACTER_CLASSES)
                if byte in members
            ),
            _OTHER_CLASS,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_LINE_BITS = np.uint64(28)


class LineFeatures(NamedTuple):
    """The :data:`FEATURES`, visible character counts and zero-based line numbers of all lines
    containing a word, plus each text's offset into those arrays."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for every non-blank line of the texts."""
    data, text_offsets = get_text_buffers(texts)
    line_offsets = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")) + 1)
    first_lines = np.searchsorted(line_offsets, text_offsets)
    words = split_words(data, line_offsets, is_word_byte(data))
    has_words = np.diff(words.offsets) > 0
    non_blank = np.flatnonzero(has_words)
    text_ids = row_numbers(first_lines)[non_blank]
    words = Words(words.hashes, np.append(words.offsets[non_blank], len(words.hashes)))
    n_words = np.diff(words.offsets)

    classes = _CLASS_OF_BYTE[data]
    *class_counts, n_ignored = [
        row_sums(classes == i, line_offsets)[non_blank] for i in range(_OTHER_CLASS)
    ]
    lengths = np.diff(line_offsets)[non_blank] - n_ignored
    # The square root spreads out small ratios, where prose and noise differ most.
    ratios = np.sqrt(
        [*(np.array(class_counts) / lengths), *(_count_repeated_words(words) / n_words)]
    )
    log_word_count = np.log1p(n_words) / 4
    features = [
        np.ones(len(non_blank)),
        log_word_count,
        np.log(lengths / n_words / 5),
        np.isin(_last_visible_bytes(data, line_offsets[non_blank + 1]), _SENTENCE_ENDS),
        _is_duplicate_line(words, text_ids),
        *ratios,
        *(ratios * log_word_count),
    ]
    offsets = lengths_to_offsets(has_words)[first_lines]
    return LineFeatures(
        np.column_stack(features), lengths, non_blank - first_lines[text_ids], offsets
    )


def with_neighbours(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at text boundaries."""
    starts = chain_start_mask(offsets)[:, None]
    previous = np.roll(features, 1, axis=0) * ~starts[:-1]
    following = np.roll(features, -1, axis=0) * ~starts[1:]
    return np.hstack([features, previous, following])


def neighbourhood_scores(lines: LineFeatures, weights: np.ndarray) -> np.ndarray:
    """Compute ``with_neighbours(...) @ weights`` without building the three times wider matrix."""
    partial_scores = lines.features @ weights.reshape(3, -1).T
    return np.trace(
        with_neighbours(partial_scores, lines.offsets).reshape(-1, 3, 3),
        axis1=1,
        axis2=2,
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the repeated words and the consecutively repeated words in each line."""
    line_ids = row_numbers(words.offsets).astype(np.uint64)
    keys = line_ids << (np.uint64(64) - _LINE_BITS) | words.hashes >> _LINE_BITS

    def count_adjacent_duplicates(values: np.ndarray) -> np.ndarray:
        return row_sums(np.diff(values, prepend=~values[:1]) == 0, words.offsets)

    return np.array(
        [count_adjacent_duplicates(np.sort(keys)), count_adjacent_duplicates(keys)]
    )


def _last_visible_bytes(data: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    in_word = np.append(is_word_byte(data), False)
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:])
    last_word_ends = np.append(word_ends, 0)[np.searchsorted(word_ends, line_ends) - 1]
    return data[np.where(in_word[line_ends - 1], line_ends - 1, last_word_ends)]


def _is_duplicate_line(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Flag lines that have the same words as an earlier line of the same text."""
    line_hashes = np.add.reduceat(words.hashes, words.offsets[:-1])
    is_duplicate = np.ones(len(text_ids), bool)
    is_duplicate[
        np.unique(
            line_hashes + hash_uint64(text_ids.astype(np.uint64)), return_index=True
        )[1]
    ] = False
    return is_duplicate
