"""Shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa

from logmoat.llm.arrays import (
    lengths_to_offsets,
    row_numbers,
    hash_uint64,
    span_indices,
)
from logmoat.llm.words import lower_case_words, hash_sequences

EMPTY_BIN = np.iinfo(np.uint64).max
MAX_SIZE = 2**12

_HASH_BATCH_SIZE = 2**15
_BIN_BITS = np.uint64(16)
_VALUE_BITS = np.uint64(48)
_VALUE_MASK = np.uint64(2**48 - 1)


def build_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array.

    A text shorter than ``words_per_shingle`` yields one shingle, or none if it has no words.
    """
    words = lower_case_words(texts)
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, words_per_shingle)
    shingle_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    offsets = lengths_to_offsets(shingle_counts)
    shingles = np.zeros(offsets[-1], np.uint64)
    for length in np.unique(lengths):
        text_indices = np.flatnonzero(lengths == length)
        starts = span_indices(words.offsets[text_indices], shingle_counts[text_indices])
        output_indices = span_indices(
            offsets[text_indices], shingle_counts[text_indices]
        )
        shingles[output_indices] = hash_sequences(words.hashes, starts, length)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` bins for each set.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.

    In each of the first ``size`` rounds, every element is hashed to a bin and a value. A bin keeps
    the minimum value from the earliest round that hit it. Each of the next ``size`` rounds maps
    all elements to one fixed bin, so even a singleton set fills every bin. Hashing stops for a set
    once its bins are full, which takes an expected ``O(elements + size log size)`` hashes. Only
    empty sets are left with :data:`EMPTY_BIN` values.
    """
    sketches = np.full((len(offsets) - 1, size), EMPTY_BIN)
    set_ids = row_numbers(offsets)
    active_sets = np.flatnonzero(np.diff(offsets))
    remaining_rounds = np.arange(2 * size, dtype=np.uint64)[:, None]
    while len(active_sets):
        # Batch multiple rounds into one pass once only small sets remain.
        rounds, remaining_rounds = np.split(
            remaining_rounds, [_HASH_BATCH_SIZE // len(elements) + 1]
        )
        hashes = hash_uint64(elements + hash_uint64(rounds))
        bins = np.where(
            rounds < size, (hashes >> _VALUE_BITS) * size >> _BIN_BITS, rounds - size
        )
        values = hashes & _VALUE_MASK | rounds << _VALUE_BITS
        flat_indices = set_ids * size + bins.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, np.diff(offsets)[active_sets])
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            active_sets = active_sets[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per sketch and band, seeded by band index to keep bands distinct."""
    banded = sketches.reshape(len(sketches), n_bands, -1)
    keys = hash_uint64(np.arange(n_bands, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = hash_uint64(keys ^ banded[:, :, row])
    return keys
