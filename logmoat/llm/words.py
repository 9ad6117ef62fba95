"""Split batches of texts into words, represented as 64-bit hashes.

A word is a maximal run of bytes other than ASCII whitespace. Hashing gives every word a small,
fixed-size representation regardless of its length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.llm.arrays import hash_uint64
from logmoat.llm.batches import get_text_buffers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_VECTORISED_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The hashes of all words in order, and each text's offset into them."""

    hashes: np.ndarray
    offsets: np.ndarray


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def lower_case_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split the texts into hashed words."""
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    return split_words(data, offsets, is_word_byte(data))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Hash each run of bytes marked by ``in_word``. Runs never cross text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return Words(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash short spans in vectorised 8-byte steps, and the few long spans individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def read_chunks(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
        return uint64_view[starts[spans] + offset] & masks

    hashes = hash_uint64(
        read_chunks(slice(None), 0) + lengths.astype(np.uint64) * _ODD_MULTIPLIER
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        hashes[remaining] = hash_uint64(
            hashes[remaining] ^ read_chunks(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for span in remaining:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_sequences(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute an order-sensitive hash of the n-gram of ``length`` words at each start index."""
    combined = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset:][starts]
    return hash_uint64(combined)
