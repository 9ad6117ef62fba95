"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values is stored as follows, little-endian:

=============  ==========================================================================
4 bytes        the block's minimum, which is subtracted from every value
1 byte         the bit width needed for a chosen percentile of the differences
1 byte         the number of exceptions: differences that need more bits
1 byte         the size in bytes of each exception's high part
16 x width     the low bits of all differences, bit-packed
per exception  its position in the block (1 byte), then its high part
=============  ==========================================================================

The block offsets form an index, so any block can be decoded independently.
"""

import math

import numpy as np

from logmoat.llm.arrays import lengths_to_offsets, span_indices

BLOCK = 128
DEFAULT_PERCENTILE = 90.0

HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK // 8


def encode_blocks(
    values: np.ndarray, percentile: float = DEFAULT_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. A partial block is padded with its last value."""
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = blocks.min(axis=1)
    differences = blocks - headers["minimum"][:, None]
    rank = max(math.ceil(BLOCK * percentile / 100) - 1, 0)
    widths = _bit_length(np.partition(differences, rank, axis=1)[:, rank])
    high_parts = differences >> widths[:, None].astype(np.uint32)
    block_ids, positions = np.nonzero(high_parts)
    headers["width"] = widths
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_parts.max(axis=1)) + 7) // 8

    packed_sizes, exception_sizes = _section_sizes(headers)
    offsets = lengths_to_offsets(HEADER.itemsize + packed_sizes + exception_sizes)
    body_starts = offsets[:-1] + HEADER.itemsize
    data = np.zeros(offsets[-1], np.uint8)
    data[_windows(offsets[:-1], HEADER.itemsize).ravel()] = headers.view(np.uint8)
    for width in np.unique(widths):
        has_width = widths == width
        bits = np.unpackbits(differences[has_width].view(np.uint8), bitorder="little")
        packed = np.packbits(bits.reshape(-1, 32)[:, :width].ravel(), bitorder="little")
        data[_windows(body_starts[has_width], width * _BYTES_PER_BIT).ravel()] = packed
    entries = high_parts[block_ids, positions].astype("<i8") << 8 | positions
    entry_bytes = entries.view(np.uint8).reshape(-1, 8)[_entry_mask(headers, block_ids)]
    data[span_indices(body_starts + packed_sizes, exception_sizes)] = entry_bytes
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets."""
    headers = read_headers(data, starts)
    packed_sizes, exception_sizes = _section_sizes(headers)
    body_starts = starts + HEADER.itemsize
    blocks = np.zeros((len(starts), BLOCK), "<u4")
    for width in map(int, np.unique(headers["width"])):
        has_width = headers["width"] == width
        packed = data[_windows(body_starts[has_width], width * _BYTES_PER_BIT)]
        bits = np.zeros((len(packed) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(
            len(bits), width
        )
        blocks[has_width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
        )

    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    entry_bytes = np.zeros((len(block_ids), 8), np.uint8)
    stored_bytes = data[span_indices(body_starts + packed_sizes, exception_sizes)]
    entry_bytes[_entry_mask(headers, block_ids)] = stored_bytes
    entries = entry_bytes.view("<i8").ravel()
    blocks[block_ids, entries & 0xFF] |= (
        entries >> 8 << headers["width"][block_ids]
    ).astype("<u4")
    return (blocks + headers["minimum"][:, None]).ravel()


def read_headers(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read the headers of the blocks that start at the given byte offsets."""
    return data[_windows(starts, HEADER.itemsize).ravel()].view(HEADER)


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte sizes of each block's bit-packed section and exception list."""
    return (
        headers["width"].astype(np.int64) * _BYTES_PER_BIT,
        headers["exceptions"].astype(np.int64) * (1 + headers["high_bytes"]),
    )


def _entry_mask(headers: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the stored bytes in each eight-byte exception entry."""
    return np.arange(8) <= headers["high_bytes"][block_ids, None]


def _windows(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
