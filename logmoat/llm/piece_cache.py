"""A fixed-size cache of token ids for short text pieces, with batched reads and writes."""

import numpy as np

from logmoat.llm.arrays import hash_uint64, span_indices

_KEY_BYTES = 24
_MAX_IDS = 10


class PieceCache:
    """A direct-mapped cache: each piece hashes to one slot and evicts any existing entry.

    A slot stores the piece itself, so hash collisions cannot cause false hits. Pieces that are too
    long or have too many ids are not cached. Pieces and ids are passed as ragged arrays.

    Ids are stored as ``id + 1`` so that 0 marks an unused position. A slot takes 44 bytes until an
    id needs more than 16 bits, and 64 bytes from then on.
    """

    def __init__(self, slots: int = 2**20):
        self._keys = np.zeros((slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, _MAX_IDS), np.uint16)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up non-empty pieces; return the hit mask, the cached ids and each hit's id count."""
        keys, slots = self._address(data, offsets)
        is_hit = (self._keys[slots] == keys).all(axis=1) & (
            np.diff(offsets) < _KEY_BYTES
        )
        rows = self._ids[slots[is_hit]]
        is_id = rows > 0
        return is_hit, rows[is_id].astype(np.uint32) - 1, is_id.sum(axis=1)

    def store(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
    ) -> None:
        """Cache the token ids of the given pieces."""
        keys, slots = self._address(data, offsets)
        counts = np.diff(id_offsets)
        cacheable = np.flatnonzero(
            (np.diff(offsets) < _KEY_BYTES) & (counts <= _MAX_IDS)
        )
        selected = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        if ids.max(initial=0) >= np.iinfo(self._ids.dtype).max:
            self._ids = self._ids.astype(np.uint32)
        self._keys[slots[selected]] = keys[selected]
        self._ids[slots[selected]] = _to_padded_rows(
            ids + 1, id_offsets[selected], counts[selected], _MAX_IDS
        )

    def _address(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache key (zero-padded bytes plus a length byte) and slot index."""
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES - 1)
        padded = _to_padded_rows(data, offsets[:-1], sizes, _KEY_BYTES)
        padded[:, -1] = sizes
        keys = padded.view(np.uint64)
        hashes = np.zeros(len(sizes), np.uint64)
        for part in keys.T:
            hashes = hash_uint64(hashes ^ part)
        return keys, (hashes % np.uint64(len(self._keys))).astype(np.int64)


def _to_padded_rows(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    rows = np.zeros((len(starts), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values[span_indices(starts, lengths)]
    return rows
