"""A size-bounded Bloom filter over a table of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_SLOT = 4
_MAX_SLOTS = 2**22
# A key's low bits select its slot. The six bits at each of these offsets select a bit in that slot.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filter with no false negatives; false positives increase as it saturates."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        """Build a filter from the ``key`` column. Scans ``df`` twice."""
        n_slots = min(2 ** (df.count() // _KEYS_PER_SLOT).bit_length(), _MAX_SLOTS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        slot = F.col("key").bitwiseAND(n_slots - 1).alias("slot")
        slot_masks = (
            df.groupBy(slot).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the source table."""
        masks = np.zeros(len(keys), np.int64)
        for offset in _HASH_BIT_OFFSETS:
            masks |= 1 << (keys >> offset & 63)
        return self.slots[keys & (len(self.slots) - 1)] & masks == masks
