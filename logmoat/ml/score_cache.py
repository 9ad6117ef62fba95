"""A per-task cache that reuses scores across Arrow batches."""

import sys
from collections.abc import Callable
from itertools import compress, repeat

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors can use the cache without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scorer = Callable[[np.ndarray], np.ndarray]

# About 15 MB for rows of fifteen doubles.
MAX_CACHED_ROWS = 2**16


def cached(score: Scorer, capacity: int = MAX_CACHED_ROWS) -> Scorer:
    """Memoize ``score`` by row, so it is called only for cache misses.

    Once the cache exceeds ``capacity`` rows it is cleared, and evicted rows are rescored on demand.
    """
    cache: dict[bytes, float] = {}

    def score_with_cache(rows: np.ndarray) -> np.ndarray:
        keys = (
            np.ascontiguousarray(rows)
            .view(f"V{rows.itemsize * rows.shape[1]}")
            .ravel()
            .tolist()
        )
        scores = np.fromiter(map(cache.get, keys, repeat(np.nan)), float, len(keys))
        is_miss = np.isnan(scores)
        if is_miss.any():
            scores[is_miss] = score(rows[is_miss])
            cache.update(
                zip(compress(keys, is_miss.tolist()), scores[is_miss].tolist())
            )
        if len(cache) > capacity:
            cache.clear()
        return scores

    return score_with_cache
