"""Test that the isolation forest deduplicates rows in a batch before scoring."""

import numpy as np

from logmoat.ml import isolation


def test_duplicate_rows_traverse_trees_once_with_unchanged_scores():
    rng, lookup_sizes = np.random.default_rng(1), []

    class LeafLookupSpy(list):
        def __getitem__(self, leaf_indices):
            lookup_sizes.append(len(leaf_indices))
            return np.array(list(self))[leaf_indices]

    distinct_rows = rng.random((20, 3))
    row_indices = rng.integers(20, size=5_000)
    features, thresholds, path_lengths = map(
        np.array, zip(*(isolation._grow_tree(distinct_rows, rng) for _ in range(4)))
    )
    expected = [
        isolation._mean_path_length(row[None], features, thresholds, path_lengths)[0]
        for row in distinct_rows
    ]
    spies = list(map(LeafLookupSpy, path_lengths))
    actual = isolation._mean_path_length(
        distinct_rows[row_indices], features, thresholds, spies
    )
    assert actual.tolist() == [expected[i] for i in row_indices]
    assert lookup_sizes == [20] * 4
