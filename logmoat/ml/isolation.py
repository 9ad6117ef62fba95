"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Spark draws each tree's sample and builds the trees in parallel. Each is a complete binary tree
stored in three flat arrays, so a batch of rows traverses it in a few vectorised steps. The whole
model is under a megabyte, regardless of the size of the training set.
"""

import json
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.ml.matrix import feature_values
from logmoat.ml.sampling import SEED, random_int_below
from logmoat.ml.score_cache import cached
from logmoat.ml.training_set import TrainingSet
from logmoat.primitives.ordering import top_n_per_group

# Pickle this module by value so executors can run its UDFs without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TREES = 100
SAMPLE_SIZE = 256
# The score of a row whose path length equals the expected average.
NEUTRAL_SCORE = 0.5

# Rows are randomly downsampled to this multiple of the target size before taking the exact sample.
# At these sizes the probability of retaining too few rows is below 1e-100.
_OVERSAMPLING_FACTOR = 4


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, stored as each tree's split features, thresholds and leaf path lengths."""

    features: tuple[str, ...]
    sample_size: int
    split_features: list[list[int]]
    thresholds: list[list[float]]
    path_lengths: list[list[float]]

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Add the isolation score, in (0, 1] and higher for anomalous rows, as ``output``."""
        if self.sample_size < 2:
            return df.withColumn(output, F.lit(NEUTRAL_SCORE))
        tree_arrays = list(
            map(np.array, (self.split_features, self.thresholds, self.path_lengths))
        )
        expected_length = average_path_length(self.sample_size)
        get_path_length = cached(lambda batch: _mean_path_length(batch, *tree_arrays))

        @F.pandas_udf("double")
        def isolation_score(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(
                np.exp2(-get_path_length(batch.to_numpy()) / expected_length)
            )

        feature_struct = F.struct(*feature_values(df, self.features))
        return df.withColumn(output, isolation_score(feature_struct))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list to a new directory."""
        filesystem.write_text(spark, f"{path}/model.json", json.dumps(vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        """Load a model written by :meth:`save`."""
        model_data = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        return cls(**model_data | {"features": tuple(model_data["features"])})


def fit_isolation(training: TrainingSet, seed: int = SEED) -> IsolationForest:
    """Fit an isolation forest on the benign training rows, or on all rows if none is benign."""
    features = list(training.features)
    class_counts = training.class_sizes
    baseline_df = (
        training.rows.where(F.col("y") == 0) if 0 in class_counts else training.rows
    )
    num_rows = class_counts.get(0, sum(class_counts.values()))

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        arrays = _grow_tree(
            sample[features].to_numpy(), np.random.default_rng([abs(seed), tree_id])
        )
        return pd.DataFrame([(tree_id, *arrays)])

    schema = (
        "tree int, features array<int>, thresholds array<double>, lengths array<double>"
    )
    features_df = baseline_df.select(
        "request_id", *feature_values(baseline_df, features)
    )
    trees = sorted(
        _sample_per_tree(features_df, num_rows, seed)
        .groupBy("tree")
        .applyInPandas(fit_tree, schema)
        .collect()
    )
    return IsolationForest(
        features=tuple(features),
        sample_size=min(num_rows, SAMPLE_SIZE),
        split_features=[tree.features for tree in trees],
        thresholds=[tree.thresholds for tree in trees],
        path_lengths=[tree.lengths for tree in trees],
    )


def average_path_length(num_rows: int) -> float:
    """Return the expected depth at which a random tree isolates one of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(max(num_rows - 1, 0))
    return 2 * (np.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _sample_per_tree(df: DataFrame, num_rows: int, seed: int) -> DataFrame:
    """Draw a uniform sample per ``tree`` from one uniform pool, so the table is scanned once."""
    pool_size = max(min(num_rows, _OVERSAMPLING_FACTOR * NUM_TREES * SAMPLE_SIZE), 1)
    pool_df = df.where(
        random_int_below(max(num_rows, 1), seed, "pool", "request_id") < pool_size
    )
    sampling_key = F.xxhash64("tree", "request_id")
    candidates_df = pool_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(NUM_TREES - 1)))
    ).where(
        random_int_below(pool_size, seed, "shortlist", sampling_key)
        < _OVERSAMPLING_FACTOR * SAMPLE_SIZE
    )
    return top_n_per_group(
        candidates_df, ["tree"], [F.xxhash64(F.lit(seed), sampling_key)], SAMPLE_SIZE
    )


def _grow_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree by splitting at random until rows are isolated or the depth limit is reached.

    When a node terminates early, its path length is assigned to all descendant leaves, so the
    placeholder splits below it do not affect the result.
    """
    height = (len(sample) - 1).bit_length()
    split_features = np.zeros(2**height - 1, dtype=np.int32)
    thresholds = np.zeros(2**height - 1)
    path_lengths = np.zeros(2**height)
    stack = [(0, 0, sample)]
    while stack:
        depth, offset, rows = stack.pop()
        candidate_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == height or not len(candidate_features):
            leaves = slice(offset << (height - depth), (offset + 1) << (height - depth))
            path_lengths[leaves] = depth + average_path_length(len(rows))
            continue
        node = 2**depth - 1 + offset
        split_features[node] = candidate_features[rng.integers(len(candidate_features))]
        values = rows[:, split_features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (depth + 1, 2 * offset, rows[~right_mask]),
            (depth + 1, 2 * offset + 1, rows[right_mask]),
        ]
    return split_features, thresholds, path_lengths


def _mean_path_length(
    rows: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each row's mean path length across the trees, deduplicating rows before traversal."""
    packed_rows = (
        np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    )
    unique_rows, inverse_indices = np.unique(packed_rows, return_inverse=True)
    values = unique_rows.view(rows.dtype)
    row_offsets = np.arange(len(unique_rows)) * rows.shape[1]
    num_internal_nodes = thresholds.shape[1]
    total = np.zeros(len(unique_rows))
    for tree_features, tree_thresholds, tree_lengths in zip(
        split_features, thresholds, path_lengths
    ):
        node = np.zeros(len(unique_rows), dtype=np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    values.take(row_offsets + tree_features.take(node))
                    > tree_thresholds.take(node)
                )
            )
        total += tree_lengths[node - num_internal_nodes]
    return total[inverse_indices] / len(path_lengths)
