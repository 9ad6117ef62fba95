"""A random forest whose training cost scales with the number of distinct rows, not total rows.

Trees split features only at bin edges, so rows with identical bins (a *cell*) are
indistinguishable. Bootstrapping samples each row Poisson(1) times, so a cell's n rows of one class
are sampled Poisson(n) times in total. Sampling that count directly is equivalent to bootstrapping
all rows. MLlib does not support this and must scan every row for every tree and level.

The algorithm otherwise follows MLlib: weighted quantile bins, sqrt feature subsampling per node,
Gini impurity, and merging of sibling leaves with the same prediction. Each level is one Spark job
that builds histograms per block of cells, aggregates them by node and returns only the best splits.
"""

import json
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat import filesystem
from logmoat.ml.matrix import feature_values
from logmoat.ml.score_cache import cached
from logmoat.ml.training_set import TrainingSet
from logmoat.primitives.ordering import top_n_per_group, with_preceding_aggregates
from logmoat.scratch import materialize

# Pickle this module's task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32

_CELLS_IN_ONE_BLOCK = 2**17
_NODES_IN_ONE_GROUP = 256
_STEPS_BETWEEN_LEAF_CHECKS = 4
_ROUNDING_TOLERANCE = 1e-14
_BOOTSTRAP_DRAW, _FEATURE_DRAW = 1, 2


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node.

    Rows whose ``feature`` bin is at most ``last_bin`` go to node ``left``, others to ``left + 1``.
    A leaf routes all bins to itself. ``probability`` is the weighted fraction of attacks.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class BinnedForest:
    """A random forest over binned features, with the bin ``edges`` of each feature."""

    features: tuple[str, ...]
    edges: list[list[float]]
    trees: list[Tree]

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Add the trees' mean attack probability as ``output``."""
        edges, trees = self.edges, self.trees

        @cached
        def predict_proba(row_cells: np.ndarray) -> np.ndarray:
            cells, inverse = np.unique(row_cells.ravel(), return_inverse=True)
            bins = cells.view(np.int8)
            starts = np.arange(len(cells)) * len(edges)
            total = sum(
                tree.probability.take(_find_leaves(tree, bins, starts))
                for tree in trees
            )
            return total[inverse] / len(trees)

        @F.pandas_udf("double")
        def attack_probability(values: pd.DataFrame) -> pd.Series:
            return pd.Series(predict_proba(_cells(values, edges)[:, None]))

        values = F.struct(*feature_values(df, self.features))
        return df.withColumn(output, attack_probability(values))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list to a new directory."""
        trees = pa.Table.from_pylist(
            [{"no": i, **t._asdict()} for i, t in enumerate(self.trees)]
        )
        spark.createDataFrame(trees).write.parquet(f"{path}/trees")
        metadata = {"features": self.features, "edges": self.edges}
        filesystem.write_text(spark, f"{path}/bins.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForest":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/bins.json"))
        trees = spark.read.parquet(f"{path}/trees").toArrow().sort_by("no")
        fields = [
            [nodes.values.to_numpy() for nodes in trees[name]] for name in Tree._fields
        ]
        return cls(
            tuple(metadata["features"]), metadata["edges"], list(map(Tree, *fields))
        )


def fit_binned_forest(
    training: TrainingSet,
    class_weights: Sequence[float],
    size: int,
    max_depth: int,
    seed: int,
) -> BinnedForest:
    """Train ``size`` trees, each on a bootstrap sample of all rows. Both classes must be present.

    Only integer counts are aggregated and sampling is keyed by content, so the result is
    independent of row order, partitioning and cluster size.
    """
    weights = np.array(class_weights, float)
    edges = _compute_bin_edges(training, class_weights)
    blocks_df = _blocks(training, edges, size)
    totals = weights * [training.class_sizes[0], training.class_sizes[1]]
    trees = [_create_leaves(0, totals[1:] / totals.sum()) for _ in range(size)]
    frontier = {tree_id: np.zeros(1, np.int32) for tree_id in range(size)}
    for _ in range(max_depth):
        if not frontier:
            break
        splits = _find_best_splits(
            blocks_df, trees, frontier, len(edges), weights, abs(seed)
        )
        frontier = {}
        for tree_id, tree_splits in splits.sort_values("node").groupby("tree"):
            trees[tree_id], impure_leaves = _apply_splits(trees[tree_id], tree_splits)
            if len(impure_leaves):
                frontier[tree_id] = impure_leaves
    return BinnedForest(training.features, edges, list(map(_prune_tree, trees)))


def _compute_bin_edges(
    training: TrainingSet, class_weights: Sequence[float]
) -> list[list[float]]:
    """Compute each feature's weighted quantile bin edges, at midpoints between adjacent values."""
    counts = [
        F.sum(F.when(F.col("y") == y, F.col("count")).otherwise(0)) for y in (0, 1)
    ]
    histogram_df = materialize(
        training.distinct.unpivot(
            ["y", "count"], list(training.features), "feature", "value"
        )
        .groupBy("feature", "value")
        .agg(counts[0].alias("rows_0"), counts[1].alias("rows_1"))
    )
    cumulative_df = with_preceding_aggregates(
        histogram_df,
        ["feature"],
        ["value"],
        sums={f"below_{y}": F.col(f"rows_{y}") for y in (0, 1)},
        maxima={"previous": F.col("value")},
    )
    total_weight = sum(class_weights[y] * training.class_sizes[y] for y in (0, 1))
    weighted_midrank = sum(
        F.expr(f"below_{y} + rows_{y} / 2") * class_weights[y] for y in (0, 1)
    )
    edges_df = cumulative_df.where(F.isnotnull("previous")).select(
        "feature",
        F.floor(weighted_midrank * BINS / total_weight).alias("quantile"),
        F.expr("(previous + value) / 2 AS edge"),
    )
    candidates = defaultdict(list)
    for row in sorted(
        top_n_per_group(edges_df, ["feature", "quantile"], ["edge"], BINS).collect()
    ):
        candidates[row.feature].append(row)

    edges = {name: [] for name in training.features}
    for name, feature_edges in edges.items():
        for row in candidates[name]:
            if len(candidates[name]) < BINS or len(feature_edges) < min(
                row.quantile, BINS - 1
            ):
                feature_edges.append(row.edge)
    return list(edges.values())


def _cells(values: pd.DataFrame, edges: list[list[float]]) -> np.ndarray:
    """Pack each row's bin indices into a single value, with one byte per feature."""
    bins = np.empty(values.shape, np.int8)
    for i, feature_edges in enumerate(edges):
        bins[:, i] = np.searchsorted(feature_edges, values.iloc[:, i].to_numpy())
    return bins.view(f"V{len(edges)}").ravel()


def _blocks(training: TrainingSet, edges: list[list[float]], size: int) -> DataFrame:
    """Group cell counts into blocks of bounded size, each with its assigned ``trees``.

    If there are fewer blocks than cores, replicate them and divide the trees among the replicas.
    """

    @F.pandas_udf("binary")
    def to_cell(values: pd.DataFrame) -> pd.Series:
        return pd.Series(_cells(values, edges).tolist(), dtype=object)

    cell = to_cell(
        F.struct(*feature_values(training.distinct, training.features))
    ).alias("cell")
    binned_df = training.distinct.select(cell, "y", "count")
    cells_df = materialize(
        binned_df.groupBy("cell", "y").agg(F.sum("count").alias("count"))
    )
    num_blocks = math.ceil(cells_df.count() / _CELLS_IN_ONE_BLOCK)
    blocks_df = cells_df.groupBy(
        F.pmod(F.xxhash64("cell"), F.lit(num_blocks)).alias("block")
    ).agg(F.sort_array(F.collect_list(F.struct("cell", "y", "count"))).alias("cells"))

    cores = cells_df.sparkSession.sparkContext.defaultParallelism
    replicas = (
        min(cores // math.gcd(cores, num_blocks), size) if num_blocks < cores else 1
    )
    replicated_df = blocks_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
    )
    partition_id = (F.col("block") * replicas + F.col("copy")).cast("int")
    tree_ids = F.sequence("copy", F.lit(size - 1), F.lit(replicas)).alias("trees")
    partitioned_df = replicated_df.repartitionById(
        max(num_blocks, min(cores, num_blocks * replicas)), partition_id
    )
    return materialize(
        partitioned_df.select("block", tree_ids, "cells.cell", "cells.y", "cells.count")
    )


def _find_best_splits(
    blocks_df: DataFrame,
    trees: list[Tree],
    frontier: dict[int, np.ndarray],
    num_features: int,
    weights: np.ndarray,
    seed: int,
) -> pd.DataFrame:
    """Find the best split for each tree's ``frontier`` leaves, where one reduces impurity."""
    candidates = {
        i: _sample_candidate_features(nodes, num_features, [seed, i])
        for i, nodes in frontier.items()
    }

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            bins = np.frombuffer(
                b"".join(block["cell"].values.to_numpy(False)), np.int8
            )
            y = block["y"].values.to_numpy()
            row_counts = block["count"].values.to_numpy()
            for i in frontier.keys() & block["trees"].as_py():
                rng = np.random.default_rng(
                    [_BOOTSTRAP_DRAW, seed, i, block["block"].as_py()]
                )
                sample_counts = rng.poisson(row_counts)
                histograms = _build_histograms(
                    trees[i], frontier[i], candidates[i], bins, y, sample_counts
                )
                for start in range(0, len(histograms), _NODES_IN_ONE_GROUP):
                    group = histograms[start : start + _NODES_IN_ONE_GROUP].ravel()
                    nonzero = np.flatnonzero(group)
                    columns = [
                        [int(i)],
                        [start],
                        [nonzero],
                        [group[nonzero].astype(np.int64)],
                    ]
                    yield pa.record_batch(
                        columns, names=["tree", "first", "places", "counts"]
                    )

    def merge_and_choose_splits(partials: pa.Table) -> pa.Table:
        tree_id = partials["tree"][0].as_py()
        start = partials["first"][0].as_py()
        group = slice(start, start + _NODES_IN_ONE_GROUP)
        indices, counts = (
            partials[name].combine_chunks().flatten() for name in ("places", "counts")
        )
        shape = (*candidates[tree_id][group].shape, BINS, 2)
        merged = np.bincount(
            indices.to_numpy(), counts.to_numpy(), math.prod(shape)
        ).reshape(shape)
        splits = _choose_splits(
            merged, frontier[tree_id][group], candidates[tree_id][group], weights
        )
        return pa.table(
            {"tree": np.full(len(splits["node"]), tree_id, np.int64), **splits}
        )

    return (
        blocks_df.mapInArrow(
            build_partial_histograms,
            "tree long, first long, places array<long>, counts array<long>",
        )
        .repartition(
            blocks_df.sparkSession.sparkContext.defaultParallelism, "tree", "first"
        )
        .groupBy("tree", "first")
        .applyInArrow(
            merge_and_choose_splits,
            "tree long, node int, feature int, last_bin long, own double, low double, high double",
        )
        .toArrow()
        .to_pandas()
    )


def _sample_candidate_features(
    nodes: np.ndarray, num_features: int, seeds: list[int]
) -> np.ndarray:
    """Sample the candidate split features for each node in a level."""
    rng = np.random.default_rng([_FEATURE_DRAW, *seeds, nodes[0]])
    shuffled = rng.permuted(
        np.tile(np.arange(num_features, dtype=np.int32), (len(nodes), 1)), axis=1
    )
    return shuffled[:, : math.ceil(math.sqrt(num_features))]


def _find_leaves(tree: Tree, bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the leaf index of each cell, where ``starts`` holds the cell offsets into ``bins``."""
    feature = tree.feature.astype(np.intp)
    left = tree.left.astype(np.intp)
    leaves = np.zeros(len(starts), np.intp)
    active, nodes = np.arange(len(starts)), leaves
    while len(active):
        for _ in range(_STEPS_BETWEEN_LEAF_CHECKS):
            goes_right = bins.take(starts + feature.take(nodes)) > tree.last_bin.take(
                nodes
            )
            nodes = left.take(nodes) + goes_right
        leaves[active] = nodes
        non_leaf = np.flatnonzero(left.take(nodes) != nodes)
        active = active.take(non_leaf)
        nodes = nodes.take(non_leaf)
        starts = starts.take(non_leaf)
    return leaves


def _build_histograms(
    tree: Tree,
    nodes: np.ndarray,
    candidate_features: np.ndarray,
    bins: np.ndarray,
    y: np.ndarray,
    sample_counts: np.ndarray,
) -> np.ndarray:
    """Count a block's bootstrap samples by node, candidate feature, bin and class."""
    num_features = len(bins) // len(y)
    cells = np.flatnonzero(sample_counts)
    node_to_idx = np.full(len(tree.left), -1)
    node_to_idx[nodes] = np.arange(len(nodes))
    node_idx = node_to_idx.take(_find_leaves(tree, bins, cells * num_features))
    cells, node_idx = cells[node_idx >= 0], node_idx[node_idx >= 0]
    starts, offsets, sample_counts = (
        cells * num_features,
        node_idx * BINS * 2 + y[cells],
        sample_counts[cells],
    )
    histograms = [
        np.bincount(
            offsets + 2 * bins[starts + features[node_idx]],
            sample_counts,
            len(nodes) * BINS * 2,
        )
        for features in candidate_features.T
    ]
    return np.stack(
        [histogram.reshape(-1, BINS, 2) for histogram in histograms], axis=1
    )


def _choose_splits(
    histograms: np.ndarray,
    nodes: np.ndarray,
    candidate_features: np.ndarray,
    weights: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return the split with the highest Gini gain for each non-empty node, with the attack rates of
    the node and both children. If no split reduces impurity, ``last_bin`` is :data:`BINS`.
    """

    def attack_rate(counts: np.ndarray) -> np.ndarray:
        return counts[..., 1] / np.maximum(
            counts[..., 0] + counts[..., 1], np.finfo(float).tiny
        )

    cumulative = histograms.cumsum(axis=2).reshape(len(nodes), -1, 2)
    totals = cumulative[:, -1:]
    parent = totals * weights
    left = cumulative * weights
    right = (totals - cumulative) * weights
    gains = (
        parent[..., 0] * attack_rate(parent)
        - left[..., 0] * attack_rate(left)
        - right[..., 0] * attack_rate(right)
    )
    non_empty = np.flatnonzero(totals.any(axis=(1, 2)))
    best = gains.argmax(axis=1)[non_empty]
    has_gain = gains[non_empty, best] > _ROUNDING_TOLERANCE * parent[non_empty, 0].sum(
        axis=1
    )
    return {
        "node": nodes[non_empty],
        "feature": candidate_features[non_empty, best // BINS],
        "last_bin": np.where(has_gain, best % BINS, BINS),
        "own": attack_rate(parent[non_empty, 0]),
        "low": attack_rate(left[non_empty, best]),
        "high": attack_rate(right[non_empty, best]),
    }


def _create_leaves(first: int, probabilities: np.ndarray) -> Tree:
    nodes = np.arange(first, first + len(probabilities), dtype=np.int32)
    return Tree(
        np.zeros_like(nodes), np.full(len(nodes), BINS, np.int8), nodes, probabilities
    )


def _apply_splits(tree: Tree, splits: pd.DataFrame) -> tuple[Tree, np.ndarray]:
    """Apply the splits and return the updated tree and its new impure leaves."""
    valid = splits[splits["last_bin"] < BINS]
    leaves = _create_leaves(
        len(tree.left), np.column_stack([valid["low"], valid["high"]]).ravel()
    )
    new_tree = Tree(*map(np.concatenate, zip(tree, leaves)))
    parents = valid["node"].to_numpy()
    new_tree.probability[splits["node"].to_numpy()] = splits["own"].to_numpy()
    new_tree.feature[parents] = valid["feature"].to_numpy()
    new_tree.last_bin[parents] = valid["last_bin"].to_numpy()
    new_tree.left[parents] = leaves.left[::2]
    return new_tree, leaves.left[(leaves.probability > 0) & (leaves.probability < 1)]


def _prune_tree(tree: Tree) -> Tree:
    """Collapse each subtree whose leaves all predict the same class into a single leaf."""
    nodes = np.arange(len(tree.left), dtype=np.int32)
    preds = tree.probability > 0.5
    left = tree.left.copy()
    while True:
        is_leaf = left == nodes
        parents, child = nodes[~is_leaf], left[~is_leaf]
        prunable = parents[
            is_leaf[child] & is_leaf[child + 1] & (preds[child] == preds[child + 1])
        ]
        if not len(prunable):
            return tree._replace(
                left=left, last_bin=np.where(is_leaf, BINS, tree.last_bin)
            )
        left[prunable] = prunable
