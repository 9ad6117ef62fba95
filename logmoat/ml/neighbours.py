"""Exact k-nearest-neighbour search for low-dimensional data.

Points are sorted and partitioned into equal-sized blocks. Searching a point's own block gives an
upper bound on the distance to its neighbours. The point is then replicated only to the blocks whose
bounding box lies within that radius, and the nearest candidates from those blocks are merged.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from logmoat.functions.logic import floor_div, number_array
from logmoat.primitives.ordering import number_rows, top_n_per_group
from logmoat.scratch import materialize

# Pickle this module by value so executors can run its UDFs without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits the size of the bounding-box broadcast. Larger inputs use larger blocks to stay within it.
MAX_BLOCKS = 50_000

_VISITS_PER_COPY = 50_000
_GROUPS_PER_TASK = 16
_DISTANCE_BATCH_SIZE = 2**20


def find_nearest_neighbours(
    points_df: DataFrame,
    id_column: str,
    dimensions: Sequence[str],
    count: int,
    block_size: int = 512,
) -> DataFrame:
    """Return the ids of each point's ``count`` nearest points, including itself, as ``nearest``.

    Distance is Euclidean, and ties are broken by ascending id.
    """
    axes = list(dimensions)
    numbered_df = number_rows(
        points_df.select(F.col(id_column).alias("id"), *axes), [*axes, "id"], "no"
    )
    block_size = max(block_size, math.ceil(numbered_df.count() / MAX_BLOCKS))
    blocks_df = numbered_df.select(
        floor_div(F.col("no"), block_size).alias("block"), "id", *axes
    )

    bounds = F.array(F.array(*map(F.min, axes)), F.array(*map(F.max, axes)))
    boxes = np.array(
        [box for _, box in sorted(blocks_df.groupBy("block").agg(bounds).collect())]
    )
    broadcast_boxes = points_df.sparkSession.sparkContext.broadcast(boxes)

    def replicate_queries(block: pd.DataFrame) -> pd.DataFrame:
        return _replicate_to_candidate_blocks(block, broadcast_boxes.value, axes, count)

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _search_block(queries, block, axes, count)

    by_block = _repartition_and_group(blocks_df, ["block"], len(boxes))
    queries_df = materialize(
        by_block.applyInPandas(replicate_queries, blocks_df.schema)
    )
    # Mitigate skew by salting: replicate hot blocks and spread their queries across the replicas.
    query_counts = dict(queries_df.groupBy("block").count().collect())
    replica_counts = [
        query_counts.get(block_id, 0) // _VISITS_PER_COPY + 1
        for block_id in range(len(boxes))
    ]
    num_replicas = F.get(number_array(replica_counts), F.col("block").cast("int"))
    replicated_blocks_df = blocks_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    salted_queries_df = queries_df.withColumn(
        "copy", F.pmod(F.xxhash64("id"), num_replicas)
    )
    candidates_df = (
        _repartition_and_group(
            salted_queries_df, ["block", "copy"], sum(replica_counts)
        )
        .cogroup(
            _repartition_and_group(
                replicated_blocks_df, ["block", "copy"], sum(replica_counts)
            )
        )
        .applyInPandas(search, "id bigint, other bigint, distance double")
    )
    nearest_ids = F.sort_array(F.collect_list(F.struct("place", "other")))["other"]
    return (
        top_n_per_group(candidates_df, ["id"], ["distance", "other"], count)
        .groupBy(F.col("id").alias(id_column))
        .agg(nearest_ids.alias("nearest"))
    )


def _repartition_and_group(
    df: DataFrame, keys: list[str], num_groups: int
) -> GroupedData:
    """Group by ``keys`` using an explicit partition count.

    Spark sizes partitions by bytes, which would put many small but expensive groups in one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_groups, parallelism), num_groups // _GROUPS_PER_TASK, 1
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _chunk_slices(num_rows: int, columns: int) -> Iterator[slice]:
    chunk_size = max(_DISTANCE_BATCH_SIZE // max(columns, 1), 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _squared_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from every point to every bounding box.

    Pass the same array as ``low`` and ``high`` for point-to-point distances.
    """
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        coordinate = points[:, axis, None]
        total += np.square(
            coordinate - np.clip(coordinate, low[:, axis], high[:, axis])
        )
    return total


def _replicate_to_candidate_blocks(
    block: pd.DataFrame, boxes: np.ndarray, axes: list[str], count: int
) -> pd.DataFrame:
    """Replicate each point in ``block`` to every block that could contain one of its neighbours."""
    points = block[axes].to_numpy(float)
    squared_radii = np.full(len(points), np.inf)
    if len(points) >= count:
        for chunk in _chunk_slices(len(points), len(points)):
            local_distances = _squared_distances(points[chunk], points, points)
            squared_radii[chunk] = np.partition(local_distances, count - 1, axis=1)[
                :, count - 1
            ]

    low, high = boxes[:, 0], boxes[:, 1]
    gaps = np.maximum(
        np.maximum(low - points.max(axis=0), points.min(axis=0) - high), 0
    )
    candidate_blocks = np.flatnonzero(
        np.square(gaps).max(axis=1) <= squared_radii.max()
    )
    query_batches = []
    for chunk in _chunk_slices(len(points), len(candidate_blocks)):
        distances = _squared_distances(
            points[chunk], low[candidate_blocks], high[candidate_blocks]
        )
        point_indices, block_indices = np.nonzero(
            distances <= squared_radii[chunk, None]
        )
        query_batches.append(
            block.iloc[chunk]
            .iloc[point_indices]
            .assign(block=candidate_blocks[block_indices])
        )
    return pd.concat(query_batches)


def _search_block(
    queries: pd.DataFrame, block: pd.DataFrame, axes: list[str], count: int
) -> pd.DataFrame:
    """Return up to ``count`` nearest points in ``block`` for each query point."""
    block = block.sort_values("id")
    points = block[axes].to_numpy(float)
    query_points = queries[axes].to_numpy(float)
    count = min(count, len(points))
    nearest_indices = np.empty((len(query_points), count), dtype=np.intp)
    nearest_distances = np.empty((len(query_points), count))
    for chunk in _chunk_slices(len(query_points), len(points)):
        distances = _squared_distances(query_points[chunk], points, points)
        row_indices = np.arange(len(distances))
        for rank in range(count):
            nearest_indices[chunk, rank] = min_indices = distances.argmin(axis=1)
            nearest_distances[chunk, rank] = distances[row_indices, min_indices]
            distances[row_indices, min_indices] = np.inf
    return pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(count),
            "other": block["id"].to_numpy()[nearest_indices.ravel()],
            "distance": nearest_distances.ravel(),
        }
    )
