"""Greedy spacing: select the first point, then each next point at least a given gap after the last.

Rate limiting and burst detection with a reset both follow this rule. Each selection depends on the
previous one, but the exact result can still be computed in parallel:

1. Split the positions into blocks. The traversal can enter a block only at one of its first few
   points, so compute a shortcut from each of them to where the traversal resumes after the block.
2. The shortcuts form a smaller instance of the same problem. Solve it to get each block's entry.
3. Traverse each block from its entry point.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import floor_div
from logmoat.scratch import materialize

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BLOCK_SPAN = 2**62


def select_spaced_positions(
    points: DataFrame,
    spacing: int,
    fanout: int = 64,
    max_shortcuts: int = 200_000,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Greedily select values of the bigint column ``position`` that are at least ``spacing`` apart.

    A block spans ``fanout`` spacings, or as few as two if it would otherwise exceed ``block_rows``
    points. Each task holds one block at a time. Shortcuts are recursively merged into wider blocks
    until at most ``max_shortcuts`` remain; only those are traversed in a single task.
    """
    positions = points.select("position").distinct()
    if spacing * fanout > block_rows:
        densities = positions.groupBy(floor_div(F.col("position"), spacing)).count()
        max_density = densities.agg(F.max("count")).first()[0] or 1
        fanout = max(min(fanout, block_rows // max_density), 2)

    def select_positions(edges: DataFrame, span: int) -> DataFrame:
        blocks = edges.withColumn("block", floor_div(F.col("position"), span))
        blocks = materialize(_partition_by_block(blocks))
        shortcuts = materialize(
            blocks.mapInArrow(
                partial(_compute_shortcuts, span=span, spacing=spacing),
                "position bigint, resume bigint",
            )
        )
        if shortcuts.count() > max_shortcuts and span * fanout < _MAX_BLOCK_SPAN:
            entry_points = select_positions(shortcuts, span * fanout)
        else:
            entry_points = shortcuts.coalesce(1).mapInArrow(
                _walk_from_start, "position bigint"
            )
        block_entries = entry_points.select(
            floor_div(F.col("position"), span).alias("block"),
            F.col("position").alias("entry"),
        )
        blocks_with_entry = _partition_by_block(blocks.join(block_entries, "block"))
        return blocks_with_entry.mapInArrow(_walk_blocks, "position bigint")

    return select_positions(
        positions.withColumn("resume", F.col("position") + spacing), spacing * fanout
    )


def _partition_by_block(edges: DataFrame) -> DataFrame:
    return edges.repartition("block").sortWithinPartitions("position")


def _to_sorted_arrays(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return {}
    table = pa.Table.from_batches(non_empty_batches).sort_by("position")
    return {name: table[name].to_numpy() for name in table.column_names}


def _iter_complete_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Regroup sorted batches into chunks aligned to block boundaries."""
    buffer = []
    for batch in filter(len, batches):
        block_ids = batch["block"].to_numpy()
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start or (
            buffer and buffer[-1]["block"][0].as_py() != block_ids[0]
        ):
            yield _to_sorted_arrays([*buffer, batch[:last_block_start]])
            buffer = []
        buffer.append(batch[last_block_start:])
    if buffer:
        yield _to_sorted_arrays(buffer)


def _next_in_block(edges: dict[str, np.ndarray]) -> np.ndarray:
    """Return each point's successor index, or its own index if it has no successor in the block."""
    successors = np.searchsorted(edges["position"], edges["resume"])
    block_end = np.searchsorted(edges["block"], edges["block"], side="right")
    return np.where(successors < block_end, successors, np.arange(len(successors)))


def _compute_shortcuts(
    batches: Iterator[pa.RecordBatch], span: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_complete_blocks(batches):
        exit_indices = _next_in_block(edges)
        while not np.array_equal(
            next_indices := exit_indices[exit_indices], exit_indices
        ):
            exit_indices = next_indices
        # The last selected point precedes the block, so it can only exclude points in the first spacing.
        previous_positions = np.concatenate(
            [[np.iinfo(np.int64).min], edges["position"][:-1]]
        )
        is_entry = previous_positions < edges["block"] * span + spacing
        yield pa.record_batch(
            {
                "position": edges["position"][is_entry],
                "resume": edges["resume"][exit_indices[is_entry]],
            }
        )


def _walk_from_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (edges := _to_sorted_arrays(batches)):
        return
    successors = np.searchsorted(edges["position"], edges["resume"]).tolist()
    path = [0]
    while successors[path[-1]] < len(successors):
        path.append(successors[path[-1]])
    yield pa.record_batch({"position": edges["position"][path]})


def _walk_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _iter_complete_blocks(batches):
        successors = _next_in_block(edges)
        is_selected = np.zeros(len(successors), dtype=bool)
        frontier = np.flatnonzero(edges["position"] == edges["entry"])
        while len(frontier):
            is_selected[frontier] = True
            frontier = successors[frontier]
            frontier = frontier[~is_selected[frontier]]
        yield pa.record_batch({"position": edges["position"][is_selected]})
