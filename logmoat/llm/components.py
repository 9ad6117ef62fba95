"""Distributed connected components, computed without collecting edges to the driver.

Edges are contracted within each task, and then rewired by the large-star and small-star steps of
Kiveris et al. (2014) until every component is a star around its smallest node. Each step is an
aggregation and a join, so no task needs all the neighbours of a node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.llm.batches import map_batches
from logmoat.primitives.lookup import join_salted
from logmoat.scratch import materialize

EDGES_PER_TASK = 2**20


def connected_components(
    edge_list: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its ``component``.

    The smallest node of a component has no row, so the result can be reused as an edge list. Each
    task buffers about ``task_links`` edges at a time; once no more than that remain, a final
    contraction runs on a single partition. Edges with a null endpoint are ignored.
    """
    edges = materialize(_orient_edges(edge_list))
    while edges.count() > task_links:
        contracted = materialize(_contract_edges(edges, task_links))
        edges = materialize(_small_star(materialize(_large_star(contracted))))
        if _is_star_forest(edges):
            return edges
    return materialize(_contract_edges(edges.coalesce(1), task_links))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    """Direct each edge from its larger id to its smaller one, dropping self-loops and nulls."""
    edges = edge_list.toDF("a", "b").filter("a <> b")
    return edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS component"
    )


def _contract_edges(edges: DataFrame, task_links: int) -> DataFrame:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        nodes, roots = local_connected_components(*endpoints)
        return pa.record_batch(
            [nodes[nodes > roots], roots[nodes > roots]], ["node", "component"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_links:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    return map_batches(edges, contract_partition, "node bigint, component bigint")


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("least"))
    return join_salted(df, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("component AS node", "node AS larger")
    rewired = _with_min_neighbour(reversed_edges, edges)
    return rewired.selectExpr("larger AS node", "coalesce(least, node) AS component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired = _with_min_neighbour(edges, edges)
    node_expr = "if(component = least, node, component) AS node"
    return rewired.selectExpr(node_expr, "least AS component").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, is_leaf)"
    )
    is_invalid_leaf = F.bool_or("is_leaf") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_invalid_leaf.alias("crowded"))
        .filter("crowded")
        .isEmpty()
    )
