"""Distributed and in-memory connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from nightlag.llm.frames import settle


def connected_components(
    input_edges: DataFrame, estimated_edge_count: int | None = None
) -> DataFrame:
    """Return (node, root) for each node in ``input_edges`` (one, other), where root is its component's smallest node.

    In each iteration, every node selects its smallest neighbour as its parent, and every edge is moved to the parents
    of its endpoints (Liu and Tarjan, 2019). Paths halve and the edge count never grows, until only star graphs remain.
    High-degree nodes are reduced by partial aggregation before each shuffle, and adaptive query execution can split
    skewed joins. Each iteration is checkpointed to shared storage, so executor loss repeats at most one iteration.
    ``estimated_edge_count`` only affects the number of tasks.
    """
    checkpoint = settle(
        _orient_edges(
            input_edges.select("one", "other").filter("one != other")
        ).distinct(),
        from_rows=estimated_edge_count,
    )
    edges = checkpoint.rows
    while True:
        parents = edges.groupBy(col("node").alias("child")).agg(
            F.min("root").alias("parent")
        )
        edges_with_parents = edges.join(
            parents.toDF("node", "own_parent"), "node"
        ).join(parents.toDF("root", "next_parent"), "root", "left")
        new_dst = coalesce("next_parent", "root")
        # Shortcut a node's parent edge to its grandparent; move any other edge to the parents of its endpoints.
        new_src = when(col("root") == col("own_parent"), col("node")).otherwise(
            col("own_parent")
        )
        has_moved = (new_src != col("node")) | (new_dst != col("root"))
        next_edges = _orient_edges(
            edges_with_parents.select(
                new_src.alias("one"), new_dst.alias("other"), has_moved.alias("moved")
            )
        )
        distinct_edges = next_edges.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        checkpoint = settle(distinct_edges, col("moved"), from_rows=checkpoint.count)
        edges = checkpoint.rows.filter("node != root").drop("moved")
        if not checkpoint.marked:
            return edges.unionByName(
                edges.select(col("root").alias("node"), "root").distinct()
            )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint, ``node``, to its smaller endpoint, ``root``."""
    return edges.withColumns(
        {"node": greatest("one", "other"), "root": least("one", "other")}
    ).drop("one", "other")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets connected by each index pair (union-find). ``roots`` maps each index to its set's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
