"""Reachability and cycle detection for directed graphs of any depth.

Edges are rows of ``src`` and ``dst``; duplicates have no effect. A node can be any orderable value,
so struct nodes allow many independent graphs to be processed in a single traversal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from nightlag.operators.skew import join_lookup
from nightlag.operators.traversal import (
    TYPICAL_DEPTH,
    Hop,
    Links,
    read_all,
    propagate_min_values,
)
from nightlag.sources.scratch import pin, unpin


def shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to every reachable ``node``, including itself.

    Edges are weighted by ``cost``, which must be non-negative and defaults to 1 if the column is missing.
    """
    is_unweighted = "cost" not in edges.columns
    weighted_edges = edges.withColumn("cost", lit(1)) if is_unweighted else edges
    zero = lit(0).cast(weighted_edges.schema["cost"].dataType)
    seeds = origins.select("origin", col("origin").alias("node"), zero.alias("value"))
    distances = propagate_min_values(
        seeds, weighted_edges, ["origin"], nearest_is_least=is_unweighted
    )
    return distances.withColumnRenamed("value", "distance")


def find_reachable_edges(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the outgoing edges of every ``origin`` and its descendants, using one multi-source search.

    Up to ``TYPICAL_DEPTH``, each hop only scans the edges, so the rest of the graph is never materialized or
    shuffled. Deeper searches fall back to label propagation, which uses shortcuts.
    """
    frontiers = [pin(origins.select(col("origin").alias("src")).distinct())]
    while frontiers[-1].count and len(frontiers) <= TYPICAL_DEPTH:
        successors = join_lookup(edges, frontiers[-1], ["src"], "left_semi").select(
            col("dst").alias("src")
        )
        frontiers.append(pin(successors.subtract(read_all(frontiers))))
    visited = read_all(frontiers)
    if frontiers[-1].count:
        descendants = propagate_min_labels(
            frontiers[-1].rows.selectExpr("src AS node", "0 AS label"), edges
        )
        visited = visited.union(descendants.select("node"))
    reachable_edges = pin(join_lookup(edges, visited, ["src"], "left_semi").distinct())
    unpin(*frontiers)
    return reachable_edges.rows


def propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate labels downstream and return the minimum ``label`` per ``node``, including the seed nodes."""
    seeds = labels.select("node", col("label").alias("value"))
    return propagate_min_values(seeds, edges.select("src", "dst")).withColumnRenamed(
        "value", "label"
    )


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` on a cycle, with the minimum node of its strongly connected component as ``leader``.

    After trimming the trivially acyclic parts, each node is labelled with its minimum upstream and
    minimum downstream node. Nodes in one component share both labels, so edges whose endpoints differ
    are dropped. Where the two labels are equal, that node is the component's leader. The process
    repeats on the remaining edges.
    """
    is_unresolved = col("upstream") != col("downstream")
    active_edges = _trim_acyclic_edges(edges)
    steps = []
    while not steps or steps[-1].marked:
        labelled = _join_endpoint_attributes(
            active_edges, _find_bidirectional_min_labels(active_edges)
        )
        same_label_edges = labelled.filter(col("at_src") == col("at_dst")).select(
            "src", "dst", "at_src.*"
        )
        steps.append(pin(same_label_edges, mark=is_unresolved))
        active_edges = steps[-1].rows.filter(is_unresolved).select("src", "dst")
    resolved = read_all(steps).filter(~is_unresolved)
    return resolved.select(
        col("src").alias("node"), col("upstream").alias("leader")
    ).distinct()


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Iteratively remove nodes with zero in-degree or out-degree and return the remaining edges.

    This is only an optimization, so iterations are capped and a long chain may not be fully trimmed.
    """
    is_self_link = col("stay")
    removed = col("gone")
    removable = ~removed & ((col("ways_in") == 0) | (col("ways_out") == 0))
    directions = {"ways_in": ("src", "dst"), "ways_out": ("dst", "src")}
    forward, backward = (
        edges.select(
            col(start).alias("src"),
            col(end).alias("dst"),
            lit(1).alias(f"of_{degree_col}"),
        )
        for degree_col, (start, end) in directions.items()
    )
    links = Links.of(forward.unionByName(backward, allowMissingColumns=True))

    degrees = [count(f"of_{c}").alias(c) for c in directions]
    nodes = (
        links.table.rows.filter(~is_self_link)
        .groupBy(col("next").alias("node"))
        .agg(*degrees, lit(False).alias("gone"))
    )
    new_degrees = [
        F.sum(when(is_self_link, col(c)).otherwise(-col(f"of_{c}"))).alias(c)
        for c in directions
    ]
    hop = Hop(
        is_self_link | removable,
        [*new_degrees, bool_and(~is_self_link | removed | removable).alias("gone")],
    )
    pinned = []
    for _ in range(TYPICAL_DEPTH // links.hops_per_write):
        step = pin(links.advance(nodes, hop, *pinned), mark=removable)
        unpin(*pinned)
        nodes, pinned = step.rows.filter(~removed), [step]
        if not step.marked:
            break
    trimmed = pin(
        _join_endpoint_attributes(edges, nodes.select("node", removed.alias("fact")))
        .select("src", "dst")
        .distinct()
    )
    unpin(links.table, *pinned)
    return trimmed.rows


def _find_bidirectional_min_labels(edges: DataFrame) -> DataFrame:
    """Find each node's minimum upstream and downstream node in one traversal of the graph and its transpose."""

    def tag_edge(forward: bool, start: str, end: str) -> Column:
        src, dst = (
            struct(lit(forward).alias("forward"), col(name).alias("name"))
            for name in (start, end)
        )
        return struct(src.alias("src"), dst.alias("dst"))

    tagged_edges = edges.select(
        inline(array(tag_edge(True, "src", "dst"), tag_edge(False, "dst", "src")))
    )
    nodes = tagged_edges.select(explode(array("src", "dst")).alias("node")).distinct()
    labels = propagate_min_labels(
        nodes.withColumn("label", col("node.name")), tagged_edges
    )
    upstream = F.min(when(col("node.forward"), col("label"))).alias("upstream")
    downstream = F.min(when(~col("node.forward"), col("label"))).alias("downstream")
    return labels.groupBy(col("node.name").alias("node")).agg(
        struct(upstream, downstream).alias("fact")
    )


def _join_endpoint_attributes(
    edges: DataFrame, node_attributes: DataFrame
) -> DataFrame:
    """Inner-join each endpoint's ``fact`` attribute onto the edges as ``at_src`` and ``at_dst``."""
    lookup = pin(node_attributes)
    for endpoint in ("src", "dst"):
        joined = join_lookup(edges.withColumn("node", col(endpoint)), lookup, ["node"])
        edges = joined.withColumnRenamed("fact", f"at_{endpoint}").drop("node")
    return edges
