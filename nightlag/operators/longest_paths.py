"""Maximum-weight paths to every node of a directed graph, computed by path doubling.

A *segment* is the maximum-weight known path from an ancestor, ``via``, to a ``node``. A null ``via`` means
it starts at a root (a node with no incoming edges). The initial segments are the edges. Each step replaces
a segment with its extensions through all segments of its ``via``, keeping only the maximum-weight segment
per pair of endpoints. A node is settled when its only remaining segment has a null ``via``.

Segment lengths therefore double, and the number of steps is logarithmic in the graph's depth. To limit
fan-out in dense graphs, a step extends only through nodes with few segments; other segments are deferred
until their ``via`` has fewer. In the worst case the graph is settled one level at a time.

A segment stores only its node's predecessor, ``last``, and a settled node is written once and never
rewritten. Full paths are reconstructed afterwards, only for the nodes that need them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from nightlag.operators.skew import Groups, join_salted, with_group_aggregates
from nightlag.operators.traversal import follow_pointers, read_all
from nightlag.session import estimate_task_count
from nightlag.sources.scratch import MAX_BROADCAST_ROWS, MaterializedTable, pin

# Caps the segments per step at this multiple of the initial count, or at the broadcast row limit if that is larger.
MAX_GROWTH = 4

# Maximum fan-out when a single segment is extended.
MAX_CONTINUATIONS = 16

# Caps a segment's edge count, which would otherwise grow without bound on a cycle.
_MAX_LEVEL = 10**9

_ENDS = ["node", "via"]
_SETTLED = "via IS NULL AND width = 1"


def longest_paths(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Find the maximum-weight path to every ``node`` from a node with no incoming edges.

    ``edges`` run from ``src`` to ``dst``. ``weights`` has ``node`` and ``weight``, which may be negative and
    defaults to 0 for unlisted nodes. The result has ``total``, the path's weight; ``last``, the node's
    predecessor on the path (the smallest on ties, null for a root); and ``level``, the maximum edge count of
    any path to the node. All three are null for nodes on or downstream of a cycle.
    """
    steps = [pin(_build_initial_segments(edges, weights), mark=expr(_SETTLED))]
    max_segments = max(MAX_GROWTH * steps[0].count, MAX_BROADCAST_ROWS)
    while 0 < steps[-1].marked < steps[-1].count:
        max_fanout = min(max_segments // steps[-1].count, MAX_CONTINUATIONS)
        steps.append(pin(_double_segments(steps, max_fanout), mark=expr(_SETTLED)))

    paths = (
        read_all(steps)
        .filter(_SETTLED)
        .select("node", (0.0 - col("deficit")).alias("total"), "last", "level")
    )
    unsettled_nodes = (
        steps[-1].rows.filter(f"NOT ({_SETTLED})").select("node").distinct()
    )
    return paths.unionByName(unsettled_nodes, allowMissingColumns=True)


def trace_paths(predecessors: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconstruct ``path`` and ``total`` for the given distinct nodes from the output of ``longest_paths``.

    Each path is listed in reverse, starting at its ``node``. Both columns are null on or downstream of a cycle.
    A node missing from the graph gets a single-node path with a total of 0.
    """
    pointers = pin(predecessors.select("node", col("last").alias("next"), "total"))
    path = sort_array(collect_list(struct("hops", "node")))["node"]
    paths = (
        follow_pointers(nodes.select(col("node").alias("start")), pointers)
        .groupBy("start")
        .agg(path.alias("path"))
    )
    total = when(col("node").isNull(), 0.0).otherwise(col("total"))
    return paths.join(pointers.rows, col("start") == col("node"), "left").select(
        col("start").alias("node"),
        total.alias("total"),
        when(total.isNotNull(), col("path")).alias("path"),
    )


def _build_initial_segments(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Build one segment per distinct edge, plus one with a null ``via`` for each root node.

    ``deficit`` is the segment's negated weight, excluding its ``via``, so that the minimum of
    (``deficit``, ``last``) selects the maximum-weight segment and breaks ties by predecessor. ``width``
    is the number of segments ending at the node.
    """
    in_edges = edges.select(col("dst").alias("node"), col("src").alias("via"))
    endpoints = in_edges.unionByName(
        edges.select(col("src").alias("node")), allowMissingColumns=True
    )
    with_weights = endpoints.unionByName(weights, allowMissingColumns=True)
    deduplicated = with_weights.groupBy(*_ENDS).agg(F.max("weight").alias("weight"))
    node_aggregates = {"own_weight": F.max("weight"), "ways_in": count("via")}
    return (
        with_group_aggregates(
            deduplicated, Groups.measure(in_edges, ["node"]), node_aggregates
        )
        .filter(col("via").isNotNull() | (col("ways_in") == 0))
        .select(
            *_ENDS,
            (-coalesce("own_weight", lit(0.0))).alias("deficit"),
            col("via").alias("last"),
            col("via").isNotNull().cast("int").alias("level"),
            greatest("ways_in", lit(1)).alias("width"),
        )
    )


def _double_segments(steps: Sequence[MaterializedTable], max_fanout: int) -> DataFrame:
    """Extend unsettled segments whose ``via`` has at most ``max_fanout`` segments.

    Only the maximum-weight segment is kept for each pair of endpoints.
    """
    active = steps[-1].rows.filter(f"NOT ({_SETTLED})")
    eligible = active.filter(col("width") <= max_fanout).union(
        read_all(steps).filter(_SETTLED)
    )
    prefixes = eligible.select(
        col("node").alias("via"), struct("via", "deficit", "level").alias("before")
    )
    # The first step has a row for every node, so its size bounds the settled rows across all steps.
    if steps[0].fits_broadcast and steps[-1].fits_broadcast:
        node_groups = Groups.bounded(["node"])
        joined = active.join(broadcast(prefixes), "via", "left")
    else:
        node_groups, via_groups = Groups.measure_each(active, ["node"], ["via"])
        joined = join_salted(active, prefixes, via_groups, "left")

    extended = joined.selectExpr(
        "node",
        "if(before IS NULL, via, before.via) AS via",
        "deficit + coalesce(before.deficit, 0) AS deficit",
        "last",
        f"least(level + coalesce(before.level, 0), {_MAX_LEVEL}) AS level",
    )
    if node_groups.heavy is None:
        # Partition by node so that selecting the best segments and counting them share one shuffle.
        extended = extended.repartition(
            estimate_task_count(active.sparkSession, steps[-1].count * max_fanout),
            "node",
        )
    best = F.min(struct("deficit", "last")).alias("best")
    best_segments = (
        extended.groupBy(*_ENDS)
        .agg(best, F.max("level").alias("level"))
        .select(*_ENDS, "best.*", "level")
    )
    return with_group_aggregates(best_segments, node_groups, {"width": count("*")})
