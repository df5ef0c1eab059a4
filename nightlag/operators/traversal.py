"""Iterative graph traversal, with one join and one aggregation per hop.

A hop joins the current rows to the outgoing *links* of their nodes, then aggregates by destination
node. Links are the edges plus a self-loop on every node, which carries existing rows forward. Each hop
therefore reads its input only once, so hops can be chained into one plan, and rows bound for a high-degree
node are partially aggregated before the shuffle. Intermediate results are materialized to shared storage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct, when

from nightlag.operators.ordered import ascending, top_n_per_group
from nightlag.operators.skew import Groups, join_lookup, join_salted
from nightlag.session import run_concurrently
from nightlag.sources.scratch import MaterializedTable, pin, unpin

# When the links can be broadcast, a hop is cheaper than writing its output, so chain this many per write.
HOPS_PER_WRITE = 6

# After TYPICAL_DEPTH hops, a traversal adds progressively longer shortcut edges, built from up to
# SHORTCUTS_PER_NODE edges per node. The original edges are retained, so these values affect only performance.
TYPICAL_DEPTH = 30
SHORTCUTS_PER_NODE = 4


@dataclass(frozen=True, eq=False)
class Hop:
    """A filter on joined row-link pairs, and the aggregates to compute per destination node and ``keys``."""

    travels: Column
    arrivals: Sequence[Column]
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Links:
    """A materialized table of links from ``node`` to ``next``; ``stay`` flags the added self-loops."""

    table: MaterializedTable

    @classmethod
    def of(cls, edges: DataFrame, nodes: DataFrame | None = None) -> "Links":
        """Build links from (``src``, ``dst``) edges and optional extra nodes, keeping the other columns of both."""

        def make_link(src_col: str, dst_col: str, is_self_loop: bool) -> Column:
            return struct(
                col(src_col).alias("node"),
                col(dst_col).alias("next"),
                lit(is_self_loop).alias("stay"),
            )

        edge_links = array(
            make_link("src", "dst", False),
            make_link("src", "src", True),
            make_link("dst", "dst", True),
        )
        links = edges.select("*", inline(edge_links)).drop("src", "dst")
        if nodes is not None:
            self_loops = nodes.withColumns({"next": col("node"), "stay": lit(True)})
            links = links.unionByName(self_loops, allowMissingColumns=True)
        key_cols = ["node", "next", "stay"]
        attribute_aggs = [
            F.min(name).alias(name) for name in links.columns if name not in key_cols
        ]
        return cls(
            pin(
                links.groupBy(*key_cols).agg(*attribute_aggs)
                if attribute_aggs
                else links.distinct()
            )
        )

    @property
    def hops_per_write(self) -> int:
        """Number of hops performed by each call to ``advance``."""
        return HOPS_PER_WRITE if self.table.fits_broadcast else 1

    @cached_property
    def _hubs(self) -> Groups:
        return Groups.measure(self.table.rows, ["node"])

    def advance(
        self, df: DataFrame, hop: Hop, source_table: MaterializedTable | None = None
    ) -> DataFrame:
        """Advance the rows by several hops if the links can be broadcast, otherwise by one.

        ``source_table`` is the table backing ``df``, if any. If it is small, ``df`` is broadcast to avoid
        shuffling the links. Otherwise both sides are shuffled, each salted on its own skewed keys.
        """

        def aggregate_by_destination(joined: DataFrame) -> DataFrame:
            return (
                joined.filter(hop.travels)
                .groupBy(*hop.keys, col("next").alias("node"))
                .agg(*hop.arrivals)
            )

        links = self.table.rows
        if self.table.fits_broadcast:
            for _ in range(HOPS_PER_WRITE):
                df = aggregate_by_destination(df.join(broadcast(links), "node"))
            return df
        if source_table and source_table.fits_broadcast:
            return aggregate_by_destination(links.join(broadcast(df), "node"))
        # Without grouping keys, each node has at most one row.
        node_groups = (
            Groups.measure(df, ["node"])
            if source_table and hop.keys
            else Groups.bounded(["node"])
        )
        if node_groups.heavy is None:
            return aggregate_by_destination(join_salted(links, df, self._hubs))
        skewed_pairs = join_salted(
            df.filter(node_groups.heavy), links.filter(node_groups.heavy), node_groups
        )
        return aggregate_by_destination(
            join_salted(links, df.filter(~node_groups.heavy), self._hubs).unionByName(
                skewed_pairs
            )
        )


def propagate_min_values(
    seeds: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    *,
    nearest_is_least: bool = False,
) -> DataFrame:
    """Return the minimum ``value`` propagated from the seeds to each ``node``, per key.

    Each edge adds its ``cost`` if that column exists; otherwise values propagate unchanged. A node only
    propagates a value that improves on its current minimum, so the traversal terminates on cycles. Set
    ``nearest_is_least`` if the fewest hops always give the minimum, so the final aggregation can be skipped.
    """
    value, is_updated = col("value"), col("fresh")
    current_value = when(col("stay"), value)
    min_value = F.min(
        current_value.otherwise(
            value + col("cost") if "cost" in edges.columns else value
        )
    )
    hop = Hop(
        col("stay") | is_updated,
        [
            min_value.alias("value"),
            (~min_value.eqNullSafe(F.min(current_value))).alias("fresh"),
        ],
        keys,
    )

    links = Links.of(edges, seeds.select("node"))
    seed_table = None if links.table.fits_broadcast else pin(seeds)
    first_step = links.advance(
        (seed_table.rows if seed_table else seeds).withColumn("fresh", lit(True)),
        hop,
        seed_table,
    )
    steps = [pin(first_step, mark=is_updated)]
    hops = 0
    shortcuts: list[MaterializedTable] = []
    while steps[-1].marked:
        hops += links.hops_per_write
        can_extend_shortcuts = 2 ** len(shortcuts) < links.table.count and all(
            table.count for table in shortcuts
        )
        if hops >= TYPICAL_DEPTH and can_extend_shortcuts:
            shortcuts.append(
                pin(_build_shortcut_edges(shortcuts[-1].rows if shortcuts else edges))
            )
            unpin(links.table)
            links = Links.of(edges.unionByName(read_all(shortcuts)))
        candidates = links.advance(steps[-1].rows.filter(is_updated), hop, steps[-1])
        steps.append(_filter_improved_rows(candidates, steps, keys))
    unpin(links.table, *shortcuts)
    visited = read_all(steps).drop("fresh")
    if nearest_is_least and not shortcuts:
        return visited
    return visited.groupBy(*keys, "node").agg(F.min(value).alias("value"))


def _filter_improved_rows(
    candidates: DataFrame, steps: Sequence[MaterializedTable], keys: Sequence[str]
) -> MaterializedTable:
    """Keep the candidates whose value is lower than every earlier value for the same key and node."""
    visited = read_all(steps)
    join_keys = [*keys, "node"]
    temp_tables = []
    if steps[-1].fits_broadcast and not all(step.fits_broadcast for step in steps):
        # Only a few deep searches are still active, so avoid shuffling the entire visited set.
        temp_tables = [pin(candidates)]
        candidates = temp_tables[0].rows
        if temp_tables[0].fits_broadcast:
            visited = visited.join(
                broadcast(candidates.select(*join_keys)), join_keys, "left_semi"
            )
    not_improved = [
        *(col(f"new.{key}") == col(f"old.{key}") for key in join_keys),
        expr("new.value >= old.value"),
    ]
    improved = pin(
        candidates.alias("new").join(visited.alias("old"), not_improved, "left_anti"),
        mark=col("fresh"),
    )
    unpin(*temp_tables)
    return improved


def follow_pointers(starts: DataFrame, pointers: MaterializedTable) -> DataFrame:
    """Return every ``node`` on the path from each ``start`` along ``pointers`` (node, next), with 0-based ``hops``.

    Each node must have at most one pointer, and paths must be acyclic. Uses pointer jumping: each iteration
    multiplies both the known path length and the jump length, so only the result grows with the depth.
    """
    path_nodes = starts.selectExpr("start", "start AS node", "0L AS hops")
    jumps, jump_length, temp_tables = pointers, 1, []
    while True:
        stride = HOPS_PER_WRITE if jumps.fits_broadcast else 2
        exploded = _with_jump_targets(path_nodes, jumps, stride - 1).selectExpr(
            "start", "hops", "posexplode(stops) AS (jump, node)"
        )
        extended_paths = exploded.filter("node IS NOT NULL").selectExpr(
            "start", "node", f"hops + jump * {jump_length}L AS hops"
        )
        next_jumps = _with_jump_targets(
            jumps.rows.selectExpr("node AS start", "next AS node"), jumps, stride - 1
        )
        next_jumps = next_jumps.selectExpr(
            "start AS node", "element_at(stops, -1) AS next"
        ).filter("next IS NOT NULL")
        jump_length *= stride
        paths_table, jumps = run_concurrently(
            starts.sparkSession,
            partial(pin, extended_paths, col("hops") == jump_length - 1),
            partial(pin, next_jumps),
        )
        unpin(*temp_tables)
        if not paths_table.marked:
            unpin(jumps)
            return paths_table.rows
        path_nodes = paths_table.rows
        temp_tables = [paths_table, jumps]


def _with_jump_targets(
    df: DataFrame, jumps: MaterializedTable, count: int
) -> DataFrame:
    """Add ``stops``: each row's ``node``, then the nodes 1 to ``count`` jumps away (null past the end of the path)."""
    passthrough_cols = df.drop("node").columns
    df = df.withColumn("stops", array("node"))
    for _ in range(count):
        joined = join_lookup(df, jumps, ["node"], "left")
        df = joined.selectExpr(
            *passthrough_cols, "next AS node", "concat(stops, array(next)) AS stops"
        )
    return df


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build two-hop shortcut edges from a limited number of each node's edges to non-sink nodes."""
    cost_cols = [name for name in edges.columns if name == "cost"]
    dst_groups = Groups.measure(edges, ["dst"])
    non_sink_edges = join_salted(
        edges, edges.select(col("src").alias("dst")).distinct(), dst_groups, "left_semi"
    ).distinct()
    top_edges = top_n_per_group(
        non_sink_edges,
        ["src"],
        ascending(*cost_cols, "dst"),
        SHORTCUTS_PER_NODE,
        "place",
    )
    second_hops = top_edges.select(
        col("src").alias("dst"), struct("dst", *cost_cols).alias("second")
    )
    total_costs = ((col(name) + col("second")[name]).alias(name) for name in cost_cols)
    return join_salted(top_edges, second_hops, dst_groups).select(
        "src", "second.dst", *total_costs
    )


def read_all(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read several tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )
