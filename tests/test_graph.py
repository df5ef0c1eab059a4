"""Tests of lineage, cycles and critical paths against brute-force path enumeration on small random graphs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightlag.operators import longest_paths
from nightlag.operators.traversal import Hop, Links
from nightlag.plans import critical_paths, dependencies
from nightlag.sources.scratch import pin
from nightlag.sources.tables import EDGES_SCHEMA
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    settings,
    table,
    watching_writes,
)

DURATIONS_SCHEMA = "job string, latest_duration double, baseline_duration double"


class SampleGraphs:
    """Small disjoint random graphs with ties, negative weights and duplicate edges; a third may have cycles."""

    def __init__(self):
        rng = random.Random(6)
        self.edges = []
        self.latest = {}
        self.usual = {}
        self.targets = ["known nowhere"]
        for flow in range(45):
            jobs = [f"{letter}{flow}" for letter in rng.sample("ABCDabcÉ#", 7)]
            pairs = [sorted(rng.sample(range(7), 2)) for _ in range(rng.randint(2, 12))]
            pairs += [
                rng.choices(range(7), k=2) for _ in range(4 if flow % 3 == 0 else 0)
            ]
            self.edges += [
                (jobs[child_idx], jobs[parent_idx]) for parent_idx, child_idx in pairs
            ]
            self.targets += rng.choices(jobs, k=4)
            for job in rng.sample(jobs, 6):
                self.latest[job] = float(rng.choice([-2, 0, 1, 1, 2, 3]))
                self.usual[job] = rng.choice([-0.5, 1.0, 1.5, 2.9])
        self.parents = defaultdict(set)
        self.children = defaultdict(set)
        for job, parent in self.edges:
            self.parents[job].add(parent)
            self.children[parent].add(job)
        self.jobs = {job for edge in self.edges for job in edge}
        self.roots = set(self.targets)

    @staticmethod
    def hops(start, neighbours):
        distances, queue = {start: 0}, [start]
        for job in queue:
            for neighbour in neighbours[job] - distances.keys():
                distances[neighbour] = distances[job] + 1
                queue.append(neighbour)
        return distances

    def on_cycle(self, job):
        return any(
            job in self.hops(parent, self.parents) for parent in self.parents[job]
        )

    def paths(self, job, neighbours):
        """Return all paths from the job to a terminal node, or an empty list if a cycle is reachable."""
        if any(map(self.on_cycle, self.hops(job, neighbours))):
            return []
        return [
            [job, *subpath]
            for neighbour in neighbours[job]
            for subpath in self.paths(neighbour, neighbours)
        ] or [[job]]

    def seconds(self, path, weights=None):
        return float(sum((weights or self.latest).get(job, 0) for job in path))

    def critical(self, job, weights=None):
        """Return the critical path, ordered from the job back to its source."""
        return min(
            self.paths(job, self.parents),
            key=lambda path: (-self.seconds(path, weights), path),
            default=None,
        )


SAMPLE_GRAPHS = SampleGraphs()


@pytest.fixture
def edges(spark):
    return table(spark, EDGES_SCHEMA, SAMPLE_GRAPHS.edges)


@pytest.fixture
def targets(spark):
    return table(spark, "root_job string", [(job,) for job in SAMPLE_GRAPHS.targets])


@pytest.fixture
def durations(spark):
    return table(
        spark,
        DURATIONS_SCHEMA,
        [
            (job, SAMPLE_GRAPHS.latest[job], SAMPLE_GRAPHS.usual[job])
            for job in SAMPLE_GRAPHS.latest
        ],
    )


def test_lineages_and_lineage_edges(edges, targets, any_size):
    expected_lineages = [
        (root, job, hops)
        for root in SAMPLE_GRAPHS.roots
        for job, hops in SAMPLE_GRAPHS.hops(root, SAMPLE_GRAPHS.parents).items()
    ]
    assert_same_rows(dependencies.build_lineages(edges, targets), expected_lineages)
    expected_edges = [
        (root, job, parent)
        for root, job, _ in expected_lineages
        for parent in SAMPLE_GRAPHS.parents[job]
    ]
    assert_same_rows(dependencies.get_lineage_edges(edges, targets), expected_edges)


def test_sources_and_descendants(edges, targets):
    sources = [
        job
        for job in SAMPLE_GRAPHS.jobs | SAMPLE_GRAPHS.roots
        if not SAMPLE_GRAPHS.parents[job]
    ]
    assert_same_rows(
        dependencies.sources(edges, targets),
        [(job, len(SAMPLE_GRAPHS.children[job])) for job in sources],
    )
    reachable = [
        (source, job, hops)
        for source in sources
        for job, hops in SAMPLE_GRAPHS.hops(source, SAMPLE_GRAPHS.children).items()
    ]
    assert_same_rows(
        dependencies.find_descendants(edges, dependencies.sources(edges)),
        [row for row in reachable if row[2]],
    )
    lineage_sources = [
        (job, source) for source, job, _ in reachable if job in SAMPLE_GRAPHS.roots
    ]
    assert_same_rows(dependencies.get_lineage_sources(edges, targets), lineage_sources)


def test_cycles(edges, any_size):
    expected = []
    for job in filter(SAMPLE_GRAPHS.on_cycle, SAMPLE_GRAPHS.jobs):
        component = (
            SAMPLE_GRAPHS.hops(job, SAMPLE_GRAPHS.parents).keys()
            & SAMPLE_GRAPHS.hops(job, SAMPLE_GRAPHS.children).keys()
        )
        expected.append((job, min(component), len(component)))
    assert {size for *_, size in expected} >= {1, 2, 3}
    assert_same_rows(dependencies.find_cycles(edges), expected)


def test_find_cycles_excludes_jobs_between_cycles(spark):
    walk = ["m", "n", "m", "a", "x", "y", "x", "b", "b", "z", "c", "d", "c"]
    expected = [
        ("m", "m", 2),
        ("n", "m", 2),
        ("x", "x", 2),
        ("y", "x", 2),
        ("b", "b", 1),
        ("c", "c", 2),
        ("d", "c", 2),
    ]
    assert_same_rows(
        dependencies.find_cycles(table(spark, EDGES_SCHEMA, pairwise(walk))), expected
    )


def test_critical_paths(edges, durations, targets, any_size):
    expected = []
    for root in SAMPLE_GRAPHS.roots:
        path = SAMPLE_GRAPHS.critical(root)
        summary = (
            (" > ".join(reversed(path)), len(path), SAMPLE_GRAPHS.seconds(path))
            if path
            else (None, None, None)
        )
        expected.append((root, *summary, path is None))
    assert_same_rows(
        critical_paths.summarise_paths(
            critical_paths.find_critical_paths(edges, durations, targets)
        ),
        expected,
    )


def test_job_path_totals(edges, durations):
    expected = [
        (
            job,
            SAMPLE_GRAPHS.seconds(path),
            [*path, None][1],
            max(map(len, SAMPLE_GRAPHS.paths(job, SAMPLE_GRAPHS.parents))) - 1,
        )
        for job in SAMPLE_GRAPHS.jobs
        if (path := SAMPLE_GRAPHS.critical(job))
    ]
    assert_same_rows(critical_paths.compute_job_path_totals(edges, durations), expected)


def test_slack(edges, durations, targets, any_size):
    expected = []
    for root in SAMPLE_GRAPHS.roots:
        paths = SAMPLE_GRAPHS.paths(root, SAMPLE_GRAPHS.parents)
        for job in {job for path in paths for job in path}:
            max_seconds_via_job = max(
                SAMPLE_GRAPHS.seconds(path) for path in paths if job in path
            )
            expected.append(
                (
                    root,
                    job,
                    max_seconds_via_job,
                    max(map(SAMPLE_GRAPHS.seconds, paths)) - max_seconds_via_job,
                )
            )
    assert_same_rows(critical_paths.compute_slack(edges, durations, targets), expected)


def test_compare_paths_to_baseline(edges, durations, targets):
    floored_baselines = {
        job: seconds // 1 for job, seconds in SAMPLE_GRAPHS.usual.items()
    }
    expected = []
    for root in filter(SAMPLE_GRAPHS.critical, SAMPLE_GRAPHS.roots):
        latest_path = SAMPLE_GRAPHS.critical(root)
        baseline_path = SAMPLE_GRAPHS.critical(root, floored_baselines)
        expected.append(
            (
                root,
                SAMPLE_GRAPHS.seconds(latest_path),
                SAMPLE_GRAPHS.seconds(baseline_path, floored_baselines),
                latest_path != baseline_path,
            )
        )
    assert_same_rows(
        critical_paths.compare_paths_to_baseline(edges, durations, targets), expected
    )


def test_longest_chains(edges, durations, targets, any_size):
    expected = []
    for root in SAMPLE_GRAPHS.roots:
        paths_per_source = [
            SAMPLE_GRAPHS.paths(job, SAMPLE_GRAPHS.children)
            for job in SAMPLE_GRAPHS.hops(root, SAMPLE_GRAPHS.parents)
            if not SAMPLE_GRAPHS.parents[job]
        ]
        if paths_per_source and all(paths_per_source):
            chains = [
                min(paths, key=lambda path: (-len(path), path))
                for paths in paths_per_source
            ]
            chain = min(chains, key=lambda path: (-SAMPLE_GRAPHS.seconds(path), path))
            expected.append(
                (root, " > ".join(chain), len(chain), SAMPLE_GRAPHS.seconds(chain))
            )
    assert_same_rows(critical_paths.longest_chains(edges, durations, targets), expected)


def test_traversal_has_no_depth_limit(spark):
    jobs = [f"J{i:03d}" for i in range(600)]
    side_branches = [(job, f"A{i}") for job in jobs for i in range(5)]
    shortcut_edges = list(zip(jobs[::7], jobs[3::7]))
    edges = [*pairwise(jobs), *side_branches, *shortcut_edges]
    parents = defaultdict(set)
    for job, parent in edges:
        parents[job].add(parent)

    edges_df = table(spark, EDGES_SCHEMA, edges)
    target_df = table(spark, "root_job string", [("J000",)])
    assert_same_rows(
        dependencies.build_lineages(edges_df, target_df).drop("root_job"),
        SampleGraphs.hops("J000", parents).items(),
    )

    cycle_jobs = [f"R{i}" for i in range(3)]
    cyclic_edges_df = table(
        spark,
        EDGES_SCHEMA,
        [*pairwise(["after", *cycle_jobs, cycle_jobs[0]]), ("loop", "loop")],
    )
    all_targets_df = table(spark, "root_job string", [("J000",), ("after",), ("loop",)])
    unit_durations_df = table(spark, DURATIONS_SCHEMA, [(job, 1.0) for job in jobs])
    paths_df = critical_paths.find_critical_paths(
        edges_df.union(cyclic_edges_df), unit_durations_df, all_targets_df
    )
    assert sorted(collect_tuples(paths_df)) == [
        ("J000", ["A0", *jobs[::-1]], 600.0),
        ("after", None, None),
        ("loop", None, None),
    ]


def test_finds_long_cycle_upstream_of_long_chain(spark):
    jobs = [f"J{i:03d}" for i in random.Random(11).sample(range(500), 500)]
    cycle_jobs = jobs[100:]
    cycles_df = dependencies.find_cycles(
        table(spark, EDGES_SCHEMA, pairwise([*jobs, cycle_jobs[0]]))
    )
    assert_same_rows(
        cycles_df, [(job, min(cycle_jobs), len(cycle_jobs)) for job in cycle_jobs]
    )


def test_longest_paths_in_dense_graph_with_hub(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(longest_paths, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(12)
    layers = [
        [f"L{layer}_{i}" for i in range(size)]
        for layer, size in enumerate([9, 40, 1, 40, 9, 9, 9])
    ]
    weights = {job: float(rng.randint(-3, 9)) for layer in layers for job in layer}
    best_paths = {job: (-weights[job], [job]) for job in layers[0]}
    edges = []
    for parent_layer, child_layer in pairwise(layers):
        for job in child_layer:
            parents = (
                parent_layer
                if 1 in (len(parent_layer), len(child_layer))
                else rng.sample(parent_layer, 3)
            )
            edges += [(parent, job) for parent in parents]
            negated_total, path = min(best_paths[parent] for parent in parents)
            best_paths[job] = (negated_total - weights[job], [job, *path])

    graph = table(spark, "src string, dst string", edges), table(
        spark, "node string, weight double", weights.items()
    )
    paths_df = longest_paths.longest_paths(*graph)
    assert_same_rows(
        paths_df,
        [
            (job, -negated_total, [*path, None][1], len(path) - 1)
            for job, (negated_total, path) in best_paths.items()
        ],
    )
    traced_df = longest_paths.trace_paths(paths_df, paths_df.select("node"))
    assert_same_rows(
        traced_df,
        [
            (job, -negated_total, path)
            for job, (negated_total, path) in best_paths.items()
        ],
    )


def test_intermediate_writes_do_not_grow_with_downstream_graph(spark):
    jobs = [f"J{i}" for i in range(20_000)]
    edges_df = table(spark, EDGES_SCHEMA, zip(jobs[1:], jobs))
    target_df = table(spark, "root_job string", [("J2",)])
    with watching_writes() as writes:
        paths_df = critical_paths.find_critical_paths(
            edges_df,
            table(spark, DURATIONS_SCHEMA, [(job, 1.0) for job in jobs]),
            target_df,
        )
    assert collect_tuples(paths_df) == [("J2", jobs[:3], 3.0)]
    assert max(written.count for _, written in writes) <= 3


def test_chains_and_slack_on_graph_pruned_to_target(spark, monkeypatch):
    monkeypatch.setattr(critical_paths, "EDGES_PER_TARGET", 0)
    edges_df = table(
        spark,
        EDGES_SCHEMA,
        [("T", "S"), ("A", "S"), ("B", "A"), ("B", "other"), ("X", "X")],
    )
    inputs = (
        edges_df,
        table(spark, DURATIONS_SCHEMA, [(job, 1.0) for job in "STAB"]),
        table(spark, "root_job string", [("T",)]),
    )
    assert collect_tuples(critical_paths.longest_chains(*inputs)) == [
        ("T", "S > A > B", 3, 3.0)
    ]
    assert_same_rows(
        critical_paths.compute_slack(*inputs),
        [("T", "T", 2.0, 0.0), ("T", "S", 2.0, 0.0)],
    )


def test_hop_broadcasts_small_frontier_and_salts_skewed_frontier(spark, as_if_large):
    hop = Hop(~col("stay"), [F.count("*").alias("ways")], ["origin"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        links = Links.of(spark.range(3000).selectExpr("id AS src", "id + 1 AS dst"))
        small_frontier, skewed_frontier = (
            pin(spark.range(count).selectExpr("id AS origin", "7L AS node"))
            for count in (1, 3000)
        )
        small_df, skewed_df = (
            links.advance(frontier.rows, hop, frontier)
            for frontier in (small_frontier, skewed_frontier)
        )
    assert "hashpartitioning(node" not in get_physical_plan(
        small_df
    ) and collect_tuples(small_df) == [(0, 8, 1)]
    assert "_salt" in get_physical_plan(skewed_df)
    assert_same_rows(skewed_df, [(origin, 8, 1) for origin in range(3000)])


def test_graph_without_edges(spark):
    empty_edges_df = table(spark, EDGES_SCHEMA, [])
    target_df = table(spark, "root_job string", [("A",)])
    durations_df = table(spark, DURATIONS_SCHEMA, [("A", 5.0, 4.0)])
    assert collect_tuples(dependencies.build_lineages(empty_edges_df, target_df)) == [
        ("A", "A", 0)
    ]
    assert collect_tuples(
        critical_paths.find_critical_paths(empty_edges_df, durations_df, target_df)
    ) == [("A", ["A"], 5.0)]
    assert collect_tuples(
        critical_paths.compute_slack(empty_edges_df, durations_df, target_df)
    ) == [("A", "A", 5.0, 0.0)]
    assert collect_tuples(dependencies.find_cycles(empty_edges_df)) == []
    assert (
        collect_tuples(
            critical_paths.find_critical_paths(
                empty_edges_df, durations_df.limit(0), target_df.limit(0)
            )
        )
        == []
    )
