"""Analyses of the dependency graph, where each edge means that ``job`` depends on ``parent``.

Duplicate edges and targets never add output rows, and traversals terminate even if the graph has cycles.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from nightlag.operators.graph import find_cyclic_components, shortest_distances
from nightlag.operators.skew import Groups, join_lookup, join_salted
from nightlag.operators.traversal import propagate_min_values
from nightlag.plans import definitions
from nightlag.plans.run_reports import REPORT_SUFFIXES
from nightlag.sources.files import filter_job_files
from nightlag.sources.scratch import pin

EDGE_KEY = ["job", "parent"]


def to_downstream_edges(edges: DataFrame) -> DataFrame:
    """Convert edges to the graph operators' schema, directed from parent to job."""
    return edges.select(col("parent").alias("src"), col("job").alias("dst"))


def to_upstream_edges(edges: DataFrame) -> DataFrame:
    """Convert edges to the graph operators' schema, directed from job to parent."""
    return edges.select(col("job").alias("src"), col("parent").alias("dst"))


def count_edge_occurrences(edges: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct edge."""
    return edges.groupBy(*EDGE_KEY).agg(count("*").alias("copies"))


def get_all_jobs(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct jobs in the graph, including targets without any edges."""
    endpoints = edges.select(explode(array(*EDGE_KEY)).alias("job"))
    return endpoints.unionByName(
        targets.select(col("root_job").alias("job"))
    ).distinct()


def build_parent_lists(edges: DataFrame) -> DataFrame:
    """Return every job in the graph with a sorted, possibly empty array of its distinct ``parents``."""
    job_parents = edges.select(*EDGE_KEY).unionByName(
        edges.select(col("parent").alias("job")), allowMissingColumns=True
    )
    return job_parents.groupBy("job").agg(
        sort_array(collect_set("parent")).alias("parents")
    )


def sources(edges: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Return the jobs and targets that have no parents, each with its number of direct children."""
    degree_increments = array(
        struct(
            col("parent").alias("job"),
            lit(1).alias("children"),
            lit(0).alias("parents"),
        ),
        struct(col("job"), lit(0).alias("children"), lit(1).alias("parents")),
    )
    endpoints = edges.select(*EDGE_KEY).distinct().select(inline(degree_increments))
    if targets is not None:
        endpoints = endpoints.union(targets.select("root_job", lit(0), lit(0)))
    degrees = endpoints.groupBy("job").agg(
        F.sum("children").alias("child_count"), F.sum("parents").alias("parents")
    )
    return degrees.filter(col("parents") == 0).drop("parents")


def build_lineages(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each ``root_job`` with itself and every upstream ``job``, with the shortest distance in ``hops``."""
    origins = targets.select(col("root_job").alias("origin"))
    return shortest_distances(origins, to_upstream_edges(edges)).toDF(
        "root_job", "job", "hops"
    )


def join_to_lineages(
    lineage: DataFrame, job_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join job attributes to lineages. The join is salted because a few core jobs appear in most lineages."""
    joined = join_salted(lineage, job_attributes, Groups.measure(lineage, ["job"]), how)
    return joined.select("root_job", *joined.drop("root_job").columns)


def get_lineage_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's subgraph. A lineage includes its jobs' parents, so joining on ``job`` is enough."""
    return join_to_lineages(
        build_lineages(edges, targets), edges.select(*EDGE_KEY).distinct()
    ).drop("hops")


def get_lineage_sources(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the jobs without parents in each target's lineage."""
    source_jobs = join_to_lineages(
        build_lineages(edges, targets), edges.select("job").distinct(), "left_anti"
    )
    return source_jobs.select("root_job", col("job").alias("source_job"))


def find_descendants(edges: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the jobs downstream of each given ``job``, excluding itself, with the shortest distance in ``hops``."""
    distances = shortest_distances(
        jobs.select(col("job").alias("origin")), to_downstream_edges(edges)
    )
    return distances.toDF("source_job", "job", "hops").filter(col("hops") > 0)


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each job on a cycle, with the smallest job name and the size of its strongly connected component."""
    members = find_cyclic_components(to_downstream_edges(edges)).toDF(
        "job", "group_job"
    )
    sizes = members.groupBy("group_job").agg(count("*").alias("group_size"))
    return join_lookup(members, sizes, ["group_job"]).select(
        "job", "group_job", "group_size"
    )


def blocking_cycles(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the cyclic components that each target belongs to or depends on, with the ``hops`` to each."""
    component = struct("group_job", "group_size").alias("group")
    members = pin(
        find_cycles(edges).select(
            component, col("job").alias("node"), lit(0).alias("value")
        )
    ).rows
    downstream = to_downstream_edges(edges).withColumn("cost", lit(1))
    distances = propagate_min_values(
        members, downstream, ["group"], nearest_is_least=True
    )
    blocked_jobs = distances.select(
        col("node").alias("root_job"), "group.*", col("value").alias("hops")
    )
    return blocked_jobs.join(
        targets.select("root_job").distinct(), "root_job", "left_semi"
    )


def crawl(
    files: DataFrame, targets: DataFrame, rule: definitions.ParentRule
) -> DataFrame:
    """Build each target's lineage from the latest definitions, with each job's ``parents`` array as declared."""
    latest_definitions = pin(
        definitions.get_latest_definitions(definitions.parse(files, rule)).select(
            "job", "parents"
        )
    ).rows
    lineages = join_to_lineages(
        build_lineages(definitions.edges(latest_definitions), targets),
        latest_definitions,
        "left",
    )
    return lineages.withColumn("parents", coalesce("parents", array()))


def compute_lineage_coverage(
    lineage: DataFrame,
    definition_files: DataFrame,
    report_files: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Count the jobs in each target's lineage that lack a definition, a run report or a known duration."""
    coverage_tables = {
        "definition": filter_job_files(definition_files, definitions.DEFINITION_SUFFIX),
        "report": filter_job_files(report_files, *REPORT_SUFFIXES),
        "duration": runs.filter(col("duration_seconds").isNotNull()),
    }
    presence_flags = _flag_key_presence(coverage_tables, ["job"])
    missing_counts = [
        (count("*") - count_if(kind)).alias(f"without_{kind}")
        for kind in coverage_tables
    ]
    return (
        join_to_lineages(lineage, presence_flags, "left")
        .groupBy("root_job")
        .agg(count("*").alias("lineage_jobs"), *missing_counts)
    )


def merge(stored_edges: DataFrame, defined_edges: DataFrame) -> DataFrame:
    """Return the deduplicated union of both edge tables; ``is_new`` flags edges that are not yet stored."""
    return _flag_key_presence(
        {"stored": stored_edges, "defined": defined_edges}, EDGE_KEY
    ).select(*EDGE_KEY, (~col("stored")).alias("is_new"))


def drift(stored_edges: DataFrame, files: DataFrame) -> DataFrame:
    """Return the edges ``added`` or ``removed`` by each job's latest definition, relative to the stored edges."""
    latest_definitions = pin(
        definitions.get_latest_definitions(definitions.parse(files)).select(
            "job", "parents"
        )
    )
    presence_flags = _flag_key_presence(
        {"stored": stored_edges, "defined": definitions.edges(latest_definitions.rows)},
        EDGE_KEY,
    )
    changed_edges = presence_flags.filter(col("stored") != col("defined"))
    defined_job_changes = join_lookup(
        changed_edges, latest_definitions, ["job"], "left_semi"
    )
    return defined_job_changes.select(
        *EDGE_KEY, when(col("defined"), "added").otherwise("removed").alias("drift")
    )


def _flag_key_presence(tables: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Return the distinct keys across all tables, with one boolean column per table indicating presence."""
    tagged_dfs = (
        df.select(*keys, lit(name).alias("found_in")) for name, df in tables.items()
    )
    flags = (bool_or(col("found_in") == name).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*flags)
