"""Critical path analysis and per-job delay attribution.

A job's critical path is the path to it from a source job (one without parents) with the largest total
duration, excluding waits between jobs. Ties go to the path whose job names sort first when read backwards.
The path does not depend on the downstream target, so one pass over the upstream subgraph covers all
targets. A job on or downstream of a cycle has no path.

``durations`` has one row per ``job``, as returned by ``runs.compute_durations``. A missing job or a null
duration counts as zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    isnull,
    lit,
    posexplode,
    reverse,
    row_number,
    struct,
    when,
)

from nightlag.functions.scoring import delay
from nightlag.operators.graph import (
    find_reachable_edges,
    propagate_min_labels,
    shortest_distances,
)
from nightlag.operators.longest_paths import longest_paths, trace_paths
from nightlag.operators.skew import join_lookup
from nightlag.plans import dependencies
from nightlag.plans.dependencies import to_downstream_edges, to_upstream_edges
from nightlag.session import run_concurrently
from nightlag.sources.scratch import MaterializedTable, pin

PATH_SEPARATOR = " > "

# Skip pruning at or below this many edges per target: the graph is barely larger than the upstream subgraph.
EDGES_PER_TARGET = 100

_DURATIONS = ["latest_duration", "baseline_duration"]


def compute_job_weights(
    edges: DataFrame, durations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return every job in the graph with the durations and delay used for path analysis."""
    job_durations = dependencies.get_all_jobs(edges, targets).join(
        durations.withColumn("has_runs", lit(True)), "job", "left"
    )
    return (
        with_delay(job_durations)
        .fillna(False, ["has_runs"])
        .select("job", *_DURATIONS, "delay_seconds", "has_runs")
    )


def find_critical_paths(
    edges: DataFrame, durations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the critical ``path`` array and ``path_seconds`` per ``root_job``; both are null if blocked by a cycle."""
    return find_critical_paths_in_subgraph(
        find_upstream_edges(edges, targets), durations, targets
    )


def find_critical_paths_in_subgraph(
    edges: DataFrame, durations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Like ``find_critical_paths``, for edges already pruned to the targets' upstream subgraph."""
    roots = targets.select(col("root_job").alias("node")).distinct()
    return trace_paths(_longest_paths(edges, durations, targets), roots).select(
        col("node").alias("root_job"),
        reverse("path").alias("path"),
        col("total").alias("path_seconds"),
    )


def find_upstream_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the edges upstream of any target, or all edges if there are at most ``EDGES_PER_TARGET`` per target."""
    n_edges, n_targets = run_concurrently(
        edges.sparkSession, edges.count, targets.count
    )
    if n_edges <= EDGES_PER_TARGET * n_targets:
        return edges
    origins = targets.select(col("root_job").alias("origin"))
    return find_reachable_edges(origins, to_upstream_edges(edges)).selectExpr(
        "src AS job", "dst AS parent"
    )


def blocked_roots(paths: DataFrame) -> DataFrame:
    """The targets that lie on or downstream of a cycle."""
    return paths.filter(col("path").isNull()).select("root_job")


def find_unblocked_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """The distinct targets that lie neither on nor downstream of a cycle."""
    blocked = _zero_weight_paths(edges).filter(col("total").isNull())
    return targets.select("root_job").subtract(blocked.select("node"))


def compute_job_levels(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute ``level``, the maximum hops from a source, for each ``job`` or target not blocked by a cycle."""
    levels = (
        _zero_weight_paths(edges)
        .selectExpr("node AS job", "level")
        .union(targets.select("root_job", lit(0)))
    )
    jobs = levels.groupBy("job").agg(
        F.max("level").alias("level"), bool_or(isnull("level")).alias("blocked")
    )
    return jobs.filter(~col("blocked")).drop("blocked")


def _zero_weight_paths(edges: DataFrame) -> DataFrame:
    return longest_paths(
        to_downstream_edges(edges),
        edges.limit(0).selectExpr("job AS node", "0D AS weight"),
    )


def summarise_paths(paths: DataFrame) -> DataFrame:
    """Return each target's path as text, with its job count, total duration and cycle flag."""
    return paths.select(
        "root_job",
        array_join("path", PATH_SEPARATOR).alias("path_text"),
        array_size("path").alias("path_jobs"),
        "path_seconds",
        col("path").isNull().alias("has_cycle"),
    )


def delay_attribution(
    paths: DataFrame, durations: DataFrame | MaterializedTable
) -> DataFrame:
    """Explode each path into one row per job, with its ``step_no``, delay and ``delay_rank`` within the path."""
    steps = paths.select(
        "root_job", "path_seconds", posexplode("path").alias("index", "job")
    )
    delay_window = Window.partitionBy("root_job").orderBy(desc("delay_seconds"), "job")
    return with_delay(join_lookup(steps, durations, ["job"], "left")).select(
        "root_job",
        "job",
        (col("index") + 1).alias("step_no"),
        *_DURATIONS,
        "delay_seconds",
        row_number().over(delay_window).alias("delay_rank"),
        "path_seconds",
    )


def top_delays(attribution: DataFrame) -> DataFrame:
    """Return the job with the largest delay on each target's path, even if that delay is not positive."""
    return attribution.filter(col("delay_rank") == 1).select(
        "root_job", "job", *_DURATIONS, "delay_seconds"
    )


def hotspots(attribution: DataFrame) -> DataFrame:
    """Count the critical paths that contain each job, and those on which it has the largest delay."""
    return attribution.groupBy("job", "delay_seconds").agg(
        count("*").alias("critical_roots"),
        count_if(col("delay_rank") == 1).alias("top_delay_roots"),
    )


def summarise_path_waits(paths: DataFrame, wait_stats: DataFrame) -> DataFrame:
    """Sum the latest and average wait times along each path, and find the job with the longest latest wait.

    ``wait_stats`` is the output of ``runs.compute_wait_stats``. Jobs without a known wait are ignored.
    """
    steps = paths.select("root_job", "path_seconds", explode("path").alias("job"))
    latest_wait = col("latest_wait")
    return (
        join_lookup(
            steps, wait_stats.select("job", "latest_wait", "avg_wait"), ["job"], "left"
        )
        .groupBy("root_job", "path_seconds")
        .agg(
            coalesce(F.sum(latest_wait), lit(0.0)).alias("latest_wait_seconds"),
            coalesce(F.sum("avg_wait"), lit(0.0)).alias("usual_wait_seconds"),
            F.min(when(latest_wait.isNotNull(), struct(-latest_wait, "job")))[
                "job"
            ].alias("longest_wait_job"),
        )
    )


def compute_job_path_totals(edges: DataFrame, durations: DataFrame) -> DataFrame:
    """Return the total path duration, critical parent and level of each job that has a critical path."""
    path_totals = _longest_paths(edges, durations).filter(col("total").isNotNull())
    return path_totals.select(
        col("node").alias("job"),
        col("total").alias("path_seconds"),
        col("last").alias("critical_parent"),
        col("level").alias("level_no"),
    )


def compute_slack(
    edges: DataFrame, durations: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each job upstream of each target, compute its slack and the duration of the longest path through it.

    An edge's slack is the time between its parent finishing and the job's last parent finishing. A job's
    slack for a target is the minimum total edge slack on any path to it, which is a shortest-path problem.
    """
    edges = find_upstream_edges(edges, targets)
    path_totals = _longest_paths(edges, durations, targets)
    finish_times = pin(
        path_totals.select(col("node").alias("parent"), col("total").alias("finish"))
    )
    parent_finish_times = pin(
        join_lookup(edges, finish_times, ["parent"]).filter(col("finish").isNotNull())
    ).rows
    start_times = parent_finish_times.groupBy("job").agg(F.max("finish").alias("start"))
    slack_edges = join_lookup(parent_finish_times, start_times, ["job"]).select(
        col("job").alias("src"),
        col("parent").alias("dst"),
        (col("start") - col("finish")).alias("cost"),
    )
    roots = pin(
        targets.select(col("root_job").alias("origin"))
        .distinct()
        .join(finish_times.rows, col("origin") == col("parent"), "left")
        .filter(col("parent").isNull() | col("finish").isNotNull())
        .select("origin", coalesce("finish", lit(0.0)).alias("path_seconds"))
    )
    return join_lookup(
        shortest_distances(roots.rows, slack_edges), roots, ["origin"]
    ).select(
        col("origin").alias("root_job"),
        col("node").alias("job"),
        (col("path_seconds") - col("distance")).alias("through_seconds"),
        col("distance").alias("slack_seconds"),
    )


def compare_paths_to_baseline(
    edges: DataFrame, durations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compare each target's critical path and total under latest and baseline (floored to seconds) durations.

    The graph is duplicated, one copy per weighting, so both are computed in a single traversal.
    """

    def duplicate_per_weighting(df: DataFrame, *key_cols: str) -> DataFrame:
        copies = df.withColumn("usual", explode(lit([False, True])))
        return copies.withColumns(
            {name: struct("usual", col(name).alias("name")) for name in key_cols}
        )

    def get_for_weighting(is_baseline: bool, value: Column) -> Column:
        return F.max(when(col("root_job.usual") == is_baseline, value))

    weight = when(col("usual"), floor("baseline_duration").cast("double")).otherwise(
        col("latest_duration")
    )
    weights = duplicate_per_weighting(durations, "job").withColumn(
        "latest_duration", weight
    )
    paths = find_critical_paths(
        duplicate_per_weighting(edges, *dependencies.EDGE_KEY),
        weights,
        duplicate_per_weighting(targets, "root_job"),
    )
    job_names = col("path.name")
    path_seconds = col("path_seconds")
    return (
        paths.filter(col("path").isNotNull())
        .groupBy(col("root_job.name").alias("root_job"))
        .agg(
            get_for_weighting(False, path_seconds).alias("latest_seconds"),
            get_for_weighting(True, path_seconds).alias("baseline_seconds"),
            (
                get_for_weighting(False, job_names)
                != get_for_weighting(True, job_names)
            ).alias("path_changed"),
        )
    )


def longest_chains(
    edges: DataFrame, durations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find each source's longest chain by job count, and return the slowest among each target's sources.

    The chain need not include the target. A target is omitted if it has no source, or if one of its
    sources leads into a cycle. Each source propagates its chain's sort key downstream and only the
    minimum is kept, which avoids enumerating source-target pairs.
    """
    upstream_subgraph = find_upstream_edges(edges, targets)
    source_nodes = pin(
        dependencies.sources(upstream_subgraph, targets).select(
            col("job").alias("node")
        )
    ).rows
    downstream_subgraph = edges
    if upstream_subgraph is not edges:
        reachable_edges = find_reachable_edges(
            source_nodes.toDF("origin"), to_downstream_edges(edges)
        )
        downstream_subgraph = reachable_edges.selectExpr("dst AS job", "src AS parent")
    unit_weights = dependencies.get_all_jobs(downstream_subgraph, targets).select(
        col("job").alias("node"), lit(1.0).alias("weight")
    )
    source_paths = trace_paths(
        longest_paths(to_upstream_edges(downstream_subgraph), unit_weights),
        source_nodes,
    )
    chains = pin(source_paths.select(col("node").alias("source"), "path"))

    # A source that leads into a cycle gets a null duration, which sorts before every number.
    steps = chains.rows.select("source", explode_outer("path").alias("job"))
    step_durations = join_lookup(
        steps, durations.select("job", "latest_duration"), ["job"], "left"
    )
    negated_duration = F.sum(
        when(col("job").isNotNull(), -coalesce("latest_duration", lit(0.0)))
    )
    source_labels = step_durations.groupBy("source").agg(
        struct(negated_duration.alias("shortfall"), "source").alias("label")
    )

    min_labels = propagate_min_labels(
        pin(source_labels.withColumnRenamed("source", "node")).rows,
        to_downstream_edges(upstream_subgraph),
    )
    selected_sources = (
        min_labels.select(col("node").alias("root_job"), "label.*")
        .filter(col("shortfall").isNotNull())
        .join(targets.select("root_job").distinct(), "root_job", "left_semi")
    )
    return join_lookup(selected_sources, chains, ["source"]).select(
        "root_job",
        array_join("path", PATH_SEPARATOR).alias("chain_text"),
        array_size("path").alias("chain_jobs"),
        (0.0 - col("shortfall")).alias("chain_seconds"),
    )


def _longest_paths(
    edges: DataFrame, durations: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Compute the longest path to each job in the edges or targets, ignoring the durations of other jobs."""
    jobs = edges.select(explode(array(*dependencies.EDGE_KEY)).alias("job"))
    required_jobs = jobs if targets is None else jobs.union(targets.select("root_job"))
    job_durations = durations.join(required_jobs.distinct(), "job", "left_semi")
    weights = job_durations.selectExpr("job AS node", "latest_duration AS weight")
    return longest_paths(to_downstream_edges(edges), weights)


def with_delay(jobs: DataFrame) -> DataFrame:
    """Fill null latest and baseline durations with 0 and add ``delay_seconds``."""
    return jobs.fillna(0.0, _DURATIONS).withColumn(
        "delay_seconds", delay(*map(col, _DURATIONS))
    )
