"""Trace release chains: the parent runs whose completion triggered a run, and the idle time between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from nightlag.functions.times import seconds_between
from nightlag.operators.skew import Groups, join_lookup, join_salted
from nightlag.operators.traversal import follow_pointers
from nightlag.plans import critical_paths
from nightlag.plans.dependencies import EDGE_KEY, get_all_jobs
from nightlag.plans.runs import RUN_KEY
from nightlag.session import run_concurrently
from nightlag.sources.scratch import pin


def build_release_chains(
    edges: DataFrame, runs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each target's latest finished run and its chain of triggering runs, numbered by ``hops``.

    A run's trigger is the parent run that ended most recently at or before its start. Ties are broken by job
    name ascending, then by latest start time. ``gap_seconds`` is the time from the trigger's end to the run's
    start. A target with no finished runs, or on or downstream of a cycle, has no chain.
    """
    upstream_edges = pin(
        critical_paths.find_upstream_edges(edges, targets).select(*EDGE_KEY).distinct()
    ).rows
    finished_runs = (
        runs.filter("end_time >= start_time")
        .groupBy(*RUN_KEY)
        .agg(F.max("end_time").alias("end_time"))
    )
    finished_runs = join_lookup(
        finished_runs,
        get_all_jobs(upstream_edges, targets),
        Groups.measure(runs, ["job"]),
        "left_semi",
    )
    # Traverse chains by a numeric surrogate key, which is much smaller than a job name and timestamp.
    finished_runs = pin(
        finished_runs.withColumn("node", monotonically_increasing_id())
    ).rows
    pointers, roots = run_concurrently(
        edges.sparkSession,
        lambda: pin(_find_triggering_runs(upstream_edges, finished_runs)),
        lambda: critical_paths.find_unblocked_targets(upstream_edges, targets),
    )
    latest_runs = finished_runs.groupBy("job").agg(
        max_by("node", "start_time").alias("start")
    )
    start_nodes = pin(
        latest_runs.withColumnRenamed("job", "root_job").join(
            roots, "root_job", "left_semi"
        )
    )
    visited = join_lookup(
        follow_pointers(start_nodes.rows, pointers), start_nodes, ["start"]
    )
    chains = join_salted(visited, finished_runs, Groups.measure(visited, ["node"]))
    released_at = lead("end_time").over(Window.partitionBy("root_job").orderBy("hops"))
    return chains.withColumn("released_at", released_at).select(
        "root_job",
        col("hops").cast("int"),
        *RUN_KEY,
        "end_time",
        seconds_between(col("start_time"), col("end_time")).alias("duration_seconds"),
        seconds_between(col("released_at"), col("start_time")).alias("gap_seconds"),
    )


def _find_triggering_runs(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ``node`` of each run that has a trigger, with the triggering run's node as ``next``.

    This is an as-of join that sorts a job's start events together with its parents' end events. Jobs with too many
    events for one task are partitioned by day, and the latest prior end is carried forward from a daily aggregate.
    """
    parent_runs = runs.withColumnRenamed("job", "parent")
    parent_runs_by_job = join_salted(
        parent_runs, edges, Groups.measure(parent_runs, ["parent"])
    )
    end_time = col("end_time")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    end_events = parent_runs_by_job.select(
        "job",
        end_time.alias("time"),
        "node",
        "parent",
        (end_time - col("start_time")).alias("length"),
    )
    events = end_events.unionByName(
        runs.selectExpr("job", "start_time AS time", "node"), allowMissingColumns=True
    )
    is_start = col("parent").isNull()
    # The minimum key selects the latest end time, then the first parent by name, then the latest start time.
    trigger_sort_key = when(
        ~is_start, struct(epoch - col("time"), "parent", "length", "node")
    )

    def match_starts_to_triggers(df: DataFrame, *partition_keys: str) -> DataFrame:
        sorted_events = (
            df.repartition(*partition_keys)
            .sortWithinPartitions(*partition_keys, "time")
            .withColumn("claim", trigger_sort_key)
        )
        cumulative_window = Window.partitionBy(*partition_keys).orderBy("time")
        return sorted_events.withColumn(
            "releaser", F.min("claim").over(cumulative_window)
        ).filter(is_start)

    def build_pointers(start_events: DataFrame, trigger: Column) -> DataFrame:
        return start_events.select("node", trigger["node"].alias("next")).filter(
            col("next").isNotNull()
        )

    is_skewed = Groups.measure(events, ["job"]).heavy
    non_skewed_pointers = build_pointers(
        match_starts_to_triggers(
            events if is_skewed is None else events.filter(~is_skewed), "job"
        ),
        col("releaser"),
    )
    if is_skewed is None:
        return non_skewed_pointers
    skewed_events = events.filter(is_skewed).withColumn("day", col("time").cast("date"))
    prior_days_window = (
        Window.partitionBy("job")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_triggers = skewed_events.groupBy("job", "day").agg(
        F.min(trigger_sort_key).alias("claim")
    )
    prior_triggers = daily_triggers.select(
        "job", "day", F.min("claim").over(prior_days_window).alias("earlier")
    )
    skewed_starts = match_starts_to_triggers(skewed_events, "job", "day").join(
        prior_triggers, ["job", "day"]
    )
    return non_skewed_pointers.union(
        build_pointers(skewed_starts, coalesce("releaser", "earlier"))
    )
