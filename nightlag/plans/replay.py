"""Backfill the nightly flow report, using only the runs that had started as of each report date.

The graph is the same for every date, so it is traversed once, level by level. Each job passes its children an
array (``ways``) with one critical path summary per date. Full paths are never materialized.

This takes one iteration per level. For the rare very deep target, the flow is instead replicated for each date,
and all replicas go through the critical path analysis that uses path doubling.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_position,
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from nightlag.operators.ordered import descending, top_n_per_group
from nightlag.operators.skew import Groups, join_salted
from nightlag.operators.traversal import read_all
from nightlag.plans import critical_paths
from nightlag.plans.dependencies import EDGE_KEY, get_all_jobs
from nightlag.plans.runs import RECENCY_COLUMNS
from nightlag.session import run_concurrently
from nightlag.settings import BASELINE_RUNS, require_positive_int
from nightlag.sources.scratch import MaterializedTable, pin, unpin

# Maximum target depth, in edges, for level-by-level traversal. Deeper targets use replication.
MAX_WALKED_LEVEL = 100

# Approximate number of parent path summaries per aggregation. Jobs with more parents need multiple passes.
PARENTS_AT_ONCE = 500

# The nightly report runs at 01:15, so adding this offset to a run's start time gives its report date.
_UNTIL_REPORT_DATE = "INTERVAL 22 HOURS 45 MINUTES"

# Sentinel level, after all job levels, at which the report reads the targets' path summaries.
_REPORT_LEVEL = 2**31 - 1

# Totals and delays are negated, so the minimum summary is the critical path and the minimum ``worst`` is the top delay.
_WAYS = "array<struct<deficit double, job string, jobs int, worst struct<gain double, job string>, changed boolean>>"

# For each date, extend the best parent path to this job. A path changes if the parent or the parent's path changes.
_CONTINUED = """transform(arriving, (way, night) -> struct(
    coalesce(way.deficit, 0D) - coalesce(get(seconds, night), 0D) AS deficit,
    job,
    coalesce(way.jobs, 0) + 1 AS jobs,
    least(way.worst, struct(0D - coalesce(get(delays, night), 0D) AS gain, job)) AS worst,
    coalesce(way.changed OR way.job <> get(arriving, night - 1).job, false) AS changed))"""


def nightly_findings(
    edges: DataFrame,
    runs: DataFrame,
    targets: DataFrame,
    baseline_runs: int = BASELINE_RUNS,
) -> DataFrame:
    """Return the critical path's duration, job count, top delay and change flag per target and ``report_date``.

    Report dates are those with at least one run. Targets on or downstream of a cycle produce no rows.
    """
    require_positive_int("baseline_runs", baseline_runs)
    night = expr(f"date(start_time + {_UNTIL_REPORT_DATE})")
    started_runs = runs.filter(col("start_time").isNotNull()).select(
        "job", *RECENCY_COLUMNS, night.alias("night")
    )
    graph = pin(edges.select(*EDGE_KEY).distinct()).rows
    date_rows, levels = run_concurrently(
        edges.sparkSession,
        started_runs.select("night").distinct().collect,
        lambda: pin(critical_paths.compute_job_levels(graph, targets)).rows,
    )
    nights = lit(sorted(row.night for row in date_rows)).cast("array<date>")
    intervals = _compute_duration_intervals(started_runs, baseline_runs)

    is_too_deep = col("level") > MAX_WALKED_LEVEL
    roots = pin(
        levels.join(targets.selectExpr("root_job AS job"), "job", "left_semi"),
        mark=is_too_deep,
    )
    findings = _replay_by_level(
        graph,
        levels.filter(~is_too_deep),
        intervals,
        roots.rows.filter(~is_too_deep),
        nights,
    )
    if not roots.marked:
        return findings
    deep_targets = roots.rows.filter(is_too_deep).selectExpr("job AS root_job")
    return findings.unionByName(
        _replay_by_replication(
            critical_paths.find_upstream_edges(graph, deep_targets),
            intervals,
            deep_targets,
            nights,
        )
    )


def _replay_by_level(
    graph: DataFrame,
    levels: DataFrame,
    intervals: DataFrame,
    roots: DataFrame,
    nights: Column,
) -> DataFrame:
    """Compute the findings for ``roots`` by propagating path summaries across each edge once.

    A job's summaries are stored under every level that reads them, so each iteration shuffles only its parents' data.
    """
    edges = pin(
        join_salted(graph, levels, Groups.measure(graph, ["job"])).sortWithinPartitions(
            "level"
        )
    )
    consumer_levels = edges.rows.selectExpr("parent AS job", "level").union(
        roots.select("job", lit(_REPORT_LEVEL))
    )
    required_jobs = levels.join(
        consumer_levels.groupBy("job").agg(collect_set("level").alias("wanted_at")),
        "job",
    )
    parent_counts = edges.rows.groupBy("level", "job").count()
    jobs, parent_groups, max_parents_by_level, max_level = run_concurrently(
        graph.sparkSession,
        lambda: pin(
            required_jobs.join(
                _build_nightly_metrics(intervals, nights), "job", "left"
            ).sortWithinPartitions("level")
        ),
        lambda: Groups.measure(edges.rows, ["parent"]),
        lambda: dict(parent_counts.groupBy("level").max("count").collect()),
        lambda: roots.agg(F.max("level")).first()[0] or 0,
    )

    null_paths = array_repeat(lit(None), size(nights)).cast(_WAYS)
    best_paths = aggregate(
        collect_list("ways"),
        null_paths,
        lambda one, other: zip_with(one, other, _least),
    )
    level_tables: list[MaterializedTable] = []
    for level in range(max_level + 1):
        level_jobs = jobs.rows.filter(col("level") == level)
        if level_tables:
            parent_paths = (
                read_all(level_tables)
                .filter(col("wanted_at") == level)
                .selectExpr("job AS parent", "ways")
            )
            # Avoid a broadcast join: Spark decides by file size, and path summaries are far larger in memory.
            incoming_edges = edges.rows.filter(col("level") == level).hint(
                "shuffle_hash"
            )
            candidates = _pre_aggregate_candidates(
                join_salted(incoming_edges, parent_paths, parent_groups),
                best_paths,
                max_parents_by_level.get(level, 0),
            )
            job_aggs = (
                any_value(name, True).alias(name)
                for name in ("wanted_at", "seconds", "delays")
            )
            grouped = level_jobs.unionByName(
                candidates, allowMissingColumns=True
            ).groupBy("job")
            incoming_paths = grouped.agg(best_paths.alias("arriving"), *job_aggs)
        else:
            incoming_paths = level_jobs.withColumn("arriving", null_paths)
        extended_paths = incoming_paths.selectExpr(
            "job", f"{_CONTINUED} AS ways", "wanted_at"
        )
        level_tables.append(
            pin(
                extended_paths.withColumn(
                    "wanted_at", explode("wanted_at")
                ).sortWithinPartitions("wanted_at")
            )
        )
    unpin(edges, jobs)

    target_paths = read_all(level_tables).filter(col("wanted_at") == _REPORT_LEVEL)
    return target_paths.select("job", posexplode("ways").alias("night", "way")).select(
        col("job").alias("root_job"),
        get(nights, "night").alias("report_date"),
        (0.0 - col("way.deficit")).alias("path_seconds"),
        col("way.jobs").alias("path_jobs"),
        col("way.worst.job").alias("top_delay_job"),
        (0.0 - col("way.worst.gain")).alias("delay_seconds"),
        col("way.changed").alias("path_changed"),
    )


def _least(one: Column, other: Column) -> Column:
    return least(one, other)


def _pre_aggregate_candidates(
    candidates: DataFrame, best_paths: Column, max_parents: int
) -> DataFrame:
    """Tree-aggregate the parents' candidate ``ways`` in hash buckets to limit the rows per ``job``."""
    candidates = candidates.withColumn("bundle", xxhash64("parent"))
    num_buckets = max_parents
    while num_buckets > PARENTS_AT_ONCE:
        num_buckets = math.ceil(num_buckets / PARENTS_AT_ONCE)
        candidates = candidates.groupBy(
            "job", pmod("bundle", lit(num_buckets)).alias("bundle")
        ).agg(best_paths.alias("ways"))
    return candidates.select("job", "ways")


def _build_nightly_metrics(intervals: DataFrame, nights: Column) -> DataFrame:
    """Build per-date arrays of each job's latest duration (``seconds``) and ``delays``, null before its first run."""
    start_pos = array_position(nights, col("night"))
    end_pos = coalesce(array_position(nights, col("until")), size(nights) + 1)
    span = struct(
        start_pos.alias("first"),
        (end_pos - start_pos).cast("int").alias("length"),
        "seconds",
        "delay_seconds",
    )
    metrics = critical_paths.with_delay(
        intervals.withColumn("seconds", col("latest_duration"))
    )
    spans = metrics.groupBy("job").agg(sort_array(collect_list(span)).alias("spans"))

    def forward_fill(metric: str) -> Column:
        leading_nulls = array_repeat(
            lit(None).cast("double"), (col("spans")[0]["first"] - 1).cast("int")
        )
        return concat(
            leading_nulls,
            flatten(
                transform("spans", lambda one: array_repeat(one[metric], one["length"]))
            ),
        )

    metric_arrays = {
        "seconds": forward_fill("seconds"),
        "delays": forward_fill("delay_seconds"),
    }
    return spans.withColumns(metric_arrays).drop("spans")


def _replay_by_replication(
    graph: DataFrame, intervals: DataFrame, targets: DataFrame, nights: Column
) -> DataFrame:
    """Compute the findings for ``targets`` by replicating their flows for each report date."""

    def replicate_by_date(df: DataFrame, dates: Column, *key_columns: str) -> DataFrame:
        replicated = df.withColumn("report_date", explode(dates))
        return replicated.withColumns(
            {
                name: struct("report_date", col(name).alias("name"))
                for name in key_columns
            }
        )

    intervals = intervals.join(get_all_jobs(graph, targets), "job", "left_semi")
    effective_dates = F.filter(
        nights,
        lambda date: (date >= col("night")) & coalesce(date < col("until"), lit(True)),
    )
    durations = pin(
        replicate_by_date(intervals, effective_dates, "job").select(
            "job", "latest_duration", "baseline_duration"
        )
    )
    replicated_inputs = (
        replicate_by_date(graph, nights, *EDGE_KEY),
        durations.rows,
        replicate_by_date(targets, nights, "root_job"),
    )
    paths = pin(
        critical_paths.find_critical_paths_in_subgraph(*replicated_inputs).filter(
            col("path").isNotNull()
        )
    ).rows

    top_delays = critical_paths.top_delays(
        critical_paths.delay_attribution(paths, durations)
    )
    job_names = col("path.name")
    previous_job_names = lag(job_names).over(
        Window.partitionBy("root_job.name").orderBy("root_job.report_date")
    )
    return paths.join(top_delays, "root_job").select(
        col("root_job.name").alias("root_job"),
        "root_job.report_date",
        "path_seconds",
        array_size("path").alias("path_jobs"),
        col("job.name").alias("top_delay_job"),
        "delay_seconds",
        coalesce(job_names != previous_job_names, lit(False)).alias("path_changed"),
    )


def _compute_duration_intervals(runs: DataFrame, count: int) -> DataFrame:
    """Compute each job's latest and baseline duration, valid from each ``night`` it ran ``until`` the next, if any.

    Per night, only the latest ``count`` rows with a duration and the latest ``count`` without can affect the result.
    The rest are dropped before the shuffle, so even the most frequent job has only a few rows per calendar day.
    """
    group_keys = ["job", "night", col("duration_seconds").isNull()]
    recent_runs = top_n_per_group(
        runs, group_keys, descending(*RECENCY_COLUMNS), count, "place"
    )
    job_window = Window.partitionBy("job").orderBy(*RECENCY_COLUMNS)
    cumulative_window = job_window.rowsBetween(Window.unboundedPreceding, 0)
    metrics = recent_runs.select(
        "job",
        "night",
        lead("night").over(job_window).alias("until"),
        last("duration_seconds", ignorenulls=True)
        .over(cumulative_window)
        .alias("latest_duration"),
        avg("duration_seconds")
        .over(job_window.rowsBetween(1 - count, 0))
        .alias("baseline_duration"),
    )
    return metrics.filter(~col("night").eqNullSafe(col("until")))
