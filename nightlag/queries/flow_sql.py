"""Shared DuckDB SQL fragments for job runs and the dependency graph."""

NEWEST_FIRST = "start_time DESC, end_time DESC, duration_seconds DESC"

LINEAGES = """(
    WITH RECURSIVE reached(root_job, job) AS (
        SELECT DISTINCT root_job, root_job FROM flow_targets
        UNION SELECT root_job, parent FROM reached JOIN job_dependencies USING (job))
    FROM reached)"""


def min_hops_sql(origins: str, edges: str) -> str:
    """Build a subquery for the minimum ``hops`` from each ``origin`` to every reachable ``node``.

    ``origins`` selects one column of start nodes, and ``edges`` selects (source, destination) pairs.
    """
    return f"""(
        WITH RECURSIVE arcs(src, dst) AS (SELECT DISTINCT * FROM ({edges})),
        walk(origin, node, hops) USING KEY (origin, node) AS (
            SELECT DISTINCT #1, #1, 0 FROM ({origins})
            UNION ALL
            SELECT DISTINCT w.origin, dst, w.hops + 1 FROM walk w JOIN arcs ON src = w.node
            ANTI JOIN recurring.walk seen ON seen.origin = w.origin AND seen.node = dst)
        FROM walk)"""


def durations_sql(runs: str = "job_runs") -> str:
    """Build a subquery for each job's baseline and latest duration."""
    return f"""(
        SELECT job, avg(duration_seconds) FILTER (place <= 10) AS baseline_duration,
               arg_min(duration_seconds, place) AS latest_duration
        FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY {NEWEST_FIRST}) AS place FROM {runs})
        GROUP BY job)"""


def latest_runs_sql(count: int) -> str:
    """Build a subquery for the latest ``count`` runs of each job."""
    return f"""(
        SELECT job, (row_number() OVER (PARTITION BY job ORDER BY {NEWEST_FIRST}, status DESC))::INT AS run_no,
               start_time, end_time, duration_seconds, status
        FROM job_runs QUALIFY run_no <= {count})"""


def critical_path_ctes(
    edges: str = "job_dependencies",
    runs: str = "job_runs",
    targets: str = "flow_targets",
    weight: str = "latest",
) -> str:
    """Build the ``WITH`` clause for critical path analysis, including the ``nodes``, ``best`` and ``report`` CTEs."""
    return f"""
    WITH RECURSIVE edges AS (SELECT DISTINCT job, parent FROM {edges}),
    roots AS (SELECT DISTINCT root_job FROM {targets}),
    nodes AS (
        SELECT job, coalesce(latest_duration, 0) AS latest, coalesce(baseline_duration, 0) AS baseline,
               round(latest - baseline, 6) AS delay_seconds, d.job IS NOT NULL AS has_runs, {weight} AS weight
        FROM (SELECT job FROM edges UNION SELECT parent FROM edges UNION FROM roots)
        LEFT JOIN {durations_sql(runs)} d USING (job)),
    upstream(job, ancestor) AS (
        FROM edges UNION SELECT u.job, e.parent FROM upstream u JOIN edges e ON e.job = u.ancestor),
    blocked AS (SELECT job FROM upstream WHERE ancestor IN (SELECT job FROM upstream WHERE job = ancestor)),
    walks(job, level_no, total) AS (
        SELECT job, 0, weight FROM nodes ANTI JOIN edges USING (job)
        UNION ALL
        SELECT e.job, level_no + 1, max(total + weight)
        FROM walks w JOIN (FROM edges ANTI JOIN blocked USING (job)) e ON e.parent = w.job
        JOIN nodes n ON n.job = e.job GROUP BY e.job, level_no),
    totals AS (SELECT job, max(total) AS path_seconds, max(level_no) AS level_no FROM walks GROUP BY job),
    best AS (
        SELECT t.job, t.path_seconds, first(p.job ORDER BY p.path_seconds DESC, p.job) AS critical_parent, t.level_no
        FROM totals t LEFT JOIN edges e ON e.job = t.job LEFT JOIN totals p ON p.job = e.parent
        GROUP BY t.job, t.path_seconds, t.level_no),
    steps(root_job, job, back, path_seconds) AS (
        SELECT root_job, job, 0, path_seconds FROM roots JOIN best ON job = root_job
        UNION ALL
        SELECT root_job, critical_parent, back + 1, s.path_seconds FROM steps s JOIN best USING (job)
        WHERE critical_parent IS NOT NULL),
    report AS (
        SELECT root_job, job, (row_number() OVER (PARTITION BY root_job ORDER BY back DESC))::INT AS step_no,
               latest AS latest_duration, baseline AS baseline_duration, delay_seconds,
               (row_number() OVER (PARTITION BY root_job ORDER BY delay_seconds DESC, job))::INT AS delay_rank,
               path_seconds
        FROM steps JOIN nodes USING (job))"""
