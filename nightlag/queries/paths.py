"""Queries for critical path analysis and delay attribution."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import flow_analysis
from nightlag.plans import critical_paths, releases
from nightlag.plans.runs import compute_durations, compute_wait_stats
from nightlag.queries import flow_sql as sql
from nightlag.queries import text_sql
from nightlag.queries.inputs import edges, runs, create_seeded_store, targets
from nightlag.queries.runs import JOB_WAIT_TIMES_SQL
from nightlag.sources.scratch import pin, get_shared_dir
from nightlag.sources.tables import read_table


def job_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's critical path, its total duration and the delay added by each job on it."""
    return flow_analysis.report_flows_from_tables(
        spark, create_seeded_store(spark, data_dir), targets(spark, data_dir)
    ).rows


JOB_FLOW_REPORT_SQL = f"{sql.critical_path_ctes()} SELECT * FROM report"


def folder_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawled flow's critical path and delays using only its own edge list and latest run export."""
    files = (
        read_table(spark, data_dir, name) for name in ("flow_files", "run_reports")
    )
    return flow_analysis.report_flows_from_folders(
        spark, *files, get_shared_dir(spark)
    ).rows


# Key jobs as "<root_job>/<job>" so that flows are analysed independently.
_PER_FLOW_ROOTS = """(
    SELECT folder[6:] || '/' || folder[6:] AS root_job FROM flow_files
    WHERE file_name = 'deps_edges.txt' AND starts_with(folder, 'deps_'))"""
_PER_FLOW_EDGES = f"""(
    SELECT folder[6:] || '/' || job AS job, folder[6:] || '/' || parent AS parent FROM {text_sql.LIST_LINES}
    WHERE parent IS NOT NULL AND starts_with(folder, 'deps_'))"""
_PER_FLOW_RUNS = rf"""(
    SELECT * REPLACE (folder[6:-17] || '/' || job AS job) FROM {text_sql.BLOCK_RUNS}
    WHERE folder IN (SELECT max(folder) FROM run_reports WHERE regexp_full_match(folder, 'runs_.+_\d{{8}}_\d{{6}}')
                     GROUP BY folder[6:-17]))"""

FOLDER_FLOW_REPORT_SQL = f"""{sql.critical_path_ctes(_PER_FLOW_EDGES, _PER_FLOW_RUNS, _PER_FLOW_ROOTS)}
    SELECT * REPLACE (split_part(root_job, '/', 1) AS root_job, job[strpos(job, '/') + 1:] AS job) FROM report"""


def node_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job in the graph with the duration and delay used in critical path analysis."""
    return critical_paths.compute_job_weights(*_load_weighted_graph(spark, data_dir))


NODE_WEIGHTS_SQL = f"""{sql.critical_path_ctes()}
    SELECT job, latest AS latest_duration, baseline AS baseline_duration, delay_seconds, has_runs FROM nodes"""


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each target's critical path: the upstream chain with the largest sum of latest durations."""
    tables = (read(spark, data_dir) for read in (edges, runs, targets))
    return flow_analysis.write_critical_paths(*tables, get_shared_dir(spark)).rows


_PATHS = """(
    SELECT root_job, string_agg(job, ' > ' ORDER BY back DESC) AS path_text, count(*)::INT AS path_jobs, path_seconds
    FROM steps GROUP BY root_job, path_seconds)"""

CRITICAL_PATH_SQL = f"""{sql.critical_path_ctes()}
    SELECT *, path_text IS NULL AS has_cycle FROM roots LEFT JOIN {_PATHS} USING (root_job)"""


def top_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job with the largest delay on each target's critical path."""
    return critical_paths.top_delays(_compute_delay_attribution(spark, data_dir))


TOP_DELAY_JOB_SQL = f"""{sql.critical_path_ctes()}
    SELECT root_job, job, latest_duration, baseline_duration, delay_seconds FROM report WHERE delay_rank = 1"""


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the critical paths through each job to identify bottlenecks shared across flows."""
    return critical_paths.hotspots(_compute_delay_attribution(spark, data_dir))


DELAY_HOTSPOTS_SQL = f"""{sql.critical_path_ctes()}
    SELECT job, delay_seconds, count(*) AS critical_roots, count(*) FILTER (delay_rank = 1) AS top_delay_roots
    FROM report GROUP BY job, delay_seconds"""


def critical_path_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the wait times from eligibility to start along each critical path. Run durations exclude these waits."""
    paths = critical_paths.find_critical_paths(*_load_weighted_graph(spark, data_dir))
    return critical_paths.summarise_path_waits(
        paths, compute_wait_stats(runs(spark, data_dir))
    )


CRITICAL_PATH_WAITS_SQL = f"""{sql.critical_path_ctes()}
    SELECT root_job, path_seconds, coalesce(sum(latest_wait), 0) AS latest_wait_seconds,
           coalesce(sum(avg_wait), 0) AS usual_wait_seconds,
           first(job ORDER BY latest_wait DESC, job) FILTER (latest_wait IS NOT NULL) AS longest_wait_job
    FROM steps LEFT JOIN ({JOB_WAIT_TIMES_SQL}) USING (job) GROUP BY root_job, path_seconds"""


def critical_totals_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path duration and critical parent of every job, treating each as a target."""
    return critical_paths.compute_job_path_totals(
        edges(spark, data_dir), compute_durations(runs(spark, data_dir))
    )


CRITICAL_TOTALS_ALL_JOBS_SQL = f"""{sql.critical_path_ctes()}
    SELECT * FROM best WHERE job IN (SELECT job FROM edges UNION SELECT parent FROM edges)"""


def job_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upstream job's slack: how much longer it could run before joining a target's critical path."""
    return critical_paths.compute_slack(*_load_weighted_graph(spark, data_dir))


JOB_SLACK_SQL = f"""{sql.critical_path_ctes()},
    tails(root_job, job, tail) AS (
        SELECT root_job, job, 0::DOUBLE FROM roots JOIN best ON job = root_job
        UNION ALL
        SELECT root_job, parent, max(tail + weight) FROM tails JOIN edges USING (job) JOIN nodes USING (job)
        GROUP BY root_job, parent)
    SELECT root_job, job, max(path_seconds + tail) AS through_seconds,
           max(through_seconds) OVER (PARTITION BY root_job) - through_seconds AS slack_seconds
    FROM tails JOIN best USING (job) GROUP BY root_job, job"""


def critical_path_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target's latest and baseline critical path durations, and flag whether the path changed."""
    return critical_paths.compare_paths_to_baseline(
        *_load_weighted_graph(spark, data_dir)
    )


CRITICAL_PATH_SHIFT_SQL = f"""
    SELECT root_job, l.path_seconds AS latest_seconds, b.path_seconds AS baseline_seconds,
           l.path_text <> b.path_text AS path_changed
    FROM ({sql.critical_path_ctes()} FROM {_PATHS}) l
    JOIN ({sql.critical_path_ctes(weight="floor(baseline)")} FROM {_PATHS}) b USING (root_job)"""


def longest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest chain by job count from each of a target's source jobs, and return the slowest per target."""
    return critical_paths.longest_chains(*_load_weighted_graph(spark, data_dir))


LONGEST_CHAIN_SQL = f"""{sql.critical_path_ctes()},
    endless AS (SELECT ancestor AS job FROM upstream WHERE job IN (SELECT job FROM upstream WHERE job = ancestor)),
    heights(job, height) AS (
        SELECT job, 0 FROM nodes WHERE job NOT IN (SELECT parent FROM edges)
        UNION SELECT parent, height + 1 FROM heights JOIN edges USING (job) WHERE parent NOT IN (FROM endless)),
    onward AS (
        SELECT parent, first(job ORDER BY height DESC, job) AS child FROM edges JOIN heights USING (job)
        GROUP BY parent),
    starts AS (
        SELECT root_job, job AS source
        FROM (SELECT root_job, root_job AS job FROM roots
              UNION SELECT root_job, ancestor FROM roots JOIN upstream ON job = root_job)
        ANTI JOIN edges USING (job)),
    links(source, job, step) AS (
        SELECT DISTINCT source, source, 0 FROM starts WHERE source NOT IN (FROM endless)
        UNION ALL SELECT source, child, step + 1 FROM links JOIN onward ON parent = job),
    chains AS (
        SELECT source, string_agg(job, ' > ' ORDER BY step) AS chain_text, count(*)::INT AS chain_jobs,
               sum(weight) AS chain_seconds
        FROM links JOIN nodes USING (job) GROUP BY source)
    SELECT root_job, chain_text, chain_jobs, chain_seconds FROM starts JOIN chains USING (source)
    WHERE root_job NOT IN (SELECT root_job FROM starts WHERE source IN (FROM endless))
    QUALIFY row_number() OVER (PARTITION BY root_job ORDER BY chain_seconds DESC, source) = 1"""


def replay_nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each target's nightly reports, using only the runs known as of each report date."""
    location = create_seeded_store(spark, data_dir)
    return flow_analysis.backfill_nightly_findings(
        spark, location, targets(spark, data_dir), get_shared_dir(spark)
    ).rows


# Prefix job names with the report date so that nights are analysed independently.
_NIGHT = "(start_time - INTERVAL 75 MINUTE)::DATE + 1"
_NIGHTS = (
    f"(SELECT DISTINCT {_NIGHT} AS night FROM job_runs WHERE start_time IS NOT NULL)"
)
_NIGHTLY_EDGES = f"(SELECT night || job AS job, night || parent AS parent FROM job_dependencies, {_NIGHTS})"
_NIGHTLY_RUNS = f"(SELECT * REPLACE (night || job AS job) FROM job_runs JOIN {_NIGHTS} ON {_NIGHT} <= night)"
_NIGHTLY_ROOTS = f"(SELECT night || root_job AS root_job FROM flow_targets, {_NIGHTS})"

REPLAY_NIGHTLY_REPORTS_SQL = f"""{sql.critical_path_ctes(_NIGHTLY_EDGES, _NIGHTLY_RUNS, _NIGHTLY_ROOTS)}
    SELECT root_job[11:] AS root_job, root_job[:10]::DATE AS report_date, path_seconds, path_jobs,
           job[11:] AS top_delay_job, delay_seconds,
           coalesce(names <> lag(names) OVER (PARTITION BY report.root_job[11:] ORDER BY report.root_job), false)
               AS path_changed
    FROM report JOIN (SELECT root_job, count(*)::INT AS path_jobs, list(job[11:] ORDER BY back) AS names
                      FROM steps GROUP BY root_job) USING (root_job)
    WHERE delay_rank = 1"""


def trace_release_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target's latest finished run back through the parent runs that unblocked it."""
    return releases.build_release_chains(
        *(read(spark, data_dir) for read in (edges, runs, targets))
    )


TRACE_RELEASE_CHAIN_SQL = f"""{sql.critical_path_ctes()},
    finished AS (
        SELECT job, start_time, max(end_time) AS end_time FROM job_runs WHERE end_time >= start_time GROUP BY ALL),
    released AS (
        SELECT r.*, p.job AS by_job, p.start_time AS by_start, epoch(r.start_time - p.end_time) AS gap_seconds
        FROM finished r LEFT JOIN (SELECT e.job AS child, f.* FROM edges e JOIN finished f ON f.job = e.parent) p
            ON child = r.job AND p.end_time <= r.start_time
        QUALIFY row_number() OVER (PARTITION BY r.job, r.start_time
                                   ORDER BY p.end_time DESC, p.job, p.start_time DESC) = 1),
    chain(root_job, hops, job, start_time) AS (
        SELECT job, 0, job, max(start_time) FROM finished
        WHERE job IN (FROM roots) AND job NOT IN (FROM blocked) GROUP BY job
        UNION ALL
        SELECT root_job, hops + 1, by_job, by_start FROM chain JOIN released USING (job, start_time)
        WHERE by_job IS NOT NULL)
    SELECT root_job, hops, job, start_time, end_time, epoch(end_time - start_time) AS duration_seconds, gap_seconds
    FROM chain JOIN released USING (job, start_time)"""


def _load_weighted_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        edges(spark, data_dir),
        compute_durations(runs(spark, data_dir)),
        targets(spark, data_dir),
    )


def _compute_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    graph, durations, roots = _load_weighted_graph(spark, data_dir)
    materialised = pin(durations)
    return critical_paths.delay_attribution(
        critical_paths.find_critical_paths(graph, materialised.rows, roots),
        materialised,
    )
