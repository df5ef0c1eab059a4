"""Queries that ingest scheduler exports into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import ingest, nightly
from nightlag.plans.flow_files import DEPENDENCY_JSON, RUNS_CSV
from nightlag.plans.run_reports import RUN_COLUMNS
from nightlag.queries import flow_sql, text_sql
from nightlag.queries.inputs import read_crawl_files, create_seeded_store, targets
from nightlag.queries.scheduler_files import (
    LOAD_DEPENDENCY_JSON_SQL,
    LOAD_JOB_LOGS_SQL,
    LOAD_RUNS_CSV_SQL,
)
from nightlag.sources.tables import read_table


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append dependency maps, run CSV files and logs to the stored tables, and return a summary per job."""
    dependency_files, run_files = (
        read_crawl_files(spark, data_dir, name) for name in (DEPENDENCY_JSON, RUNS_CSV)
    )
    log_files = read_table(spark, data_dir, "log_files")
    return ingest.append_exports(
        spark,
        create_seeded_store(spark, data_dir),
        dependency_files,
        run_files,
        log_files,
    ).rows


INGEST_EXPORTS_SQL = f"""
    SELECT job, count(*) FILTER (kind = 'edge') AS dependency_rows, count(*) FILTER (kind = 'run') AS run_rows,
           count(*) FILTER (kind = 'log') AS log_rows, fsum(duration_seconds) AS total_duration_seconds,
           max(start_time) AS last_start
    FROM (SELECT job, 'run' AS kind, duration_seconds, start_time FROM job_runs
          UNION ALL SELECT job, 'run', duration_seconds, start_time FROM ({LOAD_RUNS_CSV_SQL})
          UNION ALL SELECT job, 'edge', NULL, NULL FROM job_dependencies
          UNION ALL SELECT job, 'edge', NULL, NULL FROM ({LOAD_DEPENDENCY_JSON_SQL})
          UNION ALL SELECT job, 'log', NULL, NULL FROM ({LOAD_JOB_LOGS_SQL}))
    WHERE job IS NOT NULL GROUP BY job"""


def merge_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping run exports into the run table, deduplicating by job and start time."""
    reports = read_table(spark, data_dir, "run_reports")
    merged = ingest.merge_run_reports(
        spark, create_seeded_store(spark, data_dir), reports
    ).rows
    return merged.select(*RUN_COLUMNS, "outcome")


MERGE_JOB_RUNS_SQL = f"""
    WITH held AS (
        SELECT job, start_time, end_time, duration_seconds, status FROM job_runs WHERE start_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job, start_time
                                   ORDER BY end_time DESC, duration_seconds DESC, status DESC) = 1),
    told AS (
        SELECT job, start_time, end_time, duration_seconds, status FROM {text_sql.PAIRED_RUNS}
        QUALIFY row_number() OVER (PARTITION BY job, start_time
                                   ORDER BY modified_at DESC, file_path DESC, run_no DESC) = 1)
    SELECT told.*, if(held.job IS NULL, 'inserted', 'replaced') AS outcome
    FROM told LEFT JOIN held USING (job, start_time)
    UNION ALL SELECT *, 'kept' FROM held ANTI JOIN told USING (job, start_time)"""


def merge_job_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge edges from all exported job definitions into the dependency table, removing duplicates."""
    files = read_table(spark, data_dir, "job_definitions")
    return ingest.merge_definitions(
        spark, create_seeded_store(spark, data_dir), files
    ).rows


MERGE_JOB_DEPENDENCIES_SQL = f"""
    SELECT job, parent, bool_and(defined) AS is_new
    FROM (SELECT job, parent, false AS defined FROM job_dependencies
          UNION ALL SELECT job, unnest(parents), true FROM {text_sql.definitions(text_sql.CONDITION_PARENTS)})
    GROUP BY job, parent"""


def nightly_flow_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: merge new exports, then report each target's critical path and delays."""
    files = (
        read_table(spark, data_dir, name)
        for name in ("job_definitions", "run_reports", "log_files")
    )
    location = create_seeded_store(spark, data_dir)
    return nightly.run_nightly(
        spark, nightly.Exports(*files), location, targets(spark, data_dir)
    ).rows


NIGHTLY_FLOW_ANALYSIS_SQL = f"""
    {flow_sql.critical_path_ctes(f"({MERGE_JOB_DEPENDENCIES_SQL})", f"({MERGE_JOB_RUNS_SQL})")} SELECT * FROM report"""
