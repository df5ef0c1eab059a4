"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.queries import grid_sql, text_sql
from nightlag.queries.runs import DISTINCT_TIMED_RUNS
from nightlag.sources.scratch import new_work_dir
from nightlag.sources.tables import stream_table
from nightlag.streaming import grid, scheduler
from nightlag.streaming.runner import Upkeep


def stream_batch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the batch summary from streaming measurements, restating dates that receive late data."""
    return _run_stream_to_completion(
        spark, data_dir, "calc_statistics", grid.build_batch_summary_pipeline()
    )


STREAM_BATCH_ROLLUP_SQL = (
    f"SELECT * FROM {grid_sql.batch_rollup_sql(grid_sql.ALL_MEASUREMENTS)}"
)


def stream_batch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit batch alerts as summaries arrive, and update them when late data changes a phase's history."""
    return _run_stream_to_completion(spark, data_dir, "batch_feed", grid.batch_alerts())


STREAM_BATCH_ANOMALIES_SQL = f"""
    SELECT eod_date, phase, total_grid_calls, cpu_time_seconds, cnt,
           greatest(cpu_time_seconds_z, cpu_per_sec_id_z, total_grid_calls_z) AS max_z
    FROM {grid_sql.SCORED_BATCH_FEED} WHERE batch_anomaly"""


def stream_slow_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the scored slow trades from streaming measurements, including late data."""
    return _run_stream_to_completion(
        spark, data_dir, "calc_statistics", grid.slow_trades()
    )


STREAM_SLOW_TRADES_SQL = f"SELECT * FROM {grid_sql.SLOW_TRADES_BY_PHASE}"


def stream_run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest run reports as they arrive and upsert one row per run, updating unfinished runs once they complete."""
    runs_df = _run_stream_to_completion(
        spark, data_dir, "run_reports", scheduler.current_runs()
    )
    return runs_df.select(
        "job",
        "start_time",
        "end_time",
        "eligible_time",
        "duration_seconds",
        "status",
        "file_path",
    )


STREAM_RUN_INGEST_SQL = f"""
    SELECT job, start_time, end_time, eligible_time, duration_seconds, status, file_path
    FROM {text_sql.BLOCK_RUNS} WHERE start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job, start_time
                               ORDER BY modified_at DESC, file_path DESC, run_no DESC) = 1"""


def stream_current_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dependency graph, replacing a job's edges when a newer definition arrives."""
    return _run_stream_to_completion(
        spark, data_dir, "job_definitions", scheduler.current_dependencies()
    )


STREAM_CURRENT_DEPENDENCIES_SQL = f"""
    SELECT job, unnest(list_distinct(parents)) AS parent, modified_at
    FROM {text_sql.newest_definitions(text_sql.CONDITION_PARENTS)}"""


def stream_job_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each job's baseline, latest duration and delay, handling out-of-order runs."""
    return _run_stream_to_completion(
        spark, data_dir, "job_runs", scheduler.job_delays()
    )


STREAM_JOB_DELAYS_SQL = f"""
    SELECT job, max(start_time) AS latest_start, arg_max(duration_seconds, start_time) AS latest_duration,
           avg(duration_seconds) AS baseline_duration, count(*)::INT AS baseline_runs,
           round(latest_duration - baseline_duration, 6) AS delay_seconds
    FROM (FROM {DISTINCT_TIMED_RUNS} QUALIFY row_number() OVER (PARTITION BY job ORDER BY start_time DESC) <= 10)
    GROUP BY job"""


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table: str, pipeline: Upkeep
) -> DataFrame:
    return pipeline.catch_up(
        stream_table(spark, data_dir, table), new_work_dir(spark, pipeline.result.name)
    )
