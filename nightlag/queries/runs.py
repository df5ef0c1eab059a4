"""Queries on the run history of scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs.flow_analysis import write_runtime_tables
from nightlag.plans import runs as run_history
from nightlag.queries import flow_sql as sql
from nightlag.queries.grid_sql import rolling_stats_sql
from nightlag.queries.inputs import runs
from nightlag.settings import BASELINE_RUNS
from nightlag.sources.scratch import get_shared_dir


def slowest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 jobs with the longest mean duration."""
    return run_history.rank_slowest_jobs(runs(spark, data_dir))


SLOWEST_JOBS_SQL = """
    SELECT job, (row_number() OVER (ORDER BY avg(duration_seconds) DESC, job))::INT AS place,
           avg(duration_seconds) AS avg_dur, count(*) AS runs
    FROM job_runs GROUP BY job QUALIFY place <= 50"""


def last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run record for each job, ordered by start time descending."""
    return run_history.get_latest_runs(runs(spark, data_dir))


LAST_RUN_SQL = f"""
    SELECT job, duration_seconds, start_time, end_time FROM {sql.latest_runs_sql(1)} ORDER BY start_time DESC, job"""


def last_n_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest ten runs, which are used to compute its baseline."""
    return run_history.get_latest_n_runs(runs(spark, data_dir), BASELINE_RUNS)


LAST_N_RUNS_SQL = f"SELECT * FROM {sql.latest_runs_sql(10)}"


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest non-null duration, start time and end time, which may come from different runs."""
    return run_history.get_latest_known_values(runs(spark, data_dir))


LATEST_VALUES_SQL = f"""
    SELECT job, arg_min(duration_seconds, place) AS latest_duration, arg_min(start_time, place) AS latest_start,
           arg_min(end_time, place) AS latest_end
    FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY {sql.NEWEST_FIRST}) AS place FROM job_runs)
    GROUP BY job"""


def build_runtime_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline, latest duration and delay of every job as CSV."""
    return write_runtime_tables(runs(spark, data_dir), get_shared_dir(spark)).rows


BUILD_RUNTIME_TABLES_SQL = f"""
    SELECT *, round(latest_duration - baseline_duration, 6) AS delay_seconds FROM {sql.durations_sql()}"""


def job_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each job's wait time between becoming eligible and starting."""
    return run_history.compute_wait_stats(runs(spark, data_dir))


JOB_WAIT_TIMES_SQL = """
    SELECT job, count(*) AS runs, count(wait) AS runs_with_wait, avg(wait) AS avg_wait, max(wait) AS max_wait,
           first(wait ORDER BY start_time DESC, wait DESC) FILTER (wait IS NOT NULL) AS latest_wait
    FROM (SELECT *, epoch(start_time - eligible_time) AS wait FROM job_runs) GROUP BY job"""


def run_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nightly delay metric for each historical run, using the rolling baseline as of that run."""
    return run_history.compute_delay_history(runs(spark, data_dir))


RUN_DELAY_HISTORY_SQL = """
    SELECT job, row_number() OVER recent AS run_no, start_time, duration_seconds,
           avg(duration_seconds) OVER recent AS baseline_duration,
           round(duration_seconds - baseline_duration, 6) AS delay_seconds
    FROM job_runs WHERE start_time IS NOT NULL
    WINDOW recent AS (PARTITION BY job ORDER BY start_time, end_time NULLS FIRST, duration_seconds NULLS FIRST
                      ROWS 9 PRECEDING)"""


def job_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually long runs with the same rolling z-score rule used for grid measurements."""
    return run_history.detect_duration_spikes(runs(spark, data_dir))


DISTINCT_TIMED_RUNS = """(
    SELECT job, start_time, max(duration_seconds) AS duration_seconds FROM job_runs
    WHERE start_time IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY ALL)"""

JOB_DURATION_ANOMALIES_SQL = f"""
    SELECT *, {rolling_stats_sql("duration_seconds", "roll_med", "roll_std", "zscore")} FROM {DISTINCT_TIMED_RUNS}
    WINDOW recent AS (PARTITION BY job ORDER BY start_time ROWS 6 PRECEDING) QUALIFY zscore > 2"""
