"""Batch-level queries. A batch is one phase on one day."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs.history import summarise_batches
from nightlag.plans import batches, daily_report
from nightlag.queries import grid_sql as sql
from nightlag.queries.inputs import feed, measurements
from nightlag.sources.tables import read_table


def batch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, CPU time and distinct instrument counts, grouped and ordered by day and phase."""
    return summarise_batches(spark, read_table(spark, data_dir, "calc_statistics"))


BATCH_ROLLUP_SQL = f"""
    SELECT *, dayname(eod_date) AS day_of_week FROM {sql.batch_rollup_sql(sql.ALL_MEASUREMENTS)} ORDER BY eod_date, phase"""


def approx_batch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batches with exact sums and an approximate instrument count, to cut cost on high-volume days."""
    return batches.aggregate_batches_approx(measurements(spark, data_dir))


def detect_batch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling statistics to each metered batch and flag spikes relative to its phase's history."""
    return batches.score_feed(feed(spark, data_dir))


DETECT_BATCH_ANOMALIES_SQL = f"SELECT * FROM {sql.SCORED_BATCH_FEED}"


def flagged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (day, phase) pairs that the batch stage flags for instrument-level analysis."""
    return batches.flagged_slices(detect_batch_anomalies(spark, data_dir))


FLAGGED_BATCHES_SQL = f"SELECT * FROM {sql.FLAGGED_SLICES}"


def rollup_flagged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous batches directly from the measurements, for use when no metered feed is available."""
    zscore_aliases = {
        "cpu_time_seconds_z": "cpu_z",
        "cpu_per_sec_id_z": "cpu_per_sec_id_z",
        "total_grid_calls_z": "calls_z",
    }
    anomalies = batches.filter_anomalies(
        batches.score_measured_batches(measurements(spark, data_dir))
    )
    return anomalies.select(*batches.COLUMNS, *zscore_aliases).withColumnsRenamed(
        zscore_aliases
    )


ROLLUP_FLAGGED_BATCHES_SQL = f"""
    SELECT eod_date, phase, total_grid_calls, cpu_time_seconds, cnt,
           cpu_time_seconds_z AS cpu_z, cpu_per_sec_id_z, total_grid_calls_z AS calls_z
    FROM {sql.scored_batches_sql(sql.batch_rollup_sql(sql.SLICED_MEASUREMENTS))} WHERE batch_anomaly"""


def daily_report_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's anomalous batches, formatted for display."""
    return daily_report.anomalous_batches(batches.score_feed(feed(spark, data_dir)))


DAILY_REPORT_BATCHES_SQL = f"""
    SELECT eod_date, phase, coalesce(printf('%.2f', cpu_time_seconds), 'N/A') AS cpu_time_text, total_grid_calls,
           coalesce(printf('%.2f', cpu_per_sec_id), 'N/A') AS cpu_per_sec_id_text
    FROM {sql.SCORED_BATCH_FEED} WHERE batch_anomaly"""


def weekday_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median batch CPU time per phase and weekday from the measurements."""
    return batches.measured_weekday_medians(measurements(spark, data_dir))


WEEKDAY_MEDIAN_SQL = f"""
    SELECT phase, dayname(eod_date) AS day_of_week, count(*) AS batch_count,
           median(cpu_time_seconds) AS dow_cpu_median
    FROM {sql.batch_rollup_sql(sql.SLICED_MEASUREMENTS)} GROUP BY ALL"""


def weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metered batch with the median CPU time for its phase and weekday."""
    metered_feed = feed(spark, data_dir)
    return batches.with_weekday_baseline(batches.as_batches(metered_feed), metered_feed)


_WEEKDAY_MEDIAN = """CASE WHEN eod_date IS NOT NULL AND phase IS NOT NULL
    THEN median(cpu_time_seconds) OVER (PARTITION BY phase, dayname(eod_date)) END AS dow_cpu_median"""

WEEKDAY_BASELINE_SQL = f"SELECT *, dayname(eod_date) AS day_of_week, {_WEEKDAY_MEDIAN} FROM {sql.BATCH_FEED}"


def weekday_adjusted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flagged batch with its weekday's median CPU time to identify alerts due to weekly seasonality."""
    return batches.compare_anomalies_to_weekday_baseline(feed(spark, data_dir))


WEEKDAY_ADJUSTED_ANOMALIES_SQL = f"""
    SELECT eod_date, phase, day_of_week, cpu_time_seconds, {_WEEKDAY_MEDIAN},
           cpu_time_seconds / nullif(dow_cpu_median, 0) AS weekday_ratio
    FROM {sql.SCORED_BATCH_FEED} QUALIFY batch_anomaly"""


def batch_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the metered feed with the aggregated measurements, including batches missing from either side."""
    return batches.reconcile(feed(spark, data_dir), measurements(spark, data_dir))


BATCH_FEED_RECONCILIATION_SQL = f"""
    SELECT eod_date, phase, coalesce(f.n, 0) AS feed_rows, coalesce(m.n, 0) AS measured_rows,
           f.cpu AS feed_cpu, m.cpu AS measured_cpu, m.cpu / nullif(f.cpu, 0) AS measured_share
    FROM (SELECT eod_date, phase, count(*) AS n, max(cpu_time_seconds) AS cpu FROM {sql.BATCH_FEED} GROUP BY ALL) f
    FULL JOIN (SELECT eod_date, phase, count(*) AS n, fsum(cpu_time) AS cpu FROM {sql.SLICED_MEASUREMENTS} GROUP BY ALL) m
        USING (eod_date, phase)
    WHERE eod_date IS NOT NULL AND phase IS NOT NULL"""
