"""Queries that detect, score and rank slow trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightlag.jobs import detection
from nightlag.plans import batches, charts, daily_report, drilldown, instruments
from nightlag.plans.instruments import Evidence, HistoryScope
from nightlag.plans.measurements import COLUMNS, with_weekday
from nightlag.queries import grid_sql as sql
from nightlag.queries.inputs import dump, feed, measurements
from nightlag.session import run_concurrently
from nightlag.sources.scratch import pin, get_shared_dir


def two_stage_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: flag anomalous batches, fetch only their measurements, and report slow trades."""
    sources = {"primary": measurements(spark, data_dir), "dump": dump(spark, data_dir)}
    return detection.detect_in_two_stages(
        spark, feed(spark, data_dir), get_shared_dir(spark), **sources
    ).rows


TWO_STAGE_DETECTION_SQL = f"SELECT * FROM {sql.slow_trades(sql.SCORED_BY_SLICE)}"


def full_history_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slow trades over the full history, scored within each phase, whether or not their batch is flagged."""
    measurements_df = measurements(spark, data_dir)
    return detection.detect_over_full_history(
        spark, feed(spark, data_dir), measurements_df, get_shared_dir(spark)
    ).rows


FULL_HISTORY_DETECTION_SQL = f"""
    SELECT t.*, f.phase IS NOT NULL AS in_flagged_batch
    FROM {sql.SLOW_TRADES_BY_PHASE} t LEFT JOIN {sql.FLAGGED_SLICES} f USING (eod_date, phase)"""


def detect_instrument_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement scored against its slice's peers and its instrument's history across phases."""
    return Evidence.gather(
        measurements(spark, data_dir), HistoryScope.ALL_PHASES
    ).verdicts()


DETECT_INSTRUMENT_ANOMALIES_SQL = (
    f"SELECT * FROM {sql.scored_measurements_sql(sql.SLICED_MEASUREMENTS, 'sec_id')}"
)


def instrument_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling median, standard deviation and z-score of CPU time per instrument and phase."""
    valid_df = measurements(spark, data_dir).filter(col("sec_id").isNotNull())
    stats_df = instruments.with_cpu_history(
        valid_df, HistoryScope.SAME_PHASE, position="seq_no"
    )
    key_columns = ["sec_id", "phase", "seq_no"]
    return stats_df.select(
        *key_columns, *stats_df.drop(*key_columns, "num_calls").columns
    )


INSTRUMENT_ROLLING_STATS_SQL = f"""
    SELECT sec_id, phase, row_number() OVER recent AS seq_no, eod_date, cpu_time,
           {sql.rolling_stats_sql("cpu_time", "roll_med_cpu", "roll_std_cpu", "zscore_cpu")},
           coalesce(zscore_cpu > 2, false) AS ts_anomaly
    FROM {sql.SLICED_MEASUREMENTS} WHERE sec_id IS NOT NULL
    WINDOW recent AS (PARTITION BY sec_id, phase ORDER BY eod_date, num_calls, cpu_time ROWS 6 PRECEDING)"""


def slice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact low-call-count and high-CPU quantile thresholds per date and phase."""
    return instruments.compute_peer_thresholds(measurements(spark, data_dir))


SLICE_QUANTILES_SQL = f"SELECT * FROM {sql.thresholds(sql.SLICED_MEASUREMENTS)}"


def approx_slice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the per-slice thresholds in one scan using quantile sketches, with at most 0.4% rank error."""
    return instruments.estimate_peer_thresholds(measurements(spark, data_dir))


def cross_section_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with high CPU time and a low call count relative to peers in their slice."""
    measurements_df = measurements(spark, data_dir)
    return instruments.find_peer_outliers(
        measurements_df, instruments.compute_peer_thresholds(measurements_df)
    )


CROSS_SECTION_ANOMALIES_SQL = f"""
    SELECT * EXCLUDE (row_count) FROM {sql.SLICED_MEASUREMENTS} JOIN {sql.thresholds(sql.SLICED_MEASUREMENTS)} USING (eod_date, phase)
    WHERE num_calls < calls_p25 AND cpu_time > cpu_p90"""


def approx_cross_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cross-sectional anomalies using approximate thresholds, which remain exact for small slices."""
    measurements_df = measurements(spark, data_dir)
    return instruments.find_peer_outliers(
        measurements_df, instruments.estimate_peer_thresholds(measurements_df)
    ).select(*COLUMNS)


def load_flagged_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load measurements for flagged batches from the database, falling back to the dump for each missing slice."""
    sources = {"primary": measurements(spark, data_dir), "dump": dump(spark, data_dir)}
    measurements_df = detection.load_flagged_slices(
        spark, feed(spark, data_dir), get_shared_dir(spark), **sources
    ).rows
    return with_weekday(measurements_df).select(*COLUMNS, "day_of_week", "origin")


LOAD_FLAGGED_SLICES_SQL = f"SELECT * EXCLUDE (origin), dayname(eod_date) AS day_of_week, origin FROM {sql.FLAGGED_SLICE_MEASUREMENTS}"


def slow_cpu_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged batch's measurement source and the share of its CPU time spent on slow trades."""
    flagged_df, measurements_df = _drill_down(
        spark, data_dir, batches.score_feed(feed(spark, data_dir))
    )
    return drilldown.compute_slow_cpu_shares(
        flagged_df, Evidence.gather(measurements_df, HistoryScope.SAME_SLICE).verdicts()
    )


SLOW_CPU_SHARE_SQL = f"""
    SELECT eod_date, phase, coalesce(any_value(origin), 'none') AS origin, count(slow_trade) AS row_count,
           coalesce(fsum(cpu_time), 0) AS total_cpu, count(*) FILTER (slow_trade) AS slow_trades,
           coalesce(fsum(cpu_time) FILTER (slow_trade), 0) AS slow_cpu,
           slow_cpu / nullif(total_cpu, 0) AS slow_share
    FROM {sql.FLAGGED_SLICES} LEFT JOIN {sql.SCORED_BY_SLICE} USING (eod_date, phase) GROUP BY eod_date, phase"""


def anomaly_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostic chart points for all batches and for the instruments in flagged batches."""
    scored_batches_df = batches.score_feed(feed(spark, data_dir))
    _, measurements_df = _drill_down(spark, data_dir, scored_batches_df)
    return charts.anomaly_points(
        scored_batches_df,
        Evidence.gather(measurements_df, HistoryScope.SAME_SLICE).verdicts(),
    )


ANOMALY_CHART_POINTS_SQL = f"""
    SELECT 'batch' AS chart, eod_date, phase, total_grid_calls AS num_calls, cpu_time_seconds AS cpu_time,
           if(batch_anomaly, 'Batch Anomaly', 'Normal') AS series, if(batch_anomaly, phase, NULL) AS point_label
    FROM {sql.SCORED_BATCH_FEED}
    UNION ALL
    SELECT 'instrument', eod_date, phase, num_calls, cpu_time,
           if(slow_trade, 'Anomaly', 'Normal'), if(slow_trade, sec_id, NULL)
    FROM {sql.SCORED_BY_SLICE}"""


def flagged_batch_slow_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked slow trades of each unusual summed batch, judged by their history across phases."""
    measurements_df = measurements(spark, data_dir)
    flagged_slices, evidence = run_concurrently(
        spark,
        lambda: pin(
            batches.flagged_slices(batches.score_measured_batches(measurements_df))
        ),
        lambda: Evidence.gather(measurements_df, HistoryScope.ALL_PHASES),
    )
    return evidence.slow_trades_ranked(flagged_slices)


FLAGGED_BATCH_SLOW_TRADES_SQL = f"""
    SELECT eod_date, phase,
           row_number() OVER (PARTITION BY eod_date, phase
                              ORDER BY slow_score DESC, cpu_time DESC, sec_id, num_calls) AS place,
           sec_id, num_calls, cpu_time, cross_anomaly, ts_anomaly, slow_score
    FROM {sql.scored_measurements_sql(sql.SLICED_MEASUREMENTS, "sec_id")}
    SEMI JOIN (FROM {sql.scored_batches_sql(sql.batch_rollup_sql(sql.SLICED_MEASUREMENTS))} WHERE batch_anomaly) USING (eod_date, phase)
    WHERE slow_trade"""


def repeat_slow_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize slow trades per instrument, including frequency, number of phases affected and total CPU time."""
    return instruments.summarize_slow_instruments(
        _detect_slow_trades_by_phase(spark, data_dir)
    )


REPEAT_SLOW_INSTRUMENTS_SQL = f"""
    SELECT sec_id, count(*) AS slow_trades, count(DISTINCT eod_date) AS slow_days,
           count(DISTINCT phase) AS slow_phases, fsum(cpu_time) AS slow_cpu, max(eod_date) AS last_slow_date
    FROM {sql.SLOW_TRADES_BY_PHASE} WHERE sec_id IS NOT NULL GROUP BY sec_id"""


def daily_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics for the daily report."""
    scored_batches_df, slow_trades_df = run_concurrently(
        spark,
        lambda: batches.score_feed(feed(spark, data_dir)),
        lambda: _detect_slow_trades_by_phase(spark, data_dir),
    )
    return daily_report.summary(scored_batches_df, slow_trades_df)


DAILY_REPORT_SUMMARY_SQL = f"""
    SELECT (SELECT count(*) FROM {sql.SCORED_BATCH_FEED} WHERE batch_anomaly) AS batch_anomaly_count,
           count(*) AS slow_trade_count, count(DISTINCT sec_id) AS affected_instruments,
           coalesce(floor(avg(slow_score)), 0)::INT AS avg_slow_score, count(*) > 20 AS show_all_trades
    FROM {sql.SLOW_TRADES_BY_PHASE}"""


def daily_report_top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring slow trades, formatted for the daily report."""
    return daily_report.top_trades(_detect_slow_trades_by_phase(spark, data_dir))


DAILY_REPORT_TOP_TRADES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY slow_score DESC, sec_id, eod_date, phase, num_calls, cpu_time))::INT
               AS place,
           eod_date, phase, sec_id, num_calls, printf('%.2f', cpu_time) AS cpu_time_text, slow_score
    FROM {sql.SLOW_TRADES_BY_PHASE} QUALIFY place <= 20"""


def _detect_slow_trades_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return Evidence.gather(
        measurements(spark, data_dir), HistoryScope.SAME_PHASE
    ).slow_trades()


def _drill_down(
    spark: SparkSession, data_dir: str, judged_batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged_slices = pin(batches.flagged_slices(judged_batches))
    return flagged_slices.rows, drilldown.fetch_slices(
        flagged_slices, measurements(spark, data_dir), dump(spark, data_dir)
    )
