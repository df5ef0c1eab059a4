"""Diagnostic queries for CPU time per call."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.plans import charts, regression
from nightlag.queries import grid_sql as sql
from nightlag.queries.inputs import measurements

_POINTS = f"(FROM {sql.SLICED_MEASUREMENTS} WHERE num_calls IS NOT NULL AND cpu_time IS NOT NULL)"
_PREDICTED = "(mean_cpu + gradient * (num_calls - mean_calls))"
_LINES = f"""(
    SELECT eod_date, phase, n, mean_calls, mean_cpu, gradient, stddev_samp(cpu_time - {_PREDICTED}) AS spread
    FROM {_POINTS} JOIN (
        SELECT eod_date, phase, count(*) AS n, avg(num_calls) AS mean_calls, avg(cpu_time) AS mean_cpu,
               if(min(num_calls) = max(num_calls), 0, regr_slope(cpu_time, num_calls)) AS gradient
        FROM {_POINTS} GROUP BY eod_date, phase HAVING n > 1) USING (eod_date, phase)
    GROUP BY ALL)"""


def _snap_to_zero_sql(expr: str) -> str:
    return f"if(abs({expr}) <= 1e-9, 0, {expr})"


def instrument_cpu_per_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU time per call for each measurement, labelling Fridays separately from other days."""
    return charts.with_cpu_per_call(measurements(spark, data_dir))


INSTRUMENT_CPU_PER_CALL_SQL = f"""
    SELECT *, cpu_time / nullif(num_calls, 0) AS cpu_per_call, dayname(eod_date) AS day_of_week,
           if(day_of_week = 'Friday', 'Friday', 'Mon–Thu') AS day_group
    FROM {sql.ALL_MEASUREMENTS}"""


def phase_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the phase's category code to each measurement, for comparing CPU time across stress types."""
    return charts.with_phase_codes(measurements(spark, data_dir).drop("num_calls"))


PHASE_CODES_SQL = f"""
    SELECT * EXCLUDE (num_calls), if(phase IS NULL, -1, dense_rank() OVER (ORDER BY phase) - 1)::INT AS phase_code
    FROM {sql.ALL_MEASUREMENTS}"""


def cpu_calls_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of CPU time on call count per day and phase, with its residual standard deviation."""
    return regression.summarize_regressions(measurements(spark, data_dir))


CPU_CALLS_REGRESSION_SQL = f"""
    SELECT eod_date, phase, n AS point_count, {_snap_to_zero_sql("gradient")} AS slope,
           {_snap_to_zero_sql("mean_cpu - gradient * mean_calls")} AS intercept, {_snap_to_zero_sql("spread")} AS sigma
    FROM {_LINES}"""


def residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with the predicted CPU time and two- and three-sigma bands of its slice's regression."""
    return regression.with_bands(measurements(spark, data_dir))


RESIDUAL_BANDS_SQL = f"""
    SELECT p.*, {_snap_to_zero_sql(_PREDICTED)} AS predicted, {_snap_to_zero_sql("spread")} AS sigma,
           {_snap_to_zero_sql(_PREDICTED + " - 2 * spread")} AS lower_2, {_snap_to_zero_sql(_PREDICTED + " + 2 * spread")} AS upper_2,
           {_snap_to_zero_sql(_PREDICTED + " - 3 * spread")} AS lower_3, {_snap_to_zero_sql(_PREDICTED + " + 3 * spread")} AS upper_3
    FROM {_POINTS} p JOIN {_LINES} USING (eod_date, phase)"""


def band_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements whose CPU time exceeds their slice's three-sigma band for their call count."""
    return regression.find_band_outliers(measurements(spark, data_dir))


BAND_OUTLIERS_SQL = f"""
    SELECT p.*, cpu_time - {_PREDICTED} AS excess_cpu, excess_cpu / spread AS sigmas
    FROM {_POINTS} p JOIN {_LINES} USING (eod_date, phase) WHERE excess_cpu - 3 * spread > 1e-6"""


def next_day_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each phase's regression on its next day of data to detect drift in CPU time per call."""
    return regression.evaluate_previous_fit(measurements(spark, data_dir))


NEXT_DAY_BAND_CHECK_SQL = f"""
    SELECT eod_date, phase, model_date, count(*) AS point_count, {_snap_to_zero_sql("sqrt(avg(miss * miss))")} AS rmse,
           count(*) FILTER (miss - 3 * spread > 1e-6) AS above_band
    FROM (SELECT p.eod_date, p.phase, l.eod_date AS model_date, spread, cpu_time - {_PREDICTED} AS miss
          FROM {_POINTS} p ASOF JOIN {_LINES} l ON p.phase = l.phase AND p.eod_date > l.eod_date)
    GROUP BY eod_date, phase, model_date"""
