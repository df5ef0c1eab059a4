"""Shared DuckDB SQL fragments for grid queries. Subqueries include their enclosing parentheses."""


def rolling_stats_sql(
    expr: str, median_alias: str, stddev_alias: str, zscore_alias: str
) -> str:
    """Build a select list for the rolling median, standard deviation and z-score over a window named ``recent``."""
    return f"""
        CASE WHEN count({expr}) OVER recent >= 3 THEN median(({expr})::DOUBLE) OVER recent END AS {median_alias},
        CASE WHEN count({expr}) OVER recent < 3 THEN NULL
             WHEN min({expr}) OVER recent = max({expr}) OVER recent THEN 0
             ELSE stddev_samp({expr}) OVER recent END AS {stddev_alias},
        round(({expr} - {median_alias}) / nullif({stddev_alias}, 0), 9) AS {zscore_alias}"""


def quantile_sql(expr: str, quantile: float) -> str:
    """Build an aggregate expression for a linearly interpolated quantile of ``expr``."""
    sorted_values = f"list_sort(list({expr}::DOUBLE) FILTER ({expr} IS NOT NULL))"
    index = f"({quantile}::DOUBLE * (count({expr}) - 1))"
    lower, upper = (
        f"{sorted_values}[{round_fn}({index})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({index} - floor({index})) * ({upper} - {lower})"


def scored_batches_sql(batches: str) -> str:
    """Build a subquery that adds rolling statistics and an anomaly flag to each batch."""
    metrics = ("cpu_time_seconds", "cpu_per_sec_id", "total_grid_calls")
    statistics = ",".join(
        rolling_stats_sql(name, f"{name}_roll_med", f"{name}_roll_std", f"{name}_z")
        for name in metrics
    )
    return f"""(
        SELECT *, {statistics},
               coalesce(greatest(cpu_time_seconds_z, cpu_per_sec_id_z, total_grid_calls_z) > 2, false)
                   AS batch_anomaly
        FROM (SELECT *, dayname(eod_date) AS day_of_week,
                     cpu_time_seconds / nullif(cnt, 0) AS cpu_per_sec_id,
                     cpu_time_seconds / nullif(total_grid_calls, 0) AS cpu_per_call
              FROM {batches} WHERE phase IS NOT NULL)
        WINDOW recent AS (PARTITION BY phase ORDER BY eod_date, cpu_time_seconds, total_grid_calls, cnt
                          ROWS 6 PRECEDING))"""


def thresholds(measurements: str) -> str:
    """Build a subquery for the cross-sectional percentile thresholds of each (date, phase) slice."""
    return f"""(
        SELECT eod_date, phase, count(*) AS row_count,
               {quantile_sql("num_calls", 0.25)} AS calls_p25, {quantile_sql("cpu_time", 0.9)} AS cpu_p90
        FROM {measurements} GROUP BY eod_date, phase)"""


def scored_measurements_sql(measurements: str, series_keys: str) -> str:
    """Build a subquery that adds anomaly flags and a slow-trade score to each measurement.

    ``series_keys`` lists the comma-separated columns that identify an instrument's time series.
    """
    instrument_cpu = "if(sec_id IS NULL, NULL, cpu_time)"
    return f"""(
        SELECT * EXCLUDE (row_count, calls_p25, cpu_p90), dayname(eod_date) AS day_of_week,
               coalesce(num_calls < calls_p25 AND cpu_time > cpu_p90, false) AS cross_anomaly,
               {rolling_stats_sql(instrument_cpu, "roll_med_cpu", "roll_std_cpu", "zscore_cpu")},
               coalesce(zscore_cpu > 2, false) AS ts_anomaly,
               cross_anomaly OR ts_anomaly AS slow_trade,
               (45 * cross_anomaly::INT + 45 * ts_anomaly::INT + if(zscore_cpu > 0, floor(2 * zscore_cpu), 0))::INT
                   AS slow_score
        FROM {measurements} JOIN {thresholds(measurements)} USING (eod_date, phase)
        WINDOW recent AS (PARTITION BY {series_keys} ORDER BY eod_date, phase, num_calls, cpu_time ROWS 6 PRECEDING))"""


def slow_trades(scored: str) -> str:
    """Build a subquery that filters scored measurements to slow trades."""
    return f"(SELECT eod_date, phase, sec_id, num_calls, cpu_time, slow_score FROM {scored} WHERE slow_trade)"


def batch_rollup_sql(measurements: str) -> str:
    """Build a subquery that aggregates measurements into one batch summary per date and phase."""
    return f"""(
        SELECT eod_date, phase, sum(num_calls)::BIGINT AS total_grid_calls, fsum(cpu_time) AS cpu_time_seconds,
               count(DISTINCT sec_id) AS cnt
        FROM {measurements} GROUP BY eod_date, phase)"""


ALL_MEASUREMENTS = "(SELECT eod_date::DATE AS eod_date, phase, sec_id, calls AS num_calls, cpu_time FROM calc_statistics)"
SLICED_MEASUREMENTS = (
    f"(FROM {ALL_MEASUREMENTS} WHERE eod_date IS NOT NULL AND phase IS NOT NULL)"
)
BATCH_FEED = """(SELECT * REPLACE (if(isfinite(cpu_time_seconds), cpu_time_seconds, NULL) AS cpu_time_seconds)
           FROM batch_feed)"""

BACKFILLED_HISTORY = f"""(
    SELECT *, 'database' AS origin FROM {SLICED_MEASUREMENTS}
    UNION ALL
    SELECT * REPLACE (if(isfinite(cpu_time), cpu_time, NULL) AS cpu_time), 'dump'
    FROM instrument_data ANTI JOIN {SLICED_MEASUREMENTS} USING (eod_date, phase)
    WHERE eod_date IS NOT NULL AND phase IS NOT NULL)"""

SCORED_BATCH_FEED = scored_batches_sql(BATCH_FEED)
FLAGGED_SLICES = f"(SELECT DISTINCT eod_date, phase FROM {SCORED_BATCH_FEED} WHERE batch_anomaly AND eod_date IS NOT NULL)"
FLAGGED_SLICE_MEASUREMENTS = (
    f"(FROM {BACKFILLED_HISTORY} SEMI JOIN {FLAGGED_SLICES} USING (eod_date, phase))"
)
SCORED_BY_SLICE = scored_measurements_sql(
    FLAGGED_SLICE_MEASUREMENTS, "sec_id, phase, eod_date"
)
SLOW_TRADES_BY_PHASE = slow_trades(
    scored_measurements_sql(SLICED_MEASUREMENTS, "sec_id, phase")
)
