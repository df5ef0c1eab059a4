"""Data for the diagnostic charts, independent of the plotting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from nightlag.functions.numbers import safe_divide
from nightlag.operators.ordered import with_global_row_number
from nightlag.operators.skew import join_lookup
from nightlag.plans.measurements import SLICE_KEY, with_weekday


def with_cpu_per_call(measurements: DataFrame) -> DataFrame:
    """Add the CPU time per call, the weekday and ``day_group``, which separates high-load Fridays from other days."""
    with_ratio = measurements.withColumn(
        "cpu_per_call", safe_divide(col("cpu_time"), col("num_calls"))
    )
    day_group = when(col("day_of_week") == "Friday", "Friday").otherwise("Mon–Thu")
    return with_weekday(with_ratio).withColumn("day_group", day_group)


def with_phase_codes(df: DataFrame) -> DataFrame:
    """Add ``phase_code``: the 0-based index of the row's phase in sorted order, or -1 for a null phase."""
    phases = with_global_row_number(
        df.select("phase").dropna().distinct(), ["phase"], "place"
    )
    codes = phases.select("phase", (col("place") - 1).cast("int").alias("phase_code"))
    return (
        join_lookup(df, codes, ["phase"], "left")
        .fillna(-1, ["phase_code"])
        .select(*df.columns, "phase_code")
    )


def anomaly_points(
    scored_batches: DataFrame, scored_measurements: DataFrame
) -> DataFrame:
    """Return the points for the batch and instrument charts, with the anomalies labelled."""
    batches = scored_batches.withColumnsRenamed(
        {"total_grid_calls": "num_calls", "cpu_time_seconds": "cpu_time"}
    )
    return _select_chart_points(
        batches, "batch", col("batch_anomaly"), "Batch Anomaly", col("phase")
    ).unionByName(
        _select_chart_points(
            scored_measurements,
            "instrument",
            col("slow_trade"),
            "Anomaly",
            col("sec_id"),
        )
    )


def _select_chart_points(
    df: DataFrame, chart: str, is_anomaly: Column, anomaly_series: str, label: Column
) -> DataFrame:
    return df.select(
        lit(chart).alias("chart"),
        *SLICE_KEY,
        "num_calls",
        "cpu_time",
        when(is_anomaly, anomaly_series).otherwise("Normal").alias("series"),
        when(is_anomaly, label).alias("point_label"),
    )
