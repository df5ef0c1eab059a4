"""Batch aggregation, spike detection and weekday baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from nightlag.functions.numbers import exceeds, finite, safe_divide, stable_sum
from nightlag.operators.ordered import ascending
from nightlag.operators.quantiles import Quantile, exact_quantiles
from nightlag.operators.rolling import RollingColumnNames, with_zscores
from nightlag.operators.skew import Groups, repartition_for_aggregation, join_salted
from nightlag.plans.measurements import (
    SLICE_KEY,
    drop_null_slice_keys,
    get_distinct_slices,
    with_weekday,
)
from nightlag.settings import DEFAULT_RULE, SpikeRule

COLUMNS = [*SLICE_KEY, "total_grid_calls", "cpu_time_seconds", "cnt"]
WATCHED_MEASURES = ["cpu_time_seconds", "cpu_per_sec_id", "total_grid_calls"]

_WEEKDAY = ["phase", "day_of_week"]

# The distinct-count sketch is exact up to 2**14 instruments; above that, its standard error is 0.8%.
_WEEKDAY_KEYS = 14


def as_batches(feed: DataFrame) -> DataFrame:
    """Validate and select ``COLUMNS`` from a batch feed, casting the date and nulling non-finite CPU times."""
    missing_cols = [column for column in COLUMNS if column not in feed.columns]
    if missing_cols:
        raise ValueError(f"the batch input has no column {', '.join(missing_cols)}")
    cleaned_cols = {
        "eod_date": col("eod_date").cast("date"),
        "cpu_time_seconds": finite(col("cpu_time_seconds")),
    }
    return feed.select(*COLUMNS).withColumns(cleaned_cols)


def aggregate_batches(measurements: DataFrame) -> DataFrame:
    """Aggregate calls, CPU time and distinct instruments per batch. Groups with a null date or phase are kept."""
    repartitioned = repartition_for_aggregation(measurements, [*SLICE_KEY, "sec_id"])
    return repartitioned.groupBy(*SLICE_KEY).agg(
        *_sum_aggregates(), count_distinct("sec_id").alias("cnt")
    )


def aggregate_batches_approx(measurements: DataFrame) -> DataFrame:
    """Compute exact sums and an approximate instrument count per batch, shuffling sketches instead of IDs."""
    instrument_hash = when(col("sec_id").isNotNull(), xxhash64("sec_id"))
    approx_count = theta_sketch_estimate(
        theta_sketch_agg(instrument_hash, _WEEKDAY_KEYS)
    )
    return (
        drop_null_slice_keys(measurements)
        .groupBy(*SLICE_KEY)
        .agg(*_sum_aggregates(), approx_count.alias("approx_cnt"))
    )


def _sum_aggregates() -> list[Column]:
    return [
        F.sum("num_calls").alias("total_grid_calls"),
        stable_sum(col("cpu_time")).alias("cpu_time_seconds"),
    ]


def score_feed(feed: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Add per-phase rolling statistics and a ``batch_anomaly`` flag, dropping batches with a null phase.

    A batch is an anomaly if its CPU time, CPU time per instrument or number of calls is a spike.
    """
    batches = as_batches(feed).filter(col("phase").isNotNull())
    return _score_batches(batches, Groups.measure(batches, ["phase"]), rule)


def score_measured_batches(
    measurements: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate measurements into one batch per phase and day, then score them as in ``score_feed``."""
    return _score_batches(
        aggregate_batches(drop_null_slice_keys(measurements)),
        Groups.bounded(["phase"]),
        rule,
    )


def _score_batches(
    batches: DataFrame, phase_groups: Groups, rule: SpikeRule
) -> DataFrame:
    cpu = col("cpu_time_seconds")
    with_ratios = with_weekday(batches).withColumns(
        {
            "cpu_per_sec_id": safe_divide(cpu, col("cnt")),
            "cpu_per_call": safe_divide(cpu, col("total_grid_calls")),
        }
    )
    order = ascending("eod_date", "cpu_time_seconds", "total_grid_calls", "cnt")
    output_cols = {
        name: RollingColumnNames(f"{name}_roll_med", f"{name}_roll_std", f"{name}_z")
        for name in WATCHED_MEASURES
    }
    scored = with_zscores(with_ratios, phase_groups, order, output_cols, rule)
    return scored.withColumn("batch_anomaly", exceeds(_max_zscore(), rule.threshold))


def _max_zscore() -> Column:
    return greatest(*(f"{name}_z" for name in WATCHED_MEASURES))


def filter_anomalies(scored_batches: DataFrame) -> DataFrame:
    """Keep the batches flagged as anomalies."""
    return scored_batches.filter("batch_anomaly")


def alerts(scored_batches: DataFrame) -> DataFrame:
    """Return the anomalous batches, each with its largest z-score as ``max_z``."""
    return filter_anomalies(scored_batches).select(
        *COLUMNS, _max_zscore().alias("max_z")
    )


def flagged_slices(scored_batches: DataFrame) -> DataFrame:
    """Return the distinct slices with an anomalous batch, for instrument-level analysis."""
    return get_distinct_slices(filter_anomalies(scored_batches))


def measured_weekday_medians(measurements: DataFrame) -> DataFrame:
    """Compute the median batch CPU time per phase and weekday. Each group grows by only one batch per week."""
    batches = with_weekday(
        drop_null_slice_keys(measurements).groupBy(*SLICE_KEY).agg(*_sum_aggregates())
    )
    return _weekday_medians(batches, Groups.bounded(_WEEKDAY)).withColumnRenamed(
        "row_count", "batch_count"
    )


def with_weekday_baseline(batches: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``dow_cpu_median``, the feed's median CPU time per phase and weekday, to batches from that feed."""
    history = with_weekday(as_batches(feed))
    weekday_groups = Groups.measure(history, _WEEKDAY)
    medians = _weekday_medians(drop_null_slice_keys(history), weekday_groups).drop(
        "row_count"
    )
    batches_with_weekday = with_weekday(batches)
    return join_salted(batches_with_weekday, medians, weekday_groups, "left").select(
        *batches_with_weekday.columns, "dow_cpu_median"
    )


def _weekday_medians(batches: DataFrame, weekday_groups: Groups) -> DataFrame:
    return exact_quantiles(
        batches, weekday_groups, {"dow_cpu_median": Quantile("cpu_time_seconds", 0.5)}
    )


def compare_anomalies_to_weekday_baseline(
    feed: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Divide each anomalous batch's CPU time by its weekday median. A ratio near 1 indicates weekly seasonality."""
    anomalies = filter_anomalies(score_feed(feed, rule)).select(
        *SLICE_KEY, "day_of_week", "cpu_time_seconds"
    )
    ratio = safe_divide(col("cpu_time_seconds"), col("dow_cpu_median"))
    return with_weekday_baseline(anomalies, feed).withColumn("weekday_ratio", ratio)


def reconcile(feed: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compare row counts and CPU time for each batch in either source, with the ratio of measured to feed CPU."""
    feed_totals = (
        drop_null_slice_keys(as_batches(feed))
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("feed_rows"), F.max("cpu_time_seconds").alias("feed_cpu"))
    )
    measured_totals = (
        drop_null_slice_keys(measurements)
        .groupBy(*SLICE_KEY)
        .agg(
            count("*").alias("measured_rows"),
            stable_sum(col("cpu_time")).alias("measured_cpu"),
        )
    )
    return (
        feed_totals.join(measured_totals, SLICE_KEY, "full")
        .fillna(0, ["feed_rows", "measured_rows"])
        .select(*SLICE_KEY, "feed_rows", "measured_rows", "feed_cpu", "measured_cpu")
        .withColumn("measured_share", safe_divide(col("measured_cpu"), col("feed_cpu")))
    )
