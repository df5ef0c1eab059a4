"""Per-slice least-squares regression of CPU time on call count, with sigma bands around each fit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    last,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from nightlag.functions.numbers import safe_divide, snap_to_zero
from nightlag.operators.skew import join_lookup
from nightlag.plans.measurements import COLUMNS, SLICE_KEY, drop_null_slice_keys
from nightlag.sources.scratch import pin

BAND_WIDTHS = (2, 3)

# A point must exceed the outer band by more than this tolerance to count as an outlier.
_BAND_TOLERANCE = 1e-6

# Below this fraction of unexplained variance, sums of squares are too imprecise to give the residual variance.
_CLOSE_FIT_THRESHOLD = 1e-4


def fit_regressions(measurements: DataFrame) -> DataFrame:
    """Fit each slice with valid points: ``point_count``, ``mean_calls``, ``mean_cpu``, ``slope`` and ``sigma``.

    ``sigma`` is the sample standard deviation of the residuals; it is null for a single point, which has no fit.
    A constant call count gives a zero slope. One aggregation of central moments handles nearly every slice.
    Only near-perfect fits, which suffer catastrophic cancellation, have ``sigma`` recomputed from the residuals.
    """
    points = _filter_valid_points(measurements)
    count = col("point_count")
    slope = col("slope")
    ss_total = col("variation")
    calls_vary = F.min("num_calls") < F.max("num_calls")
    sum_cross_products = regr_sxy("cpu_time", "num_calls")
    moments = points.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("point_count"),
        avg("num_calls").alias("mean_calls"),
        avg("cpu_time").alias("mean_cpu"),
        when(
            calls_vary,
            safe_divide(sum_cross_products, regr_sxx("cpu_time", "num_calls")),
        ).alias("slope"),
        regr_syy("cpu_time", "num_calls").alias("variation"),
        sum_cross_products.alias("covariation"),
    )
    ss_residual = ss_total - slope * col("covariation")
    sigma = when(
        ss_residual > _CLOSE_FIT_THRESHOLD * ss_total,
        sqrt(safe_divide(ss_residual, count - 1)),
    )
    is_close_fit = col("sigma").isNull() & (count > 1)
    fits = (
        moments.fillna(0.0, ["slope"])
        .withColumn("sigma", sigma)
        .drop("variation", "covariation")
    )
    materialized_fits = pin(fits, mark=is_close_fit)
    if not materialized_fits.marked:
        return materialized_fits.rows

    close_fits = materialized_fits.rows.filter(is_close_fit).drop("sigma")
    residual_stddev = stddev_samp(_compute_residual()).alias("sigma")
    recomputed_fits = (
        join_lookup(points, close_fits, SLICE_KEY)
        .groupBy(*close_fits.columns)
        .agg(residual_stddev)
    )
    return materialized_fits.rows.filter(~is_close_fit).unionByName(recomputed_fits)


def summarize_regressions(measurements: DataFrame) -> DataFrame:
    """Return the slope, intercept and residual standard deviation of each fitted slice."""
    intercept = col("mean_cpu") - col("slope") * col("mean_calls")
    metrics = {"slope": col("slope"), "intercept": intercept, "sigma": col("sigma")}
    return (
        fit_regressions(measurements)
        .filter(_has_fit())
        .select(*SLICE_KEY, "point_count", *_snap_metrics_to_zero(metrics))
    )


def with_bands(measurements: DataFrame) -> DataFrame:
    """Return each point in a fitted slice with its predicted CPU time and sigma bands."""
    metrics = {"predicted": _predict_cpu_time(), "sigma": col("sigma")}
    for width in BAND_WIDTHS:
        metrics[f"lower_{width}"] = _predict_cpu_time() - width * col("sigma")
        metrics[f"upper_{width}"] = _predict_cpu_time() + width * col("sigma")
    fits = fit_regressions(measurements).filter(_has_fit())
    return join_lookup(_filter_valid_points(measurements), fits, SLICE_KEY).select(
        *COLUMNS, *_snap_metrics_to_zero(metrics)
    )


def find_band_outliers(measurements: DataFrame) -> DataFrame:
    """Return the points above their slice's outer band, with their residual CPU time."""
    fits = fit_regressions(measurements).filter(_has_fit())
    return (
        join_lookup(_filter_valid_points(measurements), fits, SLICE_KEY)
        .filter(_is_above_outer_band())
        .select(
            *COLUMNS,
            _compute_residual().alias("excess_cpu"),
            safe_divide(_compute_residual(), col("sigma")).alias("sigmas"),
        )
    )


def evaluate_previous_fit(measurements: DataFrame) -> DataFrame:
    """Evaluate each slice against the most recent earlier fit for its phase. A phase has one slice per day."""
    model = struct(
        col("eod_date").alias("model_date"), "mean_calls", "mean_cpu", "slope", "sigma"
    )
    prior_days_window = (
        Window.partitionBy("phase")
        .orderBy("eod_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    models = (
        fit_regressions(measurements)
        .withColumn(
            "model",
            last(when(_has_fit(), model), ignorenulls=True).over(prior_days_window),
        )
        .filter(col("model").isNotNull())
        .select(*SLICE_KEY, "model.*")
    )
    return (
        join_lookup(_filter_valid_points(measurements), models, SLICE_KEY)
        .groupBy(*SLICE_KEY, "model_date")
        .agg(
            F.count("*").alias("point_count"),
            snap_to_zero(sqrt(avg(_compute_residual() * _compute_residual()))).alias(
                "rmse"
            ),
            count_if(_is_above_outer_band()).alias("above_band"),
        )
    )


def _filter_valid_points(measurements: DataFrame) -> DataFrame:
    return drop_null_slice_keys(measurements).filter(
        col("num_calls").isNotNull() & col("cpu_time").isNotNull()
    )


def _has_fit() -> Column:
    return col("point_count") > 1


def _predict_cpu_time() -> Column:
    return col("mean_cpu") + col("slope") * (col("num_calls") - col("mean_calls"))


def _compute_residual() -> Column:
    return col("cpu_time") - _predict_cpu_time()


def _is_above_outer_band() -> Column:
    return _compute_residual() - max(BAND_WIDTHS) * col("sigma") > _BAND_TOLERANCE


def _snap_metrics_to_zero(metrics: dict[str, Column]) -> list[Column]:
    return [snap_to_zero(metric).alias(name) for name, metric in metrics.items()]
