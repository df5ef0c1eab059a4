"""Detect slow trades: measurements that are outliers relative to their peers or their instrument's history."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc, lit, when

from nightlag.functions.numbers import exceeds, stable_sum
from nightlag.functions.scoring import slow_score
from nightlag.functions.times import weekday_name
from nightlag.operators.ordered import ascending, descending, with_group_row_number
from nightlag.operators.quantiles import Quantile, approx_quantiles, exact_quantiles
from nightlag.operators.rolling import RollingColumnNames, with_zscores
from nightlag.operators.skew import MAX_HEAVY_GROUPS, Groups, join_lookup
from nightlag.plans.measurements import COLUMNS, SLICE_KEY, drop_null_slice_keys
from nightlag.settings import (
    DEFAULT_RULE,
    HIGH_CPU_QUANTILE,
    LOW_CALLS_QUANTILE,
    SpikeRule,
)
from nightlag.sources.scratch import MaterializedTable, pin

_SERIES_ORDER = ["eod_date", "phase", "num_calls", "cpu_time"]
_THRESHOLDS = {
    "calls_p25": Quantile("num_calls", LOW_CALLS_QUANTILE),
    "cpu_p90": Quantile("cpu_time", HIGH_CPU_QUANTILE),
}
_ROLLING = RollingColumnNames("roll_med_cpu", "roll_std_cpu", "zscore_cpu")


class HistoryScope(Enum):
    """How an instrument's measurements are partitioned into time series. Values are the partition keys."""

    ALL_PHASES = ("sec_id",)
    SAME_PHASE = ("sec_id", "phase")
    SAME_SLICE = ("sec_id", "phase", "eod_date")
    SAME_FILE = ("sec_id", "file_path")


def compute_peer_thresholds(measurements: DataFrame) -> DataFrame:
    """Compute each slice's low call count and high CPU time thresholds using exact quantiles."""
    valid_df = drop_null_slice_keys(measurements)
    return exact_quantiles(valid_df, Groups.measure(valid_df, SLICE_KEY), _THRESHOLDS)


def estimate_peer_thresholds(measurements: DataFrame) -> DataFrame:
    """Estimate each slice's peer thresholds in a single scan using quantile sketches."""
    return approx_quantiles(drop_null_slice_keys(measurements), SLICE_KEY, _THRESHOLDS)


def find_peer_outliers(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return measurements with high CPU time and a low call count, along with their slice's thresholds."""
    valid_df = drop_null_slice_keys(measurements)
    return _join_thresholds(
        valid_df, pin(thresholds), SLICE_KEY, keep=is_peer_outlier()
    )


def is_peer_outlier(low_calls: str = "calls_p25", high_cpu: str = "cpu_p90") -> Column:
    """Return whether a measurement is strictly beyond both thresholds; false if either metric is null."""
    return exceeds(col(low_calls), col("num_calls")) & exceeds(
        col("cpu_time"), col(high_cpu)
    )


def with_cpu_history(
    measurements: DataFrame,
    scope: HistoryScope,
    rule: SpikeRule = DEFAULT_RULE,
    position: str | None = None,
) -> DataFrame:
    """Add rolling CPU time statistics and ``ts_anomaly``. Rows with a null ``sec_id`` get null statistics."""
    valid_df = drop_null_slice_keys(measurements)
    return _with_cpu_history(
        valid_df, Groups.measure(valid_df, scope.value), rule, position
    )


def _with_cpu_history(
    rows: DataFrame, series: Groups, rule: SpikeRule, position: str | None = None
) -> DataFrame:
    order = ascending(
        *(column for column in _SERIES_ORDER if column not in series.keys)
    )
    return (
        with_zscores(rows, series, order, {"cpu_time": _ROLLING}, rule, position)
        .withColumns(
            {name: when(col("sec_id").isNotNull(), col(name)) for name in _ROLLING}
        )
        .withColumn("ts_anomaly", exceeds(col("zscore_cpu"), rule.threshold))
    )


@dataclass(frozen=True)
class Evidence:
    """Inputs for slow trade detection: measurements with rolling statistics, and per-slice thresholds.

    If ``rows`` has a ``cross_anomaly`` column, the thresholds were already applied and are not joined again.
    """

    rows: DataFrame
    thresholds: MaterializedTable
    slices: Groups

    @classmethod
    def gather(
        cls,
        measurements: DataFrame,
        scope: HistoryScope,
        rule: SpikeRule = DEFAULT_RULE,
    ) -> "Evidence":
        """Compute thresholds and rolling statistics for all measurements with non-null slice keys."""
        valid_df = drop_null_slice_keys(measurements)
        slices, series = Groups.measure_each(valid_df, SLICE_KEY, scope.value)
        thresholds = pin(exact_quantiles(valid_df, slices, _THRESHOLDS))
        return cls(
            _with_cpu_history(_with_cross_anomaly(valid_df, thresholds), series, rule),
            thresholds,
            slices,
        )

    def verdicts(self, *, only_slow: bool = False) -> DataFrame:
        """Return measurements with both anomaly flags, ``slow_trade`` (either flag is set) and ``slow_score``."""
        thresholds_applied = "cross_anomaly" in self.rows.columns
        cross_anomaly = (
            col("cross_anomaly") if thresholds_applied else is_peer_outlier()
        )
        ts_anomaly = col("ts_anomaly")
        is_slow = cross_anomaly | ts_anomaly
        if thresholds_applied:
            df = self.rows.filter(is_slow) if only_slow else self.rows
        else:
            df = _join_thresholds(
                self.rows,
                self.thresholds,
                self.slices,
                keep=is_slow if only_slow else None,
            )
        return df.select(
            *self.rows.drop(*_ROLLING, "cross_anomaly", "ts_anomaly").columns,
            weekday_name(col("eod_date")).alias("day_of_week"),
            cross_anomaly.alias("cross_anomaly"),
            *_ROLLING,
            ts_anomaly,
            is_slow.alias("slow_trade"),
            slow_score(cross_anomaly, ts_anomaly, col("zscore_cpu")).alias(
                "slow_score"
            ),
        )

    def slow_trades(self) -> DataFrame:
        """Return the slow trades with their scores."""
        return self.verdicts(only_slow=True).select(*COLUMNS, "slow_score")

    def slow_trades_marked(self, flagged_slices: DataFrame) -> DataFrame:
        """Return slow trades with ``in_flagged_batch`` set for those in ``flagged_slices``, which must be distinct."""
        flag_lookup = flagged_slices.withColumn("in_flagged_batch", lit(True))
        return join_lookup(self.slow_trades(), flag_lookup, self.slices, "left").fillna(
            False, ["in_flagged_batch"]
        )

    def slow_trades_ranked(
        self, flagged_slices: DataFrame | MaterializedTable
    ) -> DataFrame:
        """Return slow trades in the flagged slices, with ``place`` as their rank within the slice, worst first."""
        detail_columns = [
            "sec_id",
            "num_calls",
            "cpu_time",
            "cross_anomaly",
            "ts_anomaly",
            "slow_score",
        ]
        slow_df = self.verdicts(only_slow=True).select(*SLICE_KEY, *detail_columns)
        trades = pin(
            join_lookup(slow_df, flagged_slices, self.slices, "left_semi")
        ).rows
        order = [
            *descending("slow_score", "cpu_time"),
            *ascending("sec_id", "num_calls"),
        ]
        return with_group_row_number(
            trades, Groups.measure(trades, SLICE_KEY), order, "place"
        ).select(*SLICE_KEY, "place", *detail_columns)


def _with_cross_anomaly(rows: DataFrame, thresholds: MaterializedTable) -> DataFrame:
    """Add ``cross_anomaly`` before rolling statistics widen the rows. The input should be cheap to scan twice.

    If the thresholds table is too large to broadcast, thresholds for a bounded number of the largest slices are
    still broadcast, and only rows in the remaining slices are shuffled.
    """
    if thresholds.fits_broadcast:
        joined_df = join_lookup(rows, thresholds, SLICE_KEY)
    else:
        largest_slices = broadcast(pin(_get_largest_slice_thresholds(thresholds)).rows)
        remaining_df = rows.join(largest_slices, SLICE_KEY, "left_anti").join(
            thresholds.rows, SLICE_KEY
        )
        joined_df = rows.join(largest_slices, SLICE_KEY).unionByName(remaining_df)
    return joined_df.select(
        *rows.drop("cross_anomaly").columns, is_peer_outlier().alias("cross_anomaly")
    )


def _get_largest_slice_thresholds(thresholds: MaterializedTable) -> DataFrame:
    return thresholds.rows.orderBy(desc("row_count"), *SLICE_KEY).limit(
        MAX_HEAVY_GROUPS
    )


def _join_thresholds(
    rows: DataFrame,
    thresholds: MaterializedTable,
    slices: Sequence[str] | Groups,
    keep: Column | None,
) -> DataFrame:
    """Join rows to their slice's thresholds, optionally filtering by the ``keep`` predicate.

    Even with too many slices to broadcast, most rows are concentrated in a few of them. Thresholds for a bounded
    number of the largest slices are then broadcast first, so that their rows are filtered before the shuffle.
    """
    if keep is not None and not thresholds.fits_broadcast:
        largest_slices = _get_largest_slice_thresholds(thresholds)
        prefiltered_df = rows.join(broadcast(largest_slices), SLICE_KEY, "left").filter(
            col("row_count").isNull() | keep
        )
        rows = prefiltered_df.select(*rows.columns)
    joined_df = join_lookup(rows, thresholds, slices).drop("row_count")
    return joined_df if keep is None else joined_df.filter(keep)


def summarize_slow_instruments(trades: DataFrame) -> DataFrame:
    """Aggregate slow trades per instrument: count, distinct days and phases, total CPU time and latest date."""
    return (
        trades.filter(col("sec_id").isNotNull())
        .groupBy("sec_id")
        .agg(
            count("*").alias("slow_trades"),
            count_distinct("eod_date").alias("slow_days"),
            count_distinct("phase").alias("slow_phases"),
            stable_sum(col("cpu_time")).alias("slow_cpu"),
            F.max("eod_date").alias("last_slow_date"),
        )
    )
