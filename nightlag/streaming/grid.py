"""Streaming pipelines that maintain batch summaries, batch alerts and slow trades from grid data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from nightlag.functions.numbers import stable_sum
from nightlag.operators.skew import Groups, join_lookup, semi_join_null_safe
from nightlag.plans import batches, instruments
from nightlag.plans.instruments import Evidence, HistoryScope
from nightlag.plans.measurements import (
    SLICE_KEY,
    as_measurements,
    drop_null_slice_keys,
    get_distinct_slices,
)
from nightlag.settings import DEFAULT_RULE, SpikeRule
from nightlag.sources.scratch import pin
from nightlag.sources.store import Transaction, Table, partition_by_week
from nightlag.sources.tables import BATCHES_SCHEMA, MEASUREMENTS_SCHEMA
from nightlag.streaming.runner import Upkeep

_WEEKLY_PARTITIONING = partition_by_week("eod_date")

BATCH_SUMMARY = Table(
    "batch_summary", BATCHES_SCHEMA, tuple(SLICE_KEY), _WEEKLY_PARTITIONING
)
BATCH_MEMBERS = Table(
    "batch_members",
    "eod_date date, phase string, sec_id string",
    partitioning=_WEEKLY_PARTITIONING,
)

BATCH_FEED = Table("batch_feed", BATCHES_SCHEMA)
ALERTS = Table("batch_alerts", f"{BATCHES_SCHEMA}, max_z double", keys=("phase",))

ARRIVALS = Table("measurements", MEASUREMENTS_SCHEMA, partitioning=_WEEKLY_PARTITIONING)
THRESHOLDS = Table(
    "thresholds",
    "eod_date date, phase string, row_count bigint, calls_p25 double, cpu_p90 double",
    keys=tuple(SLICE_KEY),
)
SLOW_TRADES = Table(
    "slow_trades", f"{MEASUREMENTS_SCHEMA}, slow_score int", keys=(*SLICE_KEY, "sec_id")
)


def build_batch_summary_pipeline() -> Upkeep:
    """Build a pipeline that aggregates measurements into per-batch calls, CPU time and exact instrument counts."""
    return Upkeep(BATCH_SUMMARY, as_measurements, _update_summaries)


def _update_summaries(change: Transaction, arrived: DataFrame) -> None:
    """Add new measurements to each batch's totals, counting only instruments not already seen in that batch."""
    members_df = (
        arrived.select(*SLICE_KEY, "sec_id")
        .filter(col("sec_id").isNotNull())
        .distinct()
    )
    increments_df = arrived.select(*SLICE_KEY, "num_calls", "cpu_time").toDF(
        *SLICE_KEY, "total_grid_calls", "cpu_time_seconds"
    )
    if change.holds(BATCH_SUMMARY):
        members_df = members_df.subtract(
            semi_join_null_safe(
                change.read(BATCH_MEMBERS, near=arrived), arrived, SLICE_KEY
            )
        )
        existing_totals_df = semi_join_null_safe(
            change.read(BATCH_SUMMARY, near=arrived), arrived, SLICE_KEY
        )
        increments_df = increments_df.unionByName(
            existing_totals_df, allowMissingColumns=True
        )
    new_members_df = change.append(BATCH_MEMBERS, members_df).rows.select(
        *SLICE_KEY, lit(1).alias("cnt")
    )
    totals_df = (
        increments_df.unionByName(new_members_df, allowMissingColumns=True)
        .groupBy(*SLICE_KEY)
        .agg(
            F.sum("total_grid_calls").alias("total_grid_calls"),
            stable_sum(col("cpu_time_seconds")).alias("cpu_time_seconds"),
            coalesce(F.sum("cnt"), lit(0)).alias("cnt"),
        )
    )
    change.upsert(BATCH_SUMMARY, totals_df)


def batch_alerts(rule: SpikeRule = DEFAULT_RULE) -> Upkeep:
    """Build a pipeline that flags anomalous batch summaries and retracts alerts invalidated by late data."""

    def prepare_feed(feed_df: DataFrame) -> DataFrame:
        return batches.as_batches(feed_df).filter(col("phase").isNotNull())

    return Upkeep(ALERTS, prepare_feed, partial(_update_alerts, rule=rule), repr(rule))


def _update_alerts(change: Transaction, arrived: DataFrame, rule: SpikeRule) -> None:
    """Recompute alerts only for the phases that received new rows."""
    has_history = change.holds(BATCH_FEED)
    appended_df = change.append(BATCH_FEED, arrived).rows
    history_df = (
        semi_join_null_safe(change.read(BATCH_FEED), appended_df, ["phase"])
        if has_history
        else appended_df
    )
    change.upsert(
        ALERTS, batches.alerts(batches.score_feed(history_df, rule)), keys=appended_df
    )


def slow_trades(rule: SpikeRule = DEFAULT_RULE) -> Upkeep:
    """Build a pipeline that detects and scores slow trades within each phase from a stream of measurements."""
    update_fn = partial(_update_slow_trades, rule=rule)
    return Upkeep(
        SLOW_TRADES,
        lambda df: drop_null_slice_keys(as_measurements(df)),
        update_fn,
        repr(rule),
    )


def _update_slow_trades(
    change: Transaction, arrived: DataFrame, rule: SpikeRule
) -> None:
    """Incrementally rescore the measurements that new rows can affect.

    A new row changes its slice's thresholds, which may reclassify some of its peers, and it falls
    within the windows of later rows in its series. Each series with a new or reclassified row is therefore
    recomputed from the earliest such date; its earlier rows only provide window history.
    """
    has_history = change.holds(ARRIVALS)
    old_thresholds_df = change.read(THRESHOLDS)
    appended_df = change.append(ARRIVALS, arrived).rows
    if not has_history:
        evidence = Evidence.gather(appended_df, HistoryScope.SAME_PHASE, rule)
        change.replace(THRESHOLDS, evidence.thresholds.rows)
        change.replace(SLOW_TRADES, evidence.slow_trades())
        return

    peers_df = pin(
        join_lookup(
            change.read(ARRIVALS, near=appended_df),
            get_distinct_slices(appended_df),
            SLICE_KEY,
            "left_semi",
        )
    ).rows
    new_thresholds_df = change.upsert(
        THRESHOLDS, instruments.compute_peer_thresholds(peers_df)
    ).rows
    _recompute_series(
        change,
        appended_df.unionByName(
            _find_reclassified_measurements(
                peers_df, old_thresholds_df, new_thresholds_df
            )
        ),
        rule,
    )


def _find_reclassified_measurements(
    df: DataFrame, old_thresholds_df: DataFrame, new_thresholds_df: DataFrame
) -> DataFrame:
    """Return the measurements whose outlier status differs between their slice's old and new thresholds."""
    previous_df = old_thresholds_df.select(
        *SLICE_KEY,
        col("calls_p25").alias("earlier_calls"),
        col("cpu_p90").alias("earlier_cpu"),
    )
    is_reclassified = instruments.is_peer_outlier() != instruments.is_peer_outlier(
        "earlier_calls", "earlier_cpu"
    )
    return (
        join_lookup(df, new_thresholds_df.join(previous_df, SLICE_KEY), SLICE_KEY)
        .filter(is_reclassified)
        .select(*df.columns)
    )


def _recompute_series(
    change: Transaction, changed_df: DataFrame, rule: SpikeRule
) -> None:
    """Recompute and upsert slow trades for each series in ``changed_df``, starting from its earliest changed date."""
    series_key = struct(*HistoryScope.SAME_PHASE.value).alias("series")
    start_dates = pin(
        changed_df.groupBy(series_key).agg(F.min("eod_date").alias("since"))
    )

    def read_affected_series(table: Table) -> DataFrame:
        return join_lookup(
            change.read(table).select("*", series_key), start_dates, ["series"]
        ).drop("series")

    needs_rescore = col("eod_date") >= col("since")
    affected_df = pin(read_affected_series(ARRIVALS)).rows
    scored_df = instruments.with_cpu_history(
        affected_df, HistoryScope.SAME_PHASE, rule
    ).filter(needs_rescore)
    evidence = Evidence(
        scored_df, pin(change.read(THRESHOLDS)), Groups.measure(affected_df, SLICE_KEY)
    )
    change.upsert(
        SLOW_TRADES,
        evidence.slow_trades(),
        keys=read_affected_series(SLOW_TRADES).filter(needs_rescore),
    )
