"""Tables for the daily grid report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_distinct, lit

from nightlag.functions.text import two_decimals
from nightlag.operators.ordered import ascending, descending, top_n_per_group, top_n
from nightlag.plans.batches import filter_anomalies
from nightlag.plans.measurements import SLICE_KEY
from nightlag.settings import TOP_TRADES


def summary(
    scored_batches: DataFrame,
    slow_trades: DataFrame,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row of summary metrics, or one per key in ``groups_df``. Metrics are 0 for empty groups."""
    keys = [] if groups_df is None else groups_df.columns
    findings = slow_trades.select(*keys, "sec_id", "slow_score").unionByName(
        filter_anomalies(scored_batches).select(*keys, "batch_anomaly"),
        allowMissingColumns=True,
    )
    if groups_df is not None:
        findings = findings.unionByName(groups_df, allowMissingColumns=True)
    return findings.groupBy(*keys).agg(
        F.count("batch_anomaly").alias("batch_anomaly_count"),
        F.count("slow_score").alias("slow_trade_count"),
        count_distinct("sec_id").alias("affected_instruments"),
        coalesce(avg("slow_score").cast("int"), lit(0)).alias("avg_slow_score"),
        (F.count("slow_score") > TOP_TRADES).alias("show_all_trades"),
    )


def anomalous_batches(
    scored_batches: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the anomalous batches, formatted for display."""
    return filter_anomalies(scored_batches).select(
        *within,
        *SLICE_KEY,
        two_decimals(col("cpu_time_seconds")).alias("cpu_time_text"),
        "total_grid_calls",
        two_decimals(col("cpu_per_sec_id")).alias("cpu_per_sec_id_text"),
    )


def top_trades(
    slow_trades: DataFrame, count: int = TOP_TRADES, within: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-scoring slow trades, overall or per ``within`` group, formatted for display."""
    order = [
        *descending("slow_score"),
        *ascending("sec_id", *SLICE_KEY, "num_calls", "cpu_time"),
    ]
    ranked = (
        top_n_per_group(slow_trades, within, order, count, "place")
        if within
        else top_n(slow_trades, order, count)
    )
    cpu_time = two_decimals(col("cpu_time")).alias("cpu_time_text")
    return ranked.select(
        *within, "place", *SLICE_KEY, "sec_id", "num_calls", cpu_time, "slow_score"
    )
