"""Linearly interpolated quantiles per group: exact for groups of any size, or approximate in one pass."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from nightlag.functions.numbers import interpolate, sorted_quantile
from nightlag.operators.ordered import ascending, sort_into_chunks
from nightlag.operators.skew import Groups

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY, so it is exact for groups with
# fewer than SKETCH_ACCURACY / 2 values.
SKETCH_ACCURACY = 1024
_MAX_LOSSLESS_VALUES = SKETCH_ACCURACY // 2


class Quantile(NamedTuple):
    """A quantile of a column's non-null values, where ``share`` is the probability from 0 to 1."""

    column: str
    share: float


def exact_quantiles(
    df: DataFrame, groups: Groups, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return one row per group with its keys, ``row_count`` and each quantile (null if all values are null)."""
    if groups.heavy is None:
        return _in_memory_quantiles(df, groups.keys, quantiles)
    if not groups.complete:
        return _distributed_quantiles(df, groups, quantiles)
    non_skewed = _in_memory_quantiles(df.filter(~groups.heavy), groups.keys, quantiles)
    return non_skewed.unionByName(
        _distributed_quantiles(df.filter(groups.heavy), groups, quantiles)
    )


def _in_memory_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles from a sorted array of each group's values. Groups must be known to be small."""
    sorted_values = [
        sort_array(collect_list(col(quantile.column).cast("double"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    grouped = df.groupBy(*keys).agg(count("*").alias("row_count"), *sorted_values)
    return grouped.withColumns(
        {name: sorted_quantile(col(name), q.share) for name, q in quantiles.items()}
    )


def _distributed_quantiles(
    df: DataFrame, groups: Groups, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles for groups of any size by range-partitioning value counts into sorted chunks.

    Cumulative chunk sizes locate the two values adjacent to a quantile's rank, so only their chunks are searched.
    """
    quantile_inputs = [
        struct(
            lit(name).alias("name"),
            lit(prob).alias("share"),
            col(column).cast("double").alias("value"),
        )
        for name, (column, prob) in quantiles.items()
    ]
    quantile_keys = ["group", "name", "share"]
    value_counts = (
        df.select(*groups.keys, explode(array(*quantile_inputs)).alias("_asked"))
        .select(struct(*groups.keys).alias("group"), "_asked.*")
        .groupBy(*quantile_keys, "value")
        .agg(count("*").alias("copies"))
    )
    chunks = sort_into_chunks(
        value_counts, [*quantile_keys, *ascending("value")], groups.pieces
    )

    group_window = Window.partitionBy(*quantile_keys)
    target_rank = col("place")
    chunk_size = col("size")
    chunk_offset = col("before")
    non_null_count = when(col("value").isNotNull(), col("copies")).otherwise(0)
    target_chunks = (
        chunks.groupBy(*quantile_keys, "_chunk")
        .agg(F.sum("copies").alias("size"), F.sum(non_null_count).alias("known"))
        .withColumns(
            {
                "row_count": F.sum(chunk_size).over(group_window),
                "place": (F.sum("known").over(group_window) - 1) * col("share"),
                "before": F.sum(chunk_size).over(group_window.orderBy("_chunk"))
                - chunk_size,
            }
        )
        .filter(
            (chunk_offset <= ceil(target_rank))
            & (floor(target_rank) < chunk_offset + chunk_size)
        )
    )

    def value_at(rank: Column, name: str) -> Column:
        return F.min(
            when((col("name") == name) & (col("through") > rank), col("value"))
        )

    def compute_quantile(name: str) -> Column:
        rank = F.max(when(col("name") == name, target_rank))
        return interpolate(
            value_at(floor(target_rank), name), value_at(ceil(target_rank), name), rank
        ).alias(name)

    chunk_window = Window.partitionBy(*quantile_keys, "_chunk").orderBy("_serial")
    return (
        chunks.join(target_chunks, [*quantile_keys, "_chunk"])
        .withColumn("through", chunk_offset + F.sum("copies").over(chunk_window))
        .groupBy("group")
        .agg(F.max("row_count").alias("row_count"), *map(compute_quantile, quantiles))
        .select("group.*", "row_count", *quantiles)
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one scan using mergeable sketches, within 0.4% of the true rank.

    A sketch returns only observed values, and in a small group the gap between them causes a large error.
    The sketch is therefore probed at exponentially increasing offsets from the requested probability, and the
    nearest results on either side are interpolated. In a small group these are the exact neighbouring values.
    """
    sketches, estimates = [], {}
    for name, (column, prob) in quantiles.items():
        offsets = [
            2.0**-power for power in range(_MAX_LOSSLESS_VALUES.bit_length() + 1)
        ]
        probes = sorted(
            {
                min(1.0, max(0.0, prob + sign * offset))
                for offset in offsets
                for sign in (-1, 0, 1)
            }
        )
        values = percentile_approx(col(column).cast("double"), probes, SKETCH_ACCURACY)
        sketches.append(
            struct(count(column).alias("size"), values.alias("found")).alias(name)
        )
        estimates[name] = _quantile_from_sketch(
            col(name)["found"], col(name)["size"], probes, prob
        )
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *sketches)
        .withColumns(estimates)
    )


def _quantile_from_sketch(
    values: Column, size: Column, probes: list[float], prob: float
) -> Column:
    """Interpolate by rank between the last probe at or below the target rank and the next probe."""

    def to_rank(probe: Column) -> Column:
        return greatest(ceil(probe * size) - 1, lit(0))

    probe_array = lit(probes)
    target_rank = (size - 1) * prob
    lo_idx = (
        F.size(F.filter(probe_array, lambda probe: to_rank(probe) <= target_rank)) - 1
    )
    hi_idx = least(lo_idx + 1, lit(len(probes) - 1))
    lo = to_rank(get(probe_array, lo_idx))
    hi = to_rank(get(probe_array, hi_idx))
    return interpolate(
        get(values, lo_idx),
        get(values, hi_idx),
        (target_rank - lo) / greatest(hi - lo, lit(1)),
    )
