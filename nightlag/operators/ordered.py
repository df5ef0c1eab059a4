"""Skew-aware row numbers and trailing windows that never process a large group in a single task.

Non-skewed groups use a regular window. Skewed groups are range-partitioned into sorted chunks and
numbered using offsets derived from the chunk sizes. Rows that tie in the sort order must be
interchangeable.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from nightlag.operators.skew import Groups
from nightlag.session import get_max_group_rows
from nightlag.sources.scratch import checkpoint, pin

# Blocks are much smaller than the per-task row limit so that hash partitioning distributes them evenly.
_BLOCKS_PER_GROUP_LIMIT = 500


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions for the given columns, with nulls last."""
    return [asc_nulls_last(name) for name in names]


def descending(*names: str) -> list[Column]:
    """Return descending sort expressions for the given columns, with nulls last."""
    return [desc_nulls_last(name) for name in names]


def top_n(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows, numbered from 1 in ``place``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[Column],
    count: int,
    position: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``position``.

    Spark applies the window group limit both before and after the shuffle, so skewed groups are pruned
    map-side. This holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) rows.
    """
    ranked = df.withColumn(
        position, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(position) <= count)


def sort_into_chunks(
    df: DataFrame,
    order_by: Sequence[str | Column],
    pieces: int | None = None,
    *,
    keep_order: bool = False,
) -> DataFrame:
    """Range-partition and sort rows, adding ``_chunk`` (partition id) and ``_serial`` (sequential within it).

    The input partition id breaks ties, so even duplicate rows can be split across chunks. Range boundaries
    are sampled, so the chunks are materialized to keep them consistent across reads. With ``keep_order``
    they are checkpointed, which is less compact but preserves partition order.
    """
    tagged = df.withColumn("_input", spark_partition_id())
    chunks = (
        tagged.repartitionByRange(*([pieces] if pieces else []), *order_by, "_input")
        .sortWithinPartitions(*order_by)
        .drop("_input")
        .withColumns(
            {"_chunk": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    return checkpoint(chunks) if keep_order else pin(chunks).rows


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    position: str,
    pieces: int | None = None,
    *,
    keep_order: bool = False,
) -> DataFrame:
    """Add a 1-based global row number. Only one summary row per partition is collected to the driver."""
    chunks = sort_into_chunks(df, order_by, pieces, keep_order=keep_order)
    chunk_stats_df = chunks.groupBy("_chunk").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    chunk_stats = sorted(chunk_stats_df.collect())
    offsets = [0] * (chunk_stats[-1]["_chunk"] + 1 if chunk_stats else 1)
    for chunk, start in zip(
        chunk_stats, accumulate((chunk.size for chunk in chunk_stats), initial=1)
    ):
        offsets[chunk["_chunk"]] = start - chunk.first
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_chunk]")
    return chunks.withColumn(position, col("_serial") + offset).drop(
        "_chunk", "_serial"
    )


def with_group_row_number(
    df: DataFrame, groups: Groups, order_by: Sequence[Column], position: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_trailing_window(df, groups, order_by, 1, lambda frame: {}, position)


def with_trailing_window(
    df: DataFrame,
    groups: Groups,
    order_by: Sequence[Column],
    window_size: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    position: str | None = None,
) -> DataFrame:
    """Add columns computed over each row and the ``window_size - 1`` preceding rows in its group.

    ``build_columns`` is called with that window frame. If set, ``position`` names an additional column
    holding the 1-based row number within each group.
    """
    window = Window.partitionBy(*groups.keys).orderBy(*order_by)
    window_columns = dict(build_columns(window.rowsBetween(1 - window_size, 0)))
    if position:
        window_columns[position] = row_number().over(window).cast("bigint")
    if groups.heavy is None:
        return df.withColumns(window_columns)

    ranked = with_global_row_number(
        df.filter(groups.heavy), [*groups.keys, *order_by], "_rank", groups.pieces
    )
    if position:
        ranked = _renumber_per_group(ranked, groups.keys, position)
    skewed = _apply_window_in_blocks(ranked, groups, window_size, build_columns).drop(
        "_rank"
    )
    return df.filter(~groups.heavy).withColumns(window_columns).unionByName(skewed)


def _renumber_per_group(
    ranked: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Renumber each skewed group from 1. Broadcasts one row per group, at most ``MAX_HEAVY_GROUPS``."""
    keyed = ranked.withColumn("_group", struct(*keys))
    start_ranks = keyed.groupBy("_group").agg(F.min("_rank").alias("_start"))
    return (
        keyed.join(broadcast(start_ranks), "_group")
        .withColumn(position, col("_rank") - col("_start") + 1)
        .drop("_group", "_start")
    )


def _apply_window_in_blocks(
    ranked: DataFrame,
    groups: Groups,
    window_size: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate the window over blocks of consecutive rows, replicating the lookback rows into each block."""
    block_size = max(
        window_size, get_max_group_rows(ranked.sparkSession) // _BLOCKS_PER_GROUP_LIMIT
    )
    primary_block = expr(f"_rank div {block_size}")
    last_block = expr(f"(_rank + {window_size - 1}) div {block_size}")
    frame = (
        Window.partitionBy("_block", *groups.keys)
        .orderBy("_rank")
        .rowsBetween(1 - window_size, 0)
    )
    return (
        ranked.withColumn("_block", explode(sequence(primary_block, last_block)))
        .repartition(groups.pieces, "_block")
        .withColumns(dict(build_columns(frame)))
        .filter(col("_block") == primary_block)
        .drop("_block")
    )
