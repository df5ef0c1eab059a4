"""Key skew detection, and skew-aware joins and aggregations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from nightlag.session import (
    get_max_group_rows,
    get_shuffle_partitions,
    estimate_task_count,
)
from nightlag.sources.scratch import MaterializedTable, pin

# Maximum number of skewed groups to track. This bounds every table with one row per skewed group.
MAX_HEAVY_GROUPS = 10_000

# A group below the size limit still counts as skewed if it would cause a straggler task: if it exceeds
# both this fraction of the limit and this fraction of the average shuffle partition's row count.
_PART_OF_LIMIT = 0.1
_PART_OF_TASK = 0.5

# Expected number of sampled rows for the smallest group that can count as skewed. A group twice that
# size is then ten standard deviations above the detection threshold.
_SAMPLED_ROWS = 200


@dataclass(frozen=True, eq=False)
class Groups:
    """Grouping keys and their skew statistics.

    ``heavy`` is a predicate matching rows of skewed groups (those too large for one task), or ``None`` if
    there are none. These rows should be spread over ``pieces`` partitions. ``complete`` is false if there
    were too many skewed groups and only the largest are tracked; no remaining group is then an outlier.

    Size estimates only choose between equivalent query plans. They never affect results.
    """

    keys: tuple[str, ...]
    heavy: Column | None = None
    pieces: int = 1
    complete: bool = True

    @classmethod
    def bounded(cls, keys: Sequence[str]) -> "Groups":
        """Declare groups that are small by construction, such as those with one row per calendar day."""
        return cls(tuple(keys))

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Estimate group sizes in one scan of the key columns, shuffling only a small sample."""
        return cls.measure_each(rows, keys)[0]

    @classmethod
    def measure_each(cls, rows: DataFrame, *groupings: Sequence[str]) -> list["Groups"]:
        """Like ``measure``, but for several groupings of the same rows in a single scan."""
        spark = rows.sparkSession
        max_group_rows = get_max_group_rows(spark)
        hash_exprs = ["xxhash64(`" + "`, `".join(keys) + "`)" for keys in groupings]
        totals, *largest_groups = _estimate_largest_groups(
            rows, ["0L", *hash_exprs], _PART_OF_LIMIT * max_group_rows
        )
        threshold = min(
            max_group_rows,
            _PART_OF_TASK * sum(totals.values()) / get_shuffle_partitions(spark),
        )
        skewed_sizes = [
            {key: size for key, size in sizes.items() if size > threshold}
            for sizes in largest_groups
        ]
        complete = sum(map(len, skewed_sizes)) < MAX_HEAVY_GROUPS
        if not complete and len(groupings) > 1:
            return [cls.measure(rows, keys) for keys in groupings]

        def build_groups(
            keys: Sequence[str], hash_expr: str, sizes: dict[int, float]
        ) -> "Groups":
            if not sizes:
                return cls(tuple(keys))
            is_skewed = expr(
                f"{hash_expr} IN ({', '.join(f'{key}L' for key in sizes)})"
            )
            num_partitions = estimate_task_count(
                spark, sum((sizes if complete else totals).values())
            )
            return cls(tuple(keys), is_skewed, num_partitions, complete)

        return list(map(build_groups, groupings, hash_exprs, skewed_sizes))


def _estimate_largest_groups(
    rows: DataFrame, hash_exprs: Sequence[str], threshold: float
) -> list[dict[int, float]]:
    """Estimate row counts for each SQL expression's most frequent values, capping the total number returned."""
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    estimates = (
        rows.sample(fraction=fraction, seed=1)
        .select(posexplode(array(*map(expr, hash_exprs))).alias("grouping", "key"))
        .groupBy("grouping", "key")
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > threshold)
        .orderBy(desc("size"), "grouping")
        .take(MAX_HEAVY_GROUPS + 1)
    )
    return [
        {row.key: row.size for row in estimates if row.grouping == idx}
        for idx in range(len(hash_exprs))
    ]


def repartition_for_aggregation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by high-cardinality keys to bound the aggregation state held by each task.

    Spark's map-side partial aggregation would otherwise hold an in-memory entry for nearly every row of an input
    split. Skewed keys are salted with their input partition id. Non-file sources, such as databases, skip the
    row count to avoid a second read and use the configured number of shuffle partitions.
    """
    spark = rows.sparkSession
    if not rows.inputFiles():
        return rows.repartition(get_shuffle_partitions(spark), *keys)
    min_partitions = math.ceil(rows.count() / get_max_group_rows(spark))
    if min_partitions <= 1:
        return rows
    is_skewed = Groups.measure(rows, keys).heavy
    salt = [] if is_skewed is None else [when(is_skewed, spark_partition_id())]
    return rows.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), *keys, *salt
    )


def with_group_aggregates(
    rows: DataFrame, groups: Groups, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Grouping keys must not be null.

    Skewed groups bypass the window: they are aggregated separately and the small result is broadcast-joined back.
    """
    window_columns = {
        name: aggregate.over(Window.partitionBy(*groups.keys))
        for name, aggregate in aggregates.items()
    }
    if groups.heavy is None:
        return rows.withColumns(window_columns)
    skewed = rows.filter(groups.heavy)
    skewed_aggs = skewed.groupBy(*groups.keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    non_skewed = rows.filter(~groups.heavy).withColumns(window_columns)
    return non_skewed.unionByName(
        skewed.join(broadcast(skewed_aggs), list(groups.keys))
    )


def join_salted(
    rows: DataFrame, other: DataFrame, groups: Groups, how: str = "inner"
) -> DataFrame:
    """Join on the grouping keys, salting the skewed keys of ``rows`` to spread them over several tasks.

    ``other`` should have few rows per key; its rows for skewed keys are replicated for each salt value. The
    salt is derived from the input partition id, so it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched rows of its right side, as {how!r} does"
        )
    if groups.heavy is None:
        return rows.join(other, list(groups.keys), how)
    num_salts = when(groups.heavy, groups.pieces).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*groups.keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MaterializedTable,
    on: Sequence[str] | Groups,
    how: str = "inner",
) -> DataFrame:
    """Join a large, skewed table to a lookup with few rows per key, materializing the lookup to measure its size.

    A small lookup is broadcast. For a large one, only its rows for skewed keys are broadcast, which avoids
    shuffling the skewed groups but reads ``rows`` more than once. If ``rows`` is expensive to compute, pass
    its ``Groups`` as ``on`` instead of the join keys to use a salted join.
    """
    materialized = lookup if isinstance(lookup, MaterializedTable) else pin(lookup)
    keys = list(on.keys if isinstance(on, Groups) else on)
    if materialized.fits_broadcast:
        return rows.join(broadcast(materialized.rows), keys, how)
    if isinstance(on, Groups):
        return join_salted(rows, materialized.rows, on, how)
    groups = Groups.measure(rows, keys)
    skewed_lookup = (
        None if groups.heavy is None else pin(materialized.rows.filter(groups.heavy))
    )
    if skewed_lookup is None or not skewed_lookup.fits_broadcast:
        return join_salted(rows, materialized.rows, groups, how)
    skewed = rows.filter(groups.heavy).join(broadcast(skewed_lookup.rows), keys, how)
    return (
        rows.filter(~groups.heavy)
        .join(materialized.rows, keys, how)
        .unionByName(skewed)
    )


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key also occurs in ``other``, using null-safe equality."""
    key = struct(*keys).alias("_key")
    return join_lookup(
        rows.select("*", key), other.select(key).distinct(), ["_key"], "left_semi"
    ).drop("_key")
