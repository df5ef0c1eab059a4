"""DataFrame and SQL helpers shared by the corpus operators."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_json, inline, lit, struct

from nightlag.session import estimate_task_count
from nightlag.sources.scratch import MaterializedTable, pin

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", F.hash(text_or_empty()).alias("text_hash"))


def let(body: str, **bindings: str) -> str:
    """Build SQL for ``body`` with each binding evaluated once and bound to its name, in the order given.

    Otherwise the optimizer would inline an expensive expression into the lambdas that use it,
    re-evaluating it for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def large_literal(values: object, data_type: str) -> Column:
    """Build a large constant column, sent to the JVM as one JSON string and constant-folded into a literal."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of downstream projections and filters.
    """
    expanded_df = rows.select("*", inline(array(struct_col)))
    field_names = {name.lower() for name in expanded_df.columns[len(rows.columns) :]}
    replaced_cols = [rows[name] for name in rows.columns if name.lower() in field_names]
    return expanded_df.drop(*replaced_cols) if replaced_cols else expanded_df


def coalesce_by_size(rows: DataFrame, partition_bytes: int = 64 * 2**20) -> DataFrame:
    """Coalesce input splits, without a shuffle, to about ``partition_bytes`` each but no fewer than one per core."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        min(cores * max(1, math.ceil(size_bytes / partition_bytes / cores)), 2**31 - 1)
    )


def settle(
    rows: DataFrame, mark: Column | None = None, *, from_rows: int | None = None
) -> MaterializedTable:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files, which retries no longer need.

    ``from_rows`` is the estimated input row count of the final stage. It caps the number of tasks and output files.
    """
    if from_rows is not None:
        rows = rows.coalesce(estimate_task_count(rows.sparkSession, from_rows))
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return pin(rows, mark)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, without shuffling a whole group to one task.

    Rows are ordered by ``bucket``, then by ``order_by``. Buckets are summed independently and only their
    totals go to a single task, so both the bucket size and the number of buckets must be bounded.
    """
    bucket_keys = [*keys, "_stretch"]
    rows = rows.withColumns({"_stretch": bucket, "_amount": amount})

    def sum_preceding(window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    totals_df = rows.groupBy(*bucket_keys).agg(F.sum("_amount").alias("_amount"))
    offsets_df = totals_df.select(
        *bucket_keys,
        sum_preceding(Window.partitionBy(*keys).orderBy("_stretch")).alias("_start"),
    )
    local_sums_df = rows.withColumn(
        output_col, sum_preceding(Window.partitionBy(*bucket_keys).orderBy(*order_by))
    )
    result_df = local_sums_df.join(offsets_df, bucket_keys).withColumn(
        output_col, col(output_col) + col("_start")
    )
    return result_df.drop("_stretch", "_amount", "_start")
