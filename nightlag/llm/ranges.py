"""Merge the ranges marked for removal and join them back to their documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)


def with_merged_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join half-open ``ranges`` (document, start, stop) to ``texts``, merging adjacent or overlapping ranges.

    Adds ``removed``, the sorted merged ranges; ``n_removed``, their total length; and ``kept``, the
    complementary ranges. The last kept range has a null ``stop``, meaning the end of the text.
    """
    window = Window.partitionBy("document").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = coalesce(col("start") > prev_max_stop, lit(True))
    merged_df = (
        ranges.select(
            "document", "start", "stop", starts_new_range.cast("int").alias("opens_run")
        )
        .withColumn("run", F.sum("opens_run").over(window))
        .groupBy("document", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "range"
            )
        )
        .groupBy("document")
        .agg(sort_array(collect_list("range")).alias("removed"))
    )
    kept_ranges_sql = """transform(sequence(0, size(removed)), gap ->
        named_struct('start', coalesce(get(removed, gap - 1).stop, 0), 'stop', get(removed, gap).start))"""
    n_removed_sql = (
        "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start)"
    )
    joined_df = texts.join(merged_df, "document", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return joined_df.withColumns(
        {"kept": expr(kept_ranges_sql), "n_removed": expr(n_removed_sql)}
    )
