"""Normalize measurements from any source to a common schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nightlag.functions.numbers import finite, stable_sum
from nightlag.functions.times import weekday_name
from nightlag.operators.ordered import ascending, with_global_row_number
from nightlag.operators.skew import join_lookup
from nightlag.session import estimate_task_count
from nightlag.sources.scratch import MaterializedTable
from nightlag.sources.tables import standard_name

SLICE_KEY = ["eod_date", "phase"]
COLUMNS = [*SLICE_KEY, "sec_id", "num_calls", "cpu_time"]

# Values of the ``origin`` column, which identifies a measurement's source.
DATABASE, DUMP = "database", "dump"


def as_measurements(raw: DataFrame) -> DataFrame:
    """Normalize database or dump rows to ``COLUMNS``, casting timestamps to dates and nulling non-finite CPU times."""
    renamed_df = raw.toDF(*map(standard_name, raw.columns))
    return renamed_df.select(
        col("eod_date").cast("date"),
        "phase",
        "sec_id",
        col("num_calls").cast("bigint"),
        finite(col("cpu_time")).alias("cpu_time"),
    )


def with_weekday(df: DataFrame) -> DataFrame:
    """Add ``day_of_week``, the weekday of ``eod_date``."""
    return df.withColumn("day_of_week", weekday_name(col("eod_date")))


def drop_null_slice_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``eod_date`` or ``phase``."""
    return df.filter(col("eod_date").isNotNull() & col("phase").isNotNull())


def filter_to_slice(df: DataFrame, day: date, phase: str) -> DataFrame:
    """Filter to a single slice. The predicate is pushed down to both Parquet and database sources."""
    return df.filter((col("eod_date") == day) & (col("phase") == phase))


def filter_to_slices(
    df: DataFrame, slices: DataFrame | MaterializedTable, origin: str
) -> DataFrame:
    """Filter to the given slices and tag each row with its ``origin``."""
    return join_lookup(df, slices, SLICE_KEY, "left_semi").withColumn(
        "origin", lit(origin)
    )


def get_distinct_slices(df: DataFrame) -> DataFrame:
    """Return the distinct non-null slice keys."""
    return drop_null_slice_keys(df).select(*SLICE_KEY).distinct()


def find_missing_slices(slices: DataFrame, df: DataFrame) -> DataFrame:
    """Return the slices that have no matching rows in ``df``."""
    return slices.join(get_distinct_slices(df), SLICE_KEY, "left_anti")


def compute_slice_totals(history: DataFrame) -> DataFrame:
    """Compute the row count, total calls and total CPU time per slice and origin."""
    return history.groupBy(*SLICE_KEY, "origin").agg(
        count("*").alias("row_count"),
        F.sum("num_calls").alias("total_calls"),
        stable_sum(col("cpu_time")).alias("total_cpu"),
    )


def sort_for_export(measurements: DataFrame) -> DataFrame:
    """Sort all rows by instrument and date, and add a global row number as ``row_no``."""
    order = ascending("sec_id", "eod_date", "phase", "num_calls", "cpu_time")
    num_partitions = estimate_task_count(
        measurements.sparkSession, measurements.count()
    )
    return with_global_row_number(
        measurements, order, "row_no", num_partitions, keep_order=True
    ).select("row_no", *COLUMNS)
