"""Drill down from flagged batches to their instruments without processing the rest of the history."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from nightlag.functions.numbers import safe_divide, stable_sum
from nightlag.plans.measurements import (
    DATABASE,
    DUMP,
    SLICE_KEY,
    as_measurements,
    filter_to_slices,
    find_missing_slices,
)
from nightlag.sources import filesystem
from nightlag.sources.database import Database
from nightlag.sources.scratch import MaterializedTable, pin
from nightlag.sources.tables import MEASUREMENTS_SCHEMA, empty_table

_log = logging.getLogger(__name__)

# Measurements as a DataFrame, a database table or the path of a Parquet table.
MeasurementSource = DataFrame | Database | str

# The origin value for a flagged batch that is missing from both sources.
NOWHERE = "none"

_READ_ERRORS = (FileNotFoundError, PySparkException, Py4JJavaError)


def read_measurements(
    spark: SparkSession, source: MeasurementSource, *, repeatable: bool = False
) -> DataFrame:
    """Read measurements from a DataFrame, database table or Parquet path.

    With ``repeatable``, a database is read once and materialized so that later scans see the same rows.
    """
    if isinstance(source, Database):
        df = as_measurements(source.read(spark))
        return pin(df).rows if repeatable else df
    if isinstance(source, DataFrame):
        return as_measurements(source)
    filesystem.require_exists(spark, source, "measurement table")
    return as_measurements(spark.read.parquet(source))


def fetch_slices(
    slices: MaterializedTable,
    primary: MeasurementSource | None,
    dump: DataFrame | None,
    on_fallback: Callable[[str], None] = lambda reason: None,
) -> DataFrame:
    """Fetch the measurements for the given distinct slices, tagged with their ``origin``.

    Each slice comes from the primary source if it has any rows there, and otherwise from the dump. The primary
    source is read once, eagerly. If that read fails, all slices fall back to the dump, and the reason is logged
    and passed to ``on_fallback``. Any other failure, such as a scratch storage error, is raised.
    """
    primary_df = empty_table(
        slices.rows.sparkSession, f"{MEASUREMENTS_SCHEMA}, origin string"
    )
    if primary is not None:
        try:
            primary_df = pin(
                filter_to_slices(_read_for_slices(primary, slices), slices, DATABASE)
            ).rows
        except _READ_ERRORS:
            reason = _get_read_error(primary, slices)
            if reason is None:
                raise
            _log.warning(
                "the primary source cannot be read, so only the dump is used: %s",
                reason,
            )
            on_fallback(reason)
    if dump is None:
        return primary_df
    missing_slices = find_missing_slices(slices.rows, primary_df)
    return primary_df.unionByName(
        pin(filter_to_slices(as_measurements(dump), missing_slices, DUMP)).rows
    )


def _read_for_slices(source: MeasurementSource, slices: MaterializedTable) -> DataFrame:
    if isinstance(source, Database):
        return as_measurements(source.read_slices(slices))
    return read_measurements(slices.rows.sparkSession, source)


def _get_read_error(source: MeasurementSource, slices: MaterializedTable) -> str | None:
    """Return the source's read error, if any, scanning it in isolation to rule out join and write failures."""

    def force_scan(df: DataFrame) -> None:
        df.write.format("noop").mode("append").save()

    force_scan(slices.rows)
    try:
        force_scan(_read_for_slices(source, slices))
    except _READ_ERRORS as error:
        return str(error).partition("\n\tat ")[0]
    return None


def compute_slow_cpu_shares(slices: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute the share of CPU time spent on slow trades in each requested slice."""
    slice_totals = scored_df.groupBy(*SLICE_KEY, "origin").agg(
        count("*").alias("row_count"),
        stable_sum(col("cpu_time")).alias("total_cpu"),
        count_if("slow_trade").alias("slow_trades"),
        stable_sum(when(col("slow_trade"), col("cpu_time"))).alias("slow_cpu"),
    )
    return (
        slices.join(slice_totals, SLICE_KEY, "left")
        .fillna(
            {
                "origin": NOWHERE,
                "row_count": 0,
                "total_cpu": 0.0,
                "slow_trades": 0,
                "slow_cpu": 0.0,
            }
        )
        .withColumn("slow_share", safe_divide(col("slow_cpu"), col("total_cpu")))
    )
