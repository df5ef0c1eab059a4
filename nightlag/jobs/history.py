"""Jobs that summarise, backfill and export the measurement history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from nightlag.jobs import JobResult
from nightlag.operators.ordered import ascending
from nightlag.operators.skew import join_lookup
from nightlag.plans import batches, measurements
from nightlag.plans.drilldown import MeasurementSource, read_measurements
from nightlag.plans.measurements import DATABASE, DUMP, SLICE_KEY
from nightlag.sources import filesystem
from nightlag.sources.csv import DATE_COLUMNS, INSTRUMENT_CSV, read_csv
from nightlag.sources.database import Database
from nightlag.sources.sinks import write_csv
from nightlag.sources.store import TableStore, Table
from nightlag.sources.tables import (
    BATCHES_SCHEMA,
    MEASUREMENTS_SCHEMA,
    conform_to_schema,
)

_log = logging.getLogger(__name__)

HISTORY = Table(
    "measurement_history",
    f"{MEASUREMENTS_SCHEMA}, origin string",
    keys=tuple(SLICE_KEY),
)


def summarise_batches(
    spark: SparkSession, source: MeasurementSource, *, in_database: bool = False
) -> DataFrame:
    """Return the batch summary of a measurement source, ordered by day and phase.

    With ``in_database``, the aggregation is pushed down to the database and no measurements are fetched. The
    database's collation may then group names that differ only in case or padding.
    """
    if in_database and not isinstance(source, Database):
        raise ValueError("only a database can sum its batches itself")
    if in_database:
        summary = conform_to_schema(source.read_batches(spark), BATCHES_SCHEMA)
    else:
        summary = batches.aggregate_batches(read_measurements(spark, source))
    return measurements.with_weekday(summary).orderBy(*ascending(*SLICE_KEY))


def backfill(
    spark: SparkSession,
    primary: MeasurementSource,
    dump: DataFrame | str,
    location: str,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> JobResult:
    """Upsert the primary source into the history table and backfill entirely missing slices from the dump.

    All slices are committed atomically, so an interrupted run changes nothing. Later runs write only the
    primary slices that differ from the stored ones, plus any new slices from the dump. Returns the
    per-slice totals of the history table.
    """
    raw_dump_df = (
        dump
        if isinstance(dump, DataFrame)
        else read_csv(spark, dump, INSTRUMENT_CSV.dated_by(date_columns))
    )
    primary_df, dump_df = (
        measurements.drop_null_slice_keys(
            read_measurements(spark, source, repeatable=True)
        ).withColumn("origin", lit(origin))
        for source, origin in ((primary, DATABASE), (raw_dump_df, DUMP))
    )
    store = TableStore(spark, location)
    with store.change() as txn:
        if txn.holds(HISTORY):
            changed_slices = _compute_slice_checksums(primary_df).subtract(
                _compute_slice_checksums(txn.read(HISTORY))
            )
            primary_df = join_lookup(
                primary_df, changed_slices.select(*SLICE_KEY), SLICE_KEY, "left_semi"
            )
        upserted = txn.upsert(HISTORY, primary_df)
        existing_slices = measurements.get_distinct_slices(txn.read(HISTORY))
        inserted = txn.append(
            HISTORY, join_lookup(dump_df, existing_slices, SLICE_KEY, "left_anti")
        )
    _log.info(
        "%d rows are written from the primary source and %d from the dump",
        upserted.count,
        inserted.count,
    )
    return JobResult(
        measurements.compute_slice_totals(store.read(HISTORY)), store.location
    )


def export_sorted(
    spark: SparkSession, source: MeasurementSource, output: str
) -> JobResult:
    """Export all measurements as CSV, globally sorted by instrument and day when read in file name order."""
    output_dir = filesystem.generate_folder_path(output, "instrument_data")
    sorted_df = measurements.sort_for_export(
        read_measurements(spark, source, repeatable=True)
    )
    write_csv(INSTRUMENT_CSV.with_headers(sorted_df), output_dir)
    return JobResult(sorted_df, output_dir)


def _compute_slice_checksums(history: DataFrame) -> DataFrame:
    """Compute an order-independent checksum for each slice by summing its row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *measurements.COLUMNS, *(col(name).isNull() for name in measurements.COLUMNS)
    )
    return history.groupBy(*SLICE_KEY, "origin").agg(
        F.sum(row_hash.cast("decimal(20, 0)")).alias("digest")
    )
