"""Validate user-uploaded CSV files, then load and score the valid ones."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer, get, lit, struct, when

from nightlag.functions.text import csv_fields, null_if_empty
from nightlag.functions.times import parse_day
from nightlag.plans import batches
from nightlag.plans.instruments import Evidence, HistoryScope
from nightlag.plans.measurements import COLUMNS, SLICE_KEY, with_weekday
from nightlag.settings import SpikeRule
from nightlag.sources.csv import (
    BATCH_CSV,
    DATE_COLUMNS,
    INSTRUMENT_CSV,
    parse_csv_files,
    find_header_index,
    split_csv_files,
)
from nightlag.sources.scratch import pin

INSTRUMENT_UPLOAD = "instrument_data.csv"
BATCH_UPLOAD = "batch_summary.csv"
LAYOUTS = {INSTRUMENT_UPLOAD: INSTRUMENT_CSV, BATCH_UPLOAD: BATCH_CSV}

# Findings are labelled by instrument ID, falling back to trade ID if the file has no instrument column.
_LABELLED_CSV = replace(
    INSTRUMENT_CSV,
    schema=f"{INSTRUMENT_CSV.schema}, point_label string",
    headers={**INSTRUMENT_CSV.headers, "point_label": ["secId", "trade_id"]},
)


def records(
    files: DataFrame, file_name: str, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Parse all uploads named ``file_name`` that have a date column into typed records, adding the weekday."""
    layout = LAYOUTS[file_name].dated_by(date_columns)
    return with_weekday(
        parse_csv_files(files.filter(col("file_name") == file_name), layout)
    )


def find_rejected_uploads(
    files: DataFrame,
    file_names: Sequence[str],
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> DataFrame:
    """Return the uploads matching ``file_names`` that fail validation, each with its rejection ``reason``."""
    layout = BATCH_CSV.dated_by(date_columns)
    reason = when(col("header").isNull(), "the file is empty").otherwise(
        layout.rejection
    )
    return (
        split_csv_files(files.filter(col("file_name").isin(file_names)))
        .filter(find_header_index(layout.headers_of("eod_date")).isNull())
        .select("file_path", reason.alias("reason"))
    )


def accepted(files: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Return the ``file_path`` of each valid upload."""
    has_date_column = find_header_index(
        BATCH_CSV.dated_by(date_columns).headers_of("eod_date")
    ).isNotNull()
    return (
        split_csv_files(files.filter(col("file_name").isin(*LAYOUTS)))
        .filter(has_date_column)
        .select("file_path")
    )


def anomalous_batches(
    files: DataFrame, date_columns: Sequence[str], rule: SpikeRule
) -> DataFrame:
    """Return the anomalous records in batch uploads, scoring each file independently."""
    feed = _scope_phases_by_file(records(files, BATCH_UPLOAD, date_columns))
    return _flatten_phase_keys(batches.filter_anomalies(batches.score_feed(feed, rule)))


def slow_trades(
    files: DataFrame, date_columns: Sequence[str], rule: SpikeRule
) -> DataFrame:
    """Return the slow records in instrument uploads with their ``point_label``, scoring each file independently."""
    measurements = parse_csv_files(
        files.filter(col("file_name") == INSTRUMENT_UPLOAD),
        _LABELLED_CSV.dated_by(date_columns),
    )
    slow_records = Evidence.gather(
        _scope_phases_by_file(measurements), HistoryScope.SAME_FILE, rule
    ).verdicts(only_slow=True)
    return _flatten_phase_keys(slow_records).select(
        "file_path", *COLUMNS, "point_label", "slow_score"
    )


def combine_findings(anomalies: DataFrame, trades: DataFrame) -> DataFrame:
    """Union anomalous batches and slow trades, with a ``kind`` column to distinguish them."""
    renamed_anomalies = anomalies.withColumnsRenamed(
        {"total_grid_calls": "num_calls", "cpu_time_seconds": "cpu_time"}
    )
    batch_findings = renamed_anomalies.withColumns(
        {"kind": lit("batch"), "point_label": col("phase")}
    )
    findings = trades.withColumn("kind", lit("instrument")).unionByName(
        batch_findings, allowMissingColumns=True
    )
    return findings.select(
        "file_path",
        "kind",
        *SLICE_KEY,
        "point_label",
        "num_calls",
        "cpu_time",
        "slow_score",
    )


def _scope_phases_by_file(df: DataFrame) -> DataFrame:
    """Add the file path to the phase key so that all files are scored independently in a single analysis."""
    return pin(
        df.filter(col("phase").isNotNull()).withColumn(
            "phase", struct("file_path", "phase")
        )
    ).rows


def _flatten_phase_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"file_path": col("phase.file_path"), "phase": col("phase.phase")}
    )


def check_dates(files: DataFrame) -> DataFrame:
    """Return each file's date column, record count, and counts of missing and unparseable dates."""
    date_index = find_header_index(BATCH_CSV.headers_of("eod_date"))
    lines = (
        split_csv_files(files)
        .withColumns({"place": date_index, "date_column": get("header", date_index)})
        .select(
            "file_path", "date_column", "place", explode_outer("lines").alias("line")
        )
        .withColumn("date", null_if_empty(get(csv_fields(col("line")), col("place"))))
    )
    has_date_column = col("date_column").isNotNull()
    return lines.groupBy("file_path", "date_column").agg(
        has_date_column.alias("accepted"),
        count("line").alias("record_count"),
        when(has_date_column, count("line") - count("date")).alias("missing_dates"),
        when(has_date_column, count("date") - count(parse_day(col("date")))).alias(
            "bad_dates"
        ),
    )
