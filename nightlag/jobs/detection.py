"""Anomaly detection jobs for the grid that produce the daily report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightlag.jobs import JobResult
from nightlag.plans import batches, daily_report, drilldown, uploads
from nightlag.plans.drilldown import MeasurementSource
from nightlag.plans.instruments import Evidence, HistoryScope
from nightlag.plans.measurements import find_missing_slices
from nightlag.session import run_concurrently
from nightlag.settings import DEFAULT_RULE, SpikeRule
from nightlag.sources import filesystem
from nightlag.sources.csv import BATCH_CSV, DATE_COLUMNS, INSTRUMENT_CSV, read_csv
from nightlag.sources.files import Files, read_files, spread
from nightlag.sources.scratch import MaterializedTable, pin, write_table
from nightlag.sources.sinks import report_invalid_rows

_log = logging.getLogger(__name__)


def load_flagged_slices(
    spark: SparkSession,
    feed: DataFrame | str,
    output: str,
    *,
    primary: MeasurementSource | None = None,
    dump: DataFrame | str | None = None,
    rule: SpikeRule = DEFAULT_RULE,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> JobResult:
    """Flag anomalous batches and fetch only their measurements, tagged with an ``origin`` column.

    ``feed`` and ``dump`` are DataFrames or CSV paths. CSV dates are read from the first of ``date_columns``
    present, falling back to ``date``. The dump is the fallback for slices missing from ``primary``, or for all
    slices if ``primary`` cannot be read. Writes the ``flagged_batches`` and ``batches_without_instruments``
    tables, plus ``source_failures`` when falling back after a failed read.
    """
    folder = filesystem.generate_folder_path(output, "drill_down")
    anomalies = _find_anomalies(_load_feed(spark, feed, date_columns), rule)
    flagged, measurements = _fetch_flagged_measurements(
        anomalies, primary, _try_load_dump(spark, dump, date_columns), folder
    )
    _report_missing_measurements(flagged, measurements, folder)
    return JobResult(measurements, folder)


def detect_in_two_stages(
    spark: SparkSession,
    feed: DataFrame | str,
    output: str,
    *,
    primary: MeasurementSource | None = None,
    dump: DataFrame | str | None = None,
    rule: SpikeRule = DEFAULT_RULE,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> JobResult:
    """Load slices as in ``load_flagged_slices``, detect slow trades within each slice, and write the report."""
    folder = filesystem.generate_folder_path(output, "two_stage")
    anomalies = _find_anomalies(_load_feed(spark, feed, date_columns), rule)
    flagged, measurements = _fetch_flagged_measurements(
        anomalies, primary, _try_load_dump(spark, dump, date_columns), folder
    )
    trades, _ = run_concurrently(
        spark,
        lambda: _write_report(
            folder,
            anomalies,
            Evidence.gather(measurements, HistoryScope.SAME_SLICE, rule).slow_trades(),
        ),
        lambda: _report_missing_measurements(flagged, measurements, folder),
    )
    return JobResult(trades, folder)


def detect_over_full_history(
    spark: SparkSession,
    feed: DataFrame | str,
    measurements: MeasurementSource,
    output: str,
    *,
    rule: SpikeRule = DEFAULT_RULE,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> JobResult:
    """Score every instrument against its peers and its own history per phase, including unflagged batches."""
    folder = filesystem.generate_folder_path(output, "full_history")
    summaries = _load_feed(spark, feed, date_columns)
    measurements_df = drilldown.read_measurements(spark, measurements, repeatable=True)
    anomalies, evidence = run_concurrently(
        spark,
        lambda: _find_anomalies(summaries, rule),
        lambda: Evidence.gather(measurements_df, HistoryScope.SAME_PHASE, rule),
    )
    trades = evidence.slow_trades_marked(batches.flagged_slices(anomalies))
    return JobResult(_write_report(folder, anomalies, trades), folder)


def screen_uploads(
    spark: SparkSession,
    files: Files,
    output: str,
    *,
    rule: SpikeRule = DEFAULT_RULE,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> JobResult:
    """Analyse each uploaded CSV file independently and return its anomalous batches or slow trades.

    Writes the four report tables with a ``file_path`` column, plus ``rejected_files``.
    """
    folder = filesystem.generate_folder_path(output, "upload_screen")
    files_df = read_files(spark, files)
    rejected = uploads.find_rejected_uploads(
        files_df, list(uploads.LAYOUTS), date_columns
    )
    anomalies, trades, _ = run_concurrently(
        spark,
        lambda: pin(
            uploads.anomalous_batches(spread(files_df), date_columns, rule)
        ).rows,
        lambda: uploads.slow_trades(spread(files_df), date_columns, rule),
        lambda: report_invalid_rows(
            rejected, f"{folder}/rejected_files", "uploads are rejected"
        ),
    )
    trades = _write_report(
        folder, anomalies, trades, uploads.accepted(files_df, date_columns)
    )
    return JobResult(uploads.combine_findings(anomalies, trades), folder)


def _load_feed(
    spark: SparkSession, feed: DataFrame | str, date_columns: Sequence[str]
) -> DataFrame:
    feed_df = (
        feed
        if isinstance(feed, DataFrame)
        else read_csv(spark, feed, BATCH_CSV.dated_by(date_columns))
    )
    return batches.as_batches(feed_df)


def _try_load_dump(
    spark: SparkSession, dump: DataFrame | str | None, date_columns: Sequence[str]
) -> DataFrame | None:
    """Load the dump. It is only a fallback, so log a warning and return None if the file is missing or invalid."""
    if dump is None or isinstance(dump, DataFrame):
        return dump
    try:
        return read_csv(spark, dump, INSTRUMENT_CSV.dated_by(date_columns))
    except (FileNotFoundError, ValueError) as error:
        _log.warning("going on without the instrument dump: %s", error)
        return None


def _find_anomalies(feed: DataFrame, rule: SpikeRule) -> DataFrame:
    return pin(batches.filter_anomalies(batches.score_feed(feed, rule))).rows


def _fetch_flagged_measurements(
    anomalies: DataFrame,
    primary: MeasurementSource | None,
    dump: DataFrame | None,
    folder: str,
) -> tuple[MaterializedTable, DataFrame]:
    """Write the flagged slices and return them with their measurements."""

    def record_failure(reason: str) -> None:
        anomalies.sparkSession.range(1).select(
            lit(reason).alias("reason")
        ).write.parquet(f"{folder}/source_failures")

    flagged = write_table(
        batches.flagged_slices(anomalies), f"{folder}/flagged_batches"
    )
    _log.info("%d batches are flagged; see %s", flagged.count, flagged.path)
    return flagged, drilldown.fetch_slices(flagged, primary, dump, record_failure)


def _report_missing_measurements(
    flagged: MaterializedTable, measurements: DataFrame, folder: str
) -> None:
    missing_slices = find_missing_slices(flagged.rows, measurements)
    report_invalid_rows(
        missing_slices,
        f"{folder}/batches_without_instruments",
        "flagged batches have no instrument data",
    )


def _write_report(
    folder: str,
    anomalies: DataFrame,
    trades: DataFrame,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Write the four report tables, grouped by the keys in ``groups`` if given, and return the slow trades."""
    spark = trades.sparkSession
    keys = [] if groups is None else groups.columns
    trades_table, _ = run_concurrently(
        spark,
        lambda: write_table(trades, f"{folder}/slow_trades"),
        lambda: daily_report.anomalous_batches(anomalies, keys).write.parquet(
            f"{folder}/anomalous_batches"
        ),
    )
    _log.info("%d slow trades; see %s", trades_table.count, trades_table.path)
    run_concurrently(
        spark,
        lambda: daily_report.summary(
            anomalies, trades_table.rows, groups
        ).write.parquet(f"{folder}/summary"),
        lambda: daily_report.top_trades(trades_table.rows, within=keys).write.parquet(
            f"{folder}/top_trades"
        ),
    )
    return trades_table.rows
