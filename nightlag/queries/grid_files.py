"""Queries that load, backfill and export grid measurements."""

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import detection, history, loading
from nightlag.plans import uploads
from nightlag.queries import grid_sql, text_sql
from nightlag.queries.inputs import dump, measurements
from nightlag.sources.files import spread
from nightlag.sources.scratch import get_shared_dir, new_work_dir
from nightlag.sources.tables import read_table

_DATE_TEXT = f"if(list_contains(header, 'eodDate'), {text_sql.field_sql('eodDate')}, {text_sql.field_sql('date')})"
_DATED_RECORDS = f"""(
    SELECT *, {text_sql.day(_DATE_TEXT)} AS eod_date FROM {text_sql.csv_records_sql("csv_uploads")}
    WHERE list_has_any(header, ['eodDate', 'date']))"""


def backfill_missing_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill slices missing from the database using the CSV dump, and return totals per slice."""
    location = new_work_dir(spark, "tables")
    return history.backfill(
        spark, measurements(spark, data_dir), dump(spark, data_dir), location
    ).rows


BACKFILL_MISSING_SLICES_SQL = f"""
    SELECT eod_date, phase, origin, count(*) AS row_count, sum(num_calls)::BIGINT AS total_calls,
           fsum(cpu_time) AS total_cpu
    FROM {grid_sql.BACKFILLED_HISTORY} GROUP BY ALL"""


def ordered_measurement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all measurements to CSV, sorted by instrument and date, and assign row numbers in that order."""
    return history.export_sorted(
        spark, measurements(spark, data_dir), get_shared_dir(spark)
    ).rows


ORDERED_MEASUREMENT_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY sec_id, eod_date, phase, num_calls, cpu_time) AS row_no, *
    FROM {grid_sql.ALL_MEASUREMENTS}"""


def load_instrument_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded instrument CSV files into one typed table, rejecting files without a date column."""
    files = read_table(spark, data_dir, "csv_uploads")
    return loading.load_uploads(
        spark, files, uploads.INSTRUMENT_UPLOAD, get_shared_dir(spark)
    ).rows


LOAD_INSTRUMENT_CSV_SQL = f"""
    SELECT file_path, eod_date, {text_sql.field_sql("phase")} AS phase, {text_sql.field_sql("secId")} AS sec_id,
           {text_sql.integer_field_sql("num_calls")} AS num_calls, {text_sql.decimal_field_sql("cpu_time")} AS cpu_time,
           dayname(eod_date) AS day_of_week
    FROM {_DATED_RECORDS} WHERE file_name = 'instrument_data.csv'"""


def load_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded batch summary CSV files into one typed table, rejecting files without a date column."""
    files = read_table(spark, data_dir, "csv_uploads")
    return loading.load_uploads(
        spark, files, uploads.BATCH_UPLOAD, get_shared_dir(spark)
    ).rows


LOAD_BATCH_CSV_SQL = f"""
    SELECT file_path, eod_date, {text_sql.field_sql("phase")} AS phase,
           {text_sql.integer_field_sql("total_grid_calls")} AS total_grid_calls,
           {text_sql.decimal_field_sql("cpu_time_seconds")} AS cpu_time_seconds, {text_sql.integer_field_sql("cnt")} AS cnt,
           dayname(eod_date) AS day_of_week
    FROM {_DATED_RECORDS} WHERE file_name = 'batch_summary.csv'"""


def check_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload has a supported date column, and count its missing and unparseable dates."""
    return uploads.check_dates(spread(read_table(spark, data_dir, "csv_uploads")))


CHECK_CSV_UPLOADS_SQL = f"""
    SELECT file_path,
           CASE WHEN list_contains(header, 'eodDate') THEN 'eodDate'
                WHEN list_contains(header, 'date') THEN 'date' END AS date_column,
           date_column IS NOT NULL AS accepted, len(records) AS record_count,
           if(accepted, coalesce(missing, 0), NULL) AS missing_dates, if(accepted, coalesce(bad, 0), NULL) AS bad_dates
    FROM {text_sql.csv_files_sql("csv_uploads")} LEFT JOIN (
        SELECT file_path, count(*) FILTER ({_DATE_TEXT} IS NULL) AS missing,
               count(*) FILTER ({_DATE_TEXT} IS NOT NULL AND eod_date IS NULL) AS bad
        FROM {_DATED_RECORDS} GROUP BY file_path) USING (file_path)"""


# Business date column names used in the desks' uploads, in order of precedence.
_UPLOAD_DATE_COLUMNS = ["eodDate", "cob", "EODDATE", "Date"]


def upload_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect batch anomalies and slow trades in uploads, scoring each file independently."""
    files = read_table(spark, data_dir, "csv_uploads")
    return detection.screen_uploads(
        spark, files, get_shared_dir(spark), date_columns=_UPLOAD_DATE_COLUMNS
    ).rows


def _first_present_field_sql(names: list[str]) -> str:
    when_clauses = " ".join(
        f"WHEN list_contains(header, '{name}') THEN {text_sql.field_sql(name)}"
        for name in names
    )
    return f"(CASE {when_clauses} END)"


# Prefix each phase with its file path and a newline so that files are scored independently.
_PER_FILE_RECORDS = f"""(
    SELECT *, {text_sql.day(_first_present_field_sql([*_UPLOAD_DATE_COLUMNS, "date"]))} AS eod_date,
           {text_sql.field_sql("phase")} AS own_phase, file_path || chr(10) || own_phase AS phase
    FROM {text_sql.csv_records_sql("csv_uploads")} WHERE list_has_any(header, {[*_UPLOAD_DATE_COLUMNS, "date"]}))"""
_PER_FILE_BATCHES = f"""(
    SELECT file_path, eod_date, own_phase, phase, {text_sql.integer_field_sql("total_grid_calls")} AS total_grid_calls,
           {text_sql.decimal_field_sql("cpu_time_seconds")} AS cpu_time_seconds, {text_sql.integer_field_sql("cnt")} AS cnt
    FROM {_PER_FILE_RECORDS} WHERE file_name = 'batch_summary.csv')"""
_PER_FILE_MEASUREMENTS = f"""(
    SELECT file_path, eod_date, own_phase, phase, {text_sql.field_sql("secId")} AS sec_id,
           {_first_present_field_sql(["secId", "trade_id"])} AS point_label,
           {text_sql.integer_field_sql("num_calls")} AS num_calls, {text_sql.decimal_field_sql("cpu_time")} AS cpu_time
    FROM {_PER_FILE_RECORDS} WHERE file_name = 'instrument_data.csv' AND eod_date IS NOT NULL AND phase IS NOT NULL)"""

UPLOAD_DETECTION_SQL = f"""
    SELECT file_path, 'instrument' AS kind, eod_date, own_phase AS phase, point_label, num_calls, cpu_time, slow_score
    FROM {grid_sql.scored_measurements_sql(_PER_FILE_MEASUREMENTS, "file_path, sec_id")} WHERE slow_trade
    UNION ALL
    SELECT file_path, 'batch', eod_date, own_phase, own_phase, total_grid_calls, cpu_time_seconds, NULL
    FROM {grid_sql.scored_batches_sql(_PER_FILE_BATCHES)} WHERE batch_anomaly"""
