"""Jobs that parse raw files into typed tables. Each accepts a file table or a directory path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightlag.jobs import JobResult
from nightlag.plans import flow_files, run_logs, run_reports, uploads
from nightlag.session import run_concurrently
from nightlag.sources import filesystem
from nightlag.sources.csv import DATE_COLUMNS
from nightlag.sources.files import (
    Files,
    list_files,
    read_files,
    spread,
    with_file_contents,
)
from nightlag.sources.scratch import pin
from nightlag.sources.sinks import report_invalid_rows, write_csv


def load_uploads(
    spark: SparkSession,
    files: Files,
    file_name: str,
    output: str,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> JobResult:
    """Load uploads of one kind and report those without a date column in ``rejected_files``."""
    if file_name not in uploads.LAYOUTS:
        raise ValueError(
            f"uploads are called {' or '.join(uploads.LAYOUTS)}, not {file_name}"
        )
    output_dir = filesystem.generate_folder_path(output, "uploads")
    files_df = read_files(spark, files)
    rejected_files = uploads.find_rejected_uploads(files_df, [file_name], date_columns)
    report_invalid_rows(
        rejected_files, f"{output_dir}/rejected_files", "uploads are rejected"
    )
    return JobResult(
        uploads.records(spread(files_df), file_name, date_columns), output_dir
    )


def load_dependency_maps(spark: SparkSession, files: Files, output: str) -> JobResult:
    """Load edges from ``.json`` dependency maps and report invalid files in ``unreadable_files``."""
    output_dir = filesystem.generate_folder_path(output, "dependency_maps")
    files_df = with_file_contents(list_files_with_extension(spark, files, ".json"))
    report_invalid_rows(
        flow_files.find_invalid_json_files(files_df),
        f"{output_dir}/unreadable_files",
        "dependency maps are unreadable",
    )
    return JobResult(flow_files.parse_json_edges(files_df), output_dir)


def load_dependency_lists(spark: SparkSession, files: Files, output: str) -> JobResult:
    """Load job lists and edge lists from crawls and quarantine malformed lines in ``lines_set_aside``."""
    output_dir = filesystem.generate_folder_path(output, "dependency_lists")
    files_df = read_files(spark, files)
    report_invalid_rows(
        flow_files.find_malformed_list_lines(files_df),
        f"{output_dir}/lines_set_aside",
        "list lines are set aside",
    )
    return JobResult(
        flow_files.parse_dependency_lists(files_df).drop("folder"), output_dir
    )


def load_parent_maps(spark: SparkSession, files: Files, output: str) -> JobResult:
    """Load parent maps from crawls and quarantine malformed lines in ``lines_set_aside``."""
    output_dir = filesystem.generate_folder_path(output, "parent_maps")
    files_df = read_files(spark, files)
    report_invalid_rows(
        flow_files.find_malformed_map_lines(files_df),
        f"{output_dir}/lines_set_aside",
        "map lines are set aside",
    )
    return JobResult(flow_files.parse_parent_maps(files_df), output_dir)


def load_run_files(spark: SparkSession, files: Files) -> DataFrame:
    """Load runs from ``.csv`` files, which may have different schemas."""
    return flow_files.parse_csv_runs(
        spread(with_file_contents(list_files_with_extension(spark, files, ".csv")))
    )


def load_logs(spark: SparkSession, files: Files | None) -> DataFrame:
    """Load one row per log file. A missing directory is treated as empty."""
    return flow_files.logs(read_files(spark, files, optional=True))


def split_logs(spark: SparkSession, files: Files) -> DataFrame:
    """Split log files into one row per run, each containing that run's section of the log."""
    return run_logs.parse_run_logs(spread(read_files(spark, files)))


def parse_finished_runs(spark: SparkSession, files: Files, output: str) -> JobResult:
    """Write finished runs from detailed reports to CSV and report the files that contain none."""
    entries = run_reports.parse_paired_entries(spread(read_files(spark, files)))
    return _write_runs(
        entries,
        run_reports.RUN_COLUMNS,
        filesystem.generate_folder_path(output, "parsed_runs"),
    )


def parse_all_runs(spark: SparkSession, files: Files, output: str) -> JobResult:
    """Write all runs from detailed reports, finished or not, to CSV with their IDs and wait times."""
    entries = run_reports.parse_block_entries(spread(read_files(spark, files)))
    return _write_runs(
        entries,
        run_reports.EXTENDED_COLUMNS,
        filesystem.generate_folder_path(output, "extended_runs"),
    )


def report_empty_reports(entries: DataFrame, output_dir: str) -> int:
    """Record reports with no parsed runs in ``<output_dir>/unparsed_reports``."""
    empty_reports = run_reports.find_reports_without_runs(entries)
    return report_invalid_rows(
        empty_reports, f"{output_dir}/unparsed_reports", "run reports yield no run"
    )


def list_files_with_extension(
    spark: SparkSession, files: Files, extension: str
) -> DataFrame:
    """List the files whose names end with ``extension``."""
    return list_files(spark, files).filter(col("file_name").endswith(extension))


def _write_runs(entries: DataFrame, columns: list[str], output_dir: str) -> JobResult:
    materialised_entries = pin(entries).rows
    runs = run_reports.runs(materialised_entries)
    run_concurrently(
        materialised_entries.sparkSession,
        lambda: write_csv(runs.select(*columns), f"{output_dir}/runs"),
        lambda: report_empty_reports(materialised_entries, output_dir),
    )
    return JobResult(runs.select("file_path", "run_no", *columns), output_dir)
