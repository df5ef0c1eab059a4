"""Format critical paths and delays as human-readable text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, format_string, lit, when

from nightlag.plans.critical_paths import summarise_paths

REPORT_FOLDER_PREFIX = "analysis_"
REPORT_FILE = "report.txt"

_CYCLE_MESSAGE = "no critical path: the job is on or downstream of a dependency cycle"


def format_path_lines(paths: DataFrame) -> DataFrame:
    """Format one tab-separated line per target: its name, path duration in seconds and path."""
    path_summary = format_string("%.1f\t%s", "path_seconds", "path_text")
    return summarise_paths(paths).select(
        concat_ws("\t", "root_job", _text_or_cycle_message(path_summary)).alias("line")
    )


def format_report_lines(paths: DataFrame, attribution: DataFrame) -> DataFrame:
    """Format each target's path, total duration and jobs ranked by delay for ``sinks.write_text_files``."""
    header_text = format_string(
        "Path:  %s\nTotal: %.1f s\n\n     delay     latest   baseline  job",
        "path_text",
        "path_seconds",
    )
    headers = summarise_paths(paths).select(
        "root_job",
        lit(0).alias("line_order"),
        format_string(
            "Flow:  %s\n%s", "root_job", _text_or_cycle_message(header_text)
        ).alias("line"),
    )
    duration_columns = ["delay_seconds", "latest_duration", "baseline_duration"]
    job_line = format_string("%+10.1f %10.1f %10.1f  %s", *duration_columns, "job")
    return headers.union(
        attribution.select("root_job", "delay_rank", job_line)
    ).withColumns(
        {
            "folder": concat(lit(REPORT_FOLDER_PREFIX), "root_job"),
            "file_name": lit(REPORT_FILE),
        }
    )


def _text_or_cycle_message(text: Column) -> Column:
    return when(col("has_cycle"), _CYCLE_MESSAGE).otherwise(text)
