"""Split exported log files into one timestamped log per run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    length,
    posexplode,
    regexp_extract,
    size,
    split,
    substring,
    transform,
    when,
)

from nightlag.functions.times import parse_time
from nightlag.operators.ordered import descending, top_n_per_group
from nightlag.plans.flow_files import LOG_SUFFIX
from nightlag.sources.files import filter_job_files

_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_RUN_START_PATTERN = rf"(?s)\A.{{{_TIMESTAMP_LENGTH}}} INFO run ([0-9]+) opened\z"


def parse_run_logs(files: DataFrame) -> DataFrame:
    """Return the log text, warning and error counts, and first error for each job and ``run_date``.

    A run's log extends from its ``<time> INFO run <id> opened`` line to the next such line, excluding empty lines.
    Exports overlap, so runs are deduplicated by keeping the last section of the latest file. Files are split
    map-side, and only the sections left after each task's deduplication are shuffled.
    """
    lines, starts = col("lines"), col("starts")
    start_offsets = transform(
        lines,
        lambda line, offset: when(
            line.rlike(_RUN_START_PATTERN) & _has_timestamp(line), offset
        ),
    )

    def slice_section(start: Column, index: Column) -> Column:
        return F.slice(
            lines, start + 1, coalesce(get(starts, index + 1), size(lines)) - start
        )

    sections = (
        filter_job_files(files, LOG_SUFFIX)
        .withColumn("lines", array_remove(split("body", r"\r?(?:\n|\z)"), ""))
        .withColumn("starts", array_compact(start_offsets))
        .select(
            "job",
            "modified_at",
            "file_path",
            posexplode(transform(starts, slice_section)).alias("number", "lines"),
        )
        .withColumn("run_date", _parse_log_timestamp(lines[0]))
    )
    latest_first = descending("modified_at", "file_path", "number")
    latest_sections = top_n_per_group(
        sections, ["job", "run_date"], latest_first, 1, "place"
    )
    errors = _filter_by_log_level(lines, "ERROR")
    first_error = get(errors, 0)
    return latest_sections.select(
        "job",
        "run_date",
        regexp_extract(lines[0], _RUN_START_PATTERN, 1).alias("run_id"),
        size(_filter_by_log_level(lines, "WARN")).cast("bigint").alias("warn_lines"),
        size(errors).cast("bigint").alias("error_lines"),
        substring(
            first_error, _TIMESTAMP_LENGTH + len(" ERROR ") + 1, length(first_error)
        ).alias("first_error"),
        array_join(lines, "\n").alias("log_text"),
    )


def _parse_log_timestamp(line: Column) -> Column:
    return parse_time(substring(line, 1, _TIMESTAMP_LENGTH))


def _has_timestamp(line: Column) -> Column:
    return _parse_log_timestamp(line).isNotNull()


def _filter_by_log_level(lines: Column, level: str) -> Column:
    label = f" {level} "
    return F.filter(
        lines,
        lambda line: (substring(line, _TIMESTAMP_LENGTH + 1, len(label)) == label)
        & _has_timestamp(line),
    )
