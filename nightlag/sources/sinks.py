"""CSV and text writers. None of them overwrites an existing directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from nightlag.operators.skew import Groups
from nightlag.session import get_shuffle_partitions
from nightlag.sources import filesystem, folders
from nightlag.sources.scratch import MaterializedTable, write_table

_log = logging.getLogger(__name__)

# Preserve whitespace, distinguish empty strings from nulls, and escape quotes by doubling them.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def write_text_files(lines_df: DataFrame, path: str) -> None:
    """Write text files in parallel from rows of ``folder``, ``file_name``, ``line_order`` and ``line``.

    Each file is written to ``folder=<folder>/file_name=<file_name>/part-*.txt``, which ``files.read_files`` maps
    back to its original folder and name. A file has a single part unless it is too large for one task, in which
    case reading the parts in name order preserves line order.
    """
    spark = lines_df.sparkSession
    file_keys = ["folder", "file_name"]
    is_oversized = Groups.measure(lines_df, file_keys).heavy
    range_keys = (
        file_keys
        if is_oversized is None
        else [*file_keys, when(is_oversized, col("line_order"))]
    )
    sorted_df = lines_df.repartitionByRange(
        get_shuffle_partitions(spark), *range_keys
    ).sortWithinPartitions(*file_keys, "line_order")
    location = filesystem.qualify_path(spark, path)
    if location.startswith("file:"):
        _write_to_mounted_fs(
            sorted_df.select(*file_keys, col("line").cast("binary")), location
        )
    else:
        sorted_df.select(*file_keys, "line").write.partitionBy(*file_keys).text(path)


def _write_to_mounted_fs(lines_df: DataFrame, location: str) -> None:
    """Write files directly from tasks to a mounted file system, then commit them with a single rename.

    On such file systems, Spark's built-in writer forks a process to chmod every file, checksum and directory
    unless Hadoop's native library is installed, and the driver then moves the directories one at a time.
    """
    spark = lines_df.sparkSession
    if filesystem.exists(spark, location):
        raise FileExistsError(f"{location} already exists")
    with filesystem.temporary_folder(spark, location.rpartition("/")[0]) as staging_dir:
        _, temp_dir = folders.split_location(f"{staging_dir}/_temporary")
        write_partition = partial(
            folders.write_lines, root=f"{temp_dir}/files", drafts=f"{temp_dir}/drafts"
        )
        lines_df.mapInArrow(write_partition, "files long").collect()
        filesystem.publish_text(spark, f"{staging_dir}/_temporary/files/_SUCCESS", "")
        filesystem.publish_folder(spark, f"{staging_dir}/_temporary/files", location)


def report_invalid_rows(rows: DataFrame, path: str, description: str) -> int:
    """Write invalid rows to a Parquet side output, log a warning if there are any, and return their count."""
    return warn_invalid_rows(write_table(rows, path), description)


def warn_invalid_rows(invalid_rows: MaterializedTable, description: str) -> int:
    """Log the count and location of invalid rows, if there are any, and return the count."""
    if invalid_rows.count:
        _log.warning(
            "%d %s; see %s", invalid_rows.count, description, invalid_rows.path
        )
    return invalid_rows.count
