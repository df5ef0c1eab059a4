"""Read directories of text files as *file tables*: one row per file, with its name, modification time and contents."""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    least,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    substring,
    substring_index,
    timestamp_millis,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightlag.functions.text import extract_before_suffix
from nightlag.sources import filesystem, folders
from nightlag.sources.scratch import pin
from nightlag.sources.tables import FILES_SCHEMA, empty_table

# A file table, or the path of a file or directory to read as one.
Files = DataFrame | str

# Target bytes per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPENING_BYTES = 64_000_000, 16_000


def read_files(
    spark: SparkSession, source: Files | None, *, optional: bool = False
) -> DataFrame:
    """Recursively read a path into a file table. An existing file table is returned unchanged.

    All files are included regardless of name, size or age, except Spark and Hadoop marker and checksum files.
    A missing path raises ``FileNotFoundError``, or returns an empty table if ``optional`` is set. An unreadable
    file fails the job. Invalid UTF-8 bytes are replaced with U+FFFD.

    A line-oriented file that ``sinks.write_text_files`` split into parts is returned as one row per part, with
    ``//2``, ``//3`` and so on appended to the ``file_path`` of every part after the first.
    """
    return with_file_contents(list_files(spark, source, optional=optional))


def list_files(
    spark: SparkSession, source: Files | None, *, optional: bool = False
) -> DataFrame:
    """List files like ``read_files``, without opening them. Filter the result, then call ``with_file_contents``."""
    if isinstance(source, DataFrame):
        return source
    if optional and not (source and filesystem.exists(spark, str(source))):
        return empty_table(spark, FILES_SCHEMA)
    path = str(source or "")
    filesystem.require_exists(spark, path, "input file or folder")
    return pin(scan_file_metadata(spark, path)).rows


def scan_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """List file names, modification times and sizes under a path, parallelizing over the top directory levels."""
    fs_uri, root = folders.split_location(filesystem.qualify_path(spark, path))
    schema = from_arrow_schema(folders.FILE_ENTRY_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist([{"path": root}], folders.FILE_ENTRY_SCHEMA)
    )
    for _ in range(2):
        list_children = partial(folders.list_folders, address=fs_uri, levels=1)
        entries_df = entries_df.mapInArrow(list_children, schema).repartition(
            parallelism, "path"
        )
    entries_df = entries_df.mapInArrow(
        partial(folders.list_folders, address=fs_uri, levels=-1), schema
    )

    full_path = col("path")
    path_without_part = substring_index(full_path, "//", 1)
    folder_and_name = substring_index(path_without_part, "/", -2)
    prefix_length = least(
        lit(len(root) + 1), length(path_without_part) - length(folder_and_name)
    )
    return entries_df.select(
        substring(full_path, prefix_length + 1, length(full_path)).alias("file_path"),
        substring_index(folder_and_name, "/", 1).alias("folder"),
        substring_index(path_without_part, "/", -1).alias("file_name"),
        timestamp_millis("modified_millis").cast("timestamp_ntz").alias("modified_at"),
        "size",
        lit(fs_uri).alias("address"),
        "parts",
    )


def with_file_contents(files_df: DataFrame) -> DataFrame:
    """Add a ``body`` column to a file listing. Files are opened only if that column is used."""
    if "body" in files_df.columns:
        return files_df
    estimated_bytes = files_df.agg(F.sum(col("size") + _OPENING_BYTES)).first()[0] or 0
    num_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_bytes / _TASK_BYTES),
    )
    body = make_valid_utf8(
        arrow_udf(folders.read_bytes, "binary")("address", "parts").cast("string")
    )
    return (
        files_df.repartition(num_tasks, "file_path")
        .withColumn("body", body)
        .drop("size", "address", "parts")
    )


def stream_files(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> "FolderStream":
    """Create a streaming source for a directory, optionally limited to about ``max_bytes`` per batch."""
    filesystem.require_exists(spark, folder, "input folder")
    return FolderStream(spark, filesystem.qualify_path(spark, folder), max_bytes)


@dataclass(frozen=True)
class FolderStream:
    """A streaming source that watches a directory for new files."""

    spark: SparkSession
    folder: str
    max_bytes: int | None = None

    def ticks(self) -> DataFrame:
        """Return a rate stream that emits one micro-batch per trigger, used to poll for new files."""
        return self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )


def filter_job_files(files_df: DataFrame, *suffixes: str) -> DataFrame:
    """Keep files named ``<job><suffix>`` and extract the job name into a ``job`` column."""
    has_suffix = lit(False)
    for suffix in suffixes:
        has_suffix = has_suffix | col("file_name").endswith(suffix)
    job = extract_before_suffix(col("file_name"), *suffixes)
    return (
        files_df.where(has_suffix).withColumn("job", job).where(col("job").isNotNull())
    )


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``line``. ``line_no`` is 1-based and counts blank lines."""
    lines_df = files_df.select(
        "*", posexplode(split("body", "\n")).alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", col("line_no") + 1).drop("body")


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition a file table if its scan has too few partitions to keep all cores busy.

    Text compresses well, so a few input splits can hold a lot of parsing work. Large tables already
    have enough splits and are not shuffled.
    """
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() > 2 * cores
        else files_df.repartition(cores, "file_path")
    )
