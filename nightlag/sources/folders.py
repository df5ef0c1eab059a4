"""Executor-side helpers for listing and reading raw files with PyArrow, and for writing many small files.

Spark's built-in file sources are unsuitable here: they skip empty files and names that start
with ``_`` or ``.``, and they hold the entire listing on the driver.
"""

import os
import re
import sys
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An entry is either a file (its logical path and physical part paths) or a directory still to be listed.
FILE_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "parts": pa.list_(pa.string()),
        "modified_millis": pa.int64(),
        "size": pa.int64(),
    }
)

# The partition directory where ``sinks.write_text_files`` writes the part files of ``<folder>/<file_name>``.
_PARTITION_PATH_PATTERN = re.compile(r"(?s)(.*)/folder=([^/]*)/file_name=([^/]*)")

# Spark and Hadoop success markers, checksums and in-progress writes.
_IGNORED_FILE_PATTERN = re.compile(r"(?s)_SUCCESS|_temporary|\..*\.crc|.*\._COPYING_")

# Characters Spark escapes in partition directory names, and its placeholder for null or empty partition values.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ENTRY_BATCH_SIZE = 10_000


def split_location(location: str) -> tuple[str, str]:
    """Split a qualified Hadoop path into a file system URI and the path within that file system."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", location
    ).groups()
    return (
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority or ''}/",
        path.rstrip("/"),
    )


def _get_filesystem(address: str) -> fs.FileSystem:
    arrow_fs, bucket = fs.FileSystem.from_uri(address)
    return fs.SubTreeFileSystem(bucket or "/", arrow_fs)


def walk(address: str, path: str, levels: int = -1) -> Iterator[tuple]:
    """Recursively yield the file entries at a path. Directories at depth ``levels`` are yielded unexpanded."""
    arrow_fs = _get_filesystem(address)

    def visit(info: fs.FileInfo, levels: int) -> Iterator[tuple]:
        if info.is_file:
            yield _build_entry(f"/{info.path}", [info])
        elif not levels:
            yield f"/{info.path}", None, None, None
        else:
            listing = arrow_fs.get_file_info(
                fs.FileSelector(info.path, allow_not_found=True)
            )
            children = [
                child
                for child in listing
                if not _IGNORED_FILE_PATTERN.fullmatch(child.base_name)
            ]
            if match := _PARTITION_PATH_PATTERN.fullmatch(f"/{info.path}"):
                yield from _iter_partition_entries(
                    f"{match[1]}/{unquote(match[2])}/{unquote(match[3])}", children
                )
            else:
                for child in children:
                    yield from visit(child, levels - 1)

    return visit(arrow_fs.get_file_info(path.lstrip("/")), levels)


def _build_entry(path: str, parts: list[fs.FileInfo]) -> tuple:
    modified_millis = max(part.mtime_ns for part in parts) // 1_000_000
    return (
        path,
        [part.path for part in parts],
        modified_millis,
        sum(part.size for part in parts),
    )


def _iter_partition_entries(path: str, parts: list[fs.FileInfo]) -> Iterator[tuple]:
    """Yield one entry per part file, as each fills a task. JSON must be parsed whole, so its parts share one entry."""
    parts = sorted(parts, key=lambda part: part.path)
    groups = [parts] if parts and path.endswith(".json") else [[part] for part in parts]
    for part_number, group in enumerate(groups, start=1):
        yield _build_entry(
            path if part_number == 1 else f"{path}//{part_number}", group
        )


def list_folders(
    batches: Iterator[pa.RecordBatch], address: str, levels: int
) -> Iterator[pa.RecordBatch]:
    """Expand directory entries into their contents, passing file entries through unchanged."""
    for batch in batches:
        yield batch.filter(batch["parts"].is_valid())
        folders = batch.filter(batch["parts"].is_null())["path"].to_pylist()
        entries = (
            dict(zip(FILE_ENTRY_SCHEMA.names, entry))
            for folder in folders
            for entry in walk(address, folder, levels)
        )
        while chunk := list(islice(entries, _ENTRY_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def read_bytes(addresses: pa.Array, files: pa.Array) -> pa.Array:
    """Read and concatenate each file's parts, given its file system URI and list of part paths."""
    filesystems = {
        address: _get_filesystem(address) for address in addresses.unique().to_pylist()
    }

    def read_parts(address: str, parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            with filesystems[address].open_input_stream(
                part, compression=None
            ) as stream:
                yield stream.readall()

    return pa.array(
        map(b"".join, map(read_parts, addresses.to_pylist(), files.to_pylist())),
        pa.binary(),
    )


def write_lines(
    batches: Iterator[pa.RecordBatch], root: str, drafts: str
) -> Iterator[pa.RecordBatch]:
    """Write a task's sorted (folder, file name, line) rows as one part per file, and yield the file count.

    Each part is staged in ``drafts`` until complete and named after the task's partition ID, so retries are idempotent.
    """
    task_context, file_count = TaskContext.get(), 0
    temp_path = f"{drafts}/{task_context.taskAttemptId()}/part"
    os.makedirs(os.path.dirname(temp_path))
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for file_count, ((folder, name), lines) in enumerate(
        groupby(rows, itemgetter(0, 1)), start=1
    ):
        with open(temp_path, "wb") as part_file:
            part_file.writelines((line or b"") + b"\n" for _, _, line in lines)
        partition_dir = f"{root}/folder={_escape_partition_value(folder)}/file_name={_escape_partition_value(name)}"
        os.makedirs(partition_dir, exist_ok=True)
        os.replace(
            temp_path, f"{partition_dir}/part-{task_context.partitionId():05d}.txt"
        )
    yield pa.record_batch({"files": [file_count]})


def _escape_partition_value(value: str | None) -> str:
    return (
        _ESCAPE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else _HIVE_DEFAULT_PARTITION
    )
