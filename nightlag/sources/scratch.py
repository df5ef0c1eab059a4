"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from nightlag.session import get_broadcast_threshold
from nightlag.sources import filesystem

# Parquet can compress many rows into very few bytes, so broadcasts are also limited by row count.
MAX_BROADCAST_ROWS = 2_000_000

_scoped_dir: ContextVar[str] = ContextVar("scoped_folder")


@dataclass(frozen=True)
class MaterializedTable:
    """A table of known size materialized as Parquet. ``rows`` is the DataFrame that reads it back."""

    rows: DataFrame
    path: str
    count: int
    marked: int = 0
    is_pin: bool = False

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table's row count and size on disk are within the broadcast limits."""
        spark = self.rows.sparkSession
        if self.count > MAX_BROADCAST_ROWS:
            return False
        return filesystem.get_size_in_bytes(
            spark, self.path
        ) <= get_broadcast_threshold(spark)


def write_table(
    rows: DataFrame,
    path: str,
    mark: Column | None = None,
    partitioned_by: Sequence[str] = (),
) -> MaterializedTable:
    """Write Parquet to a new directory, counting total rows and rows matching ``mark`` in the same pass."""
    observation = Observation()
    marked_count = count_if(lit(False) if mark is None else mark)
    observed_df = rows.observe(
        observation, F.count("*").alias("count"), marked_count.alias("marked")
    )
    observed_df.write.parquet(path, partitionBy=list(partitioned_by) or None)
    return MaterializedTable(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        path,
        **observation.get,
    )


def pin(rows: DataFrame, mark: Column | None = None) -> MaterializedTable:
    """Materialize a DataFrame and truncate its lineage, keeping the files until the application exits.

    Unlike a checkpoint, the written table gives the optimizer accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    temp_dir = _scoped_dir.get(None) or _get_app_temp_dir(spark, get_shared_dir(spark))
    return replace(
        write_table(rows, f"{temp_dir}/{uuid.uuid4().hex}", mark), is_pin=True
    )


def unpin(*tables: MaterializedTable) -> None:
    """Delete pinned tables that are no longer needed. Tables not created by ``pin`` are ignored."""
    for table in tables:
        if table.is_pin:
            filesystem.delete_temp_dir(table.rows.sparkSession, table.path)


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """Delete tables pinned within this context when it exits. Intended for long-running applications."""
    with filesystem.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        token = _scoped_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_dir.reset(token)


@lru_cache(maxsize=8)
def _get_app_temp_dir(spark: SparkSession, parent: str) -> str:
    return filesystem.create_temp_dir(spark, parent)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, truncating lineage but preserving partitions and the row order within them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Generate a unique path on shared storage for a job that has no output directory configured."""
    return filesystem.generate_folder_path(get_shared_dir(spark), label)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors see, which the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        filesystem.create_temp_dir(spark, Path(tempfile.gettempdir()).as_uri())
    )
    return sc.getCheckpointDir()
