"""Versioned Parquet tables with atomic multi-table commits, so an interrupted job can be safely rerun.

A transaction writes new Parquet directories and then commits a small manifest, ``_versions/<number>.json``,
that lists the directories of every table. Readers use the latest manifest and never see a partial commit.
Data is never modified in place or deleted.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from nightlag.session import get_max_group_rows
from nightlag.sources import filesystem
from nightlag.sources.scratch import MaterializedTable, write_table
from nightlag.sources.tables import conform_to_schema, empty_table

# Each upsert adds a delta layer on top of the base layer. Above this many layers, the deltas are compacted.
MAX_LAYERS = 8

# Each append adds a directory. This many are compacted into one, which is excluded from later append compactions.
APPENDS_PER_FOLDER = 64

# Partitioned tables use the layout ``write=<name>/part=<number>``, so Spark can read any set of writes in one scan.
_WRITE, _PART = "write", "part"

Layer = dict[str, list[str]]


def partition_by_week(column: str) -> str:
    """Return a SQL expression that partitions by the week of a date or timestamp column."""
    return f"coalesce(unix_date(date({column})) div 7, 0)"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table. An upsert replaces all rows with matching ``keys``.

    ``partitioning`` is a SQL expression that derives a low-cardinality integer from the keys. Each partition
    is stored in its own directories, so small updates benefit from partition pruning.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partitioning: str | None = None

    def with_extra(self, columns_ddl: str) -> "Table":
        """Return a copy with extra columns to write. Readers using the original schema ignore them."""
        return replace(self, schema=f"{self.schema}, {columns_ddl}")


class Snapshot:
    """A point-in-time view of the tables in a store.

    A table is a list of layers, oldest first. Each layer lists its data directories under ``rows`` and, under
    ``replaces``, the directories containing the keys whose older rows it supersedes.

    ``notes`` holds metadata that is committed together with the data, such as a stream's offset.
    """

    def __init__(self, spark: SparkSession, location: str, listing: dict[str, Any]):
        self.spark = spark
        self.location = location
        self.number: int = listing["number"]
        self.notes: dict[str, Any] = listing["notes"]
        self.layers: dict[str, list[Layer]] = listing["layers"]

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.layers

    def stamp(self, table: Table) -> str:
        """Return a version token that changes whenever the table is modified."""
        return self.layers[table.name][-1]["rows"][-1] if self.holds(table) else ""

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions that ``near`` maps to. A missing table reads as empty."""
        layers = self.layers.get(table.name)
        if not layers:
            return empty_table(self.spark, table.schema)
        if near is None or not table.partitioning:
            return self._live_rows(table, layers)
        parts = [
            row[0] for row in near.selectExpr(table.partitioning).distinct().collect()
        ]
        return self._live_rows(table, layers, parts)

    def _live_rows(
        self, table: Table, layers: list[Layer], parts: Sequence[int] | None = None
    ) -> DataFrame:
        if len(layers) == 1:
            return self._scan(table, layers[0]["rows"], parts)
        rows_df = self._stack(table, layers, "rows", parts)
        keys_df = self._stack(table, layers, "replaces", parts)
        tombstones_df = keys_df.groupBy(struct(*table.keys).alias("_key")).agg(
            F.max("_layer").alias("_last")
        )
        is_superseded = (struct(*table.keys) == col("_key")) & (
            col("_layer") < col("_last")
        )
        return rows_df.join(tombstones_df, is_superseded, "left_anti").drop("_layer")

    def _stack(
        self,
        table: Table,
        layers: list[Layer],
        kind: str,
        parts: Sequence[int] | None = None,
    ) -> DataFrame:
        scans = [
            self._scan(table, layer[kind], parts).withColumn("_layer", lit(layer_index))
            for layer_index, layer in enumerate(layers)
            if layer[kind]
        ]
        return reduce(DataFrame.unionByName, scans)

    def _scan(
        self, table: Table, folders: list[str], parts: Sequence[int] | None = None
    ) -> DataFrame:
        partitioned_dirs = [
            folder for folder in folders if folder.startswith(f"{table.name}/{_WRITE}=")
        ]
        scans = []
        if partitioned_dirs:
            reader = self.spark.read.schema(f"{table.schema}, {_PART} bigint")
            reader = reader.option("basePath", f"{self.location}/{table.name}")
            df = reader.parquet(
                *(f"{self.location}/{folder}" for folder in partitioned_dirs)
            )
            scans.append(
                (df if parts is None else df.filter(col(_PART).isin(parts))).drop(
                    _WRITE, _PART
                )
            )
        if unpartitioned_dirs := [
            folder for folder in folders if folder not in partitioned_dirs
        ]:
            paths = (
                folder if ":/" in folder else f"{self.location}/{folder}"
                for folder in unpartitioned_dirs
            )
            df = self.spark.read.schema(table.schema).parquet(*paths)
            scans.append(
                df if parts is None else df.filter(expr(table.partitioning).isin(parts))
            )
        return reduce(DataFrame.unionByName, scans)


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Reads within the transaction see its own writes."""

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a new table. The data is referenced in place and must not change."""
        if self.holds(table):
            raise FileExistsError(f"{self.location} has a table {table.name} already")
        filesystem.require_exists(self.spark, path, "Parquet table")
        self.layers[table.name] = [_layer([filesystem.qualify_path(self.spark, path)])]

    def append(self, table: Table, rows: DataFrame) -> MaterializedTable:
        """Append rows by column name, filling missing columns with null and creating the table if needed."""
        data_dir, written = self._write(table, rows)
        if self.holds(table) and not written.count:
            return written
        data_dirs = self.layers.setdefault(table.name, [_layer([])])[-1]["rows"]
        data_dirs.append(data_dir)
        recent_dirs = data_dirs[1:][-APPENDS_PER_FOLDER:]
        if len(recent_dirs) == APPENDS_PER_FOLDER and not any(
            "_gathered_" in name for name in recent_dirs
        ):
            data_dirs[-APPENDS_PER_FOLDER:] = [
                self._write(table, self._scan(table, recent_dirs), "gathered")[0]
            ]
        return written

    def replace(self, table: Table, rows: DataFrame) -> MaterializedTable:
        """Overwrite the table with the given rows."""
        data_dir, written = self._write(table, rows)
        self.layers[table.name] = [_layer([data_dir])]
        return written

    def upsert(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> MaterializedTable:
        """Upsert rows by key, writing only the changes as a delta layer.

        ``keys`` defaults to the keys in ``rows``. A key in ``keys`` with no matching new rows is deleted.
        """
        if not self.holds(table):
            return self.replace(table, rows)
        data_dir, written = self._write(table, rows)
        keys_dir, replaced_keys = data_dir, written
        if keys is not None:
            keys_dir, replaced_keys = self._write(
                table, keys.select(*table.keys).distinct(), "keys"
            )
        if replaced_keys.count or written.count:
            self.layers[table.name].append(_layer([data_dir], [keys_dir]))
        if len(self.layers[table.name]) > MAX_LAYERS:
            self._merge_layers(table)
        return written

    def _merge_layers(self, table: Table) -> None:
        """Compact the delta layers into one. The base layer is rewritten only when much of it may be stale."""
        base, *deltas = self.layers[table.name]
        keys_df = self._stack(table, deltas, "replaces").select(*table.keys).distinct()
        keys_dir, _ = self._write(table, keys_df, "keys")
        data_dir, merged = self._write(table, self._live_rows(table, deltas))
        self.layers[table.name] = [base, _layer([data_dir], [keys_dir])]
        if (
            merged.count > get_max_group_rows(self.spark)
            and 2 * merged.count > self._scan(table, base["rows"]).count()
        ):
            self.replace(table, self.read(table))

    def _write(
        self, table: Table, rows: DataFrame, kind: str = "rows"
    ) -> tuple[str, MaterializedTable]:
        prefix = f"v{self.number:08d}_{kind}"
        rows = conform_to_schema(rows, table.schema)
        if not table.partitioning:
            output_dir = filesystem.generate_folder_path(table.name, prefix)
            return output_dir, write_table(rows, f"{self.location}/{output_dir}")
        output_dir = filesystem.generate_folder_path(table.name, f"{_WRITE}={prefix}")
        rebalanced_df = rows.withColumn(_PART, expr(table.partitioning)).hint(
            "rebalance", _PART
        )
        written = write_table(
            rebalanced_df, f"{self.location}/{output_dir}", partitioned_by=[_PART]
        )
        return output_dir, replace(written, rows=written.rows.drop(_PART))


def _layer(rows: list[str], replaces: list[str] | None = None) -> Layer:
    return {"rows": rows, "replaces": replaces or []}


class TableStore:
    """Versioned tables under one location. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("a table location is required")
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._newest_seen = 0

    def current(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self.spark, self.location, self._newest_listing())

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.current().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a multi-table transaction and commit it atomically if the block exits without an error."""
        manifest = self._newest_listing()
        manifest["number"] += 1
        yield Transaction(self.spark, self.location, manifest)
        filesystem.publish_text(
            self.spark,
            self._listing_path(manifest["number"]),
            json.dumps(manifest, indent=1),
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List table directories not referenced by the latest version, including a running job's uncommitted writes."""
        layers = self.current().layers.get(table.name, [])
        live_dirs = {
            folder for layer in layers for folder in layer["rows"] + layer["replaces"]
        }
        names = filesystem.list_folder(self.spark, f"{self.location}/{table.name}")
        return [
            f"{self.location}/{table.name}/{name}"
            for name in names
            if f"{table.name}/{name}" not in live_dirs
        ]

    def _listing_path(self, number: int) -> str:
        return f"{self.location}/_versions/{number:08d}.json"

    def _newest_listing(self) -> dict[str, Any]:
        if not self._newest_seen:
            names = filesystem.list_folder(self.spark, f"{self.location}/_versions")
            versions = (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            self._newest_seen = max(versions, default=0)
        while filesystem.exists(self.spark, self._listing_path(self._newest_seen + 1)):
            self._newest_seen += 1
        if not self._newest_seen:
            return {"number": 0, "notes": {}, "layers": {}}
        return json.loads(
            filesystem.read_text(self.spark, self._listing_path(self._newest_seen))
        )
