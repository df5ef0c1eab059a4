"""Exactly-once application of streaming micro-batches to stored tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from nightlag.sources import filesystem
from nightlag.sources.files import FolderStream, scan_file_metadata, with_file_contents
from nightlag.sources.scratch import pin, short_lived_pins
from nightlag.sources.store import Transaction, TableStore, Table

# A rewritten file is treated as a new file.
_FILE_VERSION_SCHEMA = "file_path string, modified_at timestamp_ntz, size bigint"


@dataclass(frozen=True)
class Upkeep:
    """A streaming pipeline that incrementally maintains a ``result`` table.

    ``prepare`` transforms the stream, and ``apply`` writes one prepared micro-batch to the tables.
    The batch ID is committed together with the batch's changes, so a batch that Spark replays after a
    restart is a no-op. For a folder of raw files, the ingested files are tracked instead.
    The tables are valid only for the ``parameters`` they were created with.
    """

    result: Table
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Transaction, DataFrame], None]
    parameters: str = ""

    def start(
        self, stream: DataFrame | FolderStream, location: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggered at an interval such as ``"5 minutes"`` or else with ``availableNow``."""
        is_folder_stream = isinstance(stream, FolderStream)
        stream_df = stream.ticks() if is_folder_stream else self.prepare(stream)
        store = TableStore(stream_df.sparkSession, location)
        name = self.result.name
        checkpoint_root = f"{store.location}/_streams/{self.result.name}"
        if state := store.current().notes.get(name):
            if state["parameters"] != self.parameters:
                raise ValueError(
                    f"{name} is kept with {state['parameters']}; other parameters need a new location"
                )
            filesystem.require_exists(
                store.spark,
                checkpoint_root,
                "the record of which input the tables hold is",
            )

        process_batch = (
            partial(self._take_new_files, stream, store)
            if is_folder_stream
            else partial(self._take_batch, store)
        )
        # The tick source needs its own checkpoint directory because it cannot read offsets from other source types.
        checkpoint = f"{checkpoint_root}/ticks" if is_folder_stream else checkpoint_root
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint
        )
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.foreachBatch(process_batch).start()

    def catch_up(self, stream: DataFrame | FolderStream, location: str) -> DataFrame:
        """Process all available input and return the result table."""
        self.start(stream, location).awaitTermination()
        return self.read(
            stream.spark if isinstance(stream, FolderStream) else stream.sparkSession,
            location,
        )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Return the result table as of the last committed micro-batch."""
        return TableStore(spark, location).read(self.result)

    def _take_batch(
        self, store: TableStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        if batch_id <= store.current().notes.get(self.result.name, {}).get(
            "last_batch", -1
        ):
            # Consume the replayed batch anyway: stateful operators commit state only when their output is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_pins(store.spark), store.change() as txn:
            self._apply_and_note(txn, batch_df, batch_id)

    def _take_new_files(
        self, stream: FolderStream, store: TableStore, tick_df: DataFrame, batch_id: int
    ) -> None:
        """List the folder and read only the files that have not been ingested yet."""
        files_table = Table(f"{self.result.name}_files", _FILE_VERSION_SCHEMA)
        with short_lived_pins(store.spark):
            seen_df = store.read(files_table)
            new_files = pin(
                scan_file_metadata(store.spark, stream.folder).join(
                    seen_df, seen_df.columns, "left_anti"
                )
            )
            total_bytes = (
                new_files.rows.agg(F.sum("size")).first()[0]
                if stream.max_bytes
                else None
            )
            num_chunks = min(
                new_files.count,
                math.ceil(total_bytes / stream.max_bytes) if total_bytes else 1,
            )
            for chunk_id in range(num_chunks):
                chunk_df = new_files.rows.filter(
                    pmod(xxhash64("file_path"), lit(num_chunks)) == chunk_id
                )
                with store.change() as txn:
                    txn.append(files_table, chunk_df)
                    self._apply_and_note(
                        txn, self.prepare(with_file_contents(chunk_df)), batch_id
                    )

    def _apply_and_note(
        self, txn: Transaction, batch_df: DataFrame, batch_id: int
    ) -> None:
        self.apply(txn, batch_df)
        txn.notes[self.result.name] = {
            "last_batch": batch_id,
            "parameters": self.parameters,
        }
