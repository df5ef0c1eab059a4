"""Jobs that ingest scheduler exports into the stored edge, run and log tables.

Each job commits its changes atomically. If it is interrupted, the previous tables stay readable, and a
rerun neither loses nor duplicates rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nightlag.functions.numbers import stable_sum
from nightlag.jobs import JobResult
from nightlag.jobs.loading import list_files_with_extension
from nightlag.operators.skew import join_lookup
from nightlag.plans import definitions, dependencies, flow_files, run_reports
from nightlag.plans import runs as run_history
from nightlag.plans.runs import RUN_KEY
from nightlag.session import run_concurrently
from nightlag.sources import filesystem, tables
from nightlag.sources.files import (
    Files,
    list_files,
    read_files,
    spread,
    with_file_contents,
)
from nightlag.sources.scratch import pin
from nightlag.sources.sinks import report_invalid_rows, warn_invalid_rows
from nightlag.sources.store import (
    Transaction,
    TableStore,
    Table,
    Snapshot,
    partition_by_week,
)

EDGES = Table("job_dependencies", tables.EDGES_SCHEMA)
RUNS = Table(
    "job_runs",
    tables.REPORTED_RUNS_SCHEMA,
    tuple(RUN_KEY),
    partition_by_week("start_time"),
)
LOGS = Table("job_logs", tables.LOGS_SCHEMA)
RUNS_WITHOUT_START = Table("runs_without_start", tables.RUNS_SCHEMA)

# Tracks the files already ingested. A rewritten file is treated as a new file.
INGESTED_FILES = Table(
    "taken_files", "kind string, file_path string, modified_at timestamp_ntz"
)


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return the current table snapshot, or raise ``FileNotFoundError`` if nothing is stored at ``location``."""
    snapshot = TableStore(spark, location).current()
    if not snapshot.holds(EDGES) and not snapshot.holds(RUNS):
        raise FileNotFoundError(
            f"there are no stored tables at {location!r}; load some exports first"
        )
    return snapshot


def register_existing_tables(
    spark: SparkSession,
    location: str,
    edges: str | None = None,
    runs: str | None = None,
) -> None:
    """Initialise the edge and run tables from existing Parquet tables without copying the data."""
    with TableStore(spark, location).change() as txn:
        for table, path in ((EDGES, edges), (RUNS, runs)):
            if path:
                txn.adopt(table, path)


def append_exports(
    spark: SparkSession,
    location: str,
    dependency_json: Files,
    runs_csv: Files,
    logs: Files | None = None,
) -> JobResult:
    """Append dependency maps, run CSV files and logs without deduplicating rows.

    Only files committed by an earlier load are skipped. Unreadable maps and runs with a null job are
    reported in a new directory under ``<location>/loads``. Returns a per-job summary of the tables.
    """
    store = TableStore(spark, location)
    output_dir = filesystem.generate_folder_path(f"{store.location}/loads", "load")
    files_by_kind = {
        "map": list_files_with_extension(spark, dependency_json, ".json"),
        "runs": list_files_with_extension(spark, runs_csv, ".csv"),
        "log": list_files(spark, logs, optional=True),
    }
    with store.change() as txn:
        new_files = register_new_files(txn, files_by_kind)

        def append_runs() -> None:
            parsed_runs = pin(flow_files.parse_csv_runs(new_files["runs"])).rows
            job_is_null = col("job").isNull()
            txn.append(RUNS, parsed_runs.filter(~job_is_null))
            report_invalid_rows(
                parsed_runs.filter(job_is_null),
                f"{output_dir}/runs_set_aside",
                "runs have no job",
            )

        invalid_files = flow_files.find_invalid_json_files(new_files["map"])
        run_concurrently(
            spark,
            append_runs,
            lambda: txn.append(EDGES, flow_files.parse_json_edges(new_files["map"])),
            lambda: txn.append(LOGS, flow_files.logs(new_files["log"])),
            lambda: report_invalid_rows(
                invalid_files,
                f"{output_dir}/unreadable_files",
                "dependency maps are unreadable",
            ),
        )
    return JobResult(summarise_stored_jobs(store.current()), output_dir)


def merge_run_reports(spark: SparkSession, location: str, reports: Files) -> JobResult:
    """Upsert runs from detailed reports into the run table and return the table with an ``outcome`` column."""
    store = TableStore(spark, location)
    reported_runs = run_reports.runs(
        run_reports.parse_paired_entries(spread(read_files(spark, reports)))
    )
    with store.change() as txn:
        merged = merge_runs(txn, reported_runs)
    return JobResult(merged, store.location)


def merge_definitions(
    spark: SparkSession, location: str, definition_files: Files
) -> JobResult:
    """Merge edges from all definitions into the edge table and return the table with an ``is_new`` column."""
    store = TableStore(spark, location)
    with store.change() as txn:
        merged = merge_edges(txn, read_files(spark, definition_files))
    return JobResult(merged, store.location)


def merge_runs(txn: Transaction, reported_runs: DataFrame) -> DataFrame:
    """Upsert reported runs into the run table, keeping one row per job and start time.

    The first merge, and the first after a plain append, rewrites the table and moves rows with a null
    start time to ``RUNS_WITHOUT_START``. Later merges shuffle and write only the reported runs.
    """
    stored_runs = txn.read(RUNS)
    target_table = RUNS.with_extra("outcome string")
    if _is_unchanged_since_merge(txn, RUNS):
        reported_runs = pin(reported_runs).rows
        candidate_runs = txn.read(RUNS, near=reported_runs)
        matched_runs = join_lookup(
            candidate_runs,
            reported_runs.select(*RUN_KEY).distinct(),
            RUN_KEY,
            "left_semi",
        )
        upserted = txn.upsert(
            target_table, run_history.upsert_runs(matched_runs, reported_runs)
        ).rows
        merged = upserted.unionByName(
            stored_runs.join(upserted, RUN_KEY, "left_anti").withColumn(
                "outcome", lit("kept")
            )
        )
    else:
        write_result, null_start_result = run_concurrently(
            txn.spark,
            lambda: txn.replace(
                target_table, run_history.upsert_runs(stored_runs, reported_runs)
            ),
            lambda: txn.append(
                RUNS_WITHOUT_START, stored_runs.filter(col("start_time").isNull())
            ),
        )
        warn_invalid_rows(
            null_start_result, "stored runs have no start and are set aside"
        )
        merged = write_result.rows
    _record_merge(txn, RUNS)
    return merged


def merge_edges(txn: Transaction, definition_files: DataFrame) -> DataFrame:
    """Merge edges from definition files into the edge table and deduplicate it. Edges are never deleted.

    The first merge, and the first after a plain append, rewrites the table. Later merges append the new edges.
    """
    stored_edges = txn.read(EDGES)
    parsed_edges = definitions.edges(definitions.parse(definition_files))
    if _is_unchanged_since_merge(txn, EDGES):
        incoming = pin(parsed_edges.distinct())
        matched_edges = join_lookup(
            stored_edges, incoming, dependencies.EDGE_KEY, "left_semi"
        )
        new_edges = txn.append(
            EDGES, incoming.rows.join(matched_edges, dependencies.EDGE_KEY, "left_anti")
        ).rows
        merged = stored_edges.withColumn("is_new", lit(False)).unionByName(
            new_edges.withColumn("is_new", lit(True))
        )
    else:
        merged = txn.replace(
            EDGES.with_extra("is_new boolean"),
            dependencies.merge(stored_edges, parsed_edges),
        ).rows
    _record_merge(txn, EDGES)
    return merged


def _record_merge(txn: Transaction, table: Table) -> None:
    txn.notes[f"{table.name}.last_merge"] = txn.stamp(table)


def _is_unchanged_since_merge(txn: Transaction, table: Table) -> bool:
    """Return whether the table is unchanged since the last merge, and therefore free of duplicates."""
    return txn.notes.get(f"{table.name}.last_merge") == txn.stamp(table)


def register_new_files(
    txn: Transaction, files_by_kind: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Record and return the files of each kind that have not been ingested yet.

    Only paths and modification times are compared, so already ingested files are never opened. For a Parquet
    file table, the modification time of the oldest new file is pushed down to the scan as a filter.
    """
    file_key = ["file_path", "modified_at"]
    listings = (
        files.select(lit(kind).alias("kind"), *file_key)
        for kind, files in files_by_kind.items()
    )
    new_files = reduce(DataFrame.unionByName, listings).join(
        txn.read(INGESTED_FILES), ["kind", *file_key], "left_anti"
    )
    is_initial_load = not txn.holds(INGESTED_FILES)
    registered_files = txn.append(INGESTED_FILES, new_files).rows
    if not is_initial_load:
        min_modified_at = dict(
            registered_files.groupBy("kind")
            .agg(F.min("modified_at").cast("string"))
            .collect()
        )
        files_by_kind = {
            kind: files.filter(
                col("modified_at")
                >= lit(min_modified_at.get(kind)).cast("timestamp_ntz")
            ).join(registered_files.filter(col("kind") == kind), file_key, "left_semi")
            for kind, files in files_by_kind.items()
        }
    return {kind: with_file_contents(files) for kind, files in files_by_kind.items()}


def summarise_stored_jobs(snapshot: Snapshot) -> DataFrame:
    """Return each job's edge, run and log row counts, total duration and latest start time."""
    tagged_dfs = [
        snapshot.read(EDGES).select("job", lit(True).alias("edge")),
        snapshot.read(RUNS).select(
            "job", lit(True).alias("run"), "duration_seconds", "start_time"
        ),
        snapshot.read(LOGS).select("job", lit(True).alias("log")),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        .groupBy("job")
        .agg(
            count("edge").alias("dependency_rows"),
            count("run").alias("run_rows"),
            count("log").alias("log_rows"),
            stable_sum(col("duration_seconds")).alias("total_duration_seconds"),
            F.max("start_time").alias("last_start"),
        )
    )
