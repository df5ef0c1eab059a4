"""Streaming pipelines that maintain runs, dependencies and delays from the scheduler's exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, max_by

from nightlag.functions.scoring import delay
from nightlag.operators.ordered import descending, top_n_per_group
from nightlag.operators.skew import semi_join_null_safe
from nightlag.plans import definitions, run_reports
from nightlag.plans.runs import RUN_KEY, select_preferred_record, deduplicate_timed_runs
from nightlag.session import run_concurrently
from nightlag.settings import BASELINE_RUNS, require_positive_int
from nightlag.sources.files import spread
from nightlag.sources.scratch import pin
from nightlag.sources.sinks import warn_invalid_rows
from nightlag.sources.store import Transaction, Table, partition_by_week
from nightlag.sources.tables import (
    EDGES_SCHEMA,
    REPORTED_RUNS_SCHEMA,
    conform_to_schema,
)
from nightlag.streaming.runner import Upkeep

CURRENT_RUNS = Table(
    "current_runs",
    REPORTED_RUNS_SCHEMA,
    tuple(RUN_KEY),
    partition_by_week("start_time"),
)
RUNS_WITHOUT_START = Table("reported_runs_without_start", REPORTED_RUNS_SCHEMA)
UNPARSED_REPORTS = Table(
    "unparsed_reports",
    "file_path string, job string, modified_at timestamp_ntz, reason string",
)

CURRENT_EDGES = Table(
    "current_dependencies", f"{EDGES_SCHEMA}, modified_at timestamp_ntz", keys=("job",)
)
LATEST_DEFINITIONS = Table(
    "newest_definitions",
    "job string, modified_at timestamp_ntz, file_path string, parents array<string>",
    ("job",),
)

RECENT_RUNS = Table(
    "recent_runs",
    "job string, start_time timestamp_ntz, duration_seconds double",
    keys=("job",),
)
DELAYS = Table(
    "job_delays",
    "job string, latest_start timestamp_ntz, latest_duration double, baseline_duration double, "
    "baseline_runs int, delay_seconds double",
    keys=("job",),
)


def current_runs() -> Upkeep:
    """Build a pipeline that maintains one row per run, taken from the latest report file containing that run."""
    return Upkeep(CURRENT_RUNS, lambda files: files, _ingest_reports)


def _ingest_reports(change: Transaction, files: DataFrame) -> None:
    entries_df = pin(run_reports.parse_block_entries(spread(files))).rows
    reported_df = conform_to_schema(run_reports.runs(entries_df), REPORTED_RUNS_SCHEMA)
    has_start = col("start_time").isNotNull()
    runs_df = reported_df.filter(has_start)
    if change.holds(CURRENT_RUNS):
        runs_df = runs_df.unionByName(
            semi_join_null_safe(
                change.read(CURRENT_RUNS, near=runs_df), runs_df, RUN_KEY
            )
        )
    latest_df = (
        runs_df.groupBy(*RUN_KEY)
        .agg(select_preferred_record().alias("run"))
        .select(*RUN_KEY, "run.*")
    )
    _, missing_start, unparsed = run_concurrently(
        change.spark,
        lambda: change.upsert(CURRENT_RUNS, latest_df),
        lambda: change.append(RUNS_WITHOUT_START, reported_df.filter(~has_start)),
        lambda: change.append(
            UNPARSED_REPORTS, run_reports.find_reports_without_runs(entries_df)
        ),
    )
    warn_invalid_rows(missing_start, "reported runs have no start and are set aside")
    warn_invalid_rows(unparsed, "run reports yield no run")


def current_dependencies() -> Upkeep:
    """Build a pipeline that maintains the dependency edges from each job's latest definition file.

    The latest definition is stored even if it has no parents, so a late-arriving older file cannot restore stale edges.
    """
    return Upkeep(CURRENT_EDGES, definitions.parse, _replace_edges)


def _replace_edges(change: Transaction, arrived: DataFrame) -> None:
    if change.holds(LATEST_DEFINITIONS):
        arrived = pin(arrived).rows
        arrived = arrived.unionByName(
            semi_join_null_safe(change.read(LATEST_DEFINITIONS), arrived, ["job"])
        )
    latest_df = change.upsert(
        LATEST_DEFINITIONS, definitions.get_latest_definitions(arrived)
    ).rows
    edges_df = definitions.explode_parents(
        latest_df.withColumn("parents", array_distinct("parents"))
    )
    change.upsert(CURRENT_EDGES, edges_df, keys=latest_df)


def job_delays(baseline_runs: int = BASELINE_RUNS) -> Upkeep:
    """Build a pipeline that maintains each job's latest duration, baseline and delay. Input runs may be duplicated."""
    apply_batch = partial(
        _update_delays, count=require_positive_int("baseline_runs", baseline_runs)
    )
    return Upkeep(
        DELAYS, lambda runs_df: runs_df, apply_batch, f"baseline_runs={baseline_runs}"
    )


def _update_delays(change: Transaction, arrived: DataFrame, count: int) -> None:
    """Upsert delays, retaining only each job's latest ``count`` runs since older runs can never re-enter the window."""
    stored_df = change.read(RECENT_RUNS)
    runs_df = arrived.select(*stored_df.columns)
    if change.holds(RECENT_RUNS):
        runs_df = runs_df.unionByName(semi_join_null_safe(stored_df, runs_df, ["job"]))
    recent_df = top_n_per_group(
        deduplicate_timed_runs(runs_df),
        ["job"],
        descending("start_time"),
        count,
        "place",
    )
    latest = max_by("duration_seconds", "start_time")
    baseline = avg("duration_seconds")
    delays_df = (
        change.upsert(RECENT_RUNS, recent_df)
        .rows.groupBy("job")
        .agg(
            F.max("start_time").alias("latest_start"),
            latest.alias("latest_duration"),
            baseline.alias("baseline_duration"),
            F.count("*").alias("baseline_runs"),
            delay(latest, baseline).alias("delay_seconds"),
        )
    )
    change.upsert(DELAYS, delays_df)
