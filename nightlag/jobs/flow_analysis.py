"""Jobs that report on flow durations, critical paths and delays."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import JobResult
from nightlag.jobs.exports import Targets, as_targets
from nightlag.jobs.ingest import EDGES, RUNS, open_tables
from nightlag.plans import critical_paths, flow_text, folder_flows, replay
from nightlag.plans import runs as run_history
from nightlag.session import run_concurrently
from nightlag.settings import BASELINE_RUNS, require_positive_int
from nightlag.sources import filesystem
from nightlag.sources.files import Files, read_files, spread
from nightlag.sources.scratch import pin, write_table
from nightlag.sources.sinks import report_invalid_rows, write_csv, write_text_files
from nightlag.sources.store import Snapshot

_log = logging.getLogger(__name__)

# Maps each runtime CSV output to its per-job metric column.
_RUNTIME_TABLES = {
    "baseline": "baseline_duration",
    "latest": "latest_duration",
    "delay": "delay_seconds",
}


def write_runtime_tables(
    runs: DataFrame, output: str, baseline_runs: int = BASELINE_RUNS
) -> JobResult:
    """Write every job's ``baseline``, ``latest`` duration and ``delay`` as three CSV outputs."""
    folder = filesystem.generate_folder_path(output, "runtimes")
    durations = pin(run_history.compute_durations(runs, baseline_runs)).rows
    _write_durations(durations, ["job"], folder)
    return JobResult(durations, folder)


def write_critical_paths(
    edges: DataFrame, runs: DataFrame, targets: Targets, output: str
) -> JobResult:
    """Write each target's critical path and its duration as a line of text."""
    folder = filesystem.generate_folder_path(output, "critical_paths")
    roots = as_targets(edges.sparkSession, targets)
    paths = critical_paths.find_critical_paths(
        edges, run_history.get_latest_known_values(runs), roots
    )
    flow_text.format_path_lines(paths).write.text(folder)
    return JobResult(critical_paths.summarise_paths(paths), folder)


def report_flows_from_tables(
    spark: SparkSession,
    location: str,
    targets: Targets,
    baseline_runs: int = BASELINE_RUNS,
    output: str | None = None,
) -> JobResult:
    """Report each target's critical path and delays from the stored tables.

    The report is written under ``output``, which defaults to ``<location>/reports``.
    """
    snapshot = open_tables(spark, location)
    folder = filesystem.generate_folder_path(
        output or f"{snapshot.location}/reports", "analysis"
    )
    return write_flow_report(
        snapshot, as_targets(spark, targets), baseline_runs, folder
    )


def write_flow_report(
    snapshot: Snapshot, targets: DataFrame, baseline_runs: int, folder: str
) -> JobResult:
    """Write the ``flow_report`` and ``blocked_roots`` tables from a snapshot of the stored tables."""
    durations = pin(run_history.compute_durations(snapshot.read(RUNS), baseline_runs))
    if not durations.count:
        _log.warning(
            "no runs are stored at %s, so every duration counts as 0; load runs first",
            snapshot.location,
        )
    paths = critical_paths.find_critical_paths(
        snapshot.read(EDGES), durations.rows, targets
    )
    report, _ = run_concurrently(
        snapshot.spark,
        lambda: write_table(
            critical_paths.delay_attribution(paths, durations), f"{folder}/flow_report"
        ),
        lambda: _report_blocked(critical_paths.blocked_roots(paths), folder),
    )
    return JobResult(report.rows, folder)


def backfill_nightly_findings(
    spark: SparkSession,
    location: str,
    targets: Targets,
    output: str,
    baseline_runs: int = BASELINE_RUNS,
) -> JobResult:
    """Recompute all historical findings from the stored tables and write ``nightly_findings`` and ``blocked_roots``."""
    snapshot = open_tables(spark, location)
    roots = as_targets(spark, targets)
    folder = filesystem.generate_folder_path(output, "replay")
    edges = critical_paths.find_upstream_edges(snapshot.read(EDGES), roots)

    def write_history() -> DataFrame:
        findings = replay.nightly_findings(
            edges, snapshot.read(RUNS), roots, baseline_runs
        )
        return write_table(findings, f"{folder}/nightly_findings").rows

    history, _ = run_concurrently(
        spark,
        write_history,
        lambda: _report_blocked(
            roots.subtract(critical_paths.find_unblocked_targets(edges, roots)), folder
        ),
    )
    return JobResult(history, folder)


def report_flows_from_folders(
    spark: SparkSession,
    crawls: Files,
    run_exports: Files,
    output: str,
    baseline_runs: int = BASELINE_RUNS,
) -> JobResult:
    """Analyse each crawled flow from its own edge list and latest run export, without using the stored tables.

    ``crawls`` contains ``deps_<root>`` folders and ``run_exports`` contains ``runs_<root>_<timestamp>`` folders.
    Writes durations as CSV, a text report per root, and the roots blocked by a dependency cycle.
    """
    require_positive_int("baseline_runs", baseline_runs)
    folder = filesystem.generate_folder_path(output, "analysis")
    edge_files = folder_flows.filter_edge_list_files(read_files(spark, crawls))
    run_files = spread(read_files(spark, run_exports))
    roots = folder_flows.targets(edge_files)
    durations = pin(
        run_history.compute_durations(
            folder_flows.runs(run_files, roots), baseline_runs
        )
    )
    keyed_paths = pin(
        critical_paths.find_critical_paths(
            folder_flows.edges(edge_files), durations.rows, roots
        )
    ).rows
    paths = folder_flows.flatten_job_keys(keyed_paths)

    def write_reports() -> DataFrame:
        attribution = folder_flows.flatten_job_keys(
            critical_paths.delay_attribution(keyed_paths, durations)
        )
        report = write_table(attribution, f"{folder}/flow_report").rows
        write_text_files(flow_text.format_report_lines(paths, report), f"{folder}/text")
        return report

    report, *_ = run_concurrently(
        spark,
        write_reports,
        lambda: _write_durations(
            folder_flows.flatten_job_keys(durations.rows), ["root_job", "job"], folder
        ),
        lambda: _report_blocked(critical_paths.blocked_roots(paths), folder),
    )
    return JobResult(report, folder)


def _write_durations(durations: DataFrame, keys: list[str], folder: str) -> None:
    write_tasks = (
        partial(write_csv, durations.select(*keys, metric_column), f"{folder}/{name}")
        for name, metric_column in _RUNTIME_TABLES.items()
    )
    run_concurrently(durations.sparkSession, *write_tasks)


def _report_blocked(blocked_roots: DataFrame, folder: str) -> int:
    return report_invalid_rows(
        blocked_roots,
        f"{folder}/blocked_roots",
        "targets are on or downstream of a cycle",
    )
