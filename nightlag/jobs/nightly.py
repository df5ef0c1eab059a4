"""Nightly job that ingests new scheduler exports and reports on every target."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightlag.jobs import JobResult, ingest
from nightlag.jobs.exports import Targets, as_targets
from nightlag.jobs.flow_analysis import write_flow_report
from nightlag.jobs.loading import report_empty_reports
from nightlag.plans import flow_files, run_reports
from nightlag.plans.definitions import DEFINITION_SUFFIX
from nightlag.session import run_concurrently
from nightlag.settings import BASELINE_RUNS, require_positive_int
from nightlag.sources import filesystem
from nightlag.sources.files import filter_job_files, list_files, spread
from nightlag.sources.scratch import pin
from nightlag.sources.store import TableStore


@dataclass(frozen=True)
class Exports:
    """The scheduler's export files, with one file table or listing per kind."""

    definitions: DataFrame
    reports: DataFrame
    logs: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, export_dir: str) -> "Exports":
        """Classify a directory's files by name. Files in a ``logs`` or ``logs_*`` directory also count as logs."""
        files = list_files(spark, export_dir)
        is_log = col("file_name").endswith(flow_files.LOG_SUFFIX) | col("folder").rlike(
            r"\Alogs(_|\z)"
        )
        return cls(
            definitions=filter_job_files(files, DEFINITION_SUFFIX),
            reports=filter_job_files(files, *run_reports.REPORT_SUFFIXES),
            logs=files.filter(is_log),
        )


def run_nightly(
    spark: SparkSession,
    exports: Exports | str,
    location: str,
    targets: Targets,
    baseline_runs: int = BASELINE_RUNS,
    output: str | None = None,
) -> JobResult:
    """Merge new export files into the stored tables and write the nightly flow report.

    The three tables and the list of ingested files are committed atomically, so the result does not depend
    on how files were batched across nights or on whether an interrupted run was retried. The report is
    written to a new directory under ``output``, which defaults to ``<location>/reports``.
    """
    require_positive_int("baseline_runs", baseline_runs)
    store = TableStore(spark, location)
    target_jobs = as_targets(spark, targets)
    files = (
        exports if isinstance(exports, Exports) else Exports.in_folder(spark, exports)
    )
    output_dir = filesystem.generate_folder_path(
        output or f"{store.location}/reports", "analysis"
    )

    with store.change() as txn:
        files_by_kind = {
            "definition": files.definitions,
            "report": spread(files.reports),
            "log": files.logs,
        }
        new_files = ingest.register_new_files(txn, files_by_kind)

        def merge_reports() -> None:
            entries = pin(run_reports.parse_paired_entries(new_files["report"])).rows
            run_concurrently(
                spark,
                lambda: ingest.merge_runs(txn, run_reports.runs(entries)),
                lambda: report_empty_reports(entries, output_dir),
            )

        run_concurrently(
            spark,
            merge_reports,
            lambda: ingest.merge_edges(txn, new_files["definition"]),
            lambda: txn.append(ingest.LOGS, flow_files.logs(new_files["log"])),
        )
    return write_flow_report(store.current(), target_jobs, baseline_runs, output_dir)
