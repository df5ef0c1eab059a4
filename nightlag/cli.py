"""Command-line interface: ``python -m nightlag <job> ...``."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightlag.jobs import (
    JobResult,
    detection,
    exports,
    flow_analysis,
    history,
    ingest,
    loading,
    nightly,
)
from nightlag.plans import uploads
from nightlag.plans.drilldown import MeasurementSource
from nightlag.queries import build_catalog
from nightlag.session import build_session
from nightlag.settings import BASELINE_RUNS, DEFAULT_RULE, EXPORTED_RUNS, SpikeRule
from nightlag.sources import filesystem
from nightlag.sources.csv import BATCH_CSV, DATE_COLUMNS
from nightlag.sources.database import Database
from nightlag.sources.files import FolderStream, stream_files
from nightlag.sources.scratch import write_table
from nightlag.sources.sinks import write_csv
from nightlag.sources.tables import FILES_SCHEMA, INPUT_SCHEMAS, stream_parquet
from nightlag.streaming import grid, scheduler
from nightlag.streaming.runner import Upkeep

Job = Callable[[SparkSession, Namespace], JobResult]

# Option definitions for all jobs. Each job lists the options it accepts; a "?" suffix marks one as optional.
_OPTIONS = {
    "batches": {"help": "CSV file of batch summaries"},
    "dump": {"help": "CSV file of instrument measurements"},
    "measurements": {"help": "Parquet table of measurements"},
    "database": {
        "help": "JSON file with the JDBC options of the measurement table, instead of --measurements"
    },
    "name": {
        "choices": sorted(build_catalog()),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
    "data": {"help": "folder of the input tables, each as <name>.parquet"},
    "input": {"help": "file or folder to read"},
    "kind": {"choices": list(uploads.LAYOUTS), "help": "which uploads to load"},
    "exports": {"help": "folder of the scheduler's exported files"},
    "crawls": {"help": "folder that holds the deps_<root> folders"},
    "dependency-json": {"help": "JSON dependency map, or a folder of them"},
    "runs-csv": {"help": "CSV file of runs, or a folder of them"},
    "logs": {"help": "folder of log files"},
    "tables": {"help": "location of the stored tables"},
    "output": {"help": "folder in which a new folder is made for the results"},
    "targets": {"nargs": "+", "metavar": "JOB", "help": "the jobs to analyse"},
    "date-columns": {
        "nargs": "+",
        "default": DATE_COLUMNS,
        "metavar": "NAME",
        "help": "CSV headers of the day",
    },
    "in-database": {
        "action": "store_true",
        "help": "let the database sum the batches, by its own collation",
    },
    "every": {
        "help": "keep running at an interval such as '5 minutes', instead of stopping when caught up"
    },
    "max-bytes": {
        "type": int,
        "help": "most bytes of input to take into one micro-batch",
    },
    "window": {
        "type": int,
        "default": DEFAULT_RULE.window,
        "help": "rows of recent history",
    },
    "min-history": {
        "type": int,
        "default": DEFAULT_RULE.min_history,
        "help": "values needed for a z-score",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_RULE.threshold,
        "help": "z-score above which to flag",
    },
    "baseline-runs": {
        "type": int,
        "default": BASELINE_RUNS,
        "help": "runs in a job's baseline",
    },
    "runs": {
        "type": int,
        "default": EXPORTED_RUNS,
        "help": "runs to export for each job",
    },
}
_SOURCE_OPTIONS = "measurements? database?"
_STREAM_OPTIONS = "input tables every? max-bytes?"
_RULE_OPTIONS = "window? min-history? threshold?"

_JOBS: dict[str, tuple[Job, list[str]]] = {}


def _register_job(options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job.__name__.replace("_", "-")] = (job, options.split())
        return job

    return register


@_register_job(f"batches {_SOURCE_OPTIONS} dump? output {_RULE_OPTIONS} date-columns?")
def two_stage(spark: SparkSession, args: Namespace) -> JobResult:
    """Flag anomalous batches and detect the slow trades in them."""
    sources = {"primary": _resolve_source(args, required=False), "dump": args.dump}
    return detection.detect_in_two_stages(
        spark, args.batches, args.output, **sources, **_get_detection_options(args)
    )


@_register_job(f"batches {_SOURCE_OPTIONS} output {_RULE_OPTIONS} date-columns?")
def full_history(spark: SparkSession, args: Namespace) -> JobResult:
    """Detect slow trades across the full history."""
    options = _get_detection_options(args)
    return detection.detect_over_full_history(
        spark, args.batches, _resolve_source(args), args.output, **options
    )


@_register_job(f"input output {_RULE_OPTIONS} date-columns?")
def screen_uploads(spark: SparkSession, args: Namespace) -> JobResult:
    """Detect anomalous batches or slow trades in each uploaded CSV file."""
    return detection.screen_uploads(
        spark, args.input, args.output, **_get_detection_options(args)
    )


@_register_job(f"{_SOURCE_OPTIONS} in-database? output")
def batch_summary(spark: SparkSession, args: Namespace) -> JobResult:
    """Aggregate measurements into batch summaries and write them as CSV."""
    summary = history.summarise_batches(
        spark, _resolve_source(args), in_database=args.in_database
    )
    result = JobResult(summary, filesystem.generate_folder_path(args.output, "batches"))
    write_csv(BATCH_CSV.with_headers(result.rows), result.folder)
    return result


@_register_job(f"{_SOURCE_OPTIONS} dump tables date-columns?")
def backfill(spark: SparkSession, args: Namespace) -> JobResult:
    """Backfill missing slices in the stored measurement history."""
    return history.backfill(
        spark, _resolve_source(args), args.dump, args.tables, args.date_columns
    )


@_register_job(f"{_SOURCE_OPTIONS} output")
def export_measurements(spark: SparkSession, args: Namespace) -> JobResult:
    """Write all measurements as sorted CSV files."""
    return history.export_sorted(spark, _resolve_source(args), args.output)


@_register_job("input kind output date-columns?")
def load_uploads(spark: SparkSession, args: Namespace) -> JobResult:
    """Load uploaded CSV files into one Parquet table."""
    result = loading.load_uploads(
        spark, args.input, args.kind, args.output, args.date_columns
    )
    result.rows.write.parquet(f"{result.folder}/records")
    return result


@_register_job("exports targets output")
def crawl(spark: SparkSession, args: Namespace) -> JobResult:
    """Write each target's job list, parent map and edge list."""
    return exports.crawl_to_lists(spark, args.exports, args.targets, args.output)


@_register_job("exports targets output")
def crawl_json(spark: SparkSession, args: Namespace) -> JobResult:
    """Write each target's dependency map as JSON."""
    return exports.crawl_to_json(spark, args.exports, args.targets, args.output)


@_register_job("exports output")
def parse_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse run reports and write the finished runs as CSV."""
    return loading.parse_finished_runs(spark, args.exports, args.output)


@_register_job("exports output")
def parse_all_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse run reports and write all runs as CSV, including ids and wait times."""
    return loading.parse_all_runs(spark, args.exports, args.output)


@_register_job("logs output")
def split_logs(spark: SparkSession, args: Namespace) -> JobResult:
    """Split exported logs into one dated log per run."""
    table = write_table(
        loading.split_logs(spark, args.logs),
        filesystem.generate_folder_path(args.output, "run_logs"),
    )
    return JobResult(table.rows, table.path)


@_register_job("tables dependency-json runs-csv logs?")
def append(spark: SparkSession, args: Namespace) -> JobResult:
    """Append dependency maps, run CSV files and logs to the stored tables."""
    return ingest.append_exports(
        spark, args.tables, args.dependency_json, args.runs_csv, args.logs
    )


@_register_job("tables exports")
def merge_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge run reports into the stored run table."""
    return ingest.merge_run_reports(spark, args.tables, args.exports)


@_register_job("tables exports")
def merge_dependencies(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge job definitions into the stored edge table."""
    return ingest.merge_definitions(spark, args.tables, args.exports)


@_register_job("tables output baseline-runs?")
def runtimes(spark: SparkSession, args: Namespace) -> JobResult:
    """Write every job's baseline, latest duration and delay as CSV."""
    runs = ingest.open_tables(spark, args.tables).read(ingest.RUNS)
    return flow_analysis.write_runtime_tables(runs, args.output, args.baseline_runs)


@_register_job("tables targets output runs?")
def export_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Export the latest runs of every job in each target's lineage."""
    snapshot = ingest.open_tables(spark, args.tables)
    edges = snapshot.read(ingest.EDGES)
    runs = snapshot.read(ingest.RUNS)
    return exports.export_lineage_runs(
        edges, runs, args.targets, args.output, args.runs
    )


@_register_job("tables targets baseline-runs? output?")
def flow_report(spark: SparkSession, args: Namespace) -> JobResult:
    """Report critical paths and delays from the stored tables."""
    return flow_analysis.report_flows_from_tables(
        spark, args.tables, args.targets, args.baseline_runs, args.output
    )


@_register_job("tables targets output baseline-runs?")
def replay_reports(spark: SparkSession, args: Namespace) -> JobResult:
    """Recompute all historical nightly findings from the stored tables."""
    return flow_analysis.backfill_nightly_findings(
        spark, args.tables, args.targets, args.output, args.baseline_runs
    )


@_register_job("crawls exports output baseline-runs?")
def folder_report(spark: SparkSession, args: Namespace) -> JobResult:
    """Report on each crawled flow from its own folders."""
    return flow_analysis.report_flows_from_folders(
        spark, args.crawls, args.exports, args.output, args.baseline_runs
    )


@_register_job("exports tables targets baseline-runs? output?")
def nightly_flows(spark: SparkSession, args: Namespace) -> JobResult:
    """Ingest new exports, then report critical paths and delays."""
    return nightly.run_nightly(
        spark, args.exports, args.tables, args.targets, args.baseline_runs, args.output
    )


@_register_job(_STREAM_OPTIONS)
def stream_summaries(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update batch summaries from a folder of Parquet measurements."""
    return _run_streaming_job(
        spark,
        grid.build_batch_summary_pipeline(),
        _open_input_stream(spark, args, "calc_statistics"),
        args,
    )


@_register_job(f"{_STREAM_OPTIONS} {_RULE_OPTIONS}")
def stream_alerts(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update batch alerts from a folder of Parquet batch summaries."""
    return _run_streaming_job(
        spark,
        grid.batch_alerts(_build_spike_rule(args)),
        _open_input_stream(spark, args, "batch_feed"),
        args,
    )


@_register_job(f"{_STREAM_OPTIONS} {_RULE_OPTIONS}")
def stream_trades(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update slow trades from a folder of Parquet measurements."""
    return _run_streaming_job(
        spark,
        grid.slow_trades(_build_spike_rule(args)),
        _open_input_stream(spark, args, "calc_statistics"),
        args,
    )


@_register_job(_STREAM_OPTIONS)
def stream_runs(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update runs from a folder of run reports."""
    return _run_streaming_job(
        spark,
        scheduler.current_runs(),
        _open_input_stream(spark, args, "run_reports"),
        args,
    )


@_register_job(_STREAM_OPTIONS)
def stream_dependencies(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update dependencies from a folder of job definitions."""
    return _run_streaming_job(
        spark,
        scheduler.current_dependencies(),
        _open_input_stream(spark, args, "job_definitions"),
        args,
    )


@_register_job(f"{_STREAM_OPTIONS} baseline-runs?")
def stream_delays(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update job delays from a folder of Parquet runs."""
    return _run_streaming_job(
        spark,
        scheduler.job_delays(args.baseline_runs),
        _open_input_stream(spark, args, "job_runs"),
        args,
    )


@_register_job("name data output")
def query(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a predefined query and write its result as Parquet."""
    filesystem.require_exists(spark, args.data, "data folder")
    table = write_table(
        build_catalog()[args.name](spark, args.data),
        filesystem.generate_folder_path(args.output, args.name),
    )
    return JobResult(table.rows, table.path)


def _build_spike_rule(args: Namespace) -> SpikeRule:
    return SpikeRule(args.window, args.min_history, args.threshold)


def _get_detection_options(args: Namespace) -> dict:
    return {"rule": _build_spike_rule(args), "date_columns": args.date_columns}


def _resolve_source(
    args: Namespace, *, required: bool = True
) -> MeasurementSource | None:
    provided_sources = [
        source for source in (args.measurements, args.database) if source
    ]
    if len(provided_sources) > 1 or (required and not provided_sources):
        raise ValueError("give either --measurements or --database")
    return (
        Database(json.loads(Path(args.database).read_text()))
        if args.database
        else args.measurements
    )


def _open_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame | FolderStream:
    if INPUT_SCHEMAS[table_name] == FILES_SCHEMA:
        return stream_files(spark, args.input, args.max_bytes)
    filesystem.require_exists(spark, args.input, "input folder")
    options = {"maxBytesPerTrigger": str(args.max_bytes)} if args.max_bytes else {}
    return stream_parquet(spark, args.input, INPUT_SCHEMAS[table_name], options)


def _run_streaming_job(
    spark: SparkSession,
    pipeline: Upkeep,
    stream: DataFrame | FolderStream,
    args: Namespace,
) -> JobResult:
    pipeline.start(stream, args.tables, args.every).awaitTermination()
    return JobResult(pipeline.read(spark, args.tables), args.tables)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(
        prog="nightlag",
        fromfile_prefix_chars="@",
        description="Why did the night run slowly?",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options:
            flag = option.removesuffix("?")
            argument = subparser.add_argument(
                f"--{flag}", required=flag == option, **_OPTIONS[flag]
            )
            if argument.default is not None:
                argument.help += " (default: %(default)s)"
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in build_catalog().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its output folder. Return 1 if an input or parameter is missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightlag").setLevel(logging.INFO)
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"nightlag: {error}", file=sys.stderr)
        return 1
    print(result.folder)
    return 0
