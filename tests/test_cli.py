"""End-to-end tests for every CLI command, from input files on disk to written outputs."""

import shutil
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from nightlag.cli import main
from nightlag.jobs.ingest import register_existing_tables
from nightlag.queries import (
    grid_files,
    ingest,
    lineage,
    paths,
    runs,
    scheduler_files,
    slow_trades,
)
from nightlag.sources.tables import FILES_SCHEMA, INPUT_SCHEMAS, table_path
from tests.support import assert_matches_sql, data_dir, write_files

# Each case is (command, output table, reference SQL for that table).
SQL_REFERENCE_CASES = [
    (
        "two-stage --batches {in}/feed.csv --measurements {in}/calc_statistics --dump {in}/dump.csv --output {new}",
        "slow_trades",
        slow_trades.TWO_STAGE_DETECTION_SQL,
    ),
    (
        "full-history --batches {in}/feed.csv --measurements {in}/calc_statistics --window 7 --output {new}",
        "top_trades",
        slow_trades.DAILY_REPORT_TOP_TRADES_SQL,
    ),
    (
        "load-uploads --input {in}/csv_uploads --kind batch_summary.csv --output {new}",
        "records",
        grid_files.LOAD_BATCH_CSV_SQL,
    ),
    (
        "nightly-flows --exports {in} --tables {stored} --targets @{in}/targets",
        "flow_report",
        ingest.NIGHTLY_FLOW_ANALYSIS_SQL,
    ),
    (
        "flow-report --tables {stored} --targets @{in}/targets --output {new}",
        "flow_report",
        paths.JOB_FLOW_REPORT_SQL,
    ),
    (
        "folder-report --crawls {in} --exports {in} --output {new}",
        "flow_report",
        paths.FOLDER_FLOW_REPORT_SQL,
    ),
    (
        "export-runs --tables {stored} --targets @{in}/targets --output {new}",
        "",
        lineage.EXPORT_LINEAGE_RUNS_SQL,
    ),
    (
        "replay-reports --tables {stored} --targets @{in}/targets --output {new}",
        "nightly_findings",
        paths.REPLAY_NIGHTLY_REPORTS_SQL,
    ),
    (
        "split-logs --logs {in}/log_files --output {new}",
        "",
        scheduler_files.SPLIT_RUN_LOGS_SQL,
    ),
    (
        "query --name slowest_jobs --data {data} --output {new}",
        "",
        runs.SLOWEST_JOBS_SQL,
    ),
]

# The remaining commands, each mapped to a glob pattern for its output files.
OUTPUT_CASES = {
    "batch-summary --measurements {in}/calc_statistics --output {new}": "*.csv",
    "export-measurements --measurements {in}/calc_statistics --output {new}": "*.csv",
    "backfill --measurements {in}/calc_statistics --dump {in}/dump.csv --tables {new}": "measurement_history/*",
    "screen-uploads --input {in}/csv_uploads --date-columns eodDate cob --output {new}": "summary/*.parquet",
    "crawl --exports {in}/job_definitions --targets A B --output {new}": "folder=deps_B/file_name=deps_map.txt/*.txt",
    "crawl-json --exports {in}/job_definitions --targets A --output {new}": "*/file_name=deps.json/*.txt",
    "parse-runs --exports {in}/run_reports --output {new}": "runs/*.csv",
    "parse-all-runs --exports {in}/run_reports --output {new}": "runs/*.csv",
    "append --tables {new} --dependency-json {in} --runs-csv {in}/flow_files --logs {in}/log_files": "runs_set_aside",
    "merge-runs --tables {stored} --exports {in}/run_reports": "job_runs/*",
    "merge-dependencies --tables {stored} --exports {in}/job_definitions": "job_dependencies/*",
    "runtimes --tables {stored} --output {new}": "delay/*.csv",
    "stream-summaries --input {in}/calc_statistics --tables {new}": "batch_summary/*",
    "stream-alerts --input {in}/batch_feed --tables {new} --threshold 1.5": "batch_alerts/*",
    "stream-trades --input {in}/calc_statistics --tables {new}": "slow_trades/*",
    "stream-runs --input {in}/run_reports --tables {new} --max-bytes 100000": "current_runs/*",
    "stream-dependencies --input {in}/job_definitions --tables {new}": "current_dependencies/*",
    "stream-delays --input {in}/job_runs --tables {new}": "job_delays/*",
}

ERROR_CASES = {
    "two-stage --batches {in}/absent.csv --output {new}": "CSV input not found",
    "two-stage --batches {in}/feed.csv --min-history 9 --output {new}": "min_history (9) cannot exceed window (7)",
    "full-history --batches {in}/feed.csv --output {new}": "give either --measurements or --database",
    "batch-summary --measurements {in}/absent --output {new}": "measurement table not found",
    "batch-summary --measurements {in}/calc_statistics --in-database --output {new}": "only a database can sum",
    "flow-report --tables {new} --targets A": "there are no stored tables",
    "runtimes --tables {stored} --baseline-runs 0 --output {new}": "baseline_runs must be a whole number",
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write the smallest dataset in the formats users supply: text file directories, CSVs and Parquet directories."""
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        name: pq.read_table(table_path(data_dir("sf0.001"), name))
        for name in INPUT_SCHEMAS
    }
    for name, arrow_table in tables.items():
        if INPUT_SCHEMAS[name] == FILES_SCHEMA:
            files = {
                row["file_path"]: (row["body"], row["modified_at"])
                for row in arrow_table.to_pylist()
            }
            write_files(input_dir / name, files)
        else:
            (input_dir / name).mkdir()
            shutil.copyfile(
                table_path(data_dir("sf0.001"), name), input_dir / name / "rows.parquet"
            )
    column_mapping = {"eod_date": "eodDate", "sec_id": "secId"}
    for name, file_name in {
        "batch_feed": "feed.csv",
        "instrument_data": "dump.csv",
    }.items():
        renamed = tables[name].rename_columns(
            [column_mapping.get(column, column) for column in tables[name].column_names]
        )
        pyarrow.csv.write_csv(renamed, input_dir / file_name)
    (input_dir / "targets").write_text(
        "\n".join(tables["flow_targets"]["root_job"].to_pylist())
    )
    return input_dir


@pytest.fixture
def run(spark, inputs, tmp_path, capsys):
    def run_command(command):
        directories = {
            "in": inputs,
            "data": data_dir("sf0.001"),
            "new": tmp_path / "new",
            "stored": tmp_path / "stored",
        }
        table_paths = (
            table_path(directories["data"], name)
            for name in ("job_dependencies", "job_runs")
        )
        register_existing_tables(spark, str(directories["stored"]), *table_paths)
        return (
            main([arg.format_map(directories) for arg in command.split()]),
            capsys.readouterr(),
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    SQL_REFERENCE_CASES,
    ids=[case[0].split()[0] for case in SQL_REFERENCE_CASES],
)
def test_command_output_matches_reference_sql(spark, run, command, table, statement):
    exit_code, captured = run(command)
    assert exit_code == 0
    assert_matches_sql(
        spark.read.parquet(f"{captured.out.strip()}/{table}"),
        statement,
        data_dir("sf0.001"),
    )


@pytest.mark.parametrize(
    "command", OUTPUT_CASES, ids=lambda command: command.split()[0]
)
def test_command_writes_output_files(run, command):
    exit_code, captured = run(command)
    assert exit_code == 0
    assert list(Path(captured.out.strip()).glob(OUTPUT_CASES[command]))


@pytest.mark.parametrize("command", ERROR_CASES, ids=ERROR_CASES.values())
def test_command_exits_with_error_message_on_invalid_input(run, command):
    exit_code, captured = run(command)
    assert exit_code == 1
    assert ERROR_CASES[command] in captured.err
