"""Check that streaming results match a full batch load regardless of input order, batching and interruptions."""

import os
import random
import re
import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from nightlag.cli import main
from nightlag.queries import streams
from nightlag.sources.files import stream_files
from nightlag.sources.store import TableStore
from nightlag.sources.tables import INPUT_SCHEMAS, stream_table, table_path
from nightlag.streaming import grid, scheduler
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    make_file_rows,
    collect_tuples,
    stopping_after_publishing,
    stopping_before_publishing,
    watching_writes,
    write_files,
    write_parquet,
)

STREAM_CASES = {
    "summaries": (
        grid.build_batch_summary_pipeline(),
        "calc_statistics",
        streams.STREAM_BATCH_ROLLUP_SQL,
    ),
    "alerts": (grid.batch_alerts(), "batch_feed", streams.STREAM_BATCH_ANOMALIES_SQL),
    "trades": (grid.slow_trades(), "calc_statistics", streams.STREAM_SLOW_TRADES_SQL),
    "runs": (scheduler.current_runs(), "run_reports", streams.STREAM_RUN_INGEST_SQL),
    "dependencies": (
        scheduler.current_dependencies(),
        "job_definitions",
        streams.STREAM_CURRENT_DEPENDENCIES_SQL,
    ),
    "delays": (scheduler.job_delays(), "job_runs", streams.STREAM_JOB_DELAYS_SQL),
}

OLD_TIMESTAMP = datetime.now() - timedelta(days=60)


def dated_long_ago(path):
    os.utime(path, (OLD_TIMESTAMP.timestamp(),) * 2)
    return path


class StreamHarness:
    """Test harness that appends files to a source table and restarts the stream each time to process them."""

    def __init__(self, spark, folder, kind):
        self.spark = spark
        self.folder = folder
        self.location = str(folder / "tables")
        self.upkeep, self.name, self.statement = STREAM_CASES[kind]
        self.table = folder / f"{self.name}.parquet"
        self.table.mkdir()

    def next_file(self):
        return self.table / f"{len(os.listdir(self.table))}.parquet"

    def catch_up(self):
        stream = stream_table(
            self.spark, str(self.folder), self.name, {"maxFilesPerTrigger": "1"}
        )
        result_df = self.upkeep.catch_up(stream, self.location)
        return (
            result_df.drop("modified_at", "run_no")
            if self.upkeep.result == scheduler.CURRENT_RUNS
            else result_df
        )

    def deliver(self, rows):
        write_parquet(self.next_file(), INPUT_SCHEMAS[self.name], rows)
        return self.catch_up()


@pytest.mark.parametrize("kind", STREAM_CASES)
def test_stream_handles_out_of_order_input_restarts_and_backdated_file(
    spark, tmp_path, kind
):
    harness = StreamHarness(spark, tmp_path, kind)
    source_table = pq.read_table(table_path(data_dir("sf0.001"), harness.name))
    shuffled = source_table.take(
        random.Random(9).sample(range(len(source_table)), len(source_table))
    )
    midpoint = len(source_table) // 2

    pq.write_table(shuffled[:midpoint], harness.next_file())
    assert_matches_sql(harness.catch_up(), harness.statement, str(tmp_path))

    pq.write_table(shuffled[midpoint:-9], harness.next_file())
    with stopping_before_publishing():
        harness.catch_up()
    with stopping_after_publishing():
        harness.catch_up()

    late_file = harness.next_file()
    pq.write_table(shuffled[-9:], late_file)
    dated_long_ago(late_file)
    assert_matches_sql(harness.catch_up(), harness.statement, data_dir("sf0.001"))


def test_resume_fails_with_changed_config_or_missing_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "delays")
    harness.deliver([("A", datetime(2025, 1, 1), None, 5.0)])
    stream = stream_table(spark, str(tmp_path), harness.name)
    with pytest.raises(ValueError, match="kept with baseline_runs=10"):
        scheduler.job_delays(baseline_runs=20).catch_up(stream, harness.location)
    no_checkpoint_dir = shutil.copytree(
        harness.location, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="which input the tables hold"):
        harness.upkeep.catch_up(stream, str(no_checkpoint_dir))


def test_running_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "delays")
    query = harness.upkeep.start(
        stream_table(spark, str(tmp_path), harness.name),
        harness.location,
        every="1 second",
    )
    try:
        for day, seconds in [(2, 30.0), (1, 10.0)]:
            run = ("A", datetime(2025, 1, day), None, seconds)
            path = write_parquet(
                tmp_path / f"day{day}", INPUT_SCHEMAS[harness.name], [run]
            )
            os.link(dated_long_ago(path) if day == 1 else path, harness.next_file())
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(harness.upkeep.read(spark, harness.location)) == [
        ("A", datetime(2025, 1, 2), 30.0, 20.0, 2, 10.0)
    ]


def test_late_arriving_summary_retracts_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "alerts")
    cpu_by_day = {2: 10, 3: 10, 4: 10, 5: 10, 6: 50}
    feed_rows = [
        (date(2025, 1, day), phase, 1, cpu, 1)
        for phase in "AB"
        for day, cpu in cpu_by_day.items()
    ]
    assert_same_rows(harness.deliver(feed_rows).select("phase"), [("A",), ("B",)])
    assert collect_tuples(
        harness.deliver([(date(2025, 1, 1), "A", 1, 90.0, 1)]).select("phase")
    ) == [("B",)]
    assert collect_tuples(harness.deliver([]).select("phase")) == [("B",)]


def test_late_arriving_measurements_reclassify_other_instruments(
    spark, tmp_path, any_size
):
    harness = StreamHarness(spark, tmp_path, "trades")
    day = datetime(2025, 1, 6)
    baseline_rows = [(day, "A", f"S{i}", 10, 5.0) for i in range(20)]
    high_cpu_rows = [(day, "A", None, 1, 70.0), (day, "A", "next", 20, 300.0)]
    assert collect_tuples(
        harness.deliver(baseline_rows + high_cpu_rows).select("sec_id")
    ) == [(None,)]
    late_rows = [(day, "A", "basket", 30, 80.0)] * 70
    assert collect_tuples(
        harness.deliver(late_rows).select("sec_id", "slow_score")
    ) == [("next", 45)]


def test_latest_definition_determines_job_edges(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "dependencies")

    def ingest_definition(day, body):
        file_rows = make_file_rows(
            {f"day{day}/B_def.txt": (body, datetime(2025, 1, day))}
        )
        return sorted(row.parent for row in harness.deliver(file_rows).collect())

    assert ingest_definition(2, "condition: s(A) & s(X) & f(A)") == ["A", "X"]
    assert ingest_definition(4, "") == []
    assert ingest_definition(3, "condition: s(A)") == []


def test_directory_stream_updates_unfinished_runs_from_later_reports(spark, tmp_path):
    pipeline = scheduler.current_runs()
    store_dir = str(tmp_path / "tables")

    def ingest_reports(files):
        stream = stream_files(spark, write_files(tmp_path / "in", files))
        return collect_tuples(
            pipeline.catch_up(stream, store_dir).select("duration_seconds", "file_path")
        )

    start_line = "Start Time: 2025-01-02 01:00:00\n"
    initial_files = {
        "1/A_runs.txt": f"{start_line}\nStart Time: -----",
        "1/B_runs.txt": "no job",
        "1/_C_runs.txt": "",
    }
    assert ingest_reports(initial_files) == [(None, "1/A_runs.txt")]
    assert ingest_reports(
        {"2/A_runs.txt": f"{start_line}End Time: 2025-01-02 01:01:00"}
    ) == [(60.0, "2/A_runs.txt")]
    table_store = TableStore(spark, store_dir)
    assert collect_tuples(
        table_store.read(scheduler.RUNS_WITHOUT_START).select("job", "run_no")
    ) == [("A", 2)]
    unparsed_df = table_store.read(scheduler.UNPARSED_REPORTS).select("job", "reason")
    assert_same_rows(unparsed_df, [("B", "no_start"), ("_C", "empty")])


def await_next_full_batch(query):
    """Block until a micro-batch that starts after this call has completed."""

    def get_last_batch_id():
        return max((progress.batchId for progress in query.recentProgress), default=-1)

    in_flight_batch_id = get_last_batch_id() + 1
    for _ in range(1200):
        if get_last_batch_id() > in_flight_batch_id:
            return
        query.awaitTermination(0.1)
    pytest.fail("the stream finished no further micro-batch")


def test_directory_stream_computes_offsets_without_listing_files(spark, tmp_path):
    pipeline = scheduler.current_dependencies()
    store_dir = str(tmp_path / "tables")
    input_dir = write_files(tmp_path / "in", {"1/J_def.txt": "condition: s(A)"})
    query = pipeline.start(stream_files(spark, input_dir), store_dir)
    assert query.awaitTermination(120)
    assert [
        "RatePerMicroBatch" in progress.sources[0].description
        for progress in query.recentProgress
    ] == [True]
    assert collect_tuples(pipeline.read(spark, store_dir).select("job", "parent")) == [
        ("J", "A")
    ]


def test_running_directory_stream_ingests_backdated_hidden_and_empty_files(
    spark, tmp_path
):
    pipeline = scheduler.current_dependencies()
    store_dir = str(tmp_path / "tables")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    query = pipeline.start(
        stream_files(spark, str(input_dir)), store_dir, every="1 second"
    )

    def ingest_files(subdir, files):
        os.rename(write_files(tmp_path / subdir, files), input_dir / subdir)
        await_next_full_batch(query)
        return sorted(
            collect_tuples(pipeline.read(spark, store_dir).select("job", "parent"))
        )

    try:
        assert ingest_files("1", {"J_def.txt": "condition: s(A)"}) == [("J", "A")]
        assert ingest_files(
            "2", {"J_def.txt": "", ".K_def.txt": ("condition: s(B)", OLD_TIMESTAMP)}
        ) == [(".K", "B")]
    finally:
        query.stop()


def test_directory_stream_ingests_files_exactly_once_across_restarts(spark, tmp_path):
    pipeline = scheduler.current_runs()
    store_dir = str(tmp_path / "tables")
    for job, inject_failure in (
        ("A", stopping_before_publishing),
        ("B", stopping_after_publishing),
    ):
        with inject_failure():
            pipeline.catch_up(
                stream_files(
                    spark, write_files(tmp_path / "in", {f"1/{job}_runs.txt": ""})
                ),
                store_dir,
            )
    pipeline.catch_up(
        stream_files(
            spark, write_files(tmp_path / "in", {"0/C_runs.txt": ("", OLD_TIMESTAMP)})
        ),
        store_dir,
    )
    assert_same_rows(
        TableStore(spark, store_dir).read(scheduler.UNPARSED_REPORTS).select("job"),
        zip("ABC"),
    )


def test_cli_ingests_backdated_file(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "summaries")
    for maybe_backdate in (str, dated_long_ago):
        maybe_backdate(
            write_parquet(
                harness.next_file(),
                INPUT_SCHEMAS[harness.name],
                [(datetime(2025, 1, 6), "A", "x", 1, 2.0)],
            )
        )
        assert (
            main(
                [
                    "stream-summaries",
                    "--input",
                    str(harness.table),
                    "--tables",
                    harness.location,
                ]
            )
            == 0
        )
    assert collect_tuples(harness.upkeep.read(spark, harness.location)) == [
        (date(2025, 1, 6), "A", 2, 4.0, 1)
    ]


@pytest.mark.parametrize("kind", ["summaries", "runs"])
def test_single_day_update_prunes_scans_to_its_week_partition(spark, tmp_path, kind):
    def make_input_rows(batch_number, *days):
        if kind == "summaries":
            return [(day, "A", "x", 1, 2.0) for day in days]
        return make_file_rows(
            {
                f"{batch_number}/A_runs.txt": "\n\n".join(
                    f"Start Time: {day}" for day in days
                )
            }
        )

    harness = StreamHarness(spark, tmp_path, kind)
    days = [datetime(2025, month, 6) for month in (1, 2, 3)]
    harness.deliver(make_input_rows(1, *days))
    with watching_writes() as writes:
        assert harness.deliver(make_input_rows(2, days[1])).count() == 3
    scans = [
        scan
        for plan, _ in writes
        for scan in plan.split("\n\n")
        if re.search("Location:.*write=v00000001", scan)
    ]
    week = (days[1] - datetime(1970, 1, 1)).days // 7
    assert scans and all(
        re.search(rf"PartitionFilters:.*part#\w+ = {week}", scan) for scan in scans
    )
