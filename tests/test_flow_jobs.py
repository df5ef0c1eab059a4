"""End-to-end tests of the scheduler jobs, from exported text files to reports, on a small synthetic flow."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from nightlag.jobs import exports, flow_analysis, ingest, loading
from nightlag.jobs.nightly import run_nightly
from nightlag.plans import runs as run_history
from nightlag.sources import tables
from nightlag.sources.files import list_files, read_files
from nightlag.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    make_files_df,
    collect_tuples,
    stopping_before_publishing,
    table,
    watching_writes,
    write_files,
    write_parquet,
)

PARENTS = {
    "A": [],
    "B": ["A"],
    "C": ["A"],
    "D": ["C", "X"],
    "E": ["B", "D"],
    "F": ["E"],
    "LOOP": ["LOOP"],
}
DURATIONS = {
    "A": [100, 100, 130],
    "B": [200, 200, 800],
    "C": [50, 50, 50],
    "D": [90, 90, 60],
    "E": [10, 10, 40],
}
EXPECTED_REPORT = [
    ("E", "A", 1, 130.0, 110.0, 20.0, 2, 970.0),
    ("E", "B", 2, 800.0, 400.0, 400.0, 1, 970.0),
    ("E", "E", 3, 40.0, 20.0, 20.0, 3, 970.0),
]


def night(day_offset, seconds=0):
    return datetime(2025, 1, 1 + day_offset) + timedelta(seconds=seconds)


def make_report_text(durations):
    runs = (
        f"Start Time: {night(n)}\nEnd Time: {night(n, s)}\nExit Status: SUCCESS\n"
        for n, s in enumerate(durations)
    )
    return "\n".join(runs)


def make_definition_files(jobs=PARENTS):
    return {
        f"export/{job}_def.txt": "condition: "
        + " & ".join(f"s({p})" for p in PARENTS[job])
        for job in jobs
    }


def make_report_files(folder, nights=3):
    return {
        f"{folder}/{job}_runs.txt": make_report_text(durations[:nights])
        for job, durations in DURATIONS.items()
    }


def read_text_files(spark, folder):
    return dict(read_files(spark, folder).select("file_path", "body").collect())


def read_csv_lines(folder):
    return {
        line
        for part in Path(folder).glob("*.csv")
        for line in part.read_text().splitlines()
    }


def test_incremental_nightly_loads_match_full_load(spark, tmp_path, caplog):
    input_dir = tmp_path / "exports"
    store_path = str(tmp_path / "tables")

    def run_pipeline():
        return run_nightly(spark, str(input_dir), store_path, ["E", "E", "LOOP"])

    def read_tables():
        return [
            sorted(collect_tuples(TableStore(spark, store_path).read(name)))
            for name in (ingest.EDGES, ingest.RUNS, ingest.LOGS)
        ]

    write_files(
        input_dir,
        make_definition_files("ABE")
        | make_report_files("first", nights=2)
        | {"logs/A_logs.txt": "done"},
    )
    results = [run_pipeline()]
    after_first_night = read_tables()
    write_files(
        input_dir,
        make_definition_files(["C", "D", "F", "LOOP"])
        | make_report_files("second")
        | {"second/X_runs.txt": ""},
    )
    with stopping_before_publishing():
        run_pipeline()
    assert read_tables() == after_first_night

    results.append(run_pipeline())
    after_second_night = read_tables()
    assert [len(rows) for rows in after_second_night] == [8, 15, 1]
    assert_same_rows(results[-1].rows, EXPECTED_REPORT)
    assert collect_tuples(
        spark.read.parquet(f"{results[-1].folder}/blocked_roots")
    ) == [("LOOP",)]
    unparsed_df = spark.read.parquet(f"{results[-1].folder}/unparsed_reports")
    assert collect_tuples(unparsed_df.select("job", "reason")) == [("X", "empty")]
    assert "1 targets are on or downstream of a cycle" in caplog.text

    results.append(run_pipeline())
    assert read_tables() == after_second_night
    assert_same_rows(results[-1].rows, EXPECTED_REPORT)
    assert len({result.folder for result in results}) == 3
    assert {row.root_job: row.path_seconds for row in results[0].rows.collect()} == {
        "E": 310.0,
        "LOOP": 0.0,
    }


def test_ingested_files_are_not_reread(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))

    def ingest_file(name, mtime):
        """Ingest one file, temporarily renaming the other listed files so they cannot be opened."""
        write_files(tmp_path / "in", {name: "text"})
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        listing = list_files(spark, str(tmp_path / "in"))
        for path in sorted(tmp_path.glob("in/a/*.txt")):
            path.rename(path if path.match(name) else path.with_suffix(".away"))
        with store.change() as transaction:
            ingested_rows = collect_tuples(
                ingest.register_new_files(transaction, {"log": listing})["log"].select(
                    "file_path", "body"
                )
            )
        for path in sorted(tmp_path.glob("in/a/*.away")):
            path.rename(path.with_suffix(".txt"))
        return ingested_rows

    for name, mtime in [
        ("a/first.txt", 2000),
        ("a/late.txt", 1000),
        ("a/first.txt", 3000.5),
    ]:
        assert ingest_file(name, mtime) == [(name, "text")]


def test_nightly_run_without_new_files_does_not_rewrite_tables(spark, tmp_path):
    files = {
        "1/B_def.txt": "condition: s(A)",
        "1/B_runs.txt": make_report_text([5]),
        "1/B_logs.txt": "done",
    }
    input_dir = write_files(tmp_path / "exports", files)
    store = TableStore(spark, str(tmp_path / "tables"))
    run_nightly(spark, input_dir, store.location, ["B"], output=str(tmp_path))
    layers = store.current().layers
    with watching_writes() as writes:
        assert (
            run_nightly(
                spark, input_dir, store.location, ["B"], output=str(tmp_path)
            ).rows.count()
            == 2
        )
    assert store.current().layers == layers
    assert not [
        written.path
        for _, written in writes
        if written.count and written.path.startswith(store.location)
    ]


def test_arguments_are_validated_before_processing(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", make_definition_files())
    store_path = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        run_nightly(spark, str(tmp_path / "absent"), store_path, ["E"])
    with pytest.raises(ValueError, match="targets"):
        run_nightly(spark, input_dir, store_path, [])
    with pytest.raises(ValueError, match="baseline_runs"):
        run_nightly(spark, input_dir, store_path, ["E"], baseline_runs=0)
    with pytest.raises(FileNotFoundError, match="no stored tables"):
        flow_analysis.report_flows_from_tables(spark, store_path, ["E"])
    assert not os.path.exists(store_path)


def test_crawl_parse_append_and_report_end_to_end(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", make_definition_files() | make_report_files("export")
    )
    output_dir = str(tmp_path / "out")
    store_path = str(tmp_path / "tables")
    maps_dir = exports.crawl_to_json(spark, input_dir, ["E"], output_dir).folder
    (map_json,) = read_text_files(spark, maps_dir).values()
    assert json.loads(map_json) == {job: PARENTS.get(job, []) for job in "ABCDEX"}

    runs_dir = loading.parse_finished_runs(spark, input_dir, output_dir).folder
    with stopping_before_publishing():
        ingest.append_exports(spark, store_path, maps_dir, runs_dir)
    for _ in range(2):
        summary_df = ingest.append_exports(
            spark, store_path, maps_dir, runs_dir, logs=str(tmp_path / "no logs")
        ).rows
        assert_same_rows(
            summary_df,
            [
                (job, len(PARENTS[job]), 3, 0, sum(DURATIONS[job]), night(2))
                for job in "ABCDE"
            ],
        )
    assert_same_rows(
        flow_analysis.report_flows_from_tables(spark, store_path, ["E"]).rows,
        EXPECTED_REPORT,
    )
    single_run_baseline_df = flow_analysis.report_flows_from_tables(
        spark, store_path, "E", baseline_runs=1
    ).rows
    assert {row.delay_seconds for row in single_run_baseline_df.collect()} == {0}


def test_load_reports_unreadable_files_and_rejected_runs(spark, tmp_path, caplog):
    files = {
        "a/deps.json": '{"B": ["A", "A"]}',
        "b/deps.json": '{"B": [',
        "a/runs.csv": "job,duration_seconds\n,5\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    store_path = str(tmp_path / "tables")
    result = ingest.append_exports(
        spark, store_path, input_dir, f"{input_dir}/a/runs.csv"
    )
    assert collect_tuples(result.rows) == [("B", 2, 0, 0, None, None)]
    assert collect_tuples(
        spark.read.parquet(f"{result.folder}/unreadable_files").select("file_path")
    ) == [("b/deps.json",)]
    assert collect_tuples(
        spark.read.parquet(f"{result.folder}/runs_set_aside").select("duration_seconds")
    ) == [(5.0,)]
    assert (
        flow_analysis.report_flows_from_tables(spark, store_path, ["B"]).rows.count()
        == 2
    )
    assert "no runs are stored" in caplog.text


def test_crawled_folders_are_analysed_independently(spark, tmp_path):
    report_files = make_report_files(
        "runs_E_20250102_011500", nights=2
    ) | make_report_files("runs_E_20250103_011500")
    input_dir = write_files(
        tmp_path / "in",
        make_definition_files()
        | report_files
        | make_report_files("runs_E_latest", nights=1),
    )
    crawl_dir = exports.crawl_to_lists(
        spark, input_dir, ["E", "B", "A", "LOOP"], str(tmp_path / "out")
    ).folder
    crawl_files = read_text_files(spark, crawl_dir)
    assert crawl_files["deps_E/deps_all.txt"] == "E\nB\nD\nA\nC\nX\n"
    assert crawl_files["deps_E/deps_map.txt"] == "E: B D\nB: A\nD: C X\nA:\nC: A\nX:\n"
    assert crawl_files["deps_E/deps_edges.txt"] == "B E\nD E\nA B\nC D\nX D\nA C\n"

    result = flow_analysis.report_flows_from_folders(
        spark, crawl_dir, input_dir, str(tmp_path / "out")
    )
    steps = [("A", "A", 1), ("B", "A", 1), ("B", "B", 2)]
    expected_without_runs = [
        (root, job, step, 0, 0, 0, step, 0) for root, job, step in steps
    ]
    assert_same_rows(result.rows, EXPECTED_REPORT + expected_without_runs)
    assert collect_tuples(spark.read.parquet(f"{result.folder}/blocked_roots")) == [
        ("LOOP",)
    ]
    assert read_csv_lines(f"{result.folder}/delay") > {
        "root_job,job,delay_seconds",
        "E,D,-20.0",
    }
    reports = read_text_files(spark, f"{result.folder}/text")
    assert "dependency cycle" in reports["analysis_LOOP/report.txt"]
    assert reports["analysis_E/report.txt"].splitlines() == [
        "Flow:  E",
        "Path:  A > B > E",
        "Total: 970.0 s",
        "",
        "     delay     latest   baseline  job",
        "    +400.0      800.0      400.0  B",
        "     +20.0      130.0      110.0  A",
        "     +20.0       40.0       20.0  E",
    ]


def test_merge_run_reports_upserts_runs(spark, tmp_path):
    existing_runs = [
        ("A", night(0), None, None, "RUNNING", night(0, -5)),
        ("A", night(0), night(0, 9), 9.0, "FAILURE"),
        ("A", night(5), None, None, "RUNNING"),
        ("A", night(5), night(5, 7), 7.0, "SUCCESS"),
        ("A", None, None, 3.0),
    ]
    store_path = str(tmp_path / "tables")
    ingest.register_existing_tables(
        spark,
        store_path,
        runs=write_parquet(
            tmp_path / "runs.parquet", tables.RUNS_SCHEMA, existing_runs
        ),
    )
    files = {
        "z/A_runs.txt": (make_report_text([1, 2]), night(7)),
        "a/A_runs.txt": (make_report_text([10]), night(8)),
    }
    with stopping_before_publishing():
        ingest.merge_run_reports(spark, store_path, make_files_df(spark, files))
    assert TableStore(spark, store_path).read(ingest.RUNS).count() == len(existing_runs)

    columns = [
        "job",
        "start_time",
        "end_time",
        "duration_seconds",
        "status",
        "eligible_time",
    ]
    merged_runs = [
        ("A", night(0), night(0, 10), 10.0, "SUCCESS", night(0, -5)),
        ("A", night(1), night(1, 2), 2.0, "SUCCESS", None),
        ("A", night(5), night(5, 7), 7.0, "SUCCESS", None),
    ]
    for outcomes in (
        ["replaced", "inserted", "kept"],
        ["replaced", "replaced", "kept"],
    ):
        result = ingest.merge_run_reports(
            spark, store_path, make_files_df(spark, files)
        )
        expected = [(*run, outcome) for run, outcome in zip(merged_runs, outcomes)]
        assert_same_rows(result.rows.select(*columns, "outcome"), expected)
        assert_same_rows(
            TableStore(spark, store_path).read(ingest.RUNS).select(*columns),
            merged_runs,
        )
        assert collect_tuples(
            TableStore(spark, store_path).read(ingest.RUNS_WITHOUT_START)
        ) == [("A", None, None, 3.0, None, None)]


def test_late_arriving_older_report_does_not_overwrite_runs(spark, tmp_path):
    store_path = str(tmp_path / "tables")
    for folder, durations, modified_at in [
        ("new", [10], night(8)),
        ("old", [1, 2], night(7)),
    ]:
        files = {f"{folder}/A_runs.txt": (make_report_text(durations), modified_at)}
        ingest.merge_run_reports(spark, store_path, make_files_df(spark, files))
    assert_same_rows(
        TableStore(spark, store_path).read(ingest.RUNS).select("duration_seconds"),
        [(10.0,), (2.0,)],
    )


def test_runs_with_null_duration_count_towards_baseline_window(spark, tmp_path):
    rows = [
        ("A", night(n), night(n, s), float(s)) for n, s in enumerate(DURATIONS["A"])
    ]
    rows += [("A", night(3)), ("A", None, None, 1.0)]
    rows += [
        ("B", night(0), None, -4.0),
        ("B", night(1)),
        ("B", night(1)),
        ("B", night(2)),
        ("C",),
    ]
    runs_df = table(spark, tables.RUNS_SCHEMA, rows)
    result = flow_analysis.write_runtime_tables(runs_df, str(tmp_path), baseline_runs=3)
    assert_same_rows(
        result.rows,
        [("A", 115.0, 130.0, 15.0), ("B", None, -4.0, None), ("C", None, None, None)],
    )
    assert read_csv_lines(f"{result.folder}/baseline") == {
        "job,baseline_duration",
        "A,115.0",
        "B,",
        "C,",
    }
    latest_start_times = {"A": night(3), "B": night(2), "C": None}
    assert collect_tuples(run_history.get_latest_runs(runs_df)) == [
        (job, None, start, None) for job, start in latest_start_times.items()
    ]
    assert ("A", 130.0, night(3), night(2, 130)) in collect_tuples(
        run_history.get_latest_known_values(runs_df)
    )


def test_exports_parent_map_critical_paths_and_lineage_runs(spark, tmp_path):
    edges_df = table(
        spark,
        tables.EDGES_SCHEMA,
        [(job, parent) for job in PARENTS for parent in PARENTS[job]] * 2,
    )
    run_rows = [
        (job, night(n), None, s)
        for job in DURATIONS
        for n, s in enumerate(DURATIONS[job])
    ]
    runs_df = table(spark, tables.RUNS_SCHEMA, run_rows)

    lines = "".join(
        read_text_files(
            spark, exports.export_parent_map(edges_df, str(tmp_path)).folder
        ).values()
    ).splitlines()
    assert {
        job: parents for line in lines for job, parents in json.loads(line).items()
    } == PARENTS | {"X": []}

    paths_dir = flow_analysis.write_critical_paths(
        edges_df, runs_df, ["E", "Z"], str(tmp_path)
    ).folder
    assert sorted("".join(read_text_files(spark, paths_dir).values()).splitlines()) == [
        "E\t970.0\tA > B > E",
        "Z\t0.0\tZ",
    ]

    result = exports.export_lineage_runs(
        edges_df, runs_df, ["B"], str(tmp_path), count=1
    )
    exported_df = spark.read.parquet(result.folder)
    assert_same_rows(
        exported_df.select("job", "duration_seconds"), [("A", 130.0), ("B", 800.0)]
    )
