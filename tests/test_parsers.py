"""Tests for the job definition, run report, upload and crawl file parsers.

All input text is synthetic, and much of it is intentionally malformed.
"""

from datetime import date, datetime

from nightlag.jobs import loading
from nightlag.plans import definitions, flow_files, run_reports, uploads
from nightlag.sources.csv import BATCH_CSV, read_csv
from tests.support import assert_same_rows, make_files_df, collect_tuples, write_files


def at(hour, minute=0):
    return datetime(2025, 1, 2, hour, minute)


def test_extracts_parents_with_condition_and_loose_rules(spark):
    cases = {
        "condition: f(D) & s(B)": (["D", "B"], ["B", "D"]),
        "command: status(Z)\r\ncondition: s(A,12.00) & failure(B)\r\n": (
            ["A", "B"],
            ["Z", "A,12.00"],
        ),
        "Condition: SUCCESS(\t b ,08.30) | S(C) & n(X) & s( ) & s(C)": (
            ["b", "C", "C"],
            ["C"],
        ),
        "/* s(A) old_CONDITION: books(open) x_s(Q) és(R) */": (
            ["A", "R"],
            ["A", "open", "Q", "R"],
        ),
        "condition: s(A\n) & s(B)": ([], ["A", "B"]),
        "condition: " + " & ".join(["s(J)"] * 20_000): (["J"] * 20_000, ["J"] * 20_000),
        "": ([], []),
    }
    files_df = make_files_df(
        spark,
        {f"x/J{i}_def.txt": body for i, body in enumerate(cases)} | {"x/y.txt": "s(A)"},
    )
    for rule_index, rule in enumerate(
        [definitions.condition_parents, definitions.loose_parents]
    ):
        parsed = definitions.parse(files_df, rule).orderBy("job").collect()
        assert [row.parents for row in parsed] == [
            expected[rule_index] for expected in cases.values()
        ]


REPORTS = {
    "x/BLOCKS_detailed.txt": (
        f"Job Name: BLOCKS\r\n\r\nRun Id: 7_a\r\nEligible Time: {at(0, 59)}\r\nStart Time: {at(1)}\r\n"
        f"End Time:\t{at(1, 2)}\r\nExit Status: SUCCESS\r\n \t\r\nStart Time: 2025-02-30 00:00:00\r\n"
        f"End Time: {at(3)}\r\nExit Status: FAILURE\r\n\r\nStart Time: {at(5)}\r\nEnd Time: {at(4)}\r\nExit Status: odd"
    ),
    "x/SHIFTED_runs.txt": f"Start Time: {at(1)}\n\nStart Time: {at(2)}\nEnd Time: {at(3)}\nExit Status: SUCCESS\n",
    "x/LINES_runs.txt": (
        f"START TIME: {at(1)}  end time: -----  Exit Status: RUNNING\nStart Time: {at(2)}\n"
        f"start time: {at(3)} | END TIME: {at(3, 1)} | exit status: ok!\n"
    ),
    "x/EVENTS_detailed.txt": (
        f"\nEvent: STARTED  Event Time: {at(1)}\r\nevent: x Event Time: {at(2)}\nEvent:DONE Event Time: 2025-13-01 1:00"
    ),
    "x/BARE_runs.txt": "start time: 2025-01-02\n",
    "x/EMPTY_runs.txt": " \r\n",
    "x/OTHER.txt": "",
}


def test_parses_paired_runs_and_flags_reports_without_runs(spark):
    entries_df = run_reports.parse_paired_entries(make_files_df(spark, REPORTS))
    expected = [
        (1, "BLOCKS", at(1), at(1, 2), 120.0, "SUCCESS"),
        (3, "BLOCKS", at(5), at(4), -3600.0, "odd"),
        (1, "SHIFTED", at(1), at(3), 7200.0, None),
        (2, "LINES", at(3), at(3, 1), 60.0, "ok"),
    ]
    assert_same_rows(
        run_reports.runs(entries_df).select("run_no", *run_reports.RUN_COLUMNS),
        expected,
    )
    unparsed_df = run_reports.find_reports_without_runs(entries_df).select(
        "job", "reason"
    )
    assert_same_rows(
        unparsed_df,
        [("EVENTS", "no_start"), ("BARE", "no_valid_run"), ("EMPTY", "empty")],
    )


def test_block_parser_keeps_unfinished_runs(spark):
    runs_df = run_reports.runs(
        run_reports.parse_block_entries(make_files_df(spark, REPORTS))
    )
    expected = [
        ("BLOCKS", "7_a", at(1), at(1, 2), at(0, 59), 60.0, 120.0, "SUCCESS"),
        ("BLOCKS", "2", None, at(3), None, None, None, "FAILURE"),
        ("BLOCKS", "3", at(5), at(4), None, None, -3600.0, "odd"),
        ("SHIFTED", "1", at(1), None, None, None, None, None),
        ("SHIFTED", "2", at(2), at(3), None, None, 3600.0, "SUCCESS"),
        ("LINES", "1", at(1), None, None, None, None, "RUNNING"),
        ("LINES", "2", at(2), None, None, None, None, None),
        ("LINES", "3", at(3), at(3, 1), None, None, 60.0, "ok"),
        ("BARE", "1", None, None, None, None, None, None),
    ]
    assert_same_rows(runs_df.select(*run_reports.EXTENDED_COLUMNS), expected)


def test_parses_events(spark):
    events_df = run_reports.parse_events(make_files_df(spark, REPORTS)).drop(
        "file_path"
    )
    assert_same_rows(
        events_df, [(2, "EVENTS", "STARTED", at(1)), (4, "EVENTS", "DONE", None)]
    )


def test_parses_run_histories_in_both_tabular_layouts(spark):
    files = {
        "x/A_run_history.txt": (
            "Job Name: A\r\n\r\nLast Start           Last End             ST  Run\r\n"
            "01/02/2025 01:00:00  01/02/2025 01:05:00  SU  120018/1\r\n"
            "01/02/2025 02:00:00  -----                RU  120019/2\r\n"
            "02/30/2025 02:00:00  01/02/2025 03:00:00  zz\r\n"
        ),
        "x/BOX_run_history.txt": (
            "Job Name   Last Start            Last End              ST/Ex Run/Ntry Pri/Xit\n"
            "__________ _____________________ _____________________ _____ ________ _______\n"
            "BOX        01/02/2025  04:00:00  01/02/2025  04:30:00  FA    55/1     1\n"
            "  IDLE     -----                 -----                 IN    0/0\n"
            "  step#1   01/02/2025  04:01:00  01/02/2025  04:02:00  TE/NE 55/3     -9\n"
        ),
        "x/GONE_run_history.txt": "no such job",
    }
    expected = [
        (1, "A", "120018", at(1), at(1, 5), None, None, 300.0, "SUCCESS"),
        (2, "A", "120019", at(2), None, None, None, None, "RUNNING"),
        (3, "A", "3", None, at(3), None, None, None, "ZZ"),
        (1, "BOX", "55", at(4), at(4, 30), None, None, 1800.0, "FAILURE"),
        (2, "step#1", "55", at(4, 1), at(4, 2), None, None, 60.0, "TERMINATED"),
    ]
    runs_df = run_reports.parse_tabular_runs(make_files_df(spark, files | REPORTS))
    assert_same_rows(runs_df.select("run_no", *run_reports.EXTENDED_COLUMNS), expected)


def test_parsed_runs_round_trip_through_csv(spark, tmp_path):
    result = loading.parse_finished_runs(
        spark, write_files(tmp_path / "in", REPORTS), str(tmp_path / "out")
    )
    assert result.rows.count() == 4
    reloaded_df = loading.load_run_files(spark, f"{result.folder}/runs")
    assert_same_rows(
        reloaded_df.select(*run_reports.RUN_COLUMNS),
        result.rows.select(*run_reports.RUN_COLUMNS),
    )
    assert spark.read.parquet(f"{result.folder}/unparsed_reports").count() == 3


def test_dependency_maps_are_fully_parsed_or_marked_unreadable(spark, tmp_path):
    invalid = [
        "",
        '{"A": ["B"',
        '{"A": ["B"]} x',
        "{'A': ['B']}",
        '{"A": [1]}',
        '{"A": "B"}',
        '[{"A": ["B"]}]',
        "null",
    ]
    files = {f"broken{i}/deps.json": body for i, body in enumerate(invalid)}
    files["good/deps.json"] = (
        '{"B": ["old"], "A": [],\r\n "B": [" a", " a"], "\\u00c9\\"": ["x"]}\n'
    )
    files["none/deps.json"] = "{ }"
    files["long/deps.json"] = (
        "{" + ",".join(f'"J{i}": ["long"]' for i in range(30_000)) + "}"
    )
    result = loading.load_dependency_maps(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    expected = [("B", 1, " a"), ("B", 2, " a"), ('É"', 1, "x")]
    expected += [(f"J{i}", 1, "long") for i in range(30_000)]
    assert_same_rows(result.rows.drop("file_path"), expected)
    unreadable_df = spark.read.parquet(f"{result.folder}/unreadable_files").select(
        "file_path"
    )
    assert_same_rows(
        unreadable_df, [(path,) for path in files if path.startswith("broken")]
    )


def test_loads_job_and_edge_lists_and_quarantines_malformed_lines(spark, tmp_path):
    files = {
        "deps_E/deps_all.txt": "E\r\n\n b \nx y\n",
        "deps_E/deps_edges.txt": "\tb  E\r\nE\nb E # x\nb E",
    }
    result = loading.load_dependency_lists(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(
        result.rows.drop("file_path"),
        [(1, "E", None), (3, "b", None), (1, "E", "b"), (4, "E", "b")],
    )
    quarantined_df = spark.read.parquet(f"{result.folder}/lines_set_aside").drop(
        "file_path"
    )
    assert_same_rows(quarantined_df, [(4, "x y"), (2, "E"), (3, "b E # x")])


def test_parses_run_csv_files_with_different_schemas(spark):
    files = {
        "a/runs.csv": 'status,job,start_time,extra\r\n ok ,"A,1",2025-01-02T01:00:00,x,y\r\n\r\n,,NaT\r\n',
        "b/runs.csv": f"job,start_time,end_time,duration_seconds\nB,{at(1)},{at(2)},7.5\nB,2025-01-02,,inf",
        "c/runs.csv": "",
    }
    expected = [
        ("A,1", at(1), None, None, " ok "),
        (None,) * 5,
        ("B", at(1), at(2), 7.5, None),
        ("B", *[None] * 4),
    ]
    assert_same_rows(
        flow_files.parse_csv_runs(make_files_df(spark, files)).select(
            *run_reports.RUN_COLUMNS
        ),
        expected,
    )


UPLOADS = {
    "u1/instrument_data.csv": (
        '\ncpu_time,date,"secId",eodDate,num_calls\r\n-1.5,2020-01-01," x ",2025-01-03 18:30,12.0\r\n'
        'NaN,2020-01-01,"",2025-02-30,"1,204"\r\n7\r\n'
    ),
    "u2/instrument_data.csv": "date,phase\n2025-01-04,A,surplus",
    "u3/instrument_data.csv": "Date,phase\n2025-01-04,A\n",
    "u4/instrument_data.csv": "",
    "u5/batch_summary.csv": "eodDate\n",
}


def test_uploads_are_loaded_or_rejected(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", UPLOADS)
    result = loading.load_uploads(
        spark, input_dir, uploads.INSTRUMENT_UPLOAD, str(tmp_path / "out")
    )
    expected = [
        (date(2025, 1, 3), None, " x ", 12, -1.5, "Friday"),
        (None, None, None, None, None, None),
        (None, None, None, None, 7.0, None),
        (date(2025, 1, 4), "A", None, None, None, "Saturday"),
    ]
    assert_same_rows(result.rows.drop("file_path"), expected)
    assert sorted(
        collect_tuples(spark.read.parquet(f"{result.folder}/rejected_files"))
    ) == [
        ("u3/instrument_data.csv", "the header has no 'eodDate' or 'date' column"),
        ("u4/instrument_data.csv", "the file is empty"),
    ]


def test_validates_upload_dates(spark):
    assert collect_tuples(
        uploads.check_dates(make_files_df(spark, UPLOADS))
        .orderBy("file_path")
        .drop("file_path")
    ) == [
        ("eodDate", True, 3, 1, 1),
        ("date", True, 1, 0, 0),
        (None, False, 1, None, None),
        (None, False, 0, None, None),
        ("eodDate", True, 0, 0, 0),
    ]


def test_read_csv_supports_custom_date_column(spark, tmp_path):
    write_files(tmp_path, {"batches.csv": "cnt,cob,date\n3,2025-01-03,2020-01-01\n"})
    batches_df = read_csv(
        spark, str(tmp_path / "batches.csv"), BATCH_CSV.preferring("eod_date", "cob")
    )
    assert collect_tuples(batches_df) == [(date(2025, 1, 3), None, None, None, 3)]
