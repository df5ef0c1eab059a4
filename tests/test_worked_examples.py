"""Test queries against hand-calculated results on small datasets with ties, nulls and duplicates."""

import math
from datetime import date, datetime, timedelta

import pytest

from nightlag.jobs import loading
from nightlag.queries import build_catalog
from nightlag.sources.tables import INPUT_SCHEMAS, table_path
from tests.support import assert_same_rows, make_file_rows, make_files_df, write_parquet

MON, TUE, WED, THU, FRI = (date(2025, 1, day) for day in range(6, 11))
NEXT_FRI = date(2025, 1, 17)

# A single spike after n - 1 equal values is sqrt(n) standard deviations above the median.
SQRT_5 = math.sqrt(5)


def at(day, seconds=0):
    return datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)


def run(job, day, start, duration, wait=None):
    end_time = None if duration is None else at(day, start + duration)
    return (
        job,
        at(day, start),
        end_time,
        duration,
        None,
        None if wait is None else at(day, start - wait),
    )


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given input tables. Omitted tables are empty."""

    def run_query(query_name, **tables):
        for table, schema in INPUT_SCHEMAS.items():
            rows = tables.get(table, [])
            rows = make_file_rows(rows) if isinstance(rows, dict) else rows
            write_parquet(table_path(f"{tmp_path}/{query_name}", table), schema, rows)
        return build_catalog()[query_name](spark, f"{tmp_path}/{query_name}")

    return run_query


# Phase A takes 10 seconds a day until x spikes on Friday, when two duplicate y rows also have high CPU time per call.
# In phase B, x is an outlier relative to its peers on Monday. Two rows have a null grouping key (date or phase).
BASELINE_ROWS = [(at(day), "A", "x", 5, 10.0) for day in (MON, TUE, WED, THU)]
FRIDAY_PEER_ROWS = [(at(FRI), "A", None, 5, 0.0)] * 29
MEASUREMENT_ROWS = [
    *BASELINE_ROWS,
    *FRIDAY_PEER_ROWS,
    (at(FRI, 3600), "A", "x", 5, 60.0),
    *[(at(FRI), "A", "y", 1, 20.0)] * 2,
    (at(MON), "B", "x", 1, 9.0),
    (at(MON), "B", "z", 4, 1.0),
    (at(TUE), "B", "z", 0, None),
    (None, "A", "x", 0, 3.0),
    (at(FRI), None, "x", 4, -1.0),
]

# Phases A, C and D all spike on the first Friday, and A also has high CPU time on the next Friday.
SPIKE_ROWS = [
    (day, phase, 5, 100.0 if day == FRI else 10.0, 1)
    for phase in "ACD"
    for day in (MON, TUE, WED, THU, FRI)
]
FEED_ROWS = [
    *SPIKE_ROWS,
    (NEXT_FRI, "A", 5, 60.0, 1),
    (NEXT_FRI, "A", 5, math.nan, 1),
    (None, None, 1, 2.0, 3),
]
INSTRUMENT_ROWS = [
    (FRI, "A", "ignored", 1, 99.0),
    (FRI, "C", "c", 1, 0.0),
    (FRI, "C", "c", 1, math.nan),
]
GRID_TABLES = {
    "calc_statistics": MEASUREMENT_ROWS,
    "batch_feed": FEED_ROWS,
    "instrument_data": INSTRUMENT_ROWS,
}


def test_instrument_cpu_per_call(ask):
    expected = [
        (MON, "B", "z", 4, 1.0, 0.25, "Monday", "Mon–Thu"),
        (TUE, "B", "z", 0, None, None, "Tuesday", "Mon–Thu"),
        (None, "A", "x", 0, 3.0, None, None, "Mon–Thu"),
        (FRI, None, "x", 4, -1.0, -0.25, "Friday", "Friday"),
    ]
    assert_same_rows(
        ask("instrument_cpu_per_call", calc_statistics=MEASUREMENT_ROWS[-4:] * 2),
        expected * 2,
    )


def test_weekday_median(ask):
    later_rows = [(at(NEXT_FRI), "A", "x", 1, 15.0)] * 2 + [
        (at(NEXT_FRI + timedelta(7)), "A", "x", 1, None)
    ]
    expected = [
        ("A", weekday, 1, 10.0)
        for weekday in ("Monday", "Tuesday", "Wednesday", "Thursday")
    ]
    expected += [
        ("A", "Friday", 3, 65.0),
        ("B", "Monday", 1, 10.0),
        ("B", "Tuesday", 1, None),
    ]
    assert_same_rows(
        ask("weekday_median", calc_statistics=MEASUREMENT_ROWS + later_rows), expected
    )


def test_weekday_baseline(ask):
    feed_rows = [
        *[(FRI, "A", 5, 100.0, 1)] * 2,
        *FEED_ROWS[-3:],
        (FRI, "a", 5, math.inf, 1),
    ]
    friday_cpu_times = [(FRI, 100.0), (FRI, 100.0), (NEXT_FRI, 60.0), (NEXT_FRI, None)]
    expected = [(day, "A", 5, cpu, 1, "Friday", 100.0) for day, cpu in friday_cpu_times]
    expected += [
        (None, None, 1, 2.0, 3, None, None),
        (FRI, "a", 5, None, 1, "Friday", None),
    ]
    assert_same_rows(ask("weekday_baseline", batch_feed=feed_rows), expected)


def test_weekday_adjusted_anomalies(ask):
    expected = [
        (FRI, "A", "Friday", 100.0, 80.0, 1.25),
        *((FRI, phase, "Friday", 100.0, 100.0, 1.0) for phase in "CD"),
    ]
    assert_same_rows(ask("weekday_adjusted_anomalies", **GRID_TABLES), expected)


def test_batch_feed_reconciliation(ask):
    feed_rows = [(MON, "B", 1, cpu, 1) for cpu in (8.0, 40.0, math.nan)] + [
        (WED, "B", 1, 0.0, 1),
        (None, "B", 1, 1.0, 1),
    ]
    expected = [(MON, "B", 3, 2, 40.0, 10.0, 0.25), (TUE, "B", 0, 1, None, None, None)]
    expected.append((WED, "B", 1, 0, 0.0, None, None))
    assert_same_rows(
        ask(
            "batch_feed_reconciliation",
            batch_feed=feed_rows,
            calc_statistics=MEASUREMENT_ROWS[-5:],
        ),
        expected,
    )


def test_rollup_flagged_batches(ask):
    assert_same_rows(
        ask("rollup_flagged_batches", **GRID_TABLES),
        [(FRI, "A", 152, 100.0, 2, SQRT_5, SQRT_5, SQRT_5)],
    )


def test_slow_cpu_share(ask):
    expected = [
        (FRI, "A", "database", 32, 100.0, 2, 40.0, 0.4),
        (FRI, "C", "dump", 2, 0.0, 0, 0.0, None),
        (FRI, "D", "none", 0, 0.0, 0, 0.0, None),
    ]
    assert_same_rows(ask("slow_cpu_share", **GRID_TABLES), expected)


def test_anomaly_chart_points(ask):
    expected = [
        ("batch", *row[:4], "Batch Anomaly", row[1])
        for row in SPIKE_ROWS
        if row[0] == FRI
    ]
    expected += [
        ("batch", *row[:4], "Normal", None) for row in SPIKE_ROWS if row[0] != FRI
    ]
    expected += [
        ("batch", NEXT_FRI, "A", 5, cpu, "Normal", None) for cpu in (60.0, None)
    ]
    normal_points = [("A", 5, 0.0)] * 29 + [
        ("A", 5, 60.0),
        ("C", 1, 0.0),
        ("C", 1, None),
    ]
    expected += [("instrument", FRI, *point, "Normal", None) for point in normal_points]
    expected += [("instrument", FRI, "A", 1, 20.0, "Anomaly", "y")] * 2
    assert_same_rows(ask("anomaly_chart_points", **GRID_TABLES), expected)


def test_flagged_batch_slow_trades(ask):
    tied_rows = [(FRI, "A", rank, "y", 1, 20.0, True, False, 45) for rank in (2, 3)]
    assert_same_rows(
        ask("flagged_batch_slow_trades", **GRID_TABLES),
        [(FRI, "A", 1, "x", 5, 60.0, False, True, 49), *tied_rows],
    )


def test_repeat_slow_instruments(ask):
    assert_same_rows(
        ask("repeat_slow_instruments", **GRID_TABLES),
        [("x", 2, 2, 2, 69.0, FRI), ("y", 2, 1, 1, 40.0, FRI)],
    )


def test_residual_bands(ask):
    # The regression line is 1 + 2 * calls, and the residuals 1, -1, 1, -1 and 0 have a standard deviation of 1.
    points = [(0, 2.0), (0, 0.0), (2, 6.0), (2, 4.0), (1, 3.0)]
    rows = [(at(MON), "A", None, *point) for point in [*points, (None, 9.0)]] + [
        (at(MON), "lone", "x", 1, 1.0)
    ]
    bands = {
        0: (1.0, 1.0, -1.0, 3.0, -2.0, 4.0),
        1: (3.0, 1.0, 1.0, 5.0, 0.0, 6.0),
        2: (5.0, 1.0, 3.0, 7.0, 2.0, 8.0),
    }
    expected = [(MON, "A", None, calls, cpu, *bands[calls]) for calls, cpu in points]
    assert_same_rows(ask("residual_bands", calc_statistics=rows), expected)


def test_band_outliers(ask):
    # Equal call counts give a constant fit of 1. One residual of 15 and fifteen of -1 have a standard deviation of 4.
    rows = [(at(MON), phase, None, 3, 0.0) for phase in "AB" for _ in range(15)]
    rows += [
        (at(MON), "A", "dear", 3, 16.0),
        (at(MON), "B", "cheap", 3, -16.0),
        (at(MON), "A", "unknown", None, 99.0),
    ]
    assert_same_rows(
        ask("band_outliers", calc_statistics=rows),
        [(MON, "A", "dear", 3, 16.0, 15.0, 3.75)],
    )


# T depends on B and C, which tie at 30 seconds and both depend on A. U depends on C, and L depends on itself.
EDGES = [
    ("T", "B"),
    ("T", "C"),
    ("B", "A"),
    ("B", "A"),
    ("C", "A"),
    ("U", "C"),
    ("L", "L"),
]
RUNS = [
    run("A", MON, 0, 10, wait=4),
    run("A", TUE, 0, 30, wait=8),
    run("B", MON, 20, 10),
    run("B", TUE, 40, 30, wait=8),
    *[run("C", TUE, 40, 30, wait=-2)] * 2,
    run("C", WED, 0, None),
    run("T", TUE, 75, 5),
    run("L", TUE, 0, 1),
    run("outside", MON, 0, 1),
]
FLOW_TABLES = {
    "job_dependencies": EDGES,
    "job_runs": RUNS,
    "flow_targets": list(zip(["T", "T", "U", "L", "new"])),
}


def test_job_wait_times(ask):
    rows = [*RUNS[:2], run("A", TUE, 0, None, wait=3), ("A", None), *RUNS[4:8]]
    expected = [
        ("A", 4, 3, 5.0, 8.0, 8.0),
        ("C", 3, 2, -2.0, -2.0, -2.0),
        ("T", 1, 0, None, None, None),
    ]
    assert_same_rows(ask("job_wait_times", job_runs=rows), expected)


def test_run_delay_history(ask):
    rows = [
        run("A", MON, 0, 100),
        run("A", TUE, 0, None),
        *[run("A", TUE, 0, 10)] * 9,
        ("A", None, None, 5.0),
    ]
    actual_rows = sorted(ask("run_delay_history", job_runs=rows).collect())
    assert [row.run_no for row in actual_rows] == list(range(1, 12))
    expected = [
        (100.0, 100.0, 0.0),
        (None, 100.0, None),
        (10.0, 55.0, -45.0),
        (10.0, 20.0, -10.0),
        (10.0, 10.0, 0.0),
    ]
    assert [row[3:] for row in actual_rows[:3] + actual_rows[-2:]] == expected


def test_job_duration_anomalies(ask):
    baseline_runs = [
        run(job, day, 0, 10)
        for job in ("slow", "quick")
        for day in (MON, TUE, WED, THU)
    ]
    latest_runs = [run("slow", FRI, 0, seconds) for seconds in (60, 10, None)] + [
        run("quick", FRI, 0, 1)
    ]
    expected = [("slow", at(FRI), 60.0, 10.0, 50 / SQRT_5, SQRT_5)]
    assert_same_rows(
        ask("job_duration_anomalies", job_runs=baseline_runs * 2 + latest_runs),
        expected,
    )


def test_dependency_listing(ask):
    edges = [("B", "A"), ("B", "A"), ("A", "B"), ("b", "A"), ("L", "L")]
    expected = [("B", "A", 2), ("A", "B", 1), ("b", "A", 1), ("L", "L", 1)]
    assert_same_rows(ask("dependency_listing", job_dependencies=edges), expected)


def test_dependency_drift(ask):
    files = {
        "1/T_def.txt": ("condition: s(OLD)", at(MON)),
        "2/T_def.txt": ("condition: s(TIED)", at(TUE)),
        "3/T_def.txt": ("condition: s(B) & F( N ,08.30) & s(N) & n(C)", at(TUE)),
        "1/B_def.txt": "",
    }
    expected = [("T", "N", "added"), ("T", "C", "removed"), ("B", "A", "removed")]
    assert_same_rows(
        ask("dependency_drift", **FLOW_TABLES, job_definitions=files), expected
    )


def test_lineage_coverage(ask):
    files_by_table = {
        "job_definitions": {"1/T_def.txt": "", "2/T_def.txt": "", "1/a_def.txt": ""},
        "run_reports": {
            "1/A_runs.txt": "",
            "1/C_detailed.txt": "",
            "1/B_run_history.txt": "",
        },
    }
    expected = [
        ("T", 4, 3, 2, 0),
        ("U", 3, 3, 1, 1),
        ("L", 1, 1, 1, 0),
        ("new", 1, 1, 1, 1),
    ]
    assert_same_rows(ask("lineage_coverage", **FLOW_TABLES, **files_by_table), expected)


def test_node_weights(ask):
    expected = [
        ("A", 30.0, 20.0, 10.0),
        ("B", 30.0, 20.0, 10.0),
        ("C", 30.0, 30.0, 0.0),
    ]
    expected += [("T", 5.0, 5.0, 0.0), ("L", 1.0, 1.0, 0.0)]
    expected_without_runs = [(job, 0.0, 0.0, 0.0, False) for job in ("U", "new")]
    assert_same_rows(
        ask("node_weights", **FLOW_TABLES),
        [(*row, True) for row in expected] + expected_without_runs,
    )


def test_top_delay_job(ask):
    expected = [
        ("T", "A", 30.0, 20.0, 10.0),
        ("U", "A", 30.0, 20.0, 10.0),
        ("new", "new", 0.0, 0.0, 0.0),
    ]
    assert_same_rows(ask("top_delay_job", **FLOW_TABLES), expected)


def test_delay_hotspots(ask):
    expected = [
        ("A", 10.0, 2, 2),
        ("B", 10.0, 1, 0),
        ("new", 0.0, 1, 1),
        *((job, 0.0, 1, 0) for job in "CTU"),
    ]
    assert_same_rows(ask("delay_hotspots", **FLOW_TABLES), expected)


def test_critical_path_waits(ask):
    expected = [
        ("T", 65.0, 16.0, 14.0, "A"),
        ("U", 60.0, 6.0, 4.0, "A"),
        ("new", 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(ask("critical_path_waits", **FLOW_TABLES), expected)


def test_blocking_cycles(ask):
    edges = [
        *EDGES,
        ("A", "Q"),
        ("Q", "P"),
        ("P", "Q"),
        ("U", "P"),
        ("U", "L"),
        ("below", "T"),
        ("below", "below"),
    ]
    expected = [("T", "P", 2, 3), ("U", "P", 2, 1), ("U", "L", 1, 1), ("L", "L", 1, 0)]
    assert_same_rows(
        ask("blocking_cycles", **{**FLOW_TABLES, "job_dependencies": edges}), expected
    )


def test_trace_release_chain(ask):
    runs = [
        *RUNS,
        run("U", FRI, 0, 7),
        run("U", NEXT_FRI, 0, -1),
        run("B", TUE, 40, 20),
        run("A", TUE, 35, 6),
    ]
    root_run = ("A", at(TUE), at(TUE, 30), 30.0, None)
    expected = [
        ("T", 0, "T", at(TUE, 75), at(TUE, 80), 5.0, 5.0),
        ("T", 1, "B", at(TUE, 40), at(TUE, 70), 30.0, 10.0),
        ("U", 0, "U", at(FRI), at(FRI, 7), 7.0, 3 * 86_400 - 70.0),
        ("U", 1, "C", at(TUE, 40), at(TUE, 70), 30.0, 10.0),
    ]
    expected += [("T", 2, *root_run), ("U", 2, *root_run)]
    assert_same_rows(
        ask("trace_release_chain", **{**FLOW_TABLES, "job_runs": runs}), expected
    )


def test_replay_nightly_reports(ask):
    # Each nightly report is generated at 01:15 on its report date, 4,500 seconds after midnight.
    runs = [
        run("C", MON, 4499, 10),
        run("B", MON, 4500, 10),
        run("C", THU, 0, 50),
        run("C", THU, 9, None),
    ]
    tables = {
        "job_dependencies": EDGES,
        "job_runs": runs,
        "flow_targets": list(zip("TTL")),
    }
    expected = [
        ("T", MON, 10.0, 3, "A", 0.0, False),
        ("T", TUE, 10.0, 3, "A", 0.0, True),
    ]
    expected.append(("T", THU, 50.0, 3, "C", 20.0, True))
    assert_same_rows(ask("replay_nightly_reports", **tables), expected)


def test_load_parent_maps(spark, tmp_path):
    files_df = make_files_df(
        spark,
        {
            "deps_T/deps_map.txt": "T: B\tC B\r\n\n A:\nB A\n: X",
            "deps_T/deps_all.txt": "T: X",
        },
    )
    result = loading.load_parent_maps(spark, files_df, str(tmp_path))
    expected = [(1, "T", 1, "B"), (1, "T", 2, "C"), (1, "T", 3, "B"), (3, "A", 0, None)]
    assert_same_rows(result.rows.drop("file_path"), expected)
    assert_same_rows(
        spark.read.parquet(f"{result.folder}/lines_set_aside").drop("file_path"),
        [(4, "B A"), (5, ": X")],
    )


def test_runs_from_events(ask):
    events = ["SUCCESS", "STARTED", "STARTED", "ALARM", "FAILURE", "SUCCESS"]
    report_text = "\n".join(
        f"Event: {event}  Event Time: {at(MON, second)}"
        for second, event in enumerate(events)
    )
    expected = [
        (2, "A", at(MON, 1), None, None, None),
        (3, "A", at(MON, 2), at(MON, 4), 2.0, "FAILURE"),
    ]
    assert_same_rows(
        ask("runs_from_events", run_reports={"1/A_runs.txt": report_text}).drop(
            "file_path"
        ),
        expected,
    )


def test_split_run_logs(ask):
    start_line = f"{at(MON)} INFO run 007 opened"
    invalid_ts = "2025-02-30 00:00:00"
    lines = [
        start_line,
        f"{at(MON)} WARN slow",
        f"{invalid_ts} INFO run 8 opened",
        f"{invalid_ts} ERROR no",
    ]
    lines.append(f"{at(MON)} ERROR  disk ")
    files = {
        "1/A_logs.txt": (
            f"{start_line}\nolder\n{at(TUE)} INFO run 9 opened\r",
            at(WED),
        ),
        "2/A_logs.txt": (
            "\r\n\n".join(["before any run", start_line, "first try", *lines]),
            at(THU),
        ),
        "3/A_logs.txt.1": (start_line, at(FRI)),
    }
    expected = [("A", at(MON), "007", 1, 1, " disk ", "\n".join(lines))]
    expected.append(("A", at(TUE), "9", 0, 0, None, f"{at(TUE)} INFO run 9 opened"))
    assert_same_rows(ask("split_run_logs", log_files=files), expected)


def test_parse_run_histories(ask):
    lines = [
        "Job Name  Last Start           Last End             ST Run/Ntry Pri/Xit",
        "T         01/06/2025  00:00:00\t2025-01-06 00:00:09  SU 12/1     0\r",
        " B        01/07/2025 00:00:00  01/07/2025           FA 13/2     1",
        " C        -----                -----                OH 0/0",
        " C        01/08/2025 00:00:00  -----                RU 14/1",
    ]
    actual_df = ask(
        "parse_run_histories", run_histories={"1/T_run_history.txt": "\n".join(lines)}
    )
    expected = [
        ("T", "12", at(MON), 9.0, "SUCCESS"),
        ("B", "13", at(TUE), None, "FAILURE"),
    ]
    expected.append(("C", "14", at(WED), None, "RUNNING"))
    assert_same_rows(
        actual_df.select("job", "run_id", "start_time", "duration_seconds", "status"),
        expected,
    )
