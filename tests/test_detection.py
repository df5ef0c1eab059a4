"""Test the compute grid's anomaly detection jobs on a small example, from CSV and database inputs to the report."""

import math
import os
from datetime import date, datetime, timedelta

import pytest

from nightlag import SpikeRule
from nightlag.cli import main
from nightlag.jobs import history
from nightlag.jobs.detection import (
    detect_in_two_stages,
    detect_over_full_history,
    screen_uploads,
)
from nightlag.plans import batches, daily_report, drilldown, instruments
from nightlag.plans.drilldown import fetch_slices, read_measurements
from nightlag.plans.instruments import Evidence, HistoryScope
from nightlag.plans.measurements import as_measurements, filter_to_slice
from nightlag.sources import database as database_source
from nightlag.sources.database import Database, DayColumn
from nightlag.sources.scratch import pin, write_table
from nightlag.sources.tables import BATCHES_SCHEMA, MEASUREMENTS_SCHEMA
from tests.support import (
    assert_same_rows,
    make_files_df,
    get_physical_plan,
    collect_tuples,
    settings,
    table,
    write_files,
)

FRIDAY = date(2024, 1, 5)

# (calls, CPU seconds, instrument count) for six days starting 2024-01-01; phase A spikes on Friday.
DAILY_METRICS_BY_PHASE = {
    "A": [
        (120, 180, 50),
        (130, 190, 52),
        (125, 195, 48),
        (140, 205, 53),
        (150, 700, 54),
        (135, 210, 52),
    ],
    "B": [
        (150, 210, 55),
        (160, 240, 60),
        (170, 260, 58),
        (165, 235, 59),
        (180, 250, 61),
        (175, 265, 60),
    ],
}
FEED_ROWS = [
    (date(2024, 1, day), phase, *row)
    for phase, rows in DAILY_METRICS_BY_PHASE.items()
    for day, row in enumerate(rows, start=1)
]
INSTRUMENT_COSTS = {
    "S001": (10, 12.0),
    "S002": (9, 11.0),
    "S003": (4, 55.0),
    "S004": (12, 14.0),
    "S005": (3, 70.0),
}
SLICE_ROWS = [(FRIDAY, "A", sec_id, *cost) for sec_id, cost in INSTRUMENT_COSTS.items()]
SLOW_TRADE = (FRIDAY, "A", "S005", 3, 70.0, 45)


def to_csv(header, rows):
    return "\n".join([header, *(",".join(map(str, row)) for row in rows)])


@pytest.fixture
def inputs(tmp_path):
    files = {
        "batches.csv": to_csv(
            "date,phase,total_grid_calls,cpu_time_seconds,cnt", FEED_ROWS
        ),
        "dump.csv": to_csv("eodDate,phase,secId,num_calls,cpu_time", SLICE_ROWS),
        "undated.csv": "EODDATE,phase\n2024-01-01,A",
    }
    return write_files(tmp_path / "in", files)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Create an embedded in-memory Derby database (no server needed) in which S005 is fast and S003 is slow."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    options = {"url": "jdbc:derby:memory:grid;create=true", "dbtable": "measurements"}
    costs = {**INSTRUMENT_COSTS, "S003": (2, 90.0), "S005": (8, 9.0)}
    rows = [
        (datetime(2024, 1, 5, 18, 30), "A", sec_id, *cost)
        for sec_id, cost in costs.items()
    ]
    rows += [(datetime(2024, 1, 4), "B", "S001", 1, 2.0)] * 2
    schema = "eodDate timestamp, phase string, secId string, calls int, cpuTime double"
    writer = spark.createDataFrame(rows, schema).write.format("jdbc").options(**options)
    writer.option(
        "createTableColumnTypes", "phase VARCHAR(20), secId VARCHAR(20)"
    ).save()
    return Database(options)


def output(spark, result, table_name):
    return collect_tuples(spark.read.parquet(f"{result.folder}/{table_name}"))


def test_batch_statistics(spark):
    (spike,) = batches.filter_anomalies(
        batches.score_feed(table(spark, BATCHES_SCHEMA, FEED_ROWS))
    ).collect()
    assert (spike.eod_date, spike.phase, spike.day_of_week) == (FRIDAY, "A", "Friday")
    assert (
        spike.cpu_time_seconds_roll_med,
        spike.cpu_time_seconds_roll_std,
    ) == pytest.approx((195, 227.139825))
    zscores = (
        spike.cpu_time_seconds_z,
        spike.cpu_per_sec_id_z,
        spike.total_grid_calls_z,
    )
    assert zscores == pytest.approx((2.223300, 2.216319, 1.660910))


def test_scores_latest_row_of_short_series(spark):
    cases = {
        "too short": ([10, 50], None, False, 0),
        "constant": ([0.1] * 7, None, False, 0),
        "bonus only": ([10, 10, 50], 1.732050808, False, 3),
        "with gaps": ([10, None, math.nan, 10, 50], 1.732050808, False, 3),
        "on the threshold": ([0.1, 0.1, 0.1, 0.7], 2.0, False, 4),
        "earliest flag": ([10, 10, 10, 10, 50], 2.236067977, True, 49),
        "old spike has left": (
            [1000, 10, 10, 10, 10, 10, 10, 50],
            2.645751311,
            True,
            50,
        ),
        "drop": ([50] * 6 + [10], -2.645751311, False, 0),
    }
    rows = [
        (FRIDAY - timedelta(weeks=weeks_ago), name, name, 1, cpu)
        for name, (series, *_) in cases.items()
        for weeks_ago, cpu in enumerate(reversed(series))
    ]
    scored_df = Evidence.gather(
        as_measurements(table(spark, MEASUREMENTS_SCHEMA, rows)),
        HistoryScope.ALL_PHASES,
    ).verdicts()
    latest_df = scored_df.filter(scored_df.eod_date == FRIDAY).select(
        "sec_id", "zscore_cpu", "slow_trade", "slow_score"
    )
    assert_same_rows(
        latest_df, [(name, *expected) for name, (_, *expected) in cases.items()]
    )


@pytest.mark.parametrize(
    ("history_of", "slow"),
    [
        (HistoryScope.ALL_PHASES, {"across phases", "across days", "in one slice"}),
        (HistoryScope.SAME_PHASE, {"across days", "in one slice"}),
        (HistoryScope.SAME_SLICE, {"in one slice"}),
    ],
)
def test_history_scope_determines_instrument_baseline(spark, history_of, slow):
    rows = []
    for i, cpu in enumerate([10, 10, 10, 10, 50]):
        rows += [
            (FRIDAY, f"P{i}", "across phases", 1, cpu),
            (FRIDAY + timedelta(i), "Q", "across days", 1, cpu),
        ]
        rows += [
            (FRIDAY, "R", "in one slice", 1, cpu),
            (FRIDAY, "S", None, 1, cpu),
            (None, "T", "undated", 1, cpu),
        ]
    slow_trades_df = Evidence.gather(
        table(spark, MEASUREMENTS_SCHEMA, rows), history_of
    ).slow_trades()
    assert {row.sec_id for row in slow_trades_df.collect()} == slow


def test_rolling_statistics_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(instruments, "MAX_HEAVY_GROUPS", 2)
    rows = [
        (FRIDAY + timedelta(day), phase, f"S{i}", 50 - i, float(i * (day + 1) ** 3))
        for day in range(6)
        for phase, size in {"wide": 30 + day, "desk": 12}.items()
        for i in range(size)
    ]
    measurements_df = table(spark, MEASUREMENTS_SCHEMA, rows)
    expected = (
        Evidence.gather(measurements_df, HistoryScope.ALL_PHASES).verdicts().collect()
    )
    assert {row.phase for row in expected if row.cross_anomaly} == {"wide", "desk"}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scored_df = Evidence.gather(measurements_df, HistoryScope.ALL_PHASES).verdicts()
        shuffles = [
            node
            for node in get_physical_plan(scored_df).split("\n\n")
            if ") Exchange\n" in node
        ]
        assert shuffles and not any("roll_" in node for node in shuffles)
        assert_same_rows(scored_df, expected)


def test_two_stage_detection_from_csv_files(spark, inputs, tmp_path):
    result = detect_in_two_stages(
        spark, f"{inputs}/batches.csv", str(tmp_path), dump=f"{inputs}/dump.csv"
    )
    assert (
        collect_tuples(result.rows)
        == output(spark, result, "slow_trades")
        == [SLOW_TRADE]
    )
    assert output(spark, result, "summary") == [(1, 1, 1, 45, False)]
    assert output(spark, result, "anomalous_batches") == [
        (FRIDAY, "A", "700.00", 150, "12.96")
    ]
    assert output(spark, result, "top_trades") == [
        (1, FRIDAY, "A", "S005", 3, "70.00", 45)
    ]
    assert output(spark, result, "flagged_batches") == [(FRIDAY, "A")]
    assert output(spark, result, "batches_without_instruments") == []


def test_flagged_batches_without_instruments_are_reported(
    spark, inputs, tmp_path, caplog
):
    result = detect_in_two_stages(
        spark, f"{inputs}/batches.csv", str(tmp_path), dump=f"{inputs}/absent.csv"
    )
    assert output(spark, result, "batches_without_instruments") == [(FRIDAY, "A")]
    assert output(spark, result, "summary") == [(1, 0, 0, 0, False)]
    assert "1 flagged batches have no instrument data" in caplog.text


def test_higher_threshold_flags_no_batches(spark, inputs, database, tmp_path):
    strict_rule = SpikeRule(threshold=2.5)
    result = detect_in_two_stages(
        spark,
        f"{inputs}/batches.csv",
        str(tmp_path),
        primary=database,
        rule=strict_rule,
    )
    assert output(spark, result, "summary") == [(0, 0, 0, 0, False)]


def test_missing_or_invalid_batch_input_raises(spark, inputs, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        detect_in_two_stages(spark, f"{inputs}/absent.csv", str(tmp_path))
    with pytest.raises(ValueError, match="no 'eodDate' or 'date' column"):
        detect_in_two_stages(spark, f"{inputs}/undated.csv", str(tmp_path))
    with pytest.raises(ValueError, match="no column eod_date"):
        detect_in_two_stages(
            spark,
            table(spark, BATCHES_SCHEMA, FEED_ROWS).drop("eod_date"),
            str(tmp_path),
        )


def test_database_takes_precedence_over_dump(spark, inputs, database, tmp_path):
    sources = {"primary": database, "dump": f"{inputs}/dump.csv"}
    result = detect_in_two_stages(
        spark, f"{inputs}/batches.csv", str(tmp_path), **sources
    )
    assert collect_tuples(result.rows) == [(FRIDAY, "A", "S003", 2, 90.0, 45)]


@pytest.mark.parametrize("fault", ["no database", "no table", "broken file"])
def test_falls_back_to_dump_when_primary_source_fails(
    spark, inputs, database, tmp_path, caplog, fault
):
    primary = {
        "no database": Database(
            {**database.options, "url": "jdbc:derby:memory:absent"}
        ),
        "no table": f"{inputs}/absent.parquet",
        "broken file": spark.read.schema(MEASUREMENTS_SCHEMA).parquet(
            f"{inputs}/undated.csv"
        ),
    }[fault]
    sources = {"primary": primary, "dump": f"{inputs}/dump.csv"}
    result = detect_in_two_stages(
        spark, f"{inputs}/batches.csv", str(tmp_path), **sources
    )
    assert collect_tuples(result.rows) == [SLOW_TRADE]
    assert "the primary source cannot be read" in caplog.text
    ((reason,),) = output(spark, result, "source_failures")
    assert reason in caplog.text


def test_scratch_write_error_is_not_treated_as_source_failure(
    spark, inputs, monkeypatch
):
    slice_keys = pin(table(spark, "eod_date date, phase string", [(FRIDAY, "A")]))
    monkeypatch.setattr(
        drilldown, "pin", lambda df: write_table(df, f"{inputs}/dump.csv/under_a_file")
    )
    with pytest.raises(Exception, match="dump.csv"):
        fetch_slices(slice_keys, table(spark, MEASUREMENTS_SCHEMA, SLICE_ROWS), None)


def test_cli_accepts_custom_date_columns(spark, tmp_path, capsys):
    files = {
        "batches.csv": to_csv(
            "cob,phase,total_grid_calls,cpu_time_seconds,cnt", FEED_ROWS
        ),
        "dump.csv": to_csv("asOf,phase,secId,num_calls,cpu_time", SLICE_ROWS),
    }
    base_dir = write_files(tmp_path, files)
    command = f"two-stage --batches {base_dir}/batches.csv --dump {base_dir}/dump.csv --output {base_dir}"
    assert main([*command.split(), "--date-columns", "cob", "asOf"]) == 0
    output_dir = capsys.readouterr().out.strip()
    assert collect_tuples(spark.read.parquet(f"{output_dir}/slow_trades")) == [
        SLOW_TRADE
    ]
    assert not os.path.exists(f"{output_dir}/source_failures")


def test_uploads_are_screened_independently(spark, tmp_path):
    header = "cob,phase,total_grid_calls,cpu_time_seconds,cnt"
    files = {
        "1/batch_summary.csv": to_csv(header, FEED_ROWS),
        "2/batch_summary.csv": to_csv(header, FEED_ROWS[4:6]),
        "2/instrument_data.csv": to_csv(
            "date,phase,trade_id,num_calls,cpu_time", SLICE_ROWS
        ),
        "3/instrument_data.csv": to_csv(
            "date,phase,trade_id,num_calls,cpu_time,secId", SLICE_ROWS
        ),
        "4/instrument_data.csv": to_csv(
            "eodDate,phase,secId,num_calls,cpu_time", SLICE_ROWS
        ),
    }
    result = screen_uploads(
        spark, make_files_df(spark, files), str(tmp_path), date_columns=["cob"]
    )
    expected = [
        ("1/batch_summary.csv", "batch", FRIDAY, "A", "A", 150, 700.0, None),
        ("2/instrument_data.csv", "instrument", FRIDAY, "A", "S005", 3, 70.0, 45),
        ("3/instrument_data.csv", "instrument", FRIDAY, "A", None, 3, 70.0, 45),
    ]
    assert_same_rows(result.rows, expected)
    rejection = ("4/instrument_data.csv", "the header has no 'cob' or 'date' column")
    assert output(spark, result, "rejected_files") == [rejection]
    counts = {
        file_path: metrics[:2]
        for file_path, *metrics in output(spark, result, "summary")
    }
    assert counts == dict(zip(files, [[1, 0], [0, 0], [0, 1], [0, 1]]))
    assert [rank for _, rank, *_ in output(spark, result, "top_trades")] == [1, 1]


def test_full_history_detection_from_database(spark, inputs, database, tmp_path):
    result = detect_over_full_history(
        spark, f"{inputs}/batches.csv", database, str(tmp_path)
    )
    assert collect_tuples(result.rows) == [(FRIDAY, "A", "S003", 2, 90.0, 45, True)]
    assert output(spark, result, "summary") == [(1, 1, 1, 45, False)]


@pytest.mark.parametrize("in_database", [False, True])
def test_batch_summary_from_database_is_sorted(spark, database, in_database):
    expected = [
        (date(2024, 1, 4), "B", 2, 4.0, 1, "Thursday"),
        (FRIDAY, "A", 41, 136.0, 5, "Friday"),
    ]
    assert (
        collect_tuples(
            history.summarise_batches(spark, database, in_database=in_database)
        )
        == expected
    )


def test_slice_filters_are_pushed_down_to_database(spark, database):
    measurements_df = read_measurements(spark, database)
    slice_keys = pin(table(spark, "eod_date date, phase string", [(FRIDAY, "A")]))
    plan = get_physical_plan(filter_to_slice(measurements_df, FRIDAY, "A"))
    assert all(
        predicate in plan
        for predicate in (
            "*GreaterThanOrEqual(eodDate",
            "*LessThan(eodDate",
            "*EqualTo(phase,A)",
        )
    )
    assert "*EqualTo(phase,A)" in get_physical_plan(database.read_slices(slice_keys))
    assert (
        filter_to_slice(measurements_df, FRIDAY, "A").count()
        == database.read_slices(slice_keys).count()
        == len(INSTRUMENT_COSTS)
    )


def test_database_read_is_partitioned_by_day_regardless_of_time_zone(spark, database):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        measurements_df = read_measurements(spark, database)
        assert measurements_df.rdd.getNumPartitions() == 2
        assert {row.eod_date for row in measurements_df.collect()} == {
            date(2024, 1, 4),
            FRIDAY,
        }
    adjacent_day_keys = pin(
        table(
            spark,
            "eod_date date, phase string",
            [(date(2024, 1, 3), "B"), (FRIDAY, "B")],
        )
    )
    assert database.read_slices(adjacent_day_keys).count() == 0


def test_jdbc_date_predicates_and_connection_options(monkeypatch):
    assert (
        DayColumn("d").on(FRIDAY)
        == "d >= {ts '2024-01-05 00:00:00'} AND d < {ts '2024-01-06 00:00:00'}"
    )
    assert DayColumn("d").cut_at([]) == DayColumn("d").cut_at([FRIDAY]) == ["1 = 1"]
    monkeypatch.setattr(database_source, "MAX_DAY_RANGES", 3)
    assert DayColumn("d", has_time=False).cut_at(
        [date(2024, 1, day) for day in (5, 4, 3, 2, 1)]
    ) == [
        "d < {d '2024-01-03'} OR d IS NULL",
        "d >= {d '2024-01-03'} AND d < {d '2024-01-05'}",
        "d >= {d '2024-01-05'}",
    ]
    options = Database({"url": "jdbc:x", "dbTable": "t", "fetchsize": 5}).connection
    assert options == {"url": "jdbc:x", "fetchsize": "5", "preferTimestampNTZ": "true"}


def test_report_truncates_top_trades(spark):
    sec_ids = [None, "a", *(f"S{i:02d}" for i in range(18, 0, -1)), "S01"]
    rows = [(FRIDAY, "A", sec_id, 1, 0.125, 45) for sec_id in sec_ids] + [
        (FRIDAY, "A", "z", 1, 2.675, 88)
    ]
    trades_df = table(spark, f"{MEASUREMENTS_SCHEMA}, slow_score int", rows)
    top_rows = collect_tuples(
        daily_report.top_trades(trades_df).select("place", "sec_id", "cpu_time_text")
    )
    assert top_rows[:3] + top_rows[-1:] == [
        (1, "z", "2.67"),
        (2, "S01", "0.12"),
        (3, "S01", "0.12"),
        (20, "S18", "0.12"),
    ]
    empty_batches_df = batches.score_feed(table(spark, BATCHES_SCHEMA, []))
    assert collect_tuples(daily_report.summary(empty_batches_df, trades_df)) == [
        (0, 22, 20, 46, True)
    ]
