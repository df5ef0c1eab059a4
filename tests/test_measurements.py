"""Tests of linear regression, approximate distinct counts, the backfill and the sorted export."""

import csv
import math
import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from nightlag.jobs import history
from nightlag.plans import batches, charts, regression
from nightlag.sources.csv import INSTRUMENT_CSV, read_csv
from nightlag.sources.store import TableStore
from nightlag.sources.tables import MEASUREMENTS_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_tuples,
    stopping_before_publishing,
    table,
    watching_writes,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def test_linear_regression_matches_numpy(spark, any_size):
    rng = random.Random(7)
    call_counts = [rng.randint(0, 50) for _ in range(60)]
    points = {
        "noisy": [(x, 3 + 0.5 * x + rng.gauss(0, 2)) for x in call_counts],
        "close": [(x, 1000 * x + rng.gauss(0, 1e-3)) for x in call_counts],
        "huge": [(2**31 + 9, 4.0), (3, 1.0), (5, 2.5), (4, -1.0)],
    }
    expected = []
    for phase, pairs in points.items():
        x, y = np.array(pairs, dtype=float).T
        slope, intercept = np.polyfit(x, y, 1)
        expected.append(
            (
                MONDAY,
                phase,
                len(x),
                slope,
                intercept,
                np.std(y - intercept - slope * x, ddof=1),
            )
        )
    points |= {
        "exact": [(x, 0.3 + 1234.7 * x) for x in call_counts],
        "flat": [(7, 1.0), (7, 2.0), (7, 3.0), (None, 9.0)],
        "lone": [(1, 1.0), (2, None)],
    }
    expected += [
        (MONDAY, "exact", 60, 1234.7, 0.3, 0),
        (MONDAY, "flat", 3, 0, 2.0, 1.0),
    ]
    rows = [
        (MONDAY, phase, None, *pair)
        for phase, pairs in points.items()
        for pair in pairs
    ]
    fits = collect_tuples(
        regression.summarize_regressions(table(spark, MEASUREMENTS_SCHEMA, rows))
    )
    assert_same_rows(fits, expected)
    assert [sigma for _, phase, *_, sigma in fits if phase == "exact"] == [0.0]


def test_each_day_is_evaluated_against_most_recent_previous_fit(spark):
    rows = [
        (MONDAY, "A", "x", 1, 2.0),
        (MONDAY, "A", "y", 2, 4.0),
        (TUESDAY, "A", "x", 3, 6.0),
    ]
    rows += [
        (WEDNESDAY, "A", "x", 1, 5.0),
        (WEDNESDAY, "A", "y", 2, 0.0),
        (WEDNESDAY, "B", "x", 1, 1.0),
    ]
    expected = [
        (TUESDAY, "A", MONDAY, 1, 0.0, 0),
        (WEDNESDAY, "A", MONDAY, 2, math.sqrt(12.5), 1),
    ]
    assert_same_rows(
        regression.evaluate_previous_fit(table(spark, MEASUREMENTS_SCHEMA, rows)),
        expected,
    )


def test_approx_distinct_instrument_counts(spark):
    sizes_df = table(spark, "size int", [(1,), (40,), (5000,), (20_000,), (300_000,)])
    instruments_df = sizes_df.select(
        col("size").cast("string"), explode(sequence(lit(1), "size")).alias("number")
    )
    df = instruments_df.select(
        lit(MONDAY), "size", col("number").cast("string"), lit(1), lit(0.5)
    )
    df = table(
        spark, MEASUREMENTS_SCHEMA, [(MONDAY, "0", None), (TUESDAY, "1", "")]
    ).union(df)
    estimates = collect_tuples(
        batches.aggregate_batches_approx(df).select("phase", "approx_cnt")
    )
    assert len(estimates) == 7
    assert all(
        estimate == pytest.approx(int(size), rel=0.03) for size, estimate in estimates
    )
    duplicated_df = df.union(df).repartition(7)
    assert_same_rows(
        batches.aggregate_batches_approx(duplicated_df).select("phase", "approx_cnt"),
        estimates,
    )


def test_phase_codes_follow_code_point_order(spark, any_size):
    codes = {None: -1, "B": 0, "B ": 1, "a": 2, "É": 3}
    df = table(spark, "phase string", [(phase,) for phase in codes] * 20)
    assert_same_rows(charts.with_phase_codes(df), list(codes.items()) * 20)


def test_backfill_is_atomic_and_idempotent(spark, tmp_path):
    database_rows = [(MONDAY, "A", "x", 1, 2.0)] * 2 + [(None, "A", "x", 1, 2.0)]
    dump_rows = [
        (MONDAY, "A", "y", 9, 9.0),
        (TUESDAY, "A", "x", 3, math.nan),
        (TUESDAY, "A", None, 4, None),
    ]
    sources = table(spark, MEASUREMENTS_SCHEMA, database_rows), table(
        spark, MEASUREMENTS_SCHEMA, dump_rows
    )
    with stopping_before_publishing():
        history.backfill(spark, *sources, str(tmp_path))
    assert TableStore(spark, str(tmp_path)).read(history.HISTORY).count() == 0
    for _ in range(2):
        totals_df = history.backfill(spark, *sources, str(tmp_path)).rows
        assert_same_rows(
            totals_df,
            [(MONDAY, "A", "database", 2, 2, 4.0), (TUESDAY, "A", "dump", 2, 7, None)],
        )


def test_backfill_applies_corrections_when_row_count_is_unchanged(spark, tmp_path):
    def run_backfill(cpu_time):
        rows = [(MONDAY, "A", "x", 1, cpu_time)] * 3 + [(TUESDAY, "A", "x", 1, 1.0)]
        with watching_writes() as writes:
            sources = table(spark, MEASUREMENTS_SCHEMA, rows), table(
                spark, MEASUREMENTS_SCHEMA, []
            )
            result = history.backfill(spark, *sources, str(tmp_path))
        num_rows_written = sum(
            written.count
            for _, written in writes
            if history.HISTORY.name in written.path
        )
        return num_rows_written, sorted(
            total for *_, total in collect_tuples(result.rows)
        )

    assert [run_backfill(cpu_time) for cpu_time in (1.0, 5.0, 5.0)] == [
        (4, [1.0, 3.0]),
        (3, [1.0, 15.0]),
        (0, [1.0, 15.0]),
    ]


def test_sorted_export_round_trips(spark, tmp_path):
    rng = random.Random(8)
    names = [None, " padded ", 'say "x", y', "back\\slash", "日次", "#1", "Z", "a"]
    choices = (
        [MONDAY, TUESDAY, None],
        names,
        names,
        [None, 0, 2**40],
        [None, -1.0, 1e-7, 0.1, 12345678.9],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(400)] + [(None,) * 5] * 3
    result = history.export_sorted(
        spark, table(spark, MEASUREMENTS_SCHEMA, rows), str(tmp_path)
    )

    rows.sort(
        key=lambda row: [
            (row[col_idx] is None, row[col_idx]) for col_idx in (2, 0, 1, 3, 4)
        ]
    )
    assert collect_tuples(result.rows) == [
        (row_number, *row) for row_number, row in enumerate(rows, start=1)
    ]
    part_files = sorted(Path(result.folder).glob("*.csv"))
    exported_rows = []
    for part_file in part_files:
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == ["eodDate", "phase", "secId", "num_calls", "cpu_time"]
        parsers = (date.fromisoformat, str, str, int, float)
        exported_rows += [
            tuple(
                parse(field) if field else None for parse, field in zip(parsers, record)
            )
            for record in records
        ]
    assert len(part_files) > 1
    assert exported_rows == rows
    assert_same_rows(read_csv(spark, result.folder, INSTRUMENT_CSV), rows)
