"""Tests of column expressions, using Python's parsing, formatting and summation as the reference."""

import csv
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from nightlag import SpikeRule
from nightlag.functions import numbers, scoring, text, times
from tests.support import settings, table


def evaluate(spark, column_fn, data_type, values):
    df = table(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def check(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


def test_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    near_ties = [thousandths / 1000 for thousandths in range(-3005, 30005, 10)]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-6, 15) for _ in range(3000)
    ]
    large_values = [
        2.0**62,
        2.0**63,
        -(2.0**64) + 2048,
        1e22,
        1e23,
        1.7976931348623157e308,
    ]
    values = [
        0.125,
        0.375,
        2.675,
        0.995,
        99.999,
        -0.001,
        -0.0,
        0.0,
        1234567.891,
        *near_ties,
        *random_values,
        *large_values,
    ]
    assert evaluate(spark, text.two_decimals, "double", [*values, None]) == [
        f"{v:.2f}" for v in values
    ] + ["N/A"]


def test_csv_fields_matches_csv_module(spark):
    rng = random.Random(2)
    lines = [
        "a",
        ",",
        ",a,",
        '"a,b",c',
        '"say ""hi""",',
        '""',
        ' "a" , b',
        '"' + 'x""' * 50_000 + '",end',
    ]
    lines += [
        "".join(rng.choices('ab,," é', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    assert evaluate(spark, text.csv_fields, "string", lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        [
            "N/A",
            "NaN",
            "Infinity",
            "1,204",
            "12d",
            "0x1F",
            "1e999",
            "-",
            ".",
            "7\n",
            None,
        ]
    )
    check(
        spark,
        text.parse_decimal,
        "string",
        {"-1": -1.0, "+2.50": 2.5, ".5": 0.5, "1.0E-4": 1e-4, **invalid_cases},
    )
    integer_cases = {
        "12": 12,
        "12.0": 12,
        "-3.": -3,
        "2.5": None,
        "9007199254740993": 2**53 + 1,
        "9" * 20: None,
    }
    check(spark, text.parse_whole, "string", {**integer_cases, **invalid_cases})


def test_dates_and_timestamps_are_parsed_strictly(spark):
    valid_dates = {"2024-02-29": date(2024, 2, 29), "2025-01-02 late": date(2025, 1, 2)}
    invalid_dates = [
        "2025-02-29",
        "2025-1-2",
        "2025-01-02T10:00:00",
        " 2025-01-02",
        "0000-01-01",
        "01/02/2025",
        "",
    ]
    check(
        spark,
        times.parse_day,
        "string",
        {**valid_dates, **dict.fromkeys(invalid_dates)},
    )
    invalid_timestamps = [
        "2025-01-02",
        "2025-01-02 24:00:00",
        "2025-01-02 10:00:60",
        "2025-01-02T10:00:00",
        "-----",
    ]
    valid_timestamps = {"2025-01-02 23:59:59": datetime(2025, 1, 2, 23, 59, 59)}
    check(
        spark,
        times.parse_time,
        "string",
        {**valid_timestamps, **dict.fromkeys(invalid_timestamps)},
    )


def test_wall_clock_seconds_ignore_dst_transition(spark):
    def seconds_since_1am(end):
        return times.seconds_between(
            times.parse_time(lit("2025-03-09 01:00:00")), times.parse_time(end)
        )

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        cases = {
            "2025-03-09 02:30:00": 5400.0,
            "2025-03-09 04:00:00": 10800.0,
            "2025-03-09 00:59:00": -60.0,
        }
        check(spark, seconds_since_1am, "string", cases)


def test_non_finite_numbers_become_null(spark):
    assert evaluate(
        spark, numbers.finite, "double", [math.nan, math.inf, -math.inf, None, -1.5]
    ) == [None] * 4 + [-1.5]


def test_stable_sum_is_order_independent(spark):
    rng = random.Random(3)
    values = [rng.randint(1, 99_999) / 1000 for _ in range(300)]
    permuted_rows = [
        (trial, value)
        for trial in range(20)
        for value in rng.sample(values, len(values))
    ]
    sums_df = (
        table(spark, "trial int, value double", permuted_rows)
        .groupBy("trial")
        .agg(numbers.stable_sum(col("value")))
    )
    assert {total for _, total in sums_df.collect()} == {math.fsum(values)}


def test_slow_score(spark):
    cases = [
        (False, False, None, 0),
        (None, None, 1.73, 3),
        (True, False, -2.6, 45),
        (False, True, 2.5, 50),
        (True, True, 40.0, 100),
    ]
    df = table(spark, "cross boolean, ts boolean, z double, expected int", cases)
    scored_rows = df.withColumn(
        "score", scoring.slow_score(col("cross"), col("ts"), col("z"))
    ).collect()
    assert [row.score for row in scored_rows] == [row.expected for row in scored_rows]


@pytest.mark.parametrize(
    "wrong",
    [{"window": 0}, {"window": 2.5}, {"min_history": 8}, {"threshold": math.nan}],
)
def test_spike_rule_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        SpikeRule(**wrong)
