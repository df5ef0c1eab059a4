"""Tests of the skew-safe operators against plain Python, on data with a hot key and a heavily duplicated row."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from nightlag import SpikeRule
from nightlag.operators import skew
from nightlag.operators.ordered import (
    ascending,
    descending,
    with_global_row_number,
    with_group_row_number,
    sort_into_chunks,
)
from nightlag.operators.quantiles import Quantile, approx_quantiles, exact_quantiles
from nightlag.operators.rolling import RollingColumnNames, with_zscores
from nightlag.operators.skew import Groups, join_lookup, semi_join_null_safe
from nightlag.session import MAX_GROUP_ROWS_KEY
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    settings,
    table,
)

SCHEMA = "key string, step int, value double"
QUANTILE_PROBABILITIES = {
    "least": 0.0,
    "low": 0.25,
    "middle": 0.5,
    "high": 0.9,
    "greatest": 1.0,
}
QUANTILE_SPECS = {
    name: Quantile("value", probability)
    for name, probability in QUANTILE_PROBABILITIES.items()
}


def generate_skewed_rows():
    rng = random.Random(4)
    keys = rng.choices(
        ["hot", None, "warm", *"abcdefghijklmnopqrst"], [30, 8, 5] + [0.5] * 20, k=500
    )
    values = [None, 5.0, 5.0, -1.0, *(rng.randint(0, 9999) / 100 for _ in range(40))]
    rows = [(key, rng.choice([None, *range(30)]), rng.choice(values)) for key in keys]
    rows += [("hot", 7, 0.1)] * 250 + [("empty", 1, None)] * 30 + [("single", 1, 2.0)]
    rng.shuffle(rows)
    return rows


def nulls_last(row):
    return [(value is None, value) for value in row]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=nulls_last):
        groups[row[0]].append(row)
    return groups


def compute_exact_quantiles(rows):
    for key, group_rows in group_by_key(rows).items():
        values = [value for *_, value in group_rows if value is not None]
        yield key, len(group_rows), *(
            float(np.quantile(values, probability)) if values else None
            for probability in QUANTILE_PROBABILITIES.values()
        )


@pytest.fixture
def skewed(spark):
    return table(spark, SCHEMA, generate_skewed_rows())


@pytest.mark.parametrize(
    "rule", [SpikeRule(), SpikeRule(window=150, min_history=2)], ids=["usual", "wide"]
)
def test_rolling_statistics(skewed, any_size, rule):
    expected = []
    for series in group_by_key(generate_skewed_rows()).values():
        for row_number, row in enumerate(series, start=1):
            window_values = [
                value
                for *_, value in series[max(0, row_number - rule.window) : row_number]
                if value is not None
            ]
            has_min_history = len(window_values) >= rule.min_history
            median, stddev = (
                (statistics.median(window_values), statistics.stdev(window_values))
                if has_min_history
                else (None, None)
            )
            zscore = (
                (row[2] - median) / stddev if stddev and row[2] is not None else None
            )
            expected.append((*row, row_number, median, stddev, zscore))

    output_columns = {"value": RollingColumnNames("median", "deviation", "z")}
    series = Groups.measure(skewed, ["key"])
    assert_same_rows(
        with_zscores(
            skewed, series, ascending("step", "value"), output_columns, rule, "place"
        ),
        expected,
    )


def test_group_row_number_in_descending_order(skewed, any_size):
    df = skewed.drop("step")
    expected = [
        (key, value, row_number)
        for key, group_rows in group_by_key(collect_tuples(df)).items()
        for row_number, (_, value) in enumerate(
            sorted(group_rows, key=lambda row: (row[1] is None, -(row[1] or 0))),
            start=1,
        )
    ]
    assert_same_rows(
        with_group_row_number(
            df, Groups.measure(df, ["key"]), descending("value"), "place"
        ),
        expected,
    )


def test_global_row_number_preserves_sort_order(skewed):
    numbered_df = with_global_row_number(
        skewed, ascending("key", "step", "value"), "place", pieces=8, keep_order=True
    )
    assert numbered_df.rdd.getNumPartitions() > 4
    assert collect_tuples(numbered_df) == [
        (*row, row_number)
        for row_number, row in enumerate(
            sorted(generate_skewed_rows(), key=nulls_last), 1
        )
    ]
    assert with_global_row_number(skewed.limit(0), ["key"], "place").count() == 0


def test_duplicate_rows_are_split_across_chunks(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(lit("same").alias("key"))
    chunk_sizes = (
        sort_into_chunks(duplicates_df, ["key"], pieces=8)
        .groupBy("_chunk")
        .count()
        .collect()
    )
    assert max(size for _, size in chunk_sizes) <= 1500


def test_sampling_detects_only_the_heavy_group(spark):
    df = spark.range(300_000).select(
        when(col("id") % 3 > 0, col("id") % 1000).alias("key")
    )
    with settings(spark, {MAX_GROUP_ROWS_KEY: 20_000}):
        groups = Groups.measure(df, ["key"])
    assert collect_tuples(df.filter(groups.heavy).distinct()) == [(None,)]
    assert groups.pieces >= 4
    assert Groups.measure(df, ["key"]).heavy is None


def test_exact_quantiles(skewed, any_size):
    assert_same_rows(
        exact_quantiles(skewed, Groups.measure(skewed, ["key"]), QUANTILE_SPECS),
        compute_exact_quantiles(generate_skewed_rows()),
    )


def test_exact_quantiles_when_heavy_group_limit_is_exceeded(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_GROUPS", 2)
    groups = Groups.measure(skewed, ["key"])
    assert not groups.complete
    assert_same_rows(
        exact_quantiles(skewed, groups, QUANTILE_SPECS),
        compute_exact_quantiles(generate_skewed_rows()),
    )


def test_approx_quantiles_are_exact_for_small_groups(spark):
    rng = random.Random(5)
    rows = [
        (str(size), 0, rng.random()) for size in range(1, 512) for _ in range(size)
    ] + [("none", 0, None)]
    rng.shuffle(rows)
    assert_same_rows(
        approx_quantiles(table(spark, SCHEMA, rows), ["key"], QUANTILE_SPECS),
        compute_exact_quantiles(rows),
    )


def test_approx_quantiles_are_interpolated_at_any_group_size(spark):
    df = table(
        spark,
        "size int, value int",
        [(size, value) for size in (510, 514, 600) for value in range(size)],
    )
    estimates_df = approx_quantiles(
        df.coalesce(1), ["size"], {"middle": Quantile("value", 0.5)}
    )
    assert all(
        median % 1 and abs(median - (size - 1) / 2) <= 1
        for size, _, median in estimates_df.collect()
    )


def test_approx_quantiles_have_bounded_rank_error_for_large_groups(spark):
    sizes_df = table(
        spark, "size int", [(512,), (513,), (700,), (1024,), (3001,), (400_000,)]
    )
    df = sizes_df.select(
        "size", explode(sequence(lit(0), col("size") - 1)).alias("value")
    ).repartition(8)
    for group in approx_quantiles(df, ["size"], QUANTILE_SPECS).collect():
        assert group.row_count == group.size
        for name, probability in QUANTILE_PROBABILITIES.items():
            assert group[name] / (group.size - 1) == pytest.approx(
                probability, abs=0.004
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, any_size, how):
    lookup_df = table(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_broadcasts_only_hot_keys(spark, skewed, how):
    lookup_rows = [
        ("hot", 1),
        ("a", 2),
        (None, 3),
        *((f"other {i}", i) for i in range(5000)),
    ]
    lookup_df = table(spark, "key string, note int", lookup_rows)
    with settings(
        spark, {MAX_GROUP_ROWS_KEY: 25, "spark.sql.autoBroadcastJoinThreshold": "4KB"}
    ):
        joined_df = join_lookup(skewed, lookup_df, ["key"], how)
        assert all(
            strategy in get_physical_plan(joined_df)
            for strategy in ("BroadcastHashJoin", "SortMergeJoin")
        )
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_null_safe_semi_join_matches_null_keys(spark, skewed, any_size):
    keys_df = table(spark, "key string", [(None,), (None,), ("a",)])
    assert_same_rows(
        semi_join_null_safe(skewed, keys_df, ["key"]),
        [row for row in generate_skewed_rows() if row[0] in (None, "a")],
    )
