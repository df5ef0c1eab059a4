"""Check each query against its reference SQL or documented error bound, and inspect its physical plan."""

import inspect
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightlag.plans import measurements
from nightlag.queries import (
    batches,
    build_catalog,
    diagnostics,
    grid_sql,
    runs,
    scheduler_files,
    slow_trades,
)
from nightlag.session import MAX_GROUP_ROWS_KEY
from nightlag.sources.tables import FILES_SCHEMA, INPUT_SCHEMAS, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_tuples,
    settings,
    run_duckdb_query,
)

# The input tables guarantee that these columns are non-null.
NON_NULL_COLUMNS = {"job", "parent", "root_job"}


def get_queries_with_sql(*modules):
    """Return pytest parameters for queries that have reference SQL, optionally filtered by module."""
    return [
        pytest.param(query, statement, id=name)
        for name, query in build_catalog().items()
        if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
        if not modules or inspect.getmodule(query) in modules
    ]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    """Write the smallest dataset with added duplicate rows, some with values set to null, and return its directory."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    rng = random.Random(10)
    for name, schema in INPUT_SCHEMAS.items():
        source_table = pq.read_table(table_path(data_dir("sf0.001"), name))
        rows = source_table.to_pylist()
        for row in rng.choices(rows, k=0 if schema == FILES_SCHEMA else len(rows) // 4):
            rows.append(
                {
                    column: row[column]
                    for column in row
                    if column in NON_NULL_COLUMNS or rng.random() < 0.8
                }
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_path(output_dir, name),
        )
    return output_dir


@pytest.fixture(scope="module")
def slices():
    """Return the measurements grouped by (day, phase) slice."""
    rows_by_slice = {}
    for row in run_duckdb_query(
        f"FROM {grid_sql.SLICED_MEASUREMENTS}", data_dir("sf0.01"), measurements.COLUMNS
    ):
        rows_by_slice.setdefault(row[:2], []).append(row)
    return rows_by_slice


def known(rows, column_index):
    return sorted(row[column_index] for row in rows if row[column_index] is not None)


@pytest.mark.parametrize(("query", "statement"), get_queries_with_sql())
def test_query_matches_reference_sql(spark, odd_tables, query, statement):
    result_df = query(spark, odd_tables)
    assert_matches_sql(result_df, statement, odd_tables)
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    get_queries_with_sql(batches, slow_trades, diagnostics, runs),
)
def test_query_matches_reference_sql_when_skewed_groups_are_split(
    spark, odd_tables, query, statement
):
    with settings(
        spark, {MAX_GROUP_ROWS_KEY: 55, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_matches_sql(query(spark, odd_tables), statement, odd_tables)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, slices):
    estimates = slow_trades.approx_slice_quantiles(spark, data_dir("sf0.01")).collect()
    assert len(estimates) == len(slices)
    for day, phase, count, low_calls, high_cpu in estimates:
        assert count == len(slices[day, phase])
        for estimate, column_index, q in ((low_calls, 3, 0.25), (high_cpu, 4, 0.9)):
            values = known(slices[day, phase], column_index)
            assert (estimate is None) == (not values)
            if values:
                max_rank = len(values) - 1
                assert (
                    values[math.floor((q - 0.01) * max_rank)]
                    <= estimate
                    <= values[math.ceil((q + 0.01) * max_rank)]
                )


def test_approx_anomalies_match_exact_outside_error_margin(spark, slices):
    def find_exact_anomalies(margin):
        anomalies = Counter()
        for rows in slices.values():
            if complete_rows := [row for row in rows if None not in row[3:]]:
                low, high = np.quantile(known(rows, 3), 0.25 - margin), np.quantile(
                    known(rows, 4), 0.9 + margin
                )
                anomalies.update(
                    row for row in complete_rows if row[3] < low and row[4] > high
                )
        return anomalies

    actual = Counter(
        collect_tuples(slow_trades.approx_cross_anomalies(spark, data_dir("sf0.01")))
    )
    assert (
        Counter() < find_exact_anomalies(0.01) <= actual <= find_exact_anomalies(-0.01)
    )


def test_approx_rollup_is_exact_for_small_batches(spark, odd_tables):
    exact_sql = f"SELECT * RENAME (cnt AS approx_cnt) FROM {grid_sql.batch_rollup_sql(grid_sql.SLICED_MEASUREMENTS)}"
    assert_matches_sql(
        batches.approx_batch_rollup(spark, odd_tables), exact_sql, odd_tables
    )


def test_tabular_runs_round_trip_to_source_lines(spark):
    histories_sql = "SELECT file_path, body FROM run_reports WHERE ends_with(file_name, '_run_history.txt')"
    files = run_duckdb_query(histories_sql, data_dir("sf0.01"), ["file_path", "body"])
    source_lines = [
        (path, line)
        for path, body in files
        for line in re.findall(r"(?m)^(\d.*)/\d+$", body)
    ]
    formatted_lines = [
        (
            run.file_path,
            f"{run.start_time:%m/%d/%Y %T}  {run.end_time:%m/%d/%Y %T}  {run.status[:2]}  {run.run_id}",
        )
        for run in scheduler_files.parse_native_run_layouts(
            spark, data_dir("sf0.01")
        ).collect()
    ]
    assert source_lines
    assert_same_rows(formatted_lines, source_lines)


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(slow_trades.slice_quantiles(spark, data_dir("sf0.001")))
    assert "IsNotNull(phase)" in plan and "sec_id" not in plan
    plan = get_physical_plan(
        scheduler_files.extract_parents(spark, data_dir("sf0.001"))
    )
    assert "StringEndsWith(file_name,_def.txt)" in plan


def test_last_n_runs_applies_window_group_limit_before_shuffle(spark):
    assert "row_number(), 10, Partial" in get_physical_plan(
        runs.last_n_runs(spark, data_dir("sf0.001"))
    )


def test_all_rolling_statistics_share_one_shuffle(spark):
    assert (
        get_physical_plan(
            batches.detect_batch_anomalies(spark, data_dir("sf0.001"))
        ).count("hashpartitioning")
        == 1
    )
