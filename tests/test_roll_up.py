"""Tests for batch rollups on inputs that exceed the per-task row limit."""

import re
from datetime import datetime

import pytest

from nightlag.queries import batches
from nightlag.session import MAX_GROUP_ROWS_KEY
from nightlag.sources.tables import INPUT_SCHEMAS, table_path
from tests.support import assert_matches_sql, get_physical_plan, settings, write_parquet

ROWS_PER_TASK = 100


def write_measurements(output_dir, num_instruments, copies=0):
    """Write ten days of measurements for one phase to a single file, with a CPU spike on the last day."""
    rows = [
        (datetime(2025, 1, day), "P", f"S{i}", 1, 9.0 if day == 10 else 1.5)
        for day in range(1, 11)
        for i in range(num_instruments)
    ]
    write_parquet(
        table_path(str(output_dir), "calc_statistics"),
        INPUT_SCHEMAS["calc_statistics"],
        rows + rows[:1] * copies,
    )
    return str(output_dir)


def get_first_aggregation_partition_counts(df):
    pre_aggregation_plan = (
        get_physical_plan(df).partition("\n\n")[2].partition("HashAggregate")[0]
    )
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*sec_id#\d+, (\d+)\)", pre_aggregation_plan
        )
    ]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {MAX_GROUP_ROWS_KEY: ROWS_PER_TASK}):
        yield


@pytest.mark.parametrize("instruments", [60, 180])
def test_partition_count_scales_with_input_before_aggregation(
    spark, tmp_path, instruments
):
    input_dir = write_measurements(tmp_path, instruments)
    summary_df = batches.batch_rollup(spark, input_dir)
    assert get_first_aggregation_partition_counts(summary_df) == [
        10 * instruments // ROWS_PER_TASK
    ]
    assert_matches_sql(summary_df, batches.BATCH_ROLLUP_SQL, input_dir)


def test_heavily_duplicated_instrument_is_counted_once(spark, tmp_path):
    input_dir = write_measurements(tmp_path, 5, copies=500)
    assert_matches_sql(
        batches.batch_rollup(spark, input_dir), batches.BATCH_ROLLUP_SQL, input_dir
    )


def test_flagged_batch_rollup_bounds_partition_size(spark, tmp_path):
    input_dir = write_measurements(tmp_path, 120)
    flagged_df = batches.rollup_flagged_batches(spark, input_dir)
    assert get_first_aggregation_partition_counts(flagged_df) == [12]
    assert flagged_df.count() == 1
    assert_matches_sql(flagged_df, batches.ROLLUP_FLAGGED_BATCHES_SQL, input_dir)
