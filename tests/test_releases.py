"""Check release chains against their reference SQL, and check the size of materialized intermediate results."""

import pytest

from nightlag.queries import paths
from nightlag.session import MAX_GROUP_ROWS_KEY
from tests.flows import write_flows
from tests.support import assert_matches_sql, settings, watching_writes


@pytest.fixture
def flows(tmp_path):
    return write_flows(tmp_path)


def test_release_chain_uses_single_window_and_numeric_node_ids(spark, flows):
    with watching_writes() as writes:
        chains_df = paths.trace_release_chain(spark, flows)
    assert_matches_sql(chains_df, paths.TRACE_RELEASE_CHAIN_SQL, flows)
    pointer_writes = [
        (plan, output.rows) for plan, output in writes if "next" in output.rows.columns
    ]
    assert sum(plan.count(") Window\n") for plan, _ in pointer_writes) == 1
    assert all(
        df.dtypes == [("node", "bigint"), ("next", "bigint")]
        for _, df in pointer_writes
    )


def test_skewed_jobs_are_sorted_in_daily_partitions(spark, flows):
    large_input_conf = {
        MAX_GROUP_ROWS_KEY: 120,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_input_conf), watching_writes() as writes:
        assert_matches_sql(
            paths.trace_release_chain(spark, flows),
            paths.TRACE_RELEASE_CHAIN_SQL,
            flows,
        )
    assert any("day#" in plan for plan, _ in writes)
