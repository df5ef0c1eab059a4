"""Check replayed nightly findings against their reference SQL, and check the size of intermediate results."""

from nightlag.plans import replay
from nightlag.queries import inputs, paths
from tests.flows import write_flows
from tests.support import assert_matches_sql, watching_writes


def read_flow_tables(spark, input_dir):
    return [
        reader(spark, input_dir)
        for reader in (inputs.edges, inputs.runs, inputs.targets)
    ]


def test_replay_does_not_replicate_graph_per_night(spark, tmp_path):
    input_dir = write_flows(tmp_path)
    edges_df, runs_df, targets_df = read_flow_tables(spark, input_dir)
    with watching_writes() as writes:
        findings_df = replay.nightly_findings(edges_df, runs_df, targets_df)
    assert_matches_sql(findings_df, paths.REPLAY_NIGHTLY_REPORTS_SQL, input_dir)
    assert max(output.count for _, output in writes) <= 2 * edges_df.count()


def test_replay_handles_deep_targets_and_high_fan_in(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(replay, "MAX_WALKED_LEVEL", 2)
    monkeypatch.setattr(replay, "PARENTS_AT_ONCE", 2)
    input_dir = write_flows(tmp_path)
    assert_matches_sql(
        replay.nightly_findings(*read_flow_tables(spark, input_dir)),
        paths.REPLAY_NIGHTLY_REPORTS_SQL,
        input_dir,
    )


def test_replay_returns_no_findings_without_runs(spark, tmp_path):
    edges_df, runs_df, targets_df = read_flow_tables(spark, write_flows(tmp_path))
    assert (
        replay.nightly_findings(
            edges_df.filter("job = 'A1'"), runs_df.limit(0), targets_df
        ).collect()
        == []
    )
