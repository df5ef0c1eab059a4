"""Tests that nearest-neighbour search matches a brute-force comparison in double precision."""

import math

import numpy as np
import pytest

from nightlag.llm import neighbours
from nightlag.llm.neighbours import nearest_neighbours
from tests.support import assert_same_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, score string, shard string"


def test_full_recall_across_blocks_tiles_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CANDIDATE_TILE", 32)
    monkeypatch.setattr(neighbours, "_QUERY_TILE", 5)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))
    vectors[::3] = vectors[0]
    # These vectors differ by less than the int8 quantisation step.
    vectors[1::9] = vectors[1] * (1 + rng.normal(size=(100, 24)) / 1000)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))

    expected = []
    norms = np.sqrt((vectors**2).sum(axis=1))
    for query_id in range(0, 900, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked = sorted(
            (i for i in range(900) if i != query_id), key=lambda i: (-scores[i], i)
        )
        expected += [
            (query_id, rank, i, scores[i].item())
            for rank, i in enumerate(ranked[:5], start=1)
        ]
    assert_same_rows(
        nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, block_values=1000
        ),
        expected,
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        *[(1, [1.0, 0.0])] * 2,
        (2, [3e200, 4e200]),
        (2, [0.0, -1.0]),
        (3, [-1e-200, 0.0]),
        (4, [1.0] * 3),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(nearest_neighbours(vectors_df, vectors_df), expected)
    assert_same_rows(
        nearest_neighbours(
            vectors_df.filter("vec_id = 4"), vectors_df, skip_own_id=False
        ),
        [(4, 1, 4, 1.0)],
    )


def test_handles_empty_input_and_rejects_invalid_k(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(empty_df, empty_df, k=0)
