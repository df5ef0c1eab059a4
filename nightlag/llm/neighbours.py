"""Exact nearest-neighbour search by cosine similarity, using a block matrix join over int8-quantised vectors.

Queries are hash-partitioned into blocks and candidates into shards, and each block is cogrouped with each
shard. Within a task, int8 tile products estimate every similarity with a proven error bound. Only pairs that
could reach a query's top k are rescored in double precision, and heaps retain the best of those. The bounds
never prune a true neighbour, so recall is 1.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nightlag.operators.ordered import top_n_per_group

_QUERY_TILE, _CANDIDATE_TILE = 256, 4096
# Tolerance for floating-point rounding in the arithmetic around the exact integer products.
_ROUNDING = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    skip_own_id: bool = True,
    block_values: int = 2_000_000,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity: query_id, rank (1-based), vec_id, score.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Ties go to
    the smaller id. ``skip_own_id`` excludes the candidate with the query's id. Rows with a null id are dropped,
    as are vectors that are null, empty, all zero or contain a null or non-finite component. Only vectors of
    the same dimension are compared. Duplicate ids count once, with their highest score.
    Each block or shard holds about ``block_values`` components, which bounds memory per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = _count_blocks(queries, block_values)
    min_shards = math.ceil(
        2 * queries.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_shards = max(_count_blocks(candidates, block_values), min_shards)

    def partition_and_replicate(
        rows: DataFrame, own: str, own_count: int, other: str, other_count: int
    ):
        bucketed_df = rows.withColumn(
            own, pmod(xxhash64("vec_id"), lit(own_count)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            other, explode(sequence(lit(0), lit(other_count - 1)))
        )
        return replicated_df.groupBy("length", "block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    scored_pairs_df = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    top_k_df = top_n_per_group(
        scored_pairs_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    def is_null_or_non_finite(value: Column) -> Column:
        return value.isNull() | ~(F.abs(value) < math.inf)

    vector = col("embedding")
    is_valid = exists(vector, lambda value: value != 0) & ~exists(
        vector, is_null_or_non_finite
    )
    valid_df = rows.filter(col("vec_id").isNotNull() & is_valid)
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector", "size(embedding) AS length"
    )


def _count_blocks(rows: DataFrame, block_values: int) -> int:
    return max(1, math.ceil((rows.agg(F.sum("length")).first()[0] or 0) / block_values))


class _QuantisedTile(NamedTuple):
    """A batch of distinct vectors. Each unit vector equals ``step * codes`` plus a residual of norm ``error``."""

    ids: list[list[int]]
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    step: np.ndarray
    error: np.ndarray


def _build_tiles(rows: pa.Table, size: int) -> list[_QuantisedTile]:
    """Deduplicate and quantise the vectors, then split them into tiles. Each vector keeps a sorted list of its ids."""
    values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors, inverse_indices = np.unique(
        values.reshape(len(rows), -1), axis=0, return_inverse=True
    )
    ids = [[] for _ in vectors]
    for vec_id, vector_index in sorted(
        set(zip(rows["vec_id"].to_pylist(), inverse_indices.ravel().tolist()))
    ):
        ids[vector_index].append(vec_id)

    # Scaling by a power of two preserves cosine similarity and keeps the squares within floating-point range.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    step = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / step[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * step[:, None], axis=1)
    fields = (ids, vectors, norms, codes, step, error)
    return [
        _QuantisedTile(*(field[start : start + size] for field in fields))
        for start in range(0, len(ids), size)
    ]


def _cosine_bounds(
    one: _QuantisedTile, other: _QuantisedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper Cauchy-Schwarz bounds on the pairwise cosine similarities of two tiles."""
    # BLAS multiplies the integers as floats, so pick a dtype wide enough to keep their sums exact.
    dtype = np.float32 if one.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimate = (one.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
        one.step, other.step
    )
    error_bound = np.outer(1 + one.error, 1 + other.error) - (1 - _ROUNDING)
    return estimate - error_bound, estimate + error_bound


def _top_k_in_shard(
    query_tile: _QuantisedTile, shard: list[_QuantisedTile], count: int
) -> list[list[tuple]]:
    """Return one heap per query, holding the shard's top ``count`` (score, -id) entries."""
    heaps = [[] for _ in query_tile.ids]
    for tile in shard:
        lower, upper = _cosine_bounds(query_tile, tile)
        thresholds = np.array(
            [heap[0][0] if len(heap) == count else -np.inf for heap in heaps]
        )
        if len(tile.ids) >= count:
            thresholds = np.maximum(
                thresholds, np.partition(lower, -count, axis=1)[:, -count]
            )
        rows, columns = np.nonzero(upper >= thresholds[:, None])
        for row, candidate_indices in zip(
            np.unique(rows), np.split(columns, np.flatnonzero(np.diff(rows)) + 1)
        ):
            dot_products = (
                tile.vectors[candidate_indices] * query_tile.vectors[row]
            ).sum(axis=1)
            scores = dot_products / (
                tile.norms[candidate_indices] * query_tile.norms[row]
            )
            heap = heaps[row]
            for column, score in zip(candidate_indices.tolist(), scores.tolist()):
                for vec_id in tile.ids[column][:count]:
                    (heapq.heappush if len(heap) < count else heapq.heappushpop)(
                        heap, (score, -vec_id)
                    )
    return heaps


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return scored pairs that include the shard's top ``k`` candidates for each query in the block."""
    best_scores: dict[tuple[int, int], float] = {}
    if len(block) and len(shard):
        tiles = _build_tiles(shard, _CANDIDATE_TILE)
        ids = [vec_id for tile in tiles for vec_ids in tile.ids for vec_id in vec_ids]
        # Reserve extra heap capacity for the self-match and for ids with multiple vectors.
        heap_size = k + 1 + len(ids) - len(set(ids))
        for query_tile in _build_tiles(block, _QUERY_TILE):
            for query_ids, heap in zip(
                query_tile.ids, _top_k_in_shard(query_tile, tiles, heap_size)
            ):
                for query_id in query_ids:
                    for score, negated_id in heap:
                        pair = (query_id, -negated_id)
                        if not (skip_own_id and query_id == -negated_id):
                            best_scores[pair] = max(score, best_scores.get(pair, score))
    return pa.table(
        {
            "query_id": pa.array([query_id for query_id, _ in best_scores], pa.int64()),
            "vec_id": pa.array([vec_id for _, vec_id in best_scores], pa.int64()),
            "score": pa.array(list(best_scores.values()), pa.float64()),
        }
    )
