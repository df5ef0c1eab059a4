"""Group near-duplicate documents by SimHash, using a grid index over the bit counts of fingerprint segments.

A fingerprint is embedded as the point whose 32 coordinates count the set bits of its two-bit segments.
Flipping a bit moves that point by one step, so the Manhattan distance between two points is a lower bound
on the fingerprints' Hamming distance. Points within distance d differ on at most d axes. The axes are split
into bands, and each combination that omits d bands defines one grid; two such points share a cell in at least
one of those grids. Within cells, candidate pairs are filtered by Manhattan distance and verified by Hamming distance.

Only distinct fingerprints are indexed, so exact duplicates add no comparisons. A skewed cell is split into tiles
for separate tasks, and each task returns a spanning forest of the edges it finds rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from nightlag.llm.batches import iter_values, limit_arrow_batch_size, rebatch_by_key
from nightlag.llm.components import connected_components, union_sets
from nightlag.llm.frames import document_key, settle, text_or_empty
from nightlag.operators.ordered import top_n_per_group
from nightlag.operators.skew import join_lookup
from nightlag.session import estimate_task_count
from nightlag.sources.scratch import MaterializedTable

_NUM_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555
# The probability that two random fingerprints have the same bit count on one axis.
_AXIS_COLLISION_PROBABILITY = 3 / 8
_MAX_GRIDS = 500
_SHINGLE_BATCH_SIZE = 65_536


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of
    the XXH64 hashes of the space-joined shingles, including duplicates. A text with too few words forms a single
    shingle; a null text, or one without words, has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
        bit_votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        ):
            bit_votes += 2 * np.unpackbits(hash_batch.view(np.uint8)).reshape(
                -1, 64
            ).sum(axis=0, dtype=np.int32) - len(hash_batch)
        return int.from_bytes(
            np.packbits(bit_votes > 0).tobytes(), "little", signed=True
        )

    @arrow_udf("long")
    def fingerprint_udf(contents: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, iter_values(contents)), pa.int64())

    return fingerprint_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id and is_first for each row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    connected component, and ``is_first`` flags the document with that id. Null, empty and blank texts have the
    fingerprint 0 and are matched like any other. Null ids sort last. Duplicate rows get the same result; ties
    between different texts with the same id are broken by hash. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, tile_rows)
    return groups.select("document.doc_id", "fingerprint", "component_id", "is_first")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, tile_rows)
        .filter("is_first")
        .select("document")
    )
    keyed_rows = docs.select(document_key().alias("document"), struct("*").alias("row"))
    # Duplicate rows of a document have the same text, so use the other columns as a tiebreaker.
    order_by = [to_json(col("row").dropFields("text"))]
    return (
        top_n_per_group(keyed_rows, ["document"], order_by, 1, "copy")
        .join(canonical_keys, "document", "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = settle(
        docs.select(document_key().alias("document"), fingerprint)
    )
    materialize = partial(settle, from_rows=doc_fingerprints.count)
    sort_key = struct(col("document.doc_id").isNull().alias("nameless"), "document")
    distinct = materialize(
        doc_fingerprints.rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    # Each fingerprint contributes at most about one edge per grid.
    estimated_edges = distinct.count * len(
        _build_grid_masks(distinct.count, max_distance, tile_rows)
    )
    roots = connected_components(
        link_similar_fingerprints(distinct, max_distance, tile_rows), estimated_edges
    )
    members = materialize(
        distinct.rows.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    ).rows
    canonical_by_root = materialize(
        members.groupBy("root").agg(F.min("first").alias("leader"))
    )
    members_with_canonical = join_lookup(
        members.drop("first"), canonical_by_root, ["root"]
    )
    canonical_doc = coalesce("leader", "first")["document"].alias("leader")
    canonical_by_fingerprint = materialize(
        distinct.rows.join(members_with_canonical, "fingerprint", "left").select(
            "fingerprint", canonical_doc
        )
    )
    return join_lookup(
        doc_fingerprints.rows, canonical_by_fingerprint, ["fingerprint"]
    ).withColumns(
        {
            "component_id": col("leader.doc_id"),
            "is_first": col("leader") == col("document"),
        }
    )


def link_similar_fingerprints(
    distinct: MaterializedTable, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (one, other) that transitively connect all distinct fingerprints within ``max_distance`` bits."""
    masks = [
        f"{mask}L"
        for mask in _build_grid_masks(distinct.count, max_distance, tile_rows)
    ]
    # Sum each pair of bits as a carry bit and a low bit to avoid overflow.
    high_bits = "shiftrightunsigned(fingerprint, 1)"
    bit_counts = f"shiftleft(fingerprint & {high_bits} & {_LOW_BITS_MASK}L, 1) | ((fingerprint ^ {high_bits}) & {_LOW_BITS_MASK}L)"
    cell_assignments = distinct.rows.selectExpr(
        "fingerprint", f"explode(array({', '.join(masks)})) AS axes"
    )
    cell_assignments = cell_assignments.selectExpr(
        "fingerprint", f"xxhash64(axes, ({bit_counts}) & axes) AS cell"
    )

    skewed_cell_sizes = (
        cell_assignments.groupBy("cell").count().filter(col("count") > tile_rows)
    )
    n_parts = ceil(col("count") / tile_rows).alias("parts")
    skewed_cells = settle(
        skewed_cell_sizes.select("cell", n_parts), from_rows=len(masks) * distinct.count
    )
    # Split each skewed cell into parts and create one tile per pair of parts.
    tiles_expr = """if(parts IS NULL, array(cell), transform(array_remove(sequence(0L, parts - 1), part), partner ->
        xxhash64(cell, least(part, partner), greatest(part, partner))))"""
    tiled = (
        join_lookup(cell_assignments, skewed_cells, ["cell"], "left")
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .selectExpr(f"explode({tiles_expr}) AS tile", "fingerprint")
    )
    n_tasks = estimate_task_count(tiled.sparkSession, len(masks) * distinct.count)
    partitioned = (
        tiled.repartition("tile")
        .coalesce(n_tasks)
        .sortWithinPartitions("tile", "fingerprint")
    )
    return partitioned.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "one long, other long"
    )


def _build_grid_masks(n_points: int, max_distance: int, tile_rows: int) -> list[int]:
    """Return each grid's axes as a signed bitmask. Larger inputs use more, finer grids with the same matches."""
    if not 0 <= max_distance < _NUM_AXES or tile_rows < 1:
        raise ValueError(
            f"max_distance must lie between 0 and {_NUM_AXES - 1}, and tile_rows be positive"
        )
    n_bands = min(max_distance + 2, _NUM_AXES)

    def estimate_cell_size() -> float:
        return n_points * _AXIS_COLLISION_PROBABILITY ** (
            _NUM_AXES * (n_bands - max_distance) / n_bands
        )

    while (
        estimate_cell_size() > tile_rows / 8
        and n_bands < _NUM_AXES
        and math.comb(n_bands + 1, max_distance) <= _MAX_GRIDS
    ):
        n_bands += 1
    band_masks = [
        sum(0b11 << 2 * axis for axis in range(band, _NUM_AXES, n_bands))
        for band in range(n_bands)
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(band_masks, n_bands - max_distance)
    ]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the rows at offsets 1, 2, ... in its tile, vectorized across tiles."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        # Encode counts in unary (00, 01, 11), so that the popcount of two points' XOR is their Manhattan distance.
        points = ((bits | bits >> 1) & _LOW_BITS_MASK) | (
            (bits & bits >> 1 & _LOW_BITS_MASK) << 1
        )
        roots = np.arange(len(batch))
        indices, offset = roots.copy(), 0
        while len(indices):
            offset += 1
            indices = indices[indices + offset < len(batch)]
            indices = indices[tiles[indices] == tiles[indices + offset]]
            candidates = indices[
                np.bitwise_count(points[indices] ^ points[indices + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            roots = union_sets(roots, matches, matches + offset)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[roots][is_non_root],
            }
        )
