"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import pairwise

import pytest
import xxhash

from nightlag.llm.components import connected_components
from nightlag.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    near_duplicate_groups,
)
from nightlag.sources.scratch import pin
from tests.llm.corpus import documents, generate_random_text
from tests.support import assert_same_rows, collect_tuples, table


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(a, b, max_distance=4):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 2048), (4, 16), (0, 2048), (7, 2048)]
)
def test_fingerprint_links_match_brute_force_components(spark, distance, tile_rows):
    rng, fingerprints = random.Random(2), {0, -1, -(2**63)}

    def flip_random_bits(bits, count):
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    for _ in range(150):
        bits = rng.getrandbits(64)
        fingerprints |= {
            flip_random_bits(bits, 0),
            flip_random_bits(bits, rng.choice([3, 4, 4, 5, 7])),
        }
    fingerprints |= {flip_random_bits(0, rng.randint(1, 4)) for _ in range(150)}
    edges = collect_tuples(
        link_similar_fingerprints(
            pin(table(spark, "fingerprint bigint", zip(fingerprints))),
            distance,
            tile_rows,
        )
    )
    brute_force_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_within_hamming_distance(a, b, distance)
    ]
    assert roots(fingerprints, edges) == roots(fingerprints, brute_force_edges)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (600, 601),
        (601, 600),
    ]
    expected = roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(table(spark, "one bigint, other bigint", edges)),
        expected.items(),
    )


def test_groups_near_duplicates_and_edge_case_documents(spark, as_if_large):
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "ONE\t", "É", "é", "a b c", "a b " * 70_000]
    for _ in range(8):
        text = generate_random_text(rng, 400)
        texts += [text, text.upper(), f"{text} more", f"new {text} and yet more", text]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    root_ids = roots(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_within_hamming_distance(fingerprints[a], fingerprints[b])
        ],
    )
    assert len(set(root_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, fingerprints[doc_id], root_id, root_id == doc_id)
        for doc_id, root_id in root_ids.items()
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (3, "One"), (None, "one")],
        clashing="fingerprint document root",
    )
    assert_same_rows(
        near_duplicate_groups(docs),
        [*expected, expected[3], (None, fingerprints[3], 3, False)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A  b", "x"),
        (1, "A  b", "y"),
        (1, "other"),
        (None, "alone"),
        (None, "alone"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, clashing="row copy"))
    expected = [
        (1, "A  b", "x"),
        (1, "other", None),
        (None, "alone", None),
        (5, None, None),
    ]
    assert_same_rows(deduplicated_df, [(*row, "row", "copy") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
