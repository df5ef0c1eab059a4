"""Tests that report queries match brute-force reference implementations at the smallest scale factor."""

import struct
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from nightlag.llm import queries
from nightlag.llm.bpe import Vocabulary
from nightlag.sources.tables import table_path
from tests.llm import test_licenses, test_pii, test_simhash, test_suffix_dedup
from tests.support import assert_same_rows, data_dir

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(folder, "documents")).to_pylist()
    }


def digest(content):
    return sha256(content).hexdigest()


def test_license_report(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        words = test_licenses.tokenize(text)
        matches = {
            start: label
            for phrase, label in LICENSE_FAMILIES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        positions = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *positions,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report = queries.license_report(spark, folder).collect()
    assert_same_rows([row[:6] for row in report], expected)
    assert {"apache,apache-2.0", "all-rights-reserved"} & {row.labels for row in report}


def test_nearest_embeddings(spark, folder):
    embeddings = pq.read_table(table_path(folder, "embeddings")).sort_by("vec_id")
    ids = embeddings["vec_id"].to_pylist()
    vectors = np.array(embeddings["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id, scores in zip(ids, (unit_vectors @ unit_vectors.T).tolist()):
        candidates = (
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )
        ranked = sorted(candidates) if query_id % 50 == 0 else []
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], start=1)
        ]
    assert_same_rows(queries.nearest_embeddings(spark, folder), expected)


def test_simhash_groups(spark, folder, texts):
    hashes = {doc_id: test_simhash.fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for src in hashes
        for dst in hashes
        if test_simhash.is_within_hamming_distance(hashes[src], hashes[dst])
    ]
    roots = test_simhash.roots(hashes, edges)
    expected = [
        (doc_id, f"{hashes[doc_id] % 2**64:016x}", root)
        for doc_id, root in roots.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, folder), expected)


def test_token_digests(spark, folder, texts):
    vocabulary = Vocabulary.load()
    encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded = (
        (doc_id, encoder.encode_ordinary(text), text.encode())
        for doc_id, text in texts.items()
    )
    expected = [
        (doc_id, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(content))
        for doc_id, ids, content in encoded
    ]
    assert_same_rows(queries.token_digests(spark, folder), expected)


def test_repeated_bytes_report(spark, folder, texts):
    deduplicated = test_suffix_dedup.brute_force_dedup(list(texts.items()), 200)
    expected = [
        (*counts, len(spans), digest(remaining_bytes))
        for *counts, spans, remaining_bytes in deduplicated
    ]
    assert_same_rows(queries.repeated_bytes_report(spark, folder), expected)


def test_pii_report(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = test_pii.find_expected_spans(text)
        counts = (
            [kind for kind, *_ in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                doc_id,
                *counts,
                digest(",".join(":".join(map(str, span)) for span in spans).encode()),
            )
        )
    assert_same_rows(queries.pii_report(spark, folder).drop("spans"), expected)
