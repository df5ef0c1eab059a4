"""Test substring deduplication against a brute-force count of every minimum-length substring."""

import random
import re
from collections import Counter

import pytest

from nightlag.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import documents, generate_random_text
from tests.support import assert_same_rows, settings


def brute_force_dedup(rows, min_length):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[start : start + min_length]
        for content in contents
        for start in range(len(content))
    )
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if counts[content[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(content), sum(duplicate_mask), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def generate_corpus(min_length):
    """Generate documents with shared passage fragments of about ``min_length`` at the start, middle and end."""
    rng = random.Random(min_length)
    passages = [generate_random_text(rng, min_length) for _ in range(3)]

    def sample_fragment():
        start = rng.randrange(min_length)
        return rng.choice(passages)[
            start : start + rng.randint(min_length * 3 // 4, min_length * 5 // 4)
        ]

    texts = [
        "".join(
            rng.choice([sample_fragment(), generate_random_text(rng, min_length // 9)])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", weights=(min_length, 3), k=4 * min_length))
        for _ in range(10)
    ]
    unique_text = generate_random_text(rng, min_length)
    texts += [None, "", "short", "x" * min_length, "y" * (min_length + 1), "日本" * 900]
    texts += [
        unique_text[:min_length],
        unique_text[min_length:],
        generate_random_text(rng, 9000),
    ]
    return [
        *enumerate(texts),
        (1, generate_random_text(rng, 50) + sample_fragment()),
        (None, sample_fragment()),
        *[(500, generate_random_text(rng, min_length))] * 2,
    ]


@pytest.mark.parametrize(("length", "max_sorted_phrases"), [(200, 50_000), (13, 4)])
def test_removes_exactly_the_repeated_substrings(spark, length, max_sorted_phrases):
    rows = generate_corpus(length)
    docs = documents(spark, rows, clashing="kept content start")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = remove_repeated_strings(
            docs, length, max_sorted_phrases=max_sorted_phrases
        ).collect()
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.removed)), row.kept) for row in actual],
        brute_force_dedup(rows, length),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
