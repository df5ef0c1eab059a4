"""Tests that fingerprint collision rates approximate the weighted Jaccard similarity of the texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit

from nightlag.llm.fingerprints import fingerprint_documents, estimate_similarity
from tests.llm.corpus import documents, generate_random_text
from tests.support import get_physical_plan, collect_tuples, settings, table


def jaccard(*texts):
    term_counts = (Counter(text.split()) for text in texts)
    left, right = (
        Counter({word: 1 + math.log(count) for word, count in counts.items()})
        for counts in term_counts
    )
    return (left & right).total() / (left | right).total()


def test_estimate_approximates_weighted_jaccard(spark):
    rng, pairs = random.Random(7), []
    for i in range(120):
        words = generate_random_text(rng, 30).split()
        # Half of the pairs share the same words and differ only in term frequency.
        other_words = (
            words if i % 2 else words[: i // 4] + generate_random_text(rng, 10).split()
        )
        pairs.append(
            [
                "".join(f"{word} " * rng.choice([1, 1, 3, 40]) for word in doc)
                for doc in (words, other_words)
            ]
        )
    fingerprints = dict(
        collect_tuples(
            fingerprint_documents(
                documents(spark, enumerate(text for pair in pairs for text in pair))
            )
        )
    )
    pairs_df = table(
        spark,
        "one string, other string",
        [(fingerprints[i], fingerprints[i + 1]) for i in range(0, 240, 2)],
    )
    estimates = [
        estimate
        for (estimate,) in collect_tuples(
            pairs_df.select(estimate_similarity(col("one"), col("other")))
        )
    ]

    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    std_error = math.sqrt(0.25 / 64)
    assert max(map(abs, errors)) < 4 * std_error
    assert all(
        abs(sum(half) / 60) < 3 * std_error / math.sqrt(60)
        for half in (errors[::2], errors[1::2])
    )


def test_estimate_approximates_weighted_jaccard_with_many_distinct_terms(spark):
    shared_text = "".join(f"both{i} " * 20 for i in range(20_000))
    pair = [
        shared_text + " ".join(f"{side}{i}" for i in range(60_000))
        for side in ("left", "right")
    ]
    fingerprints = dict(
        collect_tuples(
            fingerprint_documents(documents(spark, enumerate(pair)), samples=512)
        )
    )
    (estimate,) = (
        spark.range(1)
        .select(estimate_similarity(lit(fingerprints[0]), lit(fingerprints[1])))
        .first()
    )
    assert abs(estimate - jaccard(*pair)) < 3 * math.sqrt(0.25 / 512)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\x0b"),
        (4, "a b"),
        (4, "a b"),
        (None, "\tB  A\r\n"),
    ]
    rows += [(5, "a b " * 100_000), (5, "c")]
    result_df = fingerprint_documents(
        documents(spark, rows, clashing="term fingerprint gamma"), samples=16
    )
    ids_by_fingerprint = {}
    for doc_id, fingerprint in collect_tuples(result_df):
        assert re.fullmatch("[0-9a-f]{64}", fingerprint)
        ids_by_fingerprint.setdefault(fingerprint, []).append(doc_id or 0)
    assert sorted(map(sorted, ids_by_fingerprint.values())) == [
        [0, 4],
        [1, 2, 3],
        [5],
        [5],
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_codegen_methods_stay_below_jit_size_limit(spark, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fingerprint_documents(documents(spark, [(1, "a")])).explain("codegen")
    sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert sizes and all(0 < size < 7000 for size in sizes), sizes


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, []), samples=16).collect() == []
