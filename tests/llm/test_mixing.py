"""Tests for source mixing: per-source targets, schedule proportions and document selection."""

import random
from collections import Counter

import pytest

from nightlag.llm.mixing import plan_mix
from tests.llm.corpus import documents, generate_random_text
from tests.support import assert_same_rows, collect_tuples, table

# Sorted by code point with nulls last, the sources have weights 5, 2, 1, 5, 2, 1 and a budget of 1.5 * 2100 words.
# "B" and "É" are capped immediately, and "a" is capped after their excess is redistributed.
# "b" and null then split the remaining 3150 - 200 - 0 - 1000 words.
SIZES = {"B": 100, "a": 500, "b": 750, "É": 0, "日": 0, None: 750}
TARGETS = {"B": 200, "a": 1000, "b": 975, "É": 0, "日": 0, None: 975}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = [(900, None, "É"), (901, " \n", "日"), (902, "", "a")]
    rows += [(None, " twice\x0bover\xa0again ", "b")] * 2
    for source, remaining in SIZES.items():
        remaining -= 4 * (source == "b")
        while remaining:
            num_words = min(remaining, rng.choice([1, 5, 20, 90]))
            rows.append((len(rows), generate_random_text(rng, num_words), source))
            remaining -= num_words
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows, clashing="size row copy words")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, (5, 2, 1), block_words=8)


def test_each_source_meets_its_target(rows, mix):
    ledger = mix.ledger().collect()
    words_by_source = Counter()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert_same_rows([row[:2] for row in ledger], sizes)
    for row in ledger:
        assert (row.source_size, row.target) == (
            SIZES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert row.size <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == Counter(TARGETS)


def test_every_schedule_prefix_follows_target_proportions(mix):
    slots = sorted(mix.schedule.groupBy("slot", "source").sum("words").collect())
    assert len({slot for slot, *_ in slots}) == len(slots)
    assert Counter(num_words for *_, num_words in slots) == {8: len(slots) - 2, 7: 2}
    slot_counts = Counter()
    for prefix_length, (_, source, _) in enumerate(slots, start=1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - prefix_length * target / 3150) < 4
            for name, target in TARGETS.items()
        )


def test_mixed_documents_match_ledger_regardless_of_partitioning(
    rows, docs, mix, as_if_large
):
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id] == row.text
        word_counts[row.doc_id] += len(row.text.encode().split())
    ledger_df = plan_mix(docs.repartition(3), (5, 2, 1), block_words=8).ledger()
    rounded_df = ledger_df.filter("size > 0").selectExpr(
        "doc_id", "size * bigint(round(taken / size)) AS taken"
    )
    assert word_counts == Counter(
        dict(collect_tuples(rounded_df.groupBy("doc_id").sum("taken")))
    )


def test_rounds_last_document_of_source_to_nearest_whole_copy(spark):
    docs = documents(spark, [(1, "w " * 10, "a"), (2, "x " * 10, "b")])
    mixed_df = plan_mix(docs, (17, 13)).documents(docs)
    assert_same_rows(
        mixed_df, [(1, "w " * 10, "a"), (1, "w " * 10, "a"), (2, "x " * 10, "b")]
    )


def test_handles_weights_dataframe_and_very_long_text(spark):
    docs = documents(
        spark, [(1, "w " * 200_000, "a"), (2, "x y", None), (3, "z", "unlisted")]
    )
    weights_df = table(
        spark,
        "source string, weight double",
        [("a", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    result_df = (
        plan_mix(docs, weights_df, budget=9, max_epochs=2.5)
        .ledger()
        .select("doc_id", "taken")
    )
    assert_same_rows(result_df, [(1, 500_000), (2, 5), (3, 0)])


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, []), (1,)).ledger().collect() == []
