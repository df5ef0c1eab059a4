"""Tests that sentence span deduplication matches a sequential reference implementation."""

import random
import re

import pytest

from nightlag.llm.sentence_dedup import remove_repeated_spans
from tests.llm.corpus import documents, generate_random_text
from tests.support import assert_same_rows


def brute_force_dedup(corpus, passage_words=51):
    seen_spans, seen_windows = set(), set()
    for doc_id, sentences in enumerate(corpus):
        removed_sentences = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                words = tuple("".join(sentences[start:stop]).lower().split())
                if len(words) >= (12 if stop - start >= 3 else 25):
                    removed_sentences |= (
                        set(range(start, stop)) if words in seen_spans else set()
                    )
                    seen_spans.add(words)
                    break
        tokens = [
            (i, token)
            for i, sentence in enumerate(sentences)
            for token in re.findall(r"\s*\S+\s*", sentence)
        ]
        removed_tokens = {
            i
            for i, (sentence_index, _) in enumerate(tokens)
            if sentence_index in removed_sentences
        }
        normalised = [token.strip().lower() for _, token in tokens]
        for start in range(len(tokens) - passage_words + 1):
            window = tuple(normalised[start : start + passage_words])
            removed_tokens |= (
                set(range(start, start + passage_words))
                if window in seen_windows
                else set()
            )
            seen_windows.add(window)
        remaining_tokens = (
            token for i, (_, token) in enumerate(tokens) if i not in removed_tokens
        )
        yield doc_id, "".join(remaining_tokens), len(sentences), len(
            {tokens[i][0] for i in removed_tokens}
        )


def test_keeps_only_first_occurrence(spark, any_size):
    rng = random.Random(9)
    endings = [".", "?!", '."', " 3.14."]
    pool = [
        generate_random_text(rng, rng.choice([1, 2, 6, 9, 14, 30]))
        + rng.choice(endings)
        for _ in range(60)
    ]
    corpus = []
    for _ in range(50):
        spans = [
            pool[start : start + rng.randint(1, 6)]
            for start in rng.choices([0] * 20 + list(range(60)), k=4)
        ]
        sentences = (
            rng.choice([str, str.upper])(sentence)
            for span in spans
            for sentence in span
        )
        corpus.append(
            [
                sentence + rng.choice([" ", "  ", "\n", " \r\n\n"])
                for sentence in sentences
            ]
        )
    expected = list(brute_force_dedup(corpus))
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    result_df = remove_repeated_spans(
        documents(spark, reversed(list(enumerate(map("".join, corpus)))))
    )
    assert_same_rows(result_df.drop("removed"), expected)


def test_removes_long_duplicate_passages_regardless_of_sentence_boundaries(spark):
    rng = random.Random(14)
    multi_sentence = f"{generate_random_text(rng, 31)}. {generate_random_text(rng, 11)}. {generate_random_text(rng, 11)}."
    mid_sentence = generate_random_text(rng, 51)
    too_short = generate_random_text(rng, 50)
    rows = [
        (1, f"One {multi_sentence} Two."),
        (2, f"Hello. Three {multi_sentence} Four."),
        (3, f"Five {mid_sentence} six."),
    ]
    rows += [
        (4, f"Seven {mid_sentence.upper()} eight."),
        (5, f"Nine {too_short} ten."),
        (6, f"Eleven {too_short} twelve."),
    ]
    expected = [
        (*rows[0], 4, 0, []),
        (2, "Hello. Three Four.", 5, 3, [(1, 4)]),
        (*rows[2], 1, 0, []),
    ]
    expected += [
        (4, "Seven eight.", 1, 1, [(0, 1)]),
        (*rows[4], 1, 0, []),
        (*rows[5], 1, 0, []),
    ]
    assert sorted(remove_repeated_spans(documents(spark, rows)).collect()) == expected


@pytest.mark.parametrize("passage_words", [8, 51])
def test_removes_every_duplicate_window(spark, as_if_large, passage_words):
    rng = random.Random(15)
    pool = [
        word + rng.choice([" "] * 30 + [".\n"])
        for word in generate_random_text(rng, 9000).split()
    ]
    pool[500:600] = ["la "] * 100
    corpus = []
    for _ in range(80):
        spans = (
            pool[start : start + rng.randint(1, 120)]
            for start in rng.choices(range(len(pool)), k=3)
        )
        corpus.append(
            "".join(word for span in spans for word in span).splitlines(keepends=True)
        )
    result_df = remove_repeated_spans(
        documents(spark, enumerate(map("".join, corpus))), passage_words=passage_words
    )
    assert_same_rows(
        result_df.drop("removed"), list(brute_force_dedup(corpus, passage_words))
    )


def test_handles_edge_case_rows(spark):
    line = "one two three four\n"
    long_sentence = "no stop " * 100_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, line * 5000), (None, line * 3)]
    rows += [(5, long_sentence), (5, long_sentence), (6, long_sentence)]
    rows.append((7, "...一。二！ three"))
    expected = [
        (1, "", 0, 0),
        (2, "", 0, 0),
        (3, " \n", 1, 0),
        (4, "", 5000, 5000),
        (None, line * 3, 3, 0),
    ]
    expected += [
        (5, "no stop ", 1, 1),
        (5, "no stop ", 1, 1),
        (6, "", 1, 1),
        (7, "...一。二！ three", 3, 0),
    ]
    distinct_words = " ".join(map(str, range(200_000)))
    rows += [(8, distinct_words), (8, distinct_words), (9, distinct_words)]
    expected += [(8, distinct_words, 1, 0), (8, distinct_words, 1, 0), (9, "", 1, 1)]
    result_df = remove_repeated_spans(
        documents(spark, rows, clashing="kept hash sentences")
    )
    assert_same_rows(result_df.drop("removed"), expected)


def test_matching_ignores_case_and_whitespace_but_respects_word_boundaries(spark):
    rows = [
        (1, "École d’été。Straße\tzwei.”\vΟΔΟΣ drei"),
        (2, " \nécole  D’ÉTÉ。 straße zwei.” οδος drei\r\n"),
    ]
    rows.append((3, "École d’été。Straßez wei.” ΟΔΟΣ drei"))
    result_df = remove_repeated_spans(documents(spark, rows), min_words=6)
    assert_same_rows(
        result_df.drop("removed"), [(*rows[0], 3, 0), (2, "", 3, 3), (*rows[2], 3, 0)]
    )


def test_does_not_deduplicate_whitespace_only_texts(spark):
    result_df = remove_repeated_spans(
        documents(spark, [(1, " "), (2, " ")]), span_sentences=1, min_words=1
    )
    assert_same_rows(result_df.drop("removed"), [(1, " ", 1, 0), (2, " ", 1, 0)])


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
