"""Test the lexicon automaton against reference edit distances, plus context scoring and held-out accuracy.

The insults in this module are synthetic test data.
"""

import random
import zlib
from functools import cache

import numpy as np

from nightlag.llm import queries
from nightlag.llm.lexicon_automaton import LexiconAutomaton, Term
from nightlag.llm.tables import read_labels
from nightlag.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from nightlag.llm.toxicity_training import fit_toxicity
from tests.llm.corpus import documents, generate_random_text
from tests.support import data_dir, collect_tuples, table

LABELS_SCHEMA = "doc_id bigint, toxic int"

TOXIC_TEXTS = [
    "You are an idiot.",
    "what a stupd l0ser",
    "Shut up, you IDIIOT!",
    "Du bist ein Volidiott",
    'He said "hi". You moron.',
]
NON_TOXIC_TEXTS = [
    'The word "idiot" comes from Greek.',
    "They called me an idiot, which hurt.",
    "You are not stupid.",
    "> you moron\nPlease be civil.",
    "Er schrieb „Dummkopf“ an die Tafel.",
    "You can lower your laser, if that is the idiom.",
]


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def find_closest_term(word, terms):
    matches = []
    for term_index, term in enumerate(terms):
        prefix_lengths = range(1, len(word) + 1) if term.is_stem else [len(word)]
        edits = min(distance(word[:length], term.text) for length in prefix_lengths)
        matches += [(edits, term_index)] if edits <= term.max_edits else []
    return min(matches, default=(-1, -1))


def test_automaton_matches_brute_force_edit_distance():
    rng = random.Random(11)
    lengths = [4, 4, 5, 5, 6, 7, 8, 9, 10] * 2
    terms = [
        Term("".join(rng.choices("abé", k=length)), length % 3 == 0)
        for length in lengths
    ]
    words = ["".join(rng.choices("aabbééx", k=rng.randint(1, 12))) for _ in range(2500)]
    text = " -".join(words).upper()
    starts, stops, term_indices, edits = LexiconAutomaton.build(terms).read(
        np.array(list(map(ord, text)))
    )
    assert [text[start:stop].lower() for start, stop in zip(starts, stops)] == words
    assert list(zip(edits, term_indices)) == [
        find_closest_term(word, terms) for word in words
    ]
    assert set(edits) == {-1, 0, 1, 2}


def test_context_distinguishes_abuse_from_quotation(spark):
    scored = score_toxicity(
        documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    ).collect()
    assert [row.text for row in scored if row.toxicity >= 0.5] == TOXIC_TEXTS
    assert [term[:3] for term in scored[1].toxic_terms] == [
        ("stupd", 7, 1),
        ("l0ser", 13, 1),
    ]


def test_matches_terms_with_first_character_edit(spark):
    # These misspellings are synthetic test data.
    words = ["1diot", "5tupid", "tupid", "xmoron"]
    texts = [
        *(f"You {word}!" for word in words),
        "Pitch your tent closer to the ditch.",
    ]
    *toxic_rows, non_toxic_row = score_toxicity(
        documents(spark, enumerate(texts))
    ).collect()
    assert [[term[:3] for term in row.toxic_terms] for row in toxic_rows] == [
        [(word, 4, 1)] for word in words
    ]
    assert (
        all(row.toxicity >= 0.5 for row in toxic_rows)
        and non_toxic_row.toxic_terms == []
    )


def test_drop_toxic_handles_edge_case_rows(spark):
    text_with_toxic_suffix = "fine " * 100_000 + "you idiot " * 2000
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (None, "fine"),
        (3, "i" * 300_000),
        (4, "😀"),
    ]
    docs = documents(
        spark, [*non_toxic_rows, (5, text_with_toxic_suffix)], clashing="toxicity row"
    )
    assert collect_tuples(drop_toxic(docs)) == [
        (*row, None, "toxicity", "row") for row in non_toxic_rows
    ]


def test_fit_returns_default_model_without_both_classes(spark):
    labels = table(spark, LABELS_SCHEMA, [(1, 0), (2, None), (None, 1), (9, 1)])
    assert (
        fit_toxicity(documents(spark, [(1, None), (2, "a")]), labels) == ToxicityModel()
    )
    assert score_toxicity(documents(spark, [])).collect() == []


def test_learned_stem_matches_unseen_suffixes_and_misspellings(spark):
    rng = random.Random(12)
    slurs = [
        " ".join(f"zorblax{suffix}" for suffix in rng.sample("abcdefghij", 3))
        for _ in range(15)
    ]
    train_texts = [
        f"{generate_random_text(rng, 60)} {slur}" for slur in slurs + [""] * 45
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 15)) for doc_id in range(60)]
    )
    model = fit_toxicity(documents(spark, enumerate(train_texts)), labels)
    unseen_texts = [
        f"{generate_random_text(rng, 60)} {words}"
        for words in ("zorblaxer Zorblaxing", "zorbllax zorlax z0rblaxes", "")
    ]
    scored = score_toxicity(documents(spark, enumerate(unseen_texts)), model).collect()
    assert [row.toxicity >= 0.5 for row in scored] == [True, True, False]


def test_precision_and_recall_on_held_out_documents(spark):
    labels = dict(
        collect_tuples(read_labels(spark, data_dir("sf0.1")).select("doc_id", "toxic"))
    )
    scores = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = map(
        predictions_and_labels.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) > 0.9
        and true_positives / (true_positives + false_negatives) > 0.9
    )
