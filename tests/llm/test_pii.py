"""Tests for PII detection: rule-based spans against reference regexes, and model predictions on held-out sentences.

All addresses, numbers, keys and passwords in this file are synthetic test data.
"""

import random
import re

import pytest

from nightlag.llm.pii import find_pii, fit_pii, redact_pii
from nightlag.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import documents
from tests.support import collect_tuples

REDACTION_CASES = {
    "Écrivez à a.b@mail.example.org, 日本 10.0.0.255!": "Écrivez à [EMAIL], 日本 [IP]!",
    "Ring +1 (415) 555-0134 or (415) 555-0199 today": "Ring [PHONE] or [PHONE] today",
    "You can call me on 4155550123.": "You can call me on [PHONE].",
    "Your order 4155550123 has shipped.": None,
    "Card 4111 1111 1111 1111 12/29, not 4111 1111 1111 1112": "Card [CARD] 12/29, not 4111 1111 1111 1112",
    "Born on 1984-03-12, and hired on 2011-05-02": "Born on [BIRTH_DATE], and hired on 2011-05-02",
    "Her SSN is 219-09-9999; pay DE89 3704 0044 0532 0130 00": "Her SSN is [SSN]; pay [IBAN]",
    'password=k3x9mq27vb and token = "9f86d081884c7d659a2feaa0c55ad015"': 'password=[SECRET] and token = "[SECRET]"',
    "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b of version 2.10.3": None,
    "jane.doe [at] example [dot] com": "[EMAIL]",
    "x@1.2.3.4 and y": "[EMAIL] and y",
}


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_expected_spans(text):
    """Return the spans of valid emails, IP addresses, card numbers and phone numbers, ordered by start, then kind."""
    checks = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in checks.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_redaction_depends_on_context(spark, model):
    actual = dict(
        collect_tuples(
            find_pii(documents(spark, enumerate(REDACTION_CASES)), model).select(
                "text", "redacted_text"
            )
        )
    )
    assert actual == {
        text: redacted or text for text, redacted in REDACTION_CASES.items()
    }


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(10)
    fragments = [
        *"@@..  -+()aé😀0٣",
        *"a.b|@c.d|1.2|.0255|.256|4111|1111|+1 415|555|00000|1.2.3.4".split("|"),
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    kinds = set()
    for row in find_pii(documents(spark, enumerate(texts)), model).collect():
        assert [
            span[:3] for span in row.pii_spans if span.certain
        ] == find_expected_spans(row.text)
        pii_offsets = {
            offset for span in row.pii_spans for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for offset, char in enumerate(row.text) if offset not in pii_offsets
        )
        assert re.sub(r"\[[A-Z_]+\]", "", row.redacted_text) == remaining_text
        kinds |= {span.kind for span in row.pii_spans if span.certain}
    assert kinds == {"email", "ip", "card", "phone"}


def test_precision_recall_and_calibration_on_held_out_sentences(spark, model):
    rows = find_pii(generate_synthetic_examples(spark, 800, seed=1), model).collect()
    num_expected = sum(len(row.spans) for row in rows)
    model_spans = [
        (row, span) for row in rows for span in row.pii_spans if not span.certain
    ]
    predictions = [
        (span.score, span[:3] in map(tuple, row.spans)) for row, span in model_spans
    ]
    true_positives = sum(
        tuple(span) in (pred[:3] for pred in row.pii_spans)
        for row in rows
        for span in row.spans
    )
    precision = sum(is_correct for _, is_correct in predictions) / len(predictions)
    assert precision > 0.97 and true_positives / num_expected > 0.95
    assert sum(score for score, _ in predictions) / len(predictions) == pytest.approx(
        precision, abs=0.03
    )


def test_handles_edge_case_rows(spark, model):
    long_prefix = "a" * 200_000 + " " + "1" * 200_000 + ".1.1.1 "
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (None, "a@b.c"),
        (3, long_prefix + "é a@b.c " * 5000),
    ]
    expected = [
        (1, None),
        (2, ""),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        (3, long_prefix + "é [EMAIL] " * 5000),
    ]
    redacted_df = redact_pii(documents(spark, rows, clashing="pii_spans row"), model)
    assert collect_tuples(redacted_df) == [
        (*row, None, "pii_spans", "row") for row in expected
    ]
    assert (
        find_pii(
            documents(spark, [], clashing="c chosen redacted_text"), model
        ).collect()
        == []
    )


def test_redacts_only_rule_based_spans_without_training_examples(spark):
    model = fit_pii(generate_synthetic_examples(spark, 0))
    redacted_df = redact_pii(
        documents(spark, [(1, "a@b.c or call 415-555-0199")]), model
    )
    assert redacted_df.first().text == "[EMAIL] or call 415-555-0199"
