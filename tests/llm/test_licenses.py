"""Tests for the license scanner, using example notices and a brute-force reference implementation."""

import random
import re

import pytest

from nightlag.llm.license_rules import RULES, Rule
from nightlag.llm.licenses import MAX_SIGNATURE_WORDS, scan_licenses
from tests.llm.corpus import documents
from tests.support import get_physical_plan, collect_tuples

BSD_LICENSE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
LICENSE_NOTICE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "the GNU General\nPublic License, version 3.": ["gpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "MIT License. All rights reserved.": ["all-rights-reserved", "mit"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Tous droits réservés": ["all-rights-reserved"],
    BSD_LICENSE_TEXT: ["bsd-2-clause"],
    f"{BSD_LICENSE_TEXT} 3. Neither the name of the holder": ["bsd-3-clause"],
    "submit license, MIT licenses, émit license, an Apache helicopter": [],
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(text):
    """Return the matches before and after overlap resolution, as (rule index, start word, end word) tuples."""
    words, matches = tokenize(text), []
    for start in range(len(words)):
        suffix = " ".join(words[start:])
        results = (
            (index, re.match(rule.pattern.replace(r"\z", r"\Z"), suffix))
            for index, rule in enumerate(RULES)
        )
        matches += [
            (index, start, start + len(match[0].split()))
            for index, match in results
            if match
        ]

    def suppresses(left, right):
        contains = left[1] <= right[1] and right[2] <= left[2]
        within = right[1] <= left[1] and left[2] <= right[2]
        return (
            left[1] < right[2]
            and right[1] < left[2]
            and (left[0] < right[0] if contains == within else contains)
        )

    candidates = [
        m
        for m in matches
        if not any(other[1] == m[1] and suppresses(other, m) for other in matches)
    ]
    return matches, [
        m for m in candidates if not any(suppresses(other, m) for other in candidates)
    ]


def test_detects_most_specific_license(spark):
    result_df = scan_licenses(documents(spark, enumerate(LICENSE_NOTICE_CASES)))
    assert (
        dict(collect_tuples(result_df.select("text", "licenses")))
        == LICENSE_NOTICE_CASES
    )
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(result_df.drop("text")).partition("\n\n")[0],
    )


def test_keyword_prefilter_preserves_all_matches(spark):
    rng = random.Random(1)
    fragments = [
        *LICENSE_NOTICE_CASES,
        *(re.sub(r"[^\w ]", "", rule.signature) for rule in RULES),
        "cc",
        "by",
        "license",
        "2 0",
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=6)) for _ in range(60)] + [
        "GNU GPL v3",
        "Creative Commons CC0 1.0",
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        actual = tuple(
            [(match.rule, *match[-2:]) for match in matches]
            for matches in (row.matches, row.detections)
        )
        assert actual == brute_force_matches(row.text)
        assert row.license_score == max(
            (RULES[rule].confidence for rule, *_ in actual[1]), default=0
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "mit license"),
        (None, "mit license"),
        (3, "cc by " * 3000 + "x" * 300_000),
    ]
    result_df = scan_licenses(
        documents(spark, rows, clashing="words licenses N_WORDS own here")
    )
    assert (
        result_df.columns[3:]
        == "words own here n_words matches detections licenses license_score".split()
    )
    actual = collect_tuples(
        result_df.selectExpr(
            "doc_id",
            "words",
            "n_words",
            "size(detections)",
            "licenses",
            "license_score",
        )
    )
    empty_rows = [(doc_id, "words", 0, 0, [], 0.0) for doc_id in (1, 2)]
    duplicate_rows = [(None, "words", 2, 1, ["mit"], 0.6)] * 2
    assert actual == [
        *empty_rows,
        *duplicate_rows,
        (3, "words", 6001, 3000, ["cc-by"], 0.6),
    ]


def test_handles_custom_rules_and_empty_input(spark):
    rules = [
        Rule("first", "b c", 0.5),
        Rule("second", "a b", 0.9),
        Rule("same", "b c", 1.0),
    ]
    assert collect_tuples(
        scan_licenses(documents(spark, [(1, "a b c")]), rules).select("licenses")
    ) == [(["first"],)]
    assert scan_licenses(documents(spark, []), rules).count() == 0
    with pytest.raises(ValueError, match="starts with a plain word"):
        Rule("bad", "(a|b) c", 1.0)


def test_signatures_do_not_exceed_max_words():
    assert len(RULES) > 200
    for rule in RULES:
        assert (
            len(rule.signature.split())
            + sum(map(int, re.findall(r"~(\d+)", rule.signature)))
            <= MAX_SIGNATURE_WORDS
        )
