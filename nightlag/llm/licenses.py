"""Detect license notices with prioritized signature rules, in a single pass of built-in functions with no shuffle.

Each word is looked up in a hash set of keywords, and only the few rules that start with a matching keyword
are evaluated. The cost of scanning a text without keywords is independent of the number of rules.
"""

from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightlag.llm.frames import let, with_struct_fields
from nightlag.llm.license_rules import RULES, Rule

# Maximum number of words a signature can span. Bounds the work per keyword and per detection.
MAX_SIGNATURE_WORDS = 100

_WORDS_SQL = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),"
    r" r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0)"
)


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each ``text`` for license notices and add the result columns. Earlier rules have higher priority.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.

    * ``n_words``: the number of words.
    * ``matches``: all rule matches as (rule, label, confidence, first_word, end_word), ordered by first word.
      ``rule`` is the rule's index in ``rules``, and ``end_word`` is exclusive.
    * ``detections``: the matches left after resolving overlaps. A match contained in a longer one is suppressed,
      e.g. "cc by" in "cc by nc". For identical or partially overlapping spans, the higher-priority match is kept.
    * ``licenses``: the distinct labels of the detections, sorted.
    * ``license_score``: the highest detection confidence, or 0 if there are no detections.

    Null or empty texts have no words and no matches. Duplicate rows are kept and get the same results.
    Other columns pass through unless they share a name with a result column.
    """
    if not rules:
        raise ValueError("a license scan needs at least one rule")
    result_sql = let(
        """named_struct(
            'n_words', bigint(size(words)),
            'matches', flatten(by_word),
            'detections', detections,
            'licenses', array_sort(array_distinct(detections.label)),
            'license_score', coalesce(array_max(detections.confidence), 0D))""",
        words=_WORDS_SQL,
        by_word=_matches_by_word_sql(rules),
        leaders="transform(by_word, found -> filter(found, m -> m.end_word = array_max(found.end_word))[0])",
        detections=_UNSUPPRESSED_MATCHES_SQL,
    )
    return with_struct_fields(docs_df, expr(result_sql))


def _matches_by_word_sql(rules: Sequence[Rule]) -> str:
    """Build SQL for an array of matches grouped by starting word, with each group non-empty and in priority order."""
    exprs_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        extract_sql = f"regexp_extract(ahead, r'{rule.pattern}', 0)"
        exprs_by_keyword[rule.keyword].append(
            f"struct({rule_index}, '{rule.label}', {rule.confidence}D, {extract_sql})"
        )
    keywords = ", ".join(f"'{keyword}'" for keyword in exprs_by_keyword)
    cases = " ".join(
        f"WHEN '{keyword}' THEN array({', '.join(exprs)})"
        for keyword, exprs in exprs_by_keyword.items()
    )
    matches_sql = let(
        """transform(filter(tried, t -> t.col4 != ''), t -> named_struct(
            'rule', t.col1, 'label', t.col2, 'confidence', t.col3,
            'first_word', here, 'end_word', here + size(split(t.col4, ' '))))""",
        keyword="words[here]",
        ahead=f"array_join(slice(words, here + 1, {MAX_SIGNATURE_WORDS}), ' ')",
        tried=f"CASE keyword {cases} END",
    )
    positions_sql = (
        f"filter(sequence(0, size(words)), here -> get(words, here) IN ({keywords}))"
    )
    return f"filter(transform({positions_sql}, here -> {matches_sql}), found -> size(found) > 0)"


# ``leaders`` holds only the longest match per starting word, so the overlap check can be limited to nearby entries.
_UNSUPPRESSED_MATCHES_SQL = f"""filter(leaders, (own, place) -> NOT exists(
    slice(leaders, greatest(place - {MAX_SIGNATURE_WORDS}, 0) + 1, {2 * MAX_SIGNATURE_WORDS}),
    rival -> CASE
        WHEN rival.end_word <= own.first_word OR rival.first_word >= own.end_word THEN false
        WHEN rival.first_word >= own.first_word AND rival.end_word <= own.end_word THEN false
        WHEN rival.first_word < own.first_word AND rival.end_word >= own.end_word THEN true
        ELSE rival.rule < own.rule END))"""
