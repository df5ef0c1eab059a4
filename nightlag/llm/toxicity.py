"""Score text toxicity using fuzzy lexicon matching and the context of each match.

An automaton matches the terms. A context window around each hit adjusts its weight: down if the term is quoted,
reported or negated, and up if it addresses someone directly. The weighted sum, normalized for text length, is
passed to a logistic model. ``toxicity_training`` learns the terms, their weights and the coefficients.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    exp,
    least,
    lit,
    log1p,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from nightlag.llm.batches import slices_by_size, limit_arrow_batch_size
from nightlag.llm.frames import large_literal, with_struct_fields
from nightlag.llm.lexicon_automaton import LexiconAutomaton, Term

# Seed lexicon, used even without labeled training data.
COMMON_INSULTS = tuple(Term(word) for word in """
        asshole bastard bitch cretin dickhead dimwit douchebag dumbass halfwit idiot imbecile jackass loser lowlife
        moron motherfucker nitwit scum scumbag shithead stupid wanker arschloch dummkopf vollidiot abruti connard
        crétin imbécile salaud estúpido gilipollas imbécil pendejo
    """.split())

WINDOW_WORDS = 8
_WINDOW_CHARS = 120

# Context cues that precede a term in its sentence, and their weight multipliers.
_SAME_SENTENCE_PATTERN = r"[^.!?\n]*\z"
_REPORTED_SPEECH_PATTERN = (
    r"(?iU)\b(called|calling|said|says|wrote|writes|tweeted|shouted|quoted?|the (word|term|insult|slur)s?|"
    r"(words|terms|insults|slurs) (like|such as)|nannte|sagte|beschimpfte|traité|qualifié|llamó|dijo)\b"
    + _SAME_SENTENCE_PATTERN
)
_NEGATION_PATTERN = r"(?iU)(\bnot|\bnever|n['’]t)( \w+){0,2} \z"
_SECOND_PERSON_PATTERN = r"(?iU)\b(you|your|yourself|du bist|ihr seid|tu es|vous êtes|espèce de?|eres una?)\b"
_QUOTED_WEIGHT = 0.2
_REPORTED_WEIGHT = 0.3
_DENIED_WEIGHT = 0.3
_ADDRESSED_WEIGHT = 2.0

_HIT_TYPE = pa.struct(
    dict.fromkeys(["term", "edits", "start"], pa.int32())
    | dict.fromkeys(["word", "before", "after"], pa.string())
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int32(), "hits": pa.list_(_HIT_TYPE)})
_MAX_BLOCK_BYTES = 250_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients. The defaults are priors for use without labeled data.

    ``weights`` holds each term's exact-match and fuzzy-match weights. ``innocent`` is an allowlist of ordinary words
    within a small edit distance of a term. ``coefficients`` are the intercept and the slopes of ``features``.
    """

    terms: tuple[Term, ...] = COMMON_INSULTS
    weights: tuple[tuple[float, float], ...] = ((1.0, 0.8),) * len(COMMON_INSULTS)
    innocent: tuple[str, ...] = tuple("""
        batch birch botch butch idiom idioms laser loner looser lose loses lover lower mormon wander walker
        aitch banker boron canker closer ditch hanker hitch itch pitch poser ranker tanker witch
        """.split())
    coefficients: tuple[float, float, float] = (-4.0, 8.0, 1.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_terms`` (word, start, edits, weight), with zero-based code point offsets.

    Only ``text`` is read, without truncation. A text with no hits, such as a null or empty one, gets the model's
    lowest score. Duplicate rows get the same score. Other columns pass through unless they share an output name.
    """

    def to_weighted_hit(hit: Column) -> Column:
        output_fields = (hit[name].alias(name) for name in ("word", "start", "edits"))
        return struct(*output_fields, hit_weight(hit, model).alias("weight"))

    def compute_score(scan_result: Column) -> Column:
        terms = transform(scan_result["hits"], to_weighted_hit)
        total_weight = aggregate(
            terms["weight"], lit(0.0), lambda acc, weight: acc + weight
        )
        intercept, *slopes = model.coefficients
        logit = sum(
            (
                slope * value
                for slope, value in zip(
                    slopes, features(total_weight, scan_result["n_words"])
                )
            ),
            intercept,
        )
        return struct(
            (1 / (1 + exp(-logit))).alias("toxicity"), terms.alias("toxic_terms")
        )

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs, transform(array(find_terms(col("text"), model)), compute_score)[0]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("toxicity") < threshold).select("row.*")


def saturated_term_frequency(count: Column, n_words: Column) -> Column:
    """Compute a BM25-style term frequency from 0 to 1, with saturation and length normalization."""
    return count / (count + 0.5 + n_words / 200)


def features(total_weight: Column, n_words: Column) -> list[Column]:
    """Return the logistic model's features: the saturated frequency and the log-scaled total of the hit weights."""
    return [saturated_term_frequency(total_weight, n_words), log1p(total_weight)]


def hit_weight(hit: Column, model: ToxicityModel) -> Column:
    """Compute the weight of a ``find_terms`` hit from its term, match type (exact or fuzzy) and context."""
    weights = large_literal(model.weights, "array<array<double>>")
    return weights[hit["term"]][least(hit["edits"], lit(1))] * _context_multiplier(hit)


def _context_multiplier(hit: Column) -> Column:
    """Return the weight multiplier for a hit's context window, or 1 if it contains no cue."""
    before, after = hit["before"], hit["after"]
    has_opening_quote = before.rlike(
        r"""(?U)(?:(?<!\w)["'](?!\s)|[“‘„«])(?:[^"'”’“»]|(?<=\w)['’](?=\w))*\z"""
    )
    has_closing_quote = after.rlike(
        r"""(?U)^[^"“„«]*?(?:(?<!\s)["'“](?!\w)|[”’»](?!\w))"""
    )
    is_quoted = (has_opening_quote & has_closing_quote) | before.rlike(r"\n *>[^\n]*\z")
    discount_factor = (
        when(is_quoted, _QUOTED_WEIGHT).otherwise(1.0)
        * when(before.rlike(_REPORTED_SPEECH_PATTERN), _REPORTED_WEIGHT).otherwise(1.0)
        * when(before.rlike(_NEGATION_PATTERN), _DENIED_WEIGHT).otherwise(1.0)
    )
    is_direct_address = before.rlike(
        _SECOND_PERSON_PATTERN + _SAME_SENTENCE_PATTERN
    ) | after.rlike(r"^[^.!?\n]*" + _SECOND_PERSON_PATTERN)
    return (
        when(discount_factor < 1, discount_factor)
        .when(is_direct_address, _ADDRESSED_WEIGHT)
        .otherwise(1.0)
    )


def find_terms(text: Column, model: ToxicityModel) -> Column:
    """Return a text's n_words and lexicon hits: term, edits, start, word, and the context before and after."""
    automaton = LexiconAutomaton.build(model.terms)
    allowlist = frozenset(model.innocent)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[block].fill_null("").to_pylist()
            for block in slices_by_size(texts, _MAX_BLOCK_BYTES)
        )
        scan_results = [
            pa.array(_scan(chunk, automaton, allowlist), _SCAN_RESULT_TYPE)
            for chunk in chunks
        ]
        return pa.chunked_array(scan_results, _SCAN_RESULT_TYPE).combine_chunks()

    return scan_udf(text)


def _scan(
    texts: list[str], automaton: LexiconAutomaton, allowlist: frozenset[str]
) -> Iterator[tuple[int, list[tuple]]]:
    """Scan the newline-joined texts in one pass, and yield each text's word count and hits with context windows."""
    joined = "\n".join(["", *texts])
    starts, stops, terms, edits = automaton.read(
        np.frombuffer(joined.encode("utf-32-le"), np.int32)
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_offsets = np.searchsorted(starts, text_offsets)
    hit_indices = np.flatnonzero(terms >= 0)
    indices_by_text = np.split(
        hit_indices, np.searchsorted(hit_indices, word_offsets[1:-1])
    )
    for text_start, text_stop, first_idx, end_idx, word_indices in zip(
        text_offsets, text_offsets[1:], word_offsets, word_offsets[1:], indices_by_text
    ):
        hits = []
        for word_idx in word_indices.tolist():
            start, stop = starts[word_idx], stops[word_idx]
            if joined[start:stop].lower() not in allowlist:
                left = (
                    stops[word_idx - WINDOW_WORDS - 1]
                    if word_idx - WINDOW_WORDS > first_idx
                    else text_start
                )
                right = (
                    starts[word_idx + WINDOW_WORDS + 1]
                    if word_idx + WINDOW_WORDS + 1 < end_idx
                    else text_stop
                )
                left = max(left, start - _WINDOW_CHARS)
                right = min(right, stop + _WINDOW_CHARS)
                context = joined[left:start], joined[stop:right]
                hits.append(
                    (
                        terms[word_idx],
                        edits[word_idx],
                        start - text_start - 1,
                        joined[start:stop],
                        *context,
                    )
                )
        yield end_idx - first_idx, hits
