"""Train a toxicity model on labelled documents: its lexicon, term weights and calibration curve."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    lower,
    when,
    xxhash64,
)

from nightlag.llm.frames import let, settle, text_or_empty
from nightlag.llm.learning import fit_logistic
from nightlag.llm.lexicon_automaton import Term
from nightlag.llm.toxicity import (
    ToxicityModel,
    features,
    find_terms,
    hit_weight,
    saturated_term_frequency,
)
from nightlag.operators.ordered import top_n_per_group

# Near-duplicates almost always share a MinHash. Deduplicate on it so that repetition does not make words look toxic.
_MINHASH_SQL = let(
    "array_min(transform(words, (word, n) -> xxhash64(slice(words, n + 1, 5))))",
    words="split(text, ' ')",
)

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 24)
_MIN_TERM_FREQUENCY = 1 / 500
_MIN_TOXIC_DOCUMENTS = 2
# A term must cover about two toxic documents after the penalty for its false positives in clean ones.
_MIN_GAIN, _COST_OF_HARM = 0.8, 1.5
_CANDIDATES_PER_TERM = 10
_MAX_ALLOWLIST_WORDS = 5_000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 1500,
    max_terms: int = 300,
) -> ToxicityModel:
    """Fit a toxicity model to ``docs`` (doc_id, text) using the 0/1 ``labels`` (doc_id, toxic).

    Up to ``max_rows_per_class`` ids per class are sampled by hash, so the fit does not depend on row order.
    Up to ``max_terms`` words and stems are added to the default lexicon. Null ids and labels are ignored.
    Returns the default model if either class is missing.
    """
    sample, class_counts = _sample_training_docs(docs, labels, max_rows_per_class)
    model = ToxicityModel()
    if len(class_counts) < 2:
        return model
    new_terms = [
        term for term in _learn_terms(sample, max_terms) if term not in model.terms
    ]
    terms = (*model.terms, *new_terms)
    model = replace(model, terms=terms, weights=model.weights[:1] * len(terms))

    scans = settle(
        sample.select("lot", "toxic", find_terms(col("text"), model).alias("scan"))
    ).rows
    hits = scans.select(
        "lot", "toxic", "scan.n_words", explode_outer("scan.hits").alias("hit")
    )
    allowlist = _learn_allowlist(hits)
    hits = hits.withColumn("hit", when(~lower("hit.word").isin(allowlist), col("hit")))
    model = replace(
        model,
        innocent=(*model.innocent, *allowlist),
        weights=_fit_term_weights(hits, model),
    )
    return replace(
        model, coefficients=_fit_calibration_curve(hits, model, class_counts)
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the deduplicated training sample, keyed by ``lot``, and the class counts before sampling."""
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    matched = settle(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    ).rows
    clean, toxic = (
        matched.filter(f"toxic = {label}").orderBy(xxhash64("doc_id")).limit(max_rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    hashed = texts.select(
        xxhash64("text", "toxic").alias("lot"),
        "toxic",
        "text",
        expr(_MINHASH_SQL).alias("family"),
    )
    shuffled = hashed.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "family"
    )
    sample = top_n_per_group(
        shuffled, ["family", "toxic"], [col("lot")], 1, "place"
    ).select("lot", "toxic", "text")
    return settle(sample, from_rows=2 * max_rows).rows, dict(
        matched.groupBy("toxic").count().collect()
    )


def _learn_terms(sample: DataFrame, max_terms: int) -> list[Term]:
    """Greedily select words and stems that are frequent in uncovered toxic documents and rare in clean ones."""
    counts = sample.mapInArrow(
        _count_stems,
        "lot long, toxic int, n_words int, terms array<string>, counts array<int>",
    )
    exploded = counts.select(
        "lot",
        "toxic",
        "n_words",
        inline(arrays_zip("terms", "counts")).alias("term", "count"),
    )
    # Square the frequency so that an incidental match in a long document carries little weight for either class.
    strength = F.pow(saturated_term_frequency(col("count"), col("n_words")), 2).cast(
        "decimal(7, 6)"
    )
    is_toxic = col("toxic") == 1
    candidates = (
        exploded.groupBy("term")
        .agg(
            F.sum(when(is_toxic, strength)).alias("support"),
            coalesce(F.sum(when(~is_toxic, strength)), lit(0))
            .cast("double")
            .alias("harm"),
            count_if(is_toxic).alias("documents"),
        )
        .withColumn("gain", col("support") - _COST_OF_HARM * col("harm"))
        .filter((col("documents") >= _MIN_TOXIC_DOCUMENTS) & (col("gain") >= _MIN_GAIN))
        .orderBy(desc("gain"), F.length("term").desc(), "term")
        .take(_CANDIDATES_PER_TERM * max_terms)
    )
    term_to_idx = {row.term: idx for idx, row in enumerate(candidates)}
    toxic_counts = sample.filter(is_toxic).mapInArrow(
        partial(_count_stems, only=frozenset(term_to_idx)), counts.schema
    )
    postings = toxic_counts.select(
        "lot", "n_words", inline(arrays_zip("terms", "counts")).alias("term", "count")
    )
    postings = (
        postings.select("term", "lot", strength.cast("double").alias("strength"))
        .toArrow()
        .sort_by("lot")
    )

    term_idx = np.array(
        [term_to_idx[term] for term in postings["term"].to_pylist()], int
    )
    doc_keys, doc_idx = np.unique(postings["lot"].to_numpy(), return_inverse=True)
    strengths = postings["strength"].to_numpy()
    costs = _COST_OF_HARM * np.array([row.harm for row in candidates])
    uncovered, selected = np.ones(len(doc_keys)), []
    while len(selected) < min(max_terms, len(candidates)):
        gains = (
            np.bincount(term_idx, strengths * uncovered[doc_idx], len(candidates))
            - costs
        )
        best_idx = int(gains.argmax())
        if gains[best_idx] < _MIN_GAIN:
            break
        best_term = candidates[best_idx].term
        selected.append(Term(best_term.rstrip(), is_stem=not best_term.endswith(" ")))
        uncovered[doc_idx[term_idx == best_idx]] *= 1 - np.sqrt(
            strengths[term_idx == best_idx]
        )
        costs[
            [
                row.term.startswith(best_term) or best_term.startswith(row.term)
                for row in candidates
            ]
        ] = np.inf
    return selected


def _count_stems(
    batches: Iterator[pa.RecordBatch], only: frozenset[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Count words and stems per document, dropping low-frequency terms. A trailing space marks a whole word."""
    scalar_fields = {"lot": pa.int64(), "toxic": pa.int32(), "n_words": pa.int32()}
    schema = pa.schema(
        {
            **scalar_fields,
            "terms": pa.list_(pa.string()),
            "counts": pa.list_(pa.int32()),
        }
    )
    for batch in batches:
        for row in batch.to_pylist():
            words = [f"{word} " for word in re.findall(r"[^\W_]+", row["text"].lower())]
            counts = Counter()
            for prev_length, length in zip(
                (_STEM_LENGTHS[0], *_STEM_LENGTHS), _STEM_LENGTHS
            ):
                counts.update(
                    [word[:length] for word in words if len(word) > prev_length]
                )
            min_count = len(words) * _MIN_TERM_FREQUENCY
            frequent = {
                term: n
                for term, n in counts.items()
                if n >= min_count and (only is None or term in only)
            }
            term_stats = {
                "n_words": len(words),
                "terms": list(frequent),
                "counts": list(frequent.values()),
            }
            yield pa.RecordBatch.from_pylist([{**row, **term_stats}], schema)


def _learn_allowlist(hits: DataFrame) -> list[str]:
    """Return matched words that occur in at least two clean documents and in more clean than toxic ones."""
    postings = (
        hits.filter("hit IS NOT NULL")
        .select(lower("hit.word").alias("word"), "lot", "toxic")
        .distinct()
    )
    counts = postings.groupBy("word").agg(
        F.sum(1 - col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")
    )
    benign_words = counts.filter("clean > 1 AND clean > toxic").orderBy(
        desc("clean"), "word"
    )
    return [row.word for row in benign_words.take(_MAX_ALLOWLIST_WORDS)]


def _fit_term_weights(
    hits: DataFrame, model: ToxicityModel
) -> tuple[tuple[float, float], ...]:
    """Scale each term's exact and fuzzy match weights by the square of their smoothed precision."""
    grouped = hits.filter("hit IS NOT NULL").groupBy(
        "hit.term", least("hit.edits", lit(1)).alias("misspelled")
    )
    precision_rows = grouped.agg(expr("(sum(toxic) + 1) / (count(*) + 1)")).collect()
    precisions = {
        (term, misspelled): precision for term, misspelled, precision in precision_rows
    }
    return tuple(
        tuple(
            weight * precisions.get((term, misspelled), 1.0) ** 2
            for misspelled, weight in enumerate(weights)
        )
        for term, weights in enumerate(model.weights)
    )


def _fit_calibration_curve(
    hits: DataFrame, model: ToxicityModel, class_counts: dict[int, int]
) -> tuple[float, ...]:
    """Fit the logistic curve from the default coefficients, reweighting the sample to the true class balance."""
    evidence = coalesce(
        F.sum(hit_weight(col("hit"), model).cast("decimal(8, 6)")).cast("double"),
        lit(0.0),
    )
    docs = hits.groupBy("lot", "toxic", "n_words").agg(
        array(*features(evidence, col("n_words"))).alias("features")
    )
    rows = sorted(docs.collect())
    labels = np.array([row.toxic for row in rows])
    weights = (np.array([class_counts[0], class_counts[1]]) / np.bincount(labels))[
        labels
    ]
    feature_matrix = np.array([row.features for row in rows])
    coefficients = fit_logistic(
        feature_matrix, labels, model.coefficients, weights / weights.mean()
    )
    return tuple(coefficients.tolist())
