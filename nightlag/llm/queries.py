"""Report queries that run the corpus operators over a data directory's full tables, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from nightlag.llm import bpe
from nightlag.llm.frames import coalesce_by_size
from nightlag.llm.license_rules import FAMILY_NAME_RULES, RULES
from nightlag.llm.licenses import scan_licenses
from nightlag.llm.mixing import MixPlan, plan_mix
from nightlag.llm.neighbours import nearest_neighbours
from nightlag.llm.pii import PiiModel, format_spans, find_pii, fit_pii
from nightlag.llm.pii_examples import generate_synthetic_examples
from nightlag.llm.sentence_dedup import remove_repeated_spans
from nightlag.llm.simhash import near_duplicate_groups
from nightlag.llm.suffix_dedup import remove_repeated_strings
from nightlag.llm.tables import read_documents, read_embeddings, read_labels
from nightlag.llm.toxicity import ToxicityModel, score_toxicity
from nightlag.llm.toxicity_training import fit_toxicity


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it mentions the four common license families by name."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    family_rule_ids = [RULES.index(rule) for rule in FAMILY_NAME_RULES]
    mentions = F.filter("matches", lambda match: match["rule"].isin(family_rule_ids))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).cast("long").alias("first_word"),
        array_max(mentions["first_word"]).cast("long").alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(concat(mentions["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50, excluding self-matches."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("token_ids")


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 200+ bytes, with a digest of the rest."""
    return remove_repeated_strings(
        read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked certain."""
    certain_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(read_documents(spark, data_dir), standard_pii_model(spark)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    score = col("toxicity")
    return score_toxicity(docs, standard_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    return standard_mix(read_documents(spark, data_dir)).ledger()


def deduplicate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of three sentences, or of over 50 words, that occur earlier in the corpus."""
    return remove_repeated_spans(
        read_documents(spark, data_dir), span_sentences=3
    ).drop("removed")


def standard_pii_model(spark: SparkSession) -> PiiModel:
    """Fit a PII model on synthetic examples, for corpora without annotated spans."""
    return fit_pii(generate_synthetic_examples(spark))


def standard_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    return fit_toxicity(
        docs, read_labels(docs.sparkSession, data_dir).filter(~_is_held_out())
    )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two epochs per source."""
    return plan_mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return token ids, their count, and SHA-256 digests of the ids (32-bit little-endian) and the decoded bytes."""
    vocabulary = bpe.Vocabulary.load()
    ids = col("token_ids")
    return bpe.encode(coalesce_by_size(docs), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
        ids,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
