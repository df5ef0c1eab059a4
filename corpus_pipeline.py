"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, PII redaction, source mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including extra ones.
Null text is treated as empty until source mixing, which drops empty documents. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from nightlag.llm import queries
from nightlag.llm.frames import settle
from nightlag.llm.pii import redact_pii
from nightlag.llm.simhash import drop_near_duplicates
from nightlag.llm.tables import read_documents
from nightlag.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, queries.standard_toxicity_model(read_documents(spark, sf_dir), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep the row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped."""
    return _refresh_char_count(redact_pii(docs, queries.standard_pii_model(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source mix. Each document appears zero, one or two times."""
    return _refresh_char_count(queries.standard_mix(docs).documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded bytes."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir)).rows
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
