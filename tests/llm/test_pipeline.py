"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic test data."""

import random
from collections import Counter
from hashlib import sha256

import corpus_pipeline
from nightlag.llm.queries import standard_mix
from nightlag.sources.scratch import pin
from nightlag.sources.tables import table_path
from tests.llm.corpus import generate_random_text
from tests.support import assert_same_rows, write_parquet

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, toxicity string, size int"


def write_tables(folder, docs, labels):
    write_parquet(
        table_path(folder, "labels"), "doc_id bigint, quality int, toxic int", labels
    )
    return write_parquet(table_path(folder, "documents"), DOCUMENTS_SCHEMA, docs)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(13)
    clean_rows = [
        (i, generate_random_text(rng, 200), "en", "ab"[i % 2], None, 7, "kept", 7)
        for i in range(10)
    ]
    edge_case_rows = [(10, None), (11, ""), (12, "Write to a.b@example.org", None, "a")]
    edge_case_rows += [
        (13, generate_random_text(rng, 30_000)),
        (None, generate_random_text(rng, 20)),
    ]
    rows_to_drop = [
        (20, "you stupid idiot"),
        (21, clean_rows[0][1].title().replace("É", "é")),
        clean_rows[1],
    ]
    labels = [(0, 1, 0), (1, None, None), (20, 0, 1)]
    docs_df = spark.read.parquet(
        write_tables(str(tmp_path), clean_rows + edge_case_rows + rows_to_drop, labels)
    )

    schema, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = pin(stage(spark, docs_df, str(tmp_path))).rows
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["toxicity"] == Counter([*range(14), None, 21, 1])
    assert (
        id_counts["simhash_near_dedup"]
        == id_counts["pii"]
        == Counter([*range(11), 12, 13, None])
    )
    assert [(row.text, row.n_chars) for row in results["pii"] if row.doc_id == 12] == [
        ("Write to [EMAIL]", 16)
    ]
    assert (
        all(id_counts["source_mix"][doc_id] == 2 for doc_id in range(10))
        and 10 not in id_counts["source_mix"]
    )
    word_counts = [
        sum(len((row.text or "").split()) for row in results[name])
        for name in ("pii", "source_mix")
    ]
    ledger = (
        standard_mix(spark.createDataFrame(results["pii"], DOCUMENTS_SCHEMA))
        .ledger()
        .filter("size > 0")
        .collect()
    )
    assert sum(row.taken for row in ledger) == int(1.5 * word_counts[0])
    assert word_counts[1] == sum(
        row.size * int(row.taken / row.size + 0.5) for row in ledger
    )
    assert set(results["source_mix"]) <= set(results["pii"])
    assert all(row[5:] == (7, "kept", 7) for row in results["source_mix"] if row.lang)
    digests = [
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in results["source_mix"]
    ]
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256) for row in results["byte_bpe"]], digests
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
