"""Tests that byte-pair encoding matches tiktoken and round-trips losslessly."""

import random
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col

from nightlag.llm.bpe import Vocabulary, decode, encode
from tests.llm.corpus import documents, generate_random_text
from tests.support import collect_tuples, settings, table

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, vocabulary, rows):
    encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded_df = encode(
        documents(spark, rows, clashing="token_ids words ranks"),
        vocabulary,
        max_known_words=300,
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        actual = collect_tuples(
            encoded_df.withColumn("decoded", decode(col("token_ids"), vocabulary))
        )
    expected = [
        (doc_id, encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert actual == [
        (doc_id, ids, struct.pack(f"<{len(ids)}I", *ids), content)
        for doc_id, ids, content in expected
    ]


def test_matches_tiktoken_with_public_vocabulary(spark):
    rng = random.Random(5)
    fragments = [
        *"ab AB'sé09٣½ \t\n\r\x0b\x1c\x85\xa0 　\x00.!-_",
        "日本",
        "😀",
        "é",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        "It's 12,345 o'clock;\n\n  we'll go. ",
        "a" * 254,
        "a" * 255,
        "ab" * 10_000,
        " " * 999,
        "=" * 64,
    ]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(60)] + [
        generate_random_text(rng, 8000)
    ]
    assert_encodes_like_tiktoken(
        spark, Vocabulary.load(), [*enumerate(texts), (None, "twice"), (None, "twice")]
    )


def test_matches_tiktoken_with_merge_ties_and_unreachable_tokens(spark):
    rng = random.Random(6)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    vocabulary = Vocabulary(
        {
            **BYTE_VOCABULARY,
            **{token: rank for rank, token in enumerate(tokens, start=256)},
        }
    )
    words = [
        "".join(rng.choices("abc", k=rng.choice([2, 3, 4, 5, 9, 40, 300])))
        for _ in range(300)
    ]
    assert_encodes_like_tiktoken(
        spark, vocabulary, list(enumerate([*words, *map(bytes.decode, tokens)]))
    )


def test_handles_invalid_ids_empty_input_and_incomplete_vocabulary(spark):
    ids_df = table(
        spark,
        "ids array<int>",
        [([195, 169, 255],), ([None, -1, 256, 0],), ([],), (None,)],
    )
    decoded = collect_tuples(
        ids_df.select(decode(col("ids"), Vocabulary(BYTE_VOCABULARY)))
    )
    assert decoded == [(b"\xc3\xa9\xff",), (b"\x00",), (b"",), (None,)]
    assert encode(documents(spark, []), Vocabulary(BYTE_VOCABULARY)).collect() == []
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
