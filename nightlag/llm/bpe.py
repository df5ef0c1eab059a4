"""Shuffle-free byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

Each task splits its texts into words and dictionary-encodes them. The first time a task sees a word, Spark
applies the BPE merges to its bytes, looking up ranks in a literal map. Each document's token IDs are then
assembled from its word indices. Decoding looks up each token's bytes in a literal array and concatenates them.
"""

import base64
import heapq
import os
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    get,
    lit,
    split,
    str_to_map,
    transform,
    transform_keys,
    unhex,
)
from pyspark.sql.types import ArrayType, StructType

from nightlag.llm.batches import slices_by_size, limit_arrow_batch_size
from nightlag.llm.frames import let, large_literal, text_or_empty

# The pre-tokenisation pattern that public byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The SQL fold is quadratic in word length, so words at or above the threshold are merged with a heap instead.
_POSITION_BITS = 8
_LONG_WORD_THRESHOLD = 2**_POSITION_BITS - 1
_NO_MERGE_RANK = 2 ** (31 - _POSITION_BITS) - 1

_MAX_BLOCK_BYTES = 5_000_000
_BYTES_PER_WORD = 16
_INT_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its pre-tokenisation pattern. Each rank is both a merge priority and a token ID.

    As in all public vocabularies, the pattern must not match a word with a space directly after a visible character.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        if not all(0 <= rank < _NO_MERGE_RANK for rank in self.ranks.values()):
            raise ValueError(f"ranks must lie between 0 and {_NO_MERGE_RANK - 1}")

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file of ``<base64> <rank>`` lines, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
            "rb",
        ) as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls(
                {base64.b64decode(piece): int(rank) for piece, rank in entries}, pattern
            )

    @property
    def pieces(self) -> list[bytes]:
        """The bytes of each token, indexed by token ID. Unused IDs map to empty bytes."""
        pieces_by_id = {rank: piece for piece, rank in self.ranks.items()}
        return [
            pieces_by_id.get(token_id, b"") for token_id in range(max(pieces_by_id) + 1)
        ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, max_known_words: int = 1_500_000
) -> DataFrame:
    """Tokenise each row of ``docs`` (doc_id, text) into doc_id, ``token_ids`` and ``packed_ids`` (little-endian uint32).

    Each word is encoded independently: as a single token if it is in the vocabulary, otherwise by repeatedly merging
    the lowest-ranked adjacent pair, leftmost first. There are no special tokens. Null and empty texts produce no
    tokens. Null or duplicate document IDs and duplicate rows are encoded as usual, and other columns are ignored.

    Larger partitions reuse more cached words. To bound memory, a task resets its cache at ``max_known_words``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    doc_schema, output_schema = (
        StructType([texts.schema["doc_id"], *StructType.fromDDL(ddl)])
        for ddl in ("words array<int>", "token_ids array<int>, packed_ids binary")
    )
    block_schema = StructType.fromDDL(
        "n_known int, new_words array<binary>, long_ids array<array<int>>"
    )
    encode_words = partial(
        _dictionary_encode_words, vocabulary=vocabulary, max_known=max_known_words
    )
    blocks = texts.mapInArrow(
        encode_words, block_schema.add("docs", ArrayType(doc_schema))
    )

    token_ids_sql = (
        f"coalesce(long_ids[number], {_build_merge_sql(len(vocabulary.ranks))})"
    )
    new_ids = expr(
        let(
            f"transform(new_words, (word, number) -> {token_ids_sql})", ranks="rank_map"
        )
    ).alias("new_ids")
    encoded_blocks = blocks.withColumn(
        "rank_map", _build_rank_map(vocabulary.ranks)
    ).select("n_known", new_ids, "docs")
    return encoded_blocks.mapInArrow(_assemble_token_ids, output_schema)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. Null and unknown IDs are skipped, and a null array returns null."""
    pieces = large_literal(
        list(map(_encode_base64, vocabulary.pieces)), "array<binary>"
    )
    # Spark concatenates in linear time only for strings. The casts preserve the bytes, even if they are invalid UTF-8.
    token_bytes = transform(token_ids, lambda token_id: get(pieces, token_id))
    return array_join(token_bytes.cast("array<string>"), "").cast("binary")


def _encode_base64(piece: bytes) -> str:
    return base64.b64encode(piece).decode()


def _build_rank_map(ranks: Mapping[bytes, int]) -> Column:
    """Build a literal rank lookup as many small maps bucketed by CRC-32, since Spark map lookups are linear scans."""
    buckets = [[] for _ in ranks]
    for piece, rank in ranks.items():
        buckets[zlib.crc32(piece) % len(ranks)].append(f"{piece.hex()}:{rank}")

    def parse_bucket(entries: Column) -> Column:
        return transform_keys(
            str_to_map(entries).cast("map<string, int>"), lambda piece, _: unhex(piece)
        )

    # A single string literal is far cheaper to plan and send to tasks than one object per entry.
    serialised = lit(";".join(map(",".join, buckets)))
    return transform(
        array(serialised), lambda text: transform(split(text, ";"), parse_bucket)
    )[0]


def _build_merge_sql(num_buckets: int) -> str:
    """Build the SQL expression that computes the token IDs of ``word``.

    The accumulator holds one packed integer per piece: the rank of merging it with the next piece in the high bits,
    and its position in the word in the low bits. The minimum is therefore the next merge. A sentinel ends the word.
    """

    def rank_sql(piece: str) -> str:
        return f"ranks[crc32({piece}) % {num_buckets}][{piece}]"

    def pack_entry(position_sql: str, merge_rank_sql: str) -> str:
        return f"shiftleft(coalesce({merge_rank_sql}, {_NO_MERGE_RANK}), {_POSITION_BITS}) | {position_sql}"

    def span_rank_sql(end_index: str) -> str:
        return rank_sql(
            f"substring(word, {position_sql}, (get(pieces, {end_index}) - piece) & {2**_POSITION_BITS - 1})"
        )

    # After merging the piece at ``taken`` into its predecessor, re-rank the merged piece and its left neighbour.
    position_sql = f"(piece & {2**_POSITION_BITS - 1})"
    merge_step_sql = let(
        f"""transform(array_remove(pieces, pieces[taken]), (piece, place) ->
            if(place < taken AND place + 3 > taken, {pack_entry(position_sql, span_rank_sql("place + 3"))}, piece))""",
        taken="int(array_position(pieces, array_min(pieces)))",
    )
    initial_entry_sql = pack_entry("start", rank_sql("substring(word, start, 2)"))
    end_entries_sql = ", ".join(
        pack_entry(f"(length(word) + {offset})", "NULL") for offset in (0, 1)
    )
    fold_sql = f"""aggregate(
        array_repeat(0, length(word) - 2),
        concat(transform(sequence(1, length(word) - 1), start -> {initial_entry_sql}), array({end_entries_sql})),
        (pieces, turn) -> if(array_min(pieces) < {_NO_MERGE_RANK << _POSITION_BITS}, {merge_step_sql}, pieces),
        pieces -> transform(slice(pieces, 1, size(pieces) - 1), (piece, place) -> {span_rank_sql("place + 1")}))"""
    return f"if({rank_sql('word')} IS NULL, {fold_sql}, array({rank_sql('word')}))"


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_known: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, with the words not yet cached by the task and each text as word indices."""
    find_words = regex.compile(vocabulary.pattern).findall
    empty_cache = (
        pa.array([], pa.string()),
        pa.array([], _INT_LIST_TYPE),
        pa.array([], pa.binary()),
    )
    chunks, chunk_word_indices, words = empty_cache
    for batch in batches:
        for block in slices_by_size(batch["text"], _MAX_BLOCK_BYTES):
            if (
                max(len(chunks), len(words)) >= max_known
                or chunks.nbytes >= _BYTES_PER_WORD * max_known
            ):
                chunks, chunk_word_indices, words = empty_cache
            doc_chunk_indices, new_chunks = _dictionary_encode_lists(
                _split_into_chunks(batch["text"][block]), chunks
            )
            new_chunk_words = pa.array(
                map(find_words, new_chunks.to_numpy(False)), pa.list_(pa.binary())
            )
            new_chunk_word_indices, new_words = _dictionary_encode_lists(
                new_chunk_words, words
            )
            chunk_word_indices = pa.concat_arrays(
                [chunk_word_indices, new_chunk_word_indices]
            )

            long_word_tokens = (
                (
                    _merge_with_heap(word, vocabulary.ranks)
                    if len(word) >= _LONG_WORD_THRESHOLD
                    else None
                )
                for word in new_words.to_numpy(False)
            )
            doc_word_indices = _expand_indices(doc_chunk_indices, chunk_word_indices)
            docs = pa.StructArray.from_arrays(
                [batch["doc_id"][block], doc_word_indices], ["doc_id", "words"]
            )
            list_columns = {
                "new_words": new_words,
                "long_ids": pa.array(long_word_tokens, _INT_LIST_TYPE),
                "docs": docs,
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(items)], items)
                for name, items in list_columns.items()
            }
            yield pa.record_batch(
                {"n_known": pa.array([len(words)], pa.int32()), **row}
            )
            chunks = pa.concat_arrays([chunks, new_chunks])
            words = pa.concat_arrays([words, new_words])
            pa.default_memory_pool().release_unused()


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that follows a visible character, so the regex only runs on distinct chunks.

    No whitespace character has a UTF-8 lead byte from 0xC3 to 0xDF, or of 0xE4 and above.
    """
    text_bytes = texts.cast(pa.binary()).to_pylist()
    concatenated = b"".join(text_bytes)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    padded = np.frombuffer(bytes(3) + concatenated + b" ", np.uint8)
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    follows_visible = (prev1 > 0x20) & (prev1 < 0x7F) | (prev1 >= 0x80) & (
        (prev2 >= 0xC3) | (prev3 >= 0xE4)
    )
    is_boundary = follows_visible & (padded[3:] == 0x20)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(concatenated)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets).astype(np.int32), chunks
    )


def _dictionary_encode_lists(
    lists: pa.ListArray, known_values: pa.Array
) -> tuple[pa.ListArray, pa.Array]:
    """Encode list items as indices into ``known_values`` plus any new values. Return the indices and the new values."""
    encoded = lists.values.dictionary_encode()
    local_indices = (
        pc.index_in(known_values, encoded.dictionary).fill_null(-1).to_numpy()
    )
    index_map = np.full(len(encoded.dictionary), -1, np.int32)
    index_map[local_indices[local_indices >= 0]] = np.flatnonzero(local_indices >= 0)
    new_indices = np.flatnonzero(index_map < 0)
    index_map[new_indices] = len(known_values) + np.arange(len(new_indices))
    return pa.ListArray.from_arrays(
        lists.offsets, index_map[encoded.indices.to_numpy()]
    ), encoded.dictionary.take(new_indices)


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cache the token IDs of each new word in the task and assemble each document's token IDs from that cache."""
    token_cache = pa.array([], _INT_LIST_TYPE)
    for batch in batches:
        for n_known, new_ids, docs in zip(*batch.columns):
            token_cache = pa.concat_arrays(
                [token_cache[: n_known.as_py()], new_ids.values.cast(_INT_LIST_TYPE)]
            )
            doc_ids, word_indices = docs.values.flatten()
            token_ids = _expand_indices(word_indices, token_cache)
            buffers = pa.py_buffer(4 * token_ids.offsets.to_numpy()), pa.py_buffer(
                token_ids.values.to_numpy().astype("<u4")
            )
            packed_ids = pa.Array.from_buffers(
                pa.binary(), len(token_ids), [None, *buffers]
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "token_ids": token_ids, "packed_ids": packed_ids}
            )
            pa.default_memory_pool().release_unused()


def _expand_indices(index_lists: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index with its list of items from ``lookup``, flattening within each row."""
    expanded = lookup.take(index_lists.flatten())
    return pa.ListArray.from_arrays(
        expanded.offsets.take(pc.subtract(index_lists.offsets, index_lists.offsets[0])),
        expanded.values,
    )


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same BPE merges as the SQL fold in O(n log n) time using a heap."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_pair(mid: int) -> None:
        if (
            mid in start_by_end
            and mid in end_by_start
            and (piece := word[start_by_end[mid] : end_by_start[mid]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[piece], start_by_end[mid], mid, end_by_start[mid])
            )

    for mid in range(1, len(word)):
        push_pair(mid)
    while heap:
        _, start, mid, end = heapq.heappop(heap)
        if end_by_start.get(start) == mid and end_by_start.get(mid) == end:
            del end_by_start[mid], start_by_end[mid]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start)
            push_pair(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
