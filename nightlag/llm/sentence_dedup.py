"""Deduplicate repeated passages across a corpus at sentence level, keeping the first occurrence of each.

A span of a few consecutive sentences starts at every sentence. Only the span hashes are shuffled: they are
counted with map-side partial aggregation, and the duplicate hashes are joined back to their positions.

Long passages are also detected regardless of sentence boundaries. Every fixed-size word window has an anchor
(a minimizer), a shorter run of its words that depends only on the window's content. Adjacent windows with the same
anchor form a window group, and groups are matched like spans. Windows are compared individually only where different
groups share an anchor, such as at the ends of a repeated passage. No duplicate window is missed.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.types import StructType

from nightlag.llm.batches import iter_values, slices_by_size, limit_arrow_batch_size
from nightlag.llm.frames import document_key, settle, text_or_empty
from nightlag.llm.ranges import with_merged_ranges
from nightlag.operators.skew import join_lookup
from nightlag.sources.scratch import unpin

# Each sentence includes its trailing whitespace, so concatenating the sentences reproduces the text.
_SENTENCE_PATTERN = re.compile(
    r"(?=[\s\S])\s*+(?:[^.!?。！？\n]++|[.!?]++(?![\x22\x27”’»)\]]*+(?:\s|\Z)))*+"
    r"[.!?。！？]*+[\x22\x27”’»)\]]*+\s*+",
    re.ASCII,
)
_WORD_PATTERN = re.compile(r"\s*+\S++\s*+", re.ASCII)
_MAX_BLOCK_BYTES = 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    min_words: int = 12,
    long_words: int = 25,
    passage_words: int = 51,
) -> DataFrame:
    """Remove all but the first occurrence of every repeated span, and of every repeated run of ``passage_words`` words.

    A sentence ends at a line break, at ``。！？``, or at ``.!?`` before whitespace. A span is the shortest run
    with either ``span_sentences`` sentences and ``min_words`` words, so that a few short sentences don't match by
    chance, or ``long_words`` words, so that a passage of one or two long sentences can still match. A run of
    ``passage_words`` words may start and end mid-sentence, in which case the rest of the sentence is kept. Matching
    ignores case and whitespace. The first occurrence is the earliest in the document with the smallest ``doc_id``,
    nulls first. Duplicates within a document count, even if they overlap.

    Returns, for each input row: doc_id, text (the remaining text), n_sentences, n_removed (the number of sentences
    fully or partially removed), and removed (their merged ranges as zero-based (start, stop), ``stop`` exclusive).
    Null text is treated as empty. Rows with the same id and text are one document and get the same result; different
    texts with the same id are ordered by hash. Other columns are ignored.
    """
    if min(span_sentences, min_words, long_words, passage_words) < 1:
        raise ValueError("a span needs at least one sentence and one word")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    span_options = {
        "span_sentences": span_sentences,
        "min_words": min_words,
        "long_words": long_words,
    }
    span_schema = StructType(
        [
            texts.schema["document"],
            *StructType.fromDDL("start int, stop int, hash long, check long"),
        ]
    )
    duplicate_runs, first_occurrences = _find_duplicate_runs(
        texts.mapInArrow(
            partial(_hash_spans, **span_options, passage_words=passage_words),
            span_schema,
        )
    )

    shared_anchors = settle(
        first_occurrences.groupBy("hash").count().filter("count > 1").select("hash")
    )
    unresolved_groups = join_lookup(
        first_occurrences, shared_anchors, ["hash"], "left_semi"
    ).select("first.*")
    window_groups = settle(
        unresolved_groups.groupBy("document").agg(
            collect_list(struct("start", "stop")).alias("stretches")
        )
    )
    hash_windows = partial(_hash_windows, passage_words=passage_words)
    duplicate_windows, _ = _find_duplicate_runs(
        join_lookup(texts, window_groups, ["document"]).mapInArrow(
            hash_windows, span_schema
        )
    )

    annotated = with_merged_ranges(texts, duplicate_runs.union(duplicate_windows))
    annotated = annotated.select("document.doc_id", "text", "n_removed", "removed")
    doc_id_field, text_field, *removal_fields = annotated.schema
    return annotated.mapInArrow(
        _remove_runs_from_batches,
        StructType(
            [
                doc_id_field,
                text_field,
                *StructType.fromDDL("n_sentences long"),
                *removal_fields,
            ]
        ),
    )


def _find_duplicate_runs(hashed_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Among runs that share a ``hash``, return the duplicates' positions and each distinct run's ``first`` position."""
    runs = settle(hashed_runs)
    duplicate_hashes = settle(
        runs.rows.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = settle(
        join_lookup(runs.rows, duplicate_hashes, ["hash"], "left_semi")
    ).rows
    unpin(runs, duplicate_hashes)
    position = struct("document", "start", "stop")
    first_occurrences = settle(
        candidates.groupBy("hash", "check").agg(F.min(position).alias("first"))
    )
    duplicates = join_lookup(candidates, first_occurrences, ["hash", "check"]).filter(
        position != col("first")
    )
    return duplicates.select("document", "start", "stop"), first_occurrences.rows


class _WordSequence:
    """The lowercased words of a batch of documents, indexed as a single sequence."""

    def __init__(self, rows: pa.RecordBatch):
        lowercased = map(str.lower, iter_values(rows["text"]))
        self.documents = rows["document"]
        self.sentences = pa.array(
            map(_SENTENCE_PATTERN.findall, lowercased), pa.list_(pa.string())
        )
        self.stream, self.before_sentence = _build_word_stream(self.sentences.values)
        self.before_document = self.before_sentence[self.sentences.offsets.to_numpy()]
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.stream, np.uint8) != ord(" "), prepend=False)
        )
        self.begins = boundaries[::2]
        self.ends = boundaries[1::2]

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the 128-bit hash of each word run as two 64-bit halves."""
        stream = self.stream
        byte_ranges = zip(self.begins[starts].tolist(), self.ends[stops - 1].tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(stream[begin:end]) for begin, end in byte_ranges]
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 2).T

    def rows(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        hashes: np.ndarray,
        checks: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one row per word run, with offsets relative to its document."""
        doc_indices = np.searchsorted(self.before_document, starts, side="right") - 1
        return pa.record_batch(
            {
                "document": self.documents.take(doc_indices),
                "start": (starts - self.before_document[doc_indices]).astype(np.int32),
                "stop": (stops - self.before_document[doc_indices]).astype(np.int32),
                "hash": hashes,
                "check": checks,
            }
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block]
        for batch in batches
        for block in slices_by_size(batch["text"], _MAX_BLOCK_BYTES)
    )


def _hash_spans(
    batches: Iterator[pa.RecordBatch],
    span_sentences: int,
    min_words: int,
    long_words: int,
    passage_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per span and per window group of each text. A group's ``hash`` is that of its anchor."""
    for words in map(_WordSequence, _iter_blocks(batches)):
        doc_boundaries = words.sentences.offsets.to_numpy()
        doc_indices = words.sentences.value_parent_indices().to_numpy()
        word_offsets, starts = words.before_sentence, np.arange(len(doc_indices))
        min_stops, long_stops = (
            np.searchsorted(word_offsets, word_offsets[:-1] + count)
            for count in (min_words, long_words)
        )
        stops = np.minimum(np.maximum(starts + span_sentences, min_stops), long_stops)
        in_bounds = stops <= doc_boundaries[doc_indices + 1]
        starts = word_offsets[starts[in_bounds]]
        stops = word_offsets[stops[in_bounds]]
        yield words.rows(starts, stops, *words.digests(starts, stops))
        yield from _hash_window_groups(words, passage_words)


def _hash_window_groups(
    words: _WordSequence, passage_words: int
) -> Iterator[pa.RecordBatch]:
    """Group adjacent windows by anchor, and hash both the anchor and the group's full word range."""
    document_ends = np.repeat(words.before_document[1:], np.diff(words.before_document))
    window_starts = np.flatnonzero(
        np.arange(len(document_ends)) + passage_words <= document_ends
    )
    if not len(window_starts):
        return
    anchor_words = max(1, passage_words // 3)
    anchors = _find_anchors(words, anchor_words, passage_words)[window_starts]
    group_offsets = np.flatnonzero(np.diff(anchors, prepend=-1))
    starts = window_starts[group_offsets]
    stops = np.maximum.reduceat(window_starts, group_offsets) + passage_words
    # Use the second half of the anchor's hash to avoid colliding with a span of the same words.
    _, hashes = words.digests(
        anchors[group_offsets], anchors[group_offsets] + anchor_words
    )
    checks, _ = words.digests(starts, stops)
    yield words.rows(starts, stops, hashes, checks)


def _find_anchors(
    words: _WordSequence, anchor_words: int, passage_words: int
) -> np.ndarray:
    """Return the start of each window's anchor: its leftmost ``anchor_words``-word run with the minimum checksum."""
    word_hashes = (
        np.add.reduceat(
            np.frombuffer(words.stream, np.uint8), words.begins, dtype=np.uint32
        )
        * _HASH_MULTIPLIER
    )
    prefix_sums = np.cumsum(
        np.append(np.uint64(0), (word_hashes ^ word_hashes >> 29) * _HASH_MULTIPLIER)
    )
    checksums = prefix_sums[anchor_words:] - prefix_sums[:-anchor_words]
    rolling_min = checksums >> 32 << 32 | np.arange(len(checksums), dtype=np.uint64)
    n_compared = 1
    n_candidates = passage_words - anchor_words + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_compared = n_compared + step
    return (rolling_min & 2**32 - 1).astype(np.int64)


def _hash_windows(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per window in each text's window groups (the ``stretches`` column)."""
    for block in _iter_blocks(batches):
        words = _WordSequence(block)
        starts_by_group = [
            np.arange(
                doc_offset + group["start"],
                doc_offset + group["stop"] - passage_words + 1,
            )
            for doc_offset, window_groups in zip(
                words.before_document.tolist(), iter_values(block["stretches"])
            )
            for group in window_groups
        ]
        starts = np.concatenate(starts_by_group)
        yield words.rows(
            starts,
            starts + passage_words,
            *words.digests(starts, starts + passage_words),
        )


def _build_word_stream(sentences: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return all words as space-terminated bytes, and each sentence's word offset followed by the total word count."""
    if not len(sentences):
        return b"", np.zeros(1, np.int64)
    trimmed = pc.ascii_trim_whitespace(sentences)
    words = pc.ascii_split_whitespace(trimmed)
    normalized = pc.binary_join_element_wise(pc.binary_join(words, " "), "", " ")
    word_counts = pc.if_else(pc.equal(trimmed, ""), 0, pc.list_value_length(words))
    stream = normalized.buffers()[2][: pc.sum(pc.binary_length(normalized)).as_py()]
    return stream.to_pybytes(), np.append(0, np.cumsum(word_counts.to_numpy()))


def _remove_runs_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Delete the ``removed`` word ranges from each text and report them as sentence ranges."""
    for batch in filter(len, batches):
        schema = batch.schema.insert(2, pa.field("n_sentences", pa.int64()))
        columns = zip(
            *map(
                _remove_runs_from_text,
                iter_values(batch["text"]),
                iter_values(batch["removed"]),
            )
        )
        yield pa.record_batch(
            [batch["doc_id"], *map(pa.array, columns, schema.types[1:])], schema
        )


def _remove_runs_from_text(
    text: str, runs: list[dict]
) -> tuple[str, int, int, list[tuple]]:
    """Return the remaining text, the original sentence count, and the count and ranges of affected sentences."""
    sentences = _SENTENCE_PATTERN.findall(text)
    if not runs:
        return text, len(sentences), 0, []
    words = list(map(_WORD_PATTERN.findall, sentences))
    word_offsets = np.cumsum([0, *map(len, words)])
    keep_mask = np.ones(word_offsets[-1], bool)
    for run in runs:
        keep_mask[run["start"] : run["stop"]] = False
    is_affected = ~np.logical_and.reduceat(keep_mask, word_offsets[:-1])
    boundaries = np.flatnonzero(
        np.diff(is_affected, prepend=False, append=False)
    ).tolist()
    remaining_text = "".join(compress(chain.from_iterable(words), keep_mask.tolist()))
    return (
        remaining_text,
        len(sentences),
        int(is_affected.sum()),
        list(zip(boundaries[::2], boundaries[1::2])),
    )
