"""Remove all long duplicate byte substrings from a corpus using prefix-free parsing (Boucher et al., 2019).

A rolling hash marks some windows of the text as triggers, based only on their content, and a phrase runs from one
trigger to the end of the next. Every suffix of the corpus is then a suffix of a phrase followed by a suffix
of the parse, and corpus suffixes sort by those two ranks. Duplicate substrings are adjacent in that
order. Three properties allow the algorithm to be distributed:

* Triggers are closed syncmers, so every string of the minimum length contains a complete trigger, and suffixes
  only need sorting to that depth.
* Equal phrase suffixes end in the same trigger. The two suffix arrays can therefore be partitioned by trigger,
  and each partition built and combined independently.
* Dictionary counts resolve most phrases without sorting: a phrase with a unique trigger starts no duplicates,
  and one that recurs together with the following parse starts only duplicates. Only the distinct phrases at the
  boundaries of duplicates are sorted, so the more repetitive a corpus is, the less there is to sort.

The counts are keyed by hashes, 128 bits in total. Suffixes are compared byte by byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, length, struct
from pyspark.sql.types import StructType

from nightlag.llm.batches import iter_values, slices_by_size, rebatch_by_key
from nightlag.llm.frames import document_key, settle, text_or_empty
from nightlag.llm.ranges import with_merged_ranges
from nightlag.operators.skew import join_lookup

_ENTRY_KEY_COLUMNS = ["trigger", "context"]
_PHRASE_SCHEMA = "start int, lead int, length int, trigger long, context long"
# An odd multiplier, 2^64 divided by the golden ratio, that mixes the rolling window into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_BLOCK_BYTES = 2_000_000


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, *, max_sorted_phrases: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or share a document, but never span two.
    Returns, for each row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, removed (the merged ranges as
    zero-based start and exclusive stop) and kept (the remaining bytes, which may begin or end mid-character).

    Null text is treated as empty. Every row is a separate document regardless of id, so duplicate rows match each
    other. Other columns are ignored. A trigger with more than ``max_sorted_phrases`` distinct phrases would overload
    a single task; its suffixes are exploded into rows and counted instead, with the same result.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    parser = _Shape(min_bytes)
    texts = docs.select(
        document_key().alias("document"),
        text_or_empty().cast("binary").alias("content"),
    )
    schema = StructType([texts.schema["document"], *StructType.fromDDL(_PHRASE_SCHEMA)])
    phrases = settle(texts.mapInArrow(parser.parse, schema)).rows

    shared_triggers = settle(
        phrases.groupBy("trigger").count().filter("count > 1").select("trigger")
    )
    candidates = settle(
        join_lookup(phrases, shared_triggers, ["trigger"], "left_semi")
    ).rows
    first_occurrence = F.min(struct("document", "start", "lead", "length")).alias(
        "example"
    )
    dictionary = settle(
        candidates.groupBy(*_ENTRY_KEY_COLUMNS).agg(
            (count("*") > 1).alias("recurs"), first_occurrence
        )
    ).rows

    duplicate_phrases = join_lookup(
        candidates,
        dictionary.filter("recurs").select(*_ENTRY_KEY_COLUMNS),
        _ENTRY_KEY_COLUMNS,
        "left_semi",
    )
    full_matches = duplicate_phrases.selectExpr(
        "document", "start", "start + length AS stop"
    )
    partial_matches = settle(
        _find_shared_ranges(dictionary, texts, parser, max_sorted_phrases)
    ).rows

    segments_expr = """transform(kept, run ->
        string(substring(content, run.start + 1, coalesce(run.stop, n_bytes) - run.start)))"""
    annotated = with_merged_ranges(
        texts, full_matches.unionByName(partial_matches)
    ).withColumn("n_bytes", length("content"))
    return annotated.selectExpr(
        "document.doc_id",
        "bigint(n_bytes)",
        "n_removed",
        "removed",
        f"binary(array_join({segments_expr}, '')) AS kept",
    )


def _find_shared_ranges(
    dictionary: DataFrame, texts: DataFrame, parser: "_Shape", max_sorted_phrases: int
) -> DataFrame:
    """Return the byte ranges shared by different dictionary entries."""
    trigger_stats = dictionary.groupBy("trigger").agg(
        count("*").alias("entries"), F.min("recurs").alias("settled")
    )
    unresolved_triggers = trigger_stats.filter(
        "entries > 1 AND NOT settled"
    ).selectExpr("trigger", f"entries > {max_sorted_phrases} AS crowded")
    entries_by_doc = (
        join_lookup(dictionary, unresolved_triggers, ["trigger"])
        .groupBy(col("example.document").alias("document"))
        .agg(
            collect_list(
                struct("trigger", "crowded", "example.start", "example.lead")
            ).alias("wanted")
        )
    )
    # The head is the phrase before its trigger, and the tail is the parse after it, truncated to the sort depth.
    extract_expr = f"""transform(wanted, entry -> named_struct(
        'trigger', entry.trigger, 'crowded', entry.crowded, 'anchor', entry.start + entry.lead,
        'head', substring(content, entry.start + 1, entry.lead),
        'tail', substring(content, entry.start + entry.lead + {parser.trigger_bytes} + 1, {parser.tail_bytes})))"""
    extracted = texts.join(entries_by_doc, "document").select(
        "document", inline(expr(extract_expr))
    )
    entries = settle(extracted, col("crowded"))

    schema = StructType(
        [texts.schema["document"], *StructType.fromDDL("start int, stop int")]
    )
    sorted_entries = (
        entries.rows.filter("NOT crowded")
        .repartition("trigger")
        .sortWithinPartitions("trigger", "tail")
    )
    duplicates = sorted_entries.mapInArrow(parser.repeats, schema)
    return (
        duplicates.unionByName(
            _find_repeats_by_grouping(entries.rows.filter("crowded"), parser)
        )
        if entries.marked
        else duplicates
    )


def _find_repeats_by_grouping(entries: DataFrame, parser: "_Shape") -> DataFrame:
    """Find duplicate suffixes of skewed triggers with a group-by, which distributes them across all tasks."""
    context_expr = f"concat(substring(head, length(head) - back + 1, back), substring(tail, 1, {parser.tail_bytes} - back))"
    suffixes = (
        entries.withColumn("back", expr("explode(sequence(0, length(head)))"))
        .filter(f"back + length(tail) >= {parser.tail_bytes}")
        .selectExpr(
            "document",
            "anchor - back AS start",
            "trigger",
            f"xxhash64(back, {context_expr}) AS context",
        )
    )
    duplicate_keys = (
        suffixes.groupBy(*_ENTRY_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*_ENTRY_KEY_COLUMNS)
    )
    duplicates = join_lookup(suffixes, duplicate_keys, _ENTRY_KEY_COLUMNS, "left_semi")
    return duplicates.selectExpr(
        "document", "start", f"start + {parser.min_bytes} AS stop"
    )


@dataclass(frozen=True)
class _Shape:
    """Parsing sizes derived from ``min_bytes``, plus the parsing and matching steps that run on executors."""

    min_bytes: int

    @property
    def hashed_bytes(self) -> int:
        """The window size of the rolling hash."""
        return min(8, self.min_bytes // 2)

    @property
    def gap(self) -> int:
        """The maximum distance between the starts of consecutive triggers."""
        return (self.min_bytes - self.hashed_bytes) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.gap + self.hashed_bytes

    @property
    def tail_bytes(self) -> int:
        return self.min_bytes - self.trigger_bytes

    def triggers(self, content: bytes) -> np.ndarray:
        """Return the start offsets of windows whose minimum rolling hash is at the first or last position."""
        n_windows = len(content) - self.hashed_bytes + 1
        windows = np.ndarray(
            n_windows, "<u8", content + bytes(8), strides=(1,)
        ) << 8 * (8 - self.hashed_bytes)
        hashes = (windows * _HASH_MULTIPLIER >> 32).astype(np.uint32)
        rolling_min, n_compared = hashes, 1
        while n_compared <= self.gap:
            step = min(n_compared, self.gap + 1 - n_compared)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_compared = n_compared + step
        return np.flatnonzero(
            (rolling_min == hashes[: -self.gap]) | (rolling_min == hashes[self.gap :])
        )

    def phrases(self, content: bytes) -> np.ndarray:
        """Return one column per phrase: start, bytes before the trigger, length including the tail, and two hashes."""
        if len(content) < self.min_bytes:
            return np.empty((5, 0), np.int64)
        anchors = self.triggers(content)
        starts = np.append(0, anchors[:-1] + 1)
        in_bounds = starts + self.min_bytes <= len(content)
        anchors = anchors[in_bounds]
        starts = starts[in_bounds]
        stops = np.minimum(anchors + self.min_bytes, len(content))

        def hash_ranges(
            range_starts: np.ndarray, range_stops: np.ndarray
        ) -> np.ndarray:
            substrings = map(
                content.__getitem__,
                map(slice, range_starts.tolist(), range_stops.tolist()),
            )
            return np.fromiter(
                map(xxhash.xxh3_64_intdigest, substrings), np.uint64
            ).view(np.int64)

        hashes = hash_ranges(anchors, anchors + self.trigger_bytes), hash_ranges(
            starts, stops
        )
        return np.array([starts, anchors - starts, stops - starts, *hashes])

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per phrase of each document."""
        for batch in batches:
            for block in slices_by_size(batch["content"], _MAX_BLOCK_BYTES):
                parsed = [
                    self.phrases(content)
                    for content in iter_values(batch["content"][block])
                ]
                doc_indices = np.repeat(
                    np.arange(block.start, block.stop),
                    [phrases.shape[1] for phrases in parsed],
                )
                *position_columns, trigger, context = np.concatenate(parsed, axis=1)
                columns = [
                    batch["document"].take(doc_indices),
                    *np.int32(position_columns),
                    trigger,
                    context,
                ]
                yield pa.record_batch(
                    columns,
                    ["document", "start", "lead", "length", *_ENTRY_KEY_COLUMNS],
                )

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate byte ranges. Entries must be sorted by trigger, then by parse suffix."""
        for entries in rebatch_by_key(batches, "trigger"):
            transitions = np.diff(
                self._repeated_suffixes(entries).astype(np.int8),
                prepend=0,
                append=0,
                axis=1,
            )
            (row_indices, lookback_starts), (_, lookback_stops) = np.nonzero(
                transitions == 1
            ), np.nonzero(transitions == -1)
            anchors = entries["anchor"].to_numpy()[row_indices]
            start, stop = np.int32(
                [
                    anchors - (lookback_stops - 1),
                    anchors - lookback_starts + self.min_bytes,
                ]
            )
            yield pa.record_batch(
                {
                    "document": entries["document"].take(row_indices),
                    "start": start,
                    "stop": stop,
                }
            )

    def _repeated_suffixes(self, entries: pa.RecordBatch) -> np.ndarray:
        """Return an (entry, lookback) mask of duplicate substrings starting ``lookback`` bytes before the trigger."""
        heads = _to_byte_matrix(pc.binary_reverse(entries["head"]), self.gap)
        tails = _to_byte_matrix(entries["tail"], self.tail_bytes + 1)
        # Longest common prefix (LCP) lengths of adjacent entries in the suffix array of the parse.
        lcp = np.append(
            0, ((tails[1:] == tails[:-1]) & (tails[1:] >= 0)).argmin(axis=1)
        )

        is_duplicate = np.zeros((len(entries), self.gap), bool)
        order = np.arange(len(entries))
        phrase_rank = np.unique(entries["trigger"].to_numpy(), return_inverse=True)[1]
        for lookback in range(self.gap):
            # ``order`` is the corpus suffix order: by rank in the dictionary's suffix array, then in the parse's.
            parse_rank = np.cumsum(lcp < self.tail_bytes - lookback)[order]
            matches_next = (phrase_rank[1:] == phrase_rank[:-1]) & (
                parse_rank[1:] == parse_rank[:-1]
            )
            is_duplicate[order[1:][matches_next], lookback] = is_duplicate[
                order[:-1][matches_next], lookback
            ] = True

            # A stable sort by the preceding byte induces the order of the suffixes that are one byte longer.
            prev_bytes = heads[order, lookback]
            induced = np.argsort(prev_bytes, kind="stable")[
                np.count_nonzero(prev_bytes < 0) :
            ]
            order = order[induced]
            prev_bytes = prev_bytes[induced]
            prev_rank = phrase_rank[induced]
            phrase_rank = np.cumsum(
                (np.diff(prev_bytes, prepend=-1) != 0)
                | (np.diff(prev_rank, prepend=-1) != 0)
            )
        return is_duplicate


def _to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert byte strings to the rows of a matrix, right-padded with -1."""
    matrix = np.full((len(values), width), -1, np.int16)
    valid_mask = np.arange(width) < pc.binary_length(values).to_numpy()[:, None]
    matrix[valid_mask] = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    return matrix
