"""Mix sources to target weights with a low-discrepancy schedule, using built-in functions only.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The
cumulative block counts give each source an interval of the block index range. A van der Corput sequence covers
that range evenly, so every window of the schedule samples the sources proportionally and a full cycle gives
each source exactly its block count. The n-th slot assigned to a source is joined to its n-th block.

No step shuffles a whole source to one task, and there may be as many sources as documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_count,
    reverse,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from nightlag.llm.frames import (
    document_key,
    settle,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from nightlag.operators.ordered import with_global_row_number
from nightlag.operators.skew import join_lookup
from nightlag.sources.scratch import MaterializedTable

_ROW_KEY_COLUMNS = ["origin", "document"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``schedule`` has one row per sampled document segment: slot, offset (within the slot), source, doc_id,
    epoch (0-based), first_word (0-based), words and the document's size, plus the key columns ``origin``,
    ``document`` and ``copy``. Ordering by slot and offset gives the mixed stream. Slot numbers are not contiguous.
    """

    sizes: DataFrame
    sources: MaterializedTable
    schedule: DataFrame

    def ledger(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (sampled words, including repeats) and source per input row."""
        sampled_df = self.schedule.groupBy(*_ROW_KEY_COLUMNS, "copy").agg(
            F.sum("words").alias("taken")
        )
        joined_df = join_lookup(self.sizes, self.sources, ["origin"]).join(
            sampled_df, [*_ROW_KEY_COLUMNS, "copy"], "left"
        )
        sampled_words = coalesce("taken", lit(0)).alias("taken")
        return joined_df.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "origin.source",
        )

    def documents(self, docs_df: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs_df``, once for each time they are sampled.

        Texts are never truncated. The document that crosses a source's target is included in full if at least half
        of its words are scheduled and dropped otherwise, so a source misses its target by at most half that document.
        """
        occurrences_df = (
            self.schedule.groupBy(*_ROW_KEY_COLUMNS, "copy", "epoch", "size")
            .agg(F.sum("words").alias("words"))
            .filter("2 * words >= size")
            .groupBy(*_ROW_KEY_COLUMNS)
            .agg(collect_list("copy").alias("passes"))
        )
        keyed_df = docs_df.select(*_row_keys(), struct("*").alias("row"))
        joined_df = _number_duplicates(
            keyed_df, [to_json(col("row").dropFields("text"))]
        ).join(occurrences_df, _ROW_KEY_COLUMNS)
        return joined_df.selectExpr(
            "row", "explode(filter(passes, one -> one = copy))"
        ).select("row.*")


def plan_mix(
    docs_df: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``budget`` times the total word count of ``docs_df`` (doc_id, text, source).

    ``weights`` is either a (source, weight) DataFrame, where missing sources get weight 0 and duplicates are
    summed, or a list cycled over the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Each source contributes
    its target rounded down to a whole word. A document repeats only after a full epoch of its source.

    Words are delimited by ASCII whitespace. Null and empty texts have size 0 and are never sampled. A null
    source is treated as a regular source, and rows with null or duplicate IDs as regular documents. The plan
    is deterministic for the given rows and ``seed``, regardless of row order or partitioning.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long").alias("size")
    sizes = settle(
        _number_duplicates(docs_df.select(*_row_keys(), word_count), ["size"])
    )
    source_sizes_df = sizes.rows.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = _allocate_budget(
        _with_weights(source_sizes_df, weights), budget, max_epochs
    )

    quotas_df = targets_df.withColumn("quota", floor(col("target") + 1e-6))
    block_counts_df = quotas_df.withColumn(
        "blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    bucket = pmod(xxhash64("origin"), lit(_choose_bucket_count(sizes.count)))
    sources = settle(
        with_exclusive_prefix_sum(
            block_counts_df, [], bucket, ["origin"], col("blocks"), "first_block"
        )
    )

    segments_df = _split_into_block_segments(
        join_lookup(sizes.rows, sources, ["origin"]),
        _choose_bucket_count(sizes.count),
        block_words,
        seed,
    )
    schedule_df = segments_df.join(_assign_slots(sources), ["origin", "block"])
    output_cols = [
        "slot",
        "offset",
        "origin.source",
        "document.doc_id",
        "epoch",
        "first_word",
        "words",
        "size",
    ]
    return MixPlan(
        sizes.rows, sources, schedule_df.select(*output_cols, *_ROW_KEY_COLUMNS, "copy")
    )


def _row_keys() -> list[Column]:
    return [struct("source").alias("origin"), document_key().alias("document")]


def _number_duplicates(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    return df.withColumn(
        "copy",
        row_number().over(Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy(*order_by)),
    )


def _choose_bucket_count(count: int) -> int:
    """Return about sqrt(``count``), which keeps both the number of buckets and the rows per bucket small."""
    return math.isqrt(count) + 1


def _with_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(struct("source").alias("origin")).agg(
            F.sum("weight").alias("weight")
        )
        joined_df = sources_df.join(weights_df, "origin", "left")
        return settle(
            joined_df.withColumn(
                "weight", greatest(col("weight").cast("double"), lit(0.0))
            )
        ).rows
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given, and not be negative")
    ranked_df = with_global_row_number(
        sources_df, [asc_nulls_last("origin.source")], "rank"
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked_df.withColumn(
        "weight", weight_array[(col("rank") - 1) % len(weights)]
    ).drop("rank")


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate word targets by weighted water-filling, until the budget is exhausted or every source is capped."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        stats = sources_df.agg(
            count_if(is_capped).alias("n_capped"),
            (
                budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("open_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_capped == n_capped or not stats.open_weight:
            return sources_df.withColumn(
                "target", least(cap, words_per_weight * weight)
            )
        words_per_weight = max(words_per_weight, stats.open_words / stats.open_weight)
        n_capped = stats.n_capped


def _assign_slots(sources: MaterializedTable) -> DataFrame:
    """Map van der Corput points to sources and return slot, origin and block (the slot's 0-based rank in its source)."""
    n_blocks = sources.rows.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(1, (n_blocks - 1).bit_length())
    bit_reversed_id = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points_df = sources.rows.sparkSession.range(2**n_bits).select(
        col("id").alias("slot"), bit_reversed_id.alias("point")
    )

    # Equal-width bins turn the point-in-interval range join into an equi-join without skew.
    bin_width = max(1, n_blocks // max(sources.count, _choose_bucket_count(n_blocks)))
    bins = expr(
        f"sequence(first_block div {bin_width}, (first_block + blocks - 1) div {bin_width})"
    )
    intervals_df = sources.rows.filter("blocks > 0").withColumn("cell", explode(bins))
    assigned_df = (
        points_df.withColumn("cell", expr(f"point div {bin_width}"))
        .join(intervals_df, "cell")
        .filter("point >= first_block AND point < first_block + blocks")
        .select("origin", "slot")
    )
    return with_exclusive_prefix_sum(
        assigned_df,
        ["origin"],
        expr(f"slot div {_choose_bucket_count(n_blocks)}"),
        ["slot"],
        lit(1),
        "block",
    )


def _split_into_block_segments(
    docs_df: DataFrame, n_buckets: int, block_words: int, seed: int
) -> DataFrame:
    """Randomize each source's document order per epoch and split the documents into segments at block boundaries."""
    doc_epochs_df = (
        docs_df.filter("size > 0 AND quota > 0")
        .select(
            *_ROW_KEY_COLUMNS,
            "copy",
            "size",
            "quota",
            expr("explode(sequence(0, (quota - 1) div source_size)) AS epoch"),
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", "document", "copy"))
    )
    bucket = col("epoch") * n_buckets + pmod("lot", lit(n_buckets))
    offsets_df = with_exclusive_prefix_sum(
        doc_epochs_df,
        ["origin"],
        bucket,
        ["lot", "document", "copy"],
        col("size"),
        "start",
    )
    segments_df = (
        offsets_df.filter("start < quota")
        .withColumn("stop", expr("least(start + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
    )
    segment_start = greatest("start", col("block") * block_words)
    segment_end = least("stop", (col("block") + 1) * block_words)
    return segments_df.withColumns(
        {
            "offset": segment_start % block_words,
            "first_word": segment_start - col("start"),
            "words": segment_end - segment_start,
        }
    )
