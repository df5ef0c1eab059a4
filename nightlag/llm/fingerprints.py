"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010), using only built-in functions.

For each sample, every term draws r and c from Gamma(2, 1) and b from [0, 1), all by hashing the term, so
that draws are consistent across documents. A term of weight w gets t = floor(ln w / r + b) and
ln a = ln c - r (t - b + 1), and the sample is the (term, t) that minimises a. Two documents match on a sample
with probability sum(min(w, w')) / sum(max(w, w')), their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from nightlag.llm.frames import let, text_or_empty

_HEX_DIGITS_PER_SAMPLE = 4
# Samples are aggregated in bands. Larger bands would make a generated method too long for the JVM to compile.
_SAMPLES_PER_BAND = 16

# Compute term frequencies within each row by sorting the term hashes. A text with no words has the single term ''.
_TERMS_SQL = let(
    """transform(slice(cuts, 2, size(cuts) - 1), (stop, run) ->
        named_struct('term', hashes[stop - 1], 'occurrences', stop - cuts[run]))""",
    hashes=r"sort_array(transform(split(btrim(lower(text), ' \t\n\u000B\u000C\r'), r'\s+'), word -> xxhash64(word)))",
    cuts="filter(sequence(0, size(hashes)), place -> NOT get(hashes, place) <=> get(hashes, place - 1))",
)


def fingerprint_documents(
    docs: DataFrame, samples: int = 64, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and a ``fingerprint`` with four hex digits per sample.

    Terms come from lower-casing the text and splitting on ASCII whitespace. A term that occurs n times has weight
    1 + ln n. Identical texts share a fingerprint, as do all null, empty and blank texts. Keys may be null, and
    numeric keys are fastest. Rows with the same keys and text are deduplicated. Other columns are ignored.

    Terms are sampled map-side, so only a few small rows per document are shuffled.
    """
    if samples < 1 or samples % _SAMPLES_PER_BAND:
        raise ValueError(
            f"the number of samples must be a positive multiple of {_SAMPLES_PER_BAND}"
        )
    group_keys = [f"key_{i}" for i in range(len(keys) + 1)]
    texts = docs.select(*keys, F.hash(text_or_empty()), text_or_empty()).toDF(
        *group_keys, "text"
    )
    terms = texts.select(*group_keys, inline(expr(_TERMS_SQL)))
    term_freq = col("occurrences")
    weighted_terms = terms.withColumn(
        "weight", coalesce(when(term_freq > 1, 1 + log(term_freq)), lit(1.0))
    )

    band_starts = sequence(
        lit(seed * samples), lit((seed + 1) * samples - 1), lit(_SAMPLES_PER_BAND)
    )
    bands = weighted_terms.withColumn("band", explode(band_starts))
    # The score a depends only on the term and t, so its hash identifies the sample.
    min_scores = (
        f"min(float({_sample_score_sql(sample_index)}))"
        for sample_index in range(_SAMPLES_PER_BAND)
    )
    hex_codes = (
        f"lpad(hex(xxhash64({score}) & {16**_HEX_DIGITS_PER_SAMPLE - 1}), {_HEX_DIGITS_PER_SAMPLE}, '0')"
        for score in min_scores
    )
    band_signatures = bands.groupBy(*group_keys, "band").agg(
        expr(f"concat({', '.join(hex_codes)})").alias("digits")
    )
    ordered_digits = sort_array(collect_list(struct("band", "digits")))["digits"]
    fingerprint = lower(array_join(ordered_digits, "")).alias("fingerprint")
    return (
        band_signatures.groupBy(*group_keys)
        .agg(fingerprint)
        .drop(group_keys[-1])
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_SAMPLE))
    matches = F.filter(
        starts,
        lambda start: substring(left, start, _HEX_DIGITS_PER_SAMPLE)
        == substring(right, start, _HEX_DIGITS_PER_SAMPLE),
    )
    return size(matches) / size(starts)


def _sample_score_sql(sample_index: int) -> str:
    """Build the SQL for a term's score a in one sample of a band, using four hash-derived uniform values.

    r = -ln(u1 u2), b = -ln(u1) / r and c = -ln(u3 u4) are independent and have exactly the required distributions.
    This gives a = c u2 (u1 u2)^t, where t is the smallest exponent such that w u2 (u1 u2)^t < 1. Since t is usually
    0 or 1, c is typically the only logarithm evaluated.
    """
    (u1, u2), (u3, u4) = (
        _uniform_pair_sql(f"xxhash64(term ^ band ^ {salt})")
        for salt in (sample_index, ~sample_index)
    )
    base = f"({u1} * {u2})"
    t = f"floor(ln(weight * {u2}) / -ln({base})) + 1"
    power = f"if(weight * {u2} < 1, 1D, if(weight * {u2} * {base} < 1, {base}, pow({base}, {t})))"
    return f"-ln({u3} * {u4}) * {u2} * {power}"


def _uniform_pair_sql(hash_sql: str) -> list[str]:
    """Build the SQL for two uniform values in the open interval (0, 1) from the halves of a 64-bit hash."""
    halves = f"shiftrightunsigned({hash_sql}, 32)", f"({hash_sql} & {2**32 - 1})"
    return [f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves]
