"""Detect and redact PII: generate candidate spans, score them with boosted trees and apply a calibrated threshold.

Only candidate generation runs in Python. Feature extraction, scoring, overlap resolution and redaction
are Spark expressions over each row's array of candidates, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    struct,
    transform,
    xxhash64,
)

from nightlag.llm.batches import limit_arrow_batch_size
from nightlag.llm.frames import let, with_struct_fields
from nightlag.llm.learning import (
    Split,
    fit_boosted_trees,
    fit_logistic,
    predict,
    sigmoid,
    tree_sql,
)
from nightlag.llm.pii_candidates import KINDS, find_candidates

# Context words shortly before a span that indicate each kind of PII, or a non-PII number or code.
_CUE_PATTERNS = {
    "email": "e?-?mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|connect\\w*|login",
    "card": "card|visa|mastercard|amex|paid|pay\\w*|\\w*karte|carte|tarjeta",
    "phone": "call|phone|t[eé]l\\w*|mobile?|cell|fax|dial|whatsapp|text|reach|handy|rufen|appelez|llame|móvil",
    "ssn": "ssn|social security|taxpayer|tin",
    "iban": "iban|account|bank|transfer|wire|konto|compte|cuenta",
    "mac": "mac|device|adapter|hardware|ether\\w*|bssid",
    "birth_date": "born|birth\\w*|dob|geboren|geburts\\w*|née? le|naissance|nacid[oa]|nacimiento",
    "secret": "pass\\w*|pwd|secret|token|\\w*key|bearer|auth\\w*|credentials?|kennwort|contraseña",
}
_NON_PII_CUE_PATTERN = (
    "order|invoice|serial|sku|isbn|part|item|ref|reference|ticket|tracking|version|build|commit|checksum|digest|md5|"
    "sha\\d*|total|price|population|published|updated|released|due|meeting|bestellung|rechnung|commande|facture|pedido"
)


def _preceding_cue_sql(cue_pattern: str, max_gap: int) -> str:
    return rf"c.before RLIKE r'(?iu)(?<!\p{{L}})({cue_pattern})(?!\p{{L}})[^\n0-9]{{0,{max_gap}}}\z'"


def _kind_cue_sql(max_gap: int) -> str:
    return f"CASE c.kind {' '.join(f'WHEN {kind!r} THEN {_preceding_cue_sql(cue, max_gap)}' for kind, cue in _CUE_PATTERNS.items())} END"


# SQL expressions over a candidate ``c``; each returns a count or a boolean.
FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in KINDS},
    "valid": "c.valid",
    "length": "least(length(c.value), 99)",
    "digits": "least(regexp_count(c.value, '[0-9]'), 99)",
    "capitals": "least(regexp_count(c.value, '[A-Z]'), 99)",
    "small_letters": "least(regexp_count(c.value, '[a-z]'), 99)",
    "separators": "least(regexp_count(c.value, '[^A-Za-z0-9]'), 99)",
    "usual_layout": (
        r"c.value RLIKE r'^((\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\d{3}-\d\d-\d{4}|0\d([ .]\d\d){4}"
        r"|(AKIA|ASIA|gh[opsu]_|xox[abp]-|[sr]k[_-]|AIza)[\w-]+)$'"
    ),
    "cue_just_before": _kind_cue_sql(4),
    "cue_before": _kind_cue_sql(24),
    "impersonal_cue": _preceding_cue_sql(_NON_PII_CUE_PATTERN, 16),
    "continues_before": r"c.before RLIKE r'([0-9][ ().:/-]{0,2}|[/#$€£])\z'",
    "continues_after": r"c.after RLIKE r'^([ .:/-]?[0-9]|\.\w|[@/])'",
    "unit_after": r"c.after RLIKE r'(?i)^ ?([%€$]|(usd|eur|km|kg|bytes|people|units|items|views)\b)'",
}
_FEATURE_ARRAY_SQL = (
    f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
)

# Overlapping candidates share a cluster, so overlaps only need resolving within each cluster.
_SPAN_PRIORITY_SQL = (
    "array(double({0}.certain), {0}.score, {0}.end - {0}.start, -{0}.place)"
)
_NON_OVERLAPPING_SPANS_SQL = f"""filter(likely, own -> own.certain OR NOT exists(likely, rival ->
    rival.start < own.end AND rival.end > own.start AND {_SPAN_PRIORITY_SQL.format("rival")} > {_SPAN_PRIORITY_SQL.format("own")}))"""

# Slice by byte offset, since each code point lookup would rescan the text from the start.
_REDACTED_TEXT_SQL = let(
    """array_join(transform(sequence(0, size(chosen)), gap -> concat(
        string(substring(
            content, resumes[gap] + 1, coalesce(get(chosen, gap).first_byte, length(content)) - resumes[gap])),
        if(get(chosen, gap).end_byte > resumes[gap], concat('[', upper(chosen[gap].kind), ']'), ''))), '')""",
    content="binary(text)",
    resumes="""concat(array(0), flatten(transform(clusters, cluster ->
        transform(cluster, (span, place) -> array_max(slice(cluster.end_byte, 1, place + 1))))))""",
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees over ``FEATURES``, their Platt scaling (intercept, slope) and the minimum probability to redact."""

    trees: tuple[Split | float, ...]
    calibration: tuple[float, float]
    threshold: float


def fit_pii(
    labelled_df: DataFrame, max_candidates: int = 50_000, min_precision: float = 0.98
) -> PiiModel:
    """Fit a model to ``labelled_df`` (text, spans), where ``spans`` (kind, start, end) lists all PII in the text.

    Up to ``max_candidates`` uncertain candidates are sampled by text hash. The trees are trained on three quarters
    of the texts. The held-out quarter is used for Platt scaling and to choose the lowest threshold above 0.5 that
    meets ``min_precision``. A null list of spans is treated as empty.
    """
    candidate = explode(flatten(find_candidates(col("text")))).alias("c")
    candidates_df = labelled_df.select(
        xxhash64("text").alias("lot"), "spans", candidate
    )
    label_sql = "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end) IS TRUE"
    uncertain_df = candidates_df.filter("NOT c.certain")
    features_df = uncertain_df.selectExpr(
        "lot", f"{_FEATURE_ARRAY_SQL} AS features", f"int({label_sql}) AS label"
    )
    sample = features_df.orderBy("lot", "features", "label").take(max_candidates)
    features = np.array([row.features for row in sample], int).reshape(
        len(sample), len(FEATURES)
    )
    labels = np.array([row.label for row in sample])
    held_out = np.array([row.lot % 4 == 0 for row in sample], bool)

    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins = sum(predict(tree, features[held_out]) for tree in trees)
    held_out_labels = labels[held_out]
    intercept, slope = fit_logistic(margins, held_out_labels, prior=(0.0, 1.0)).tolist()
    probabilities = sigmoid(intercept + slope * margins)
    eligible_thresholds = (
        threshold
        for threshold in np.arange(51, 100) / 100
        if held_out_labels[probabilities >= threshold].sum()
        >= min_precision * (probabilities >= threshold).sum()
    )
    return PiiModel(
        tuple(trees), (intercept, slope), float(next(eligible_thresholds, 1.0))
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, which replaces each span with a placeholder such as ``[EMAIL]``.

    A span has kind, start and exclusive end (0-based code point offsets), score, and certain. Well-formed email and
    IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are certain: they score 1
    and are always kept, even if they overlap each other. Any other span is kept if it meets the model's threshold
    and overlaps no higher-priority span that also does. Priority is by score, then length, then position. Spans are
    sorted by start, then kind.

    Null text has no spans and stays null. Duplicate rows get the same result. Other columns pass through,
    except that existing columns with either output name are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    intercept, slope = model.calibration
    trees_sql = ", ".join(tree_sql(tree, "features") for tree in model.trees)
    margin_sql = let(
        f"aggregate(array({trees_sql}), 0D, (total, leaf) -> total + leaf)",
        features=_FEATURE_ARRAY_SQL,
    )
    scored_sql = f"""transform(cluster, (c, place) -> named_struct(
        'place', place, 'kind', c.kind, 'start', c.start, 'end', c.end,
        'first_byte', c.first_byte, 'end_byte', c.end_byte,
        'certain', c.certain, 'score', if(c.certain, 1D, 1 / (1 + exp(-({intercept!r}D + {slope!r}D * {margin_sql}))))))"""
    selected_sql = let(
        _NON_OVERLAPPING_SPANS_SQL,
        likely=f"filter({scored_sql}, s -> s.certain OR s.score >= {model.threshold!r}D)",
    )
    result_sql = let(
        f"""named_struct(
            'pii_spans', transform(chosen, s -> named_struct(
                'kind', s.kind, 'start', s.start, 'end', s.end, 'score', s.score, 'certain', s.certain)),
            'redacted_text', if(size(chosen) = 0, text, {_REDACTED_TEXT_SQL}))""",
        clusters=f"transform(pii_spans, cluster -> {selected_sql})",
        chosen="flatten(clusters)",
    )
    return with_struct_fields(
        docs.withColumn("pii_spans", find_candidates(col("text"))), expr(result_sql)
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact the spans detected by ``find_pii`` in ``text``, preserving all rows and other columns."""
    annotated_df = find_pii(docs.select("text", struct("*").alias("row")), model)
    return annotated_df.withColumn(
        "row", col("row").withField("text", col("redacted_text"))
    ).select("row.*")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
