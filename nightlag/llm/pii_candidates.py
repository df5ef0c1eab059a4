"""High-recall recognizers for candidate PII spans. Candidates may overlap, and most are uncertain.

Every recognizer runs in time linear in the text length, regardless of content.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from nightlag.llm.batches import slices_by_size

# Sort order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "mac", "birth_date", "secret")

CONTEXT_CHARS = 40
_MAX_BLOCK_BYTES = 1_000_000

_CANDIDATE_TYPE = pa.struct(
    {
        **dict.fromkeys(["start", "end", "first_byte", "end_byte"], pa.int32()),
        **dict.fromkeys(["certain", "valid"], pa.bool_()),
        **dict.fromkeys(["kind", "value", "before", "after"], pa.string()),
    }
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    reversed_digits = list(map(int, reversed(number)))
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    iban = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_card(value: str) -> bool:
    return 14 <= len(number := _extract_digits(value)) <= 19 and passes_luhn(number)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    return value.count("::") == 1 or ("::" not in value and value.count(":") == 7)


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    return bool(
        re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", _extract_digits(value))
    )


def _has_letters_and_digits(value: str) -> bool:
    return bool(re.search("[A-Za-z]", value) and re.search("[0-9]", value))


class _Recognizer(NamedTuple):
    """A regex applied only to texts that match the ``clue`` prefilter. Capture group 1, if present, is the span.

    Matches of a ``strict`` pattern are marked certain if valid and dropped otherwise. For other patterns,
    validity is passed to the model as a feature.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[str], bool] = bool
    strict: bool = False


_DIGIT_PATTERN = "[0-9]"
_RECOGNIZERS = (
    _Recognizer(
        "ip",
        _DIGIT_PATTERN,
        r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}",
        _is_ipv4,
        strict=True,
    ),
    _Recognizer("card", _DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9])+", _is_card, strict=True),
    _Recognizer(
        "phone", _DIGIT_PATTERN, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, strict=True
    ),
    _Recognizer(
        "card",
        _DIGIT_PATTERN,
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])",
        _is_card,
    ),
    _Recognizer(
        "phone",
        _DIGIT_PATTERN,
        r"[(0-9](?<![\w+(].)(?:[ ().-]{0,2}[0-9]){6,14}(?!\w)",
        _is_phone,
    ),
    _Recognizer(
        "ssn",
        _DIGIT_PATTERN,
        r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        _is_ssn,
    ),
    _Recognizer(
        "birth_date",
        _DIGIT_PATTERN,
        r"[0-9](?<![\w.].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w|\.[0-9])",
    ),
    _Recognizer(
        "iban",
        _DIGIT_PATTERN,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        lambda value: iban_remainder(value) == 1,
    ),
    _Recognizer(
        "ip",
        ":",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    _Recognizer(
        "mac",
        "[:-][0-9A-Fa-f]{2}[:-]",
        r"(?i)(?<![\w:-])[0-9a-f]{2}(?:[:-][0-9a-f]{2}){5}(?![\w:-])",
    ),
    _Recognizer(
        "email",
        r"[\[(](?:at|AT)[\])]",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,4}",
    ),
    _Recognizer(
        "secret",
        _DIGIT_PATTERN,
        r"(?a)(?<![\w/+.@-])[\w/+-]{20,}={0,2}",
        _has_letters_and_digits,
    ),
    _Recognizer(
        "secret",
        "[=:]",
        r"""[=:] ?["']?([^\s"',;=:/]{6,200})(?![^\s"',;])""",
        _has_letters_and_digits,
    ),
)

_EMAIL_DOMAIN_PATTERN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"


def find_candidates(text: Column) -> Column:
    """Return candidate spans sorted by start and kind, clustered by overlap. Null text has no candidates.

    Each candidate has a kind and value; start and exclusive end offsets, in both code points and bytes; flags
    for whether it is certain and whether it passes format validation; and the context before and after it.
    """
    result_type = pa.list_(pa.list_(_CANDIDATE_TYPE))

    @arrow_udf(from_arrow_type(result_type))
    def candidates(texts: pa.Array) -> pa.Array:
        batches = (
            texts[batch_slice].fill_null("").to_pylist()
            for batch_slice in slices_by_size(texts, _MAX_BLOCK_BYTES)
        )
        return pa.chunked_array(
            [
                pa.array(map(_cluster_candidates, batch), result_type)
                for batch in batches
            ],
            result_type,
        ).combine_chunks()

    return candidates(text)


def _cluster_candidates(text: str) -> list[list[tuple]]:
    flags_by_span: dict[tuple[int, int, int], tuple[bool, bool]] = {}
    for kind, start, end, certain, valid in _generate_candidates(text):
        flags_by_span.setdefault((start, KINDS.index(kind), end), (certain, valid))
    clusters = []
    prev_start = 0
    first_byte = 0
    max_end = 0
    for (start, kind, end), flags in sorted(flags_by_span.items()):
        if start >= max_end:
            clusters.append([])
        prev_start, first_byte, max_end = (
            start,
            first_byte + len(text[prev_start:start].encode()),
            max(max_end, end),
        )
        value = text[start:end]
        context = (
            text[max(0, start - CONTEXT_CHARS) : start],
            text[end : end + CONTEXT_CHARS],
        )
        end_byte = first_byte + len(value.encode())
        clusters[-1].append(
            (start, end, first_byte, end_byte, *flags, KINDS[kind], value, *context)
        )
    return clusters


def _generate_candidates(text: str) -> Iterator[tuple[str, int, int, bool, bool]]:
    """Yield (kind, start, end, certain, valid) tuples, starting with the spans marked certain."""
    # Scan backwards from the @ for an email's local part; a regex would retry at every offset in a long run of letters.
    email_end = at_index = 0
    for domain in re.finditer(_EMAIL_DOMAIN_PATTERN, text):
        min_start = max(email_end, at_index)
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_EMAIL_LOCAL_CHARS))
        if start < at_index:
            email_end = domain.end()
            yield "email", start, email_end, True, True

    matched_prefilters = {
        prefilter
        for prefilter in {recognizer.clue for recognizer in _RECOGNIZERS}
        if re.search(prefilter, text)
    }
    for kind, prefilter, pattern, is_valid, strict in _RECOGNIZERS:
        for match in (
            re.finditer(pattern, text) if prefilter in matched_prefilters else ()
        ):
            group = match.lastindex or 0
            valid = is_valid(match[group])
            if valid or not strict:
                yield kind, *match.span(group), strict, valid
