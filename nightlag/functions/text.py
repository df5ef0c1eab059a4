"""Column expressions for string parsing and number formatting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    btrim,
    concat,
    floor,
    format_string,
    get,
    lit,
    log2,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    rint,
    signum,
    split,
    substring_index,
    transform,
    when,
)

from nightlag.functions.numbers import finite

_WHITE_SPACE = " \t\n\x0b\f\r"

_BIGINT_BITS = 63

# Matches the content of a double-quoted CSV field, where quotes are escaped by doubling.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return extract_all(text, r"(\S+)")


def extract_all(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every regex match into an array, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_before_suffix(text: Column, *suffixes: str) -> Column:
    """Return the text before a matching suffix, or null if no suffix matches."""
    suffix_pattern = "|".join(re.escape(suffix) for suffix in suffixes)
    return null_if_empty(regexp_extract(text, rf"(?s)\A(.+)(?:{suffix_pattern})\z", 1))


def csv_fields(line: Column) -> Column:
    """Parse a CSV line with any number of fields into an array of unquoted values."""
    raw_fields = extract_all(
        concat(lit(","), line), rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*)'
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content, trailing = (
        regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), trailing)
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_decimal(text: Column) -> Column:
    """Parse a finite, optionally signed decimal number as a double. Return null for any other text."""
    is_numeric = text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z")
    return when(is_numeric, finite(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse an integer such as ``12`` or ``12.0`` as a bigint. Return null for any other text."""
    return when(
        text.rlike(r"\A[+-]?\d++(?:\.0*+)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def two_decimals(value: Column, missing: str = "N/A") -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even.

    ``format_string`` rounds the shortest decimal representation instead, so it formats 2.675 (stored
    as 2.67499...) as 2.68. To compare the value exactly with the rounding midpoint, its fractional
    part is split into high and low bits, each of which can be multiplied by 100 without error.
    """
    fraction = F.abs(value) % 1.0
    low_bits = fraction % 2.0**-30
    floor_cents = floor(fraction * 100)
    midpoint_offset = (
        (fraction - low_bits) * 100 - (floor_cents + 0.5)
    ) + low_bits * 100
    cents = rint(floor_cents + 0.5 + signum(midpoint_offset) / 4).cast("int")
    integer_part = F.abs(value) - fraction + floor(cents / 100)
    sign = when(value.cast("string").startswith("-"), "-").otherwise("")
    formatted = format_string(
        "%s%s.%02d", sign, _format_whole_number(integer_part), cents % 100
    )
    return when(finite(value).isNull(), missing).otherwise(formatted)


def _format_whole_number(value: Column) -> Column:
    """Format a non-negative, integer-valued double of any magnitude as an exact decimal string.

    Values that overflow a bigint are scaled down by a power of two, converted to a digit array,
    and scaled back up by repeated doubling.
    """

    def double_digits(digits: Column, _: Column) -> Column:
        def double_with_carry(digit: Column, index: Column) -> Column:
            return digit * 2 % 10 + when(get(digits, index) >= 5, 1).otherwise(0)

        return transform(concat(array(lit(0)), digits), double_with_carry)

    def format_large_number(number: Column) -> Column:
        exponent = floor(log2(number)).cast("int") - _BIGINT_BITS + 2
        initial_digits = split(
            (number / F.pow(2.0, exponent)).cast("bigint").cast("string"), ""
        ).cast("array<int>")
        digits = aggregate(
            array_repeat(lit(0), exponent), initial_digits, double_digits
        )
        return ltrim(array_join(digits.cast("array<string>"), ""), lit("0"))

    large_number_text = transform(array(value), format_large_number)[0]
    return when(
        value < 2.0**_BIGINT_BITS, value.cast("bigint").cast("string")
    ).otherwise(large_number_text)
