"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, substring, weekday, when

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name for a date."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return get(lit(names), weekday(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in wall-clock seconds for two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(18,6)").cast("double")


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring anything after a space. Return null if it is invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: |\z)"),
        substring(text, 1, 10).try_cast("date"),
    )


def parse_time(text: Column, separators: str = " ") -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Return null if it is invalid.

    ``separators`` lists the characters allowed between the date and the time.
    """
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}[{separators}]{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
