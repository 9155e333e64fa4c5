"""Expressions for date parsing and the reporting calendar.

The accounting data has no time zone, and all results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    dayofweek,
    dayofyear,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    trunc,
    when,
    year,
)

_DATE_PATTERN = r"^(?!0000)\d{4}([/-])\d{1,2}\1\d{1,2}(?: \d\d:\d\d:\d\d)?\z"
_EMBEDDED_DATE_PATTERN = r"\d{4}\D\d{1,2}\D\d{1,2}"


def parse_timestamp(text: Column) -> Column:
    """Parse ``2022/3/9`` or ``2022-03-09`` with an optional time. Return null unless the whole string is valid."""
    return when(
        text.rlike(_DATE_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date from any format that `parse_timestamp` accepts."""
    return parse_timestamp(text).cast("date")


def parse_loose_date(text: Column) -> Column:
    """Extract the first date from free text such as ``约 2021.5.3 登记``. Return null if it is invalid."""
    return parse_date(
        regexp_replace(regexp_extract(text, _EMBEDDED_DATE_PATTERN, 0), r"\D", "-")
    )


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def entry_day() -> Column:
    """Return the date of a ledger entry."""
    return col("entry_ts").cast("date")


def week_number(day: Column) -> Column:
    """Return the reporting week, from 1 to 54. Unlike ISO weeks, these start on Sunday and on 1 January."""
    first_week_offset = dayofweek(trunc(day, "year")) - 1
    return ceil((dayofyear(day) + first_week_offset) / 7).cast("int")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, negative if `end` is in an earlier month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
