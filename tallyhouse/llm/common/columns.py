"""Column expression helpers for strings and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    lit,
    log2,
    named_struct,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Returns an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the regex matches in the text. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def null_safe_key(key: Column | str) -> Column:
    """Wrap a join key in a struct so that null keys match each other."""
    return named_struct(lit("value"), key)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` only once.

    The optimizer may otherwise inline the value into a higher-order function's lambda, where it
    would be recomputed for every element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers from `start` (inclusive) to `stop` (exclusive), or an empty array if `start >= stop`."""
    return when(start < stop, sequence(start, stop - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Appending to an accumulator array would take quadratic time. This uses a Hillis-Steele scan, which
    combines each element with the one 1, 2, 4, ... positions earlier, in O(log n) passes.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        num_passes = ceil(log2(size(array))).cast("int")
        return aggregate(index_range(lit(0), num_passes), array, scan_step)

    return bind_once(values, scan)
