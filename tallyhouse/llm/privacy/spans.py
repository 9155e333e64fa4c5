"""Text spans as arrays of structs, with `start` and exclusive `end` offsets in code points.

All operations are per-row and run in near-linear time, even for a text with many spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tallyhouse.llm.common.columns import index_range, bind_once, prefix_scan

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanMatcher:
    """Finds the leftmost non-overlapping matches of a pattern.

    Attributes:
        needs: Prefilter substrings. Every match or its context must contain one; texts with none are skipped.
        valid: Predicate that validates a matched string. Invalid matches are dropped without retrying.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = ()
    valid: Callable[[Column], Column] | None = None

    def find(self, text: Column) -> Column:
        """Return (kind, start, end, value, before, after) structs. Context stops at the adjacent matches."""

        def build_spans(values: Column, gaps: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                return struct(
                    lit(self.kind).alias("kind"),
                    (end - length(values[index])).alias("start"),
                    end.alias("end"),
                    values[index].alias("value"),
                    right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                )

            offset_deltas = transform(
                values, lambda value, index: length(gaps[index]) + length(value)
            )
            return transform(prefix_scan(offset_deltas, add), build_span)

        def matches_to_spans(values: Column) -> Column:
            return bind_once(
                when(size(values) > 0, split(text, self.pattern)),
                lambda gaps: build_spans(values, gaps),
            )

        matches = regexp_extract_all(text, lit(self.pattern), 0)
        if self.needs:
            matches = when(
                reduce(or_, map(text.contains, self.needs)), matches
            ).otherwise(array())
        spans = bind_once(matches, matches_to_spans)
        return (
            F.filter(spans, lambda span: self.valid(span.value))
            if self.valid
            else spans
        )


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort by start. For identical offsets, keep the first."""

    def add_sort_key(span: Column, index: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("reach"),
            index.alias("at"),
            span.alias("span"),
        )

    def sweep(sorted_spans: Column) -> Column:
        def keep_outermost(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, index: span.end
                > coalesce(get(max_ends, index - 1), lit(0)),
            )

        return bind_once(prefix_scan(sorted_spans["end"], greatest), keep_outermost)

    return bind_once(sort_array(transform(spans, add_sort_key))["span"], sweep)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the text covered by the spans with placeholders for their kinds, such as ``[EMAIL]``."""

    def redact(inputs: Column) -> Column:
        characters = inputs.characters
        outer_spans = inputs.covered

        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws(
                "", transform(index_range(start, end), lambda index: characters[index])
            )

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(outer_spans, index - 1).end, lit(0))
            return concat(
                slice_text(previous_end, span.start),
                lit("["),
                upper(span.kind),
                lit("]"),
            )

        tail = slice_text(element_at(outer_spans, -1).end, size(characters))
        return concat_ws("", transform(outer_spans, render_segment), tail)

    # Use a character array: substring would rescan code points from the start of the text for every span.
    inputs = struct(
        split(text, "").alias("characters"), drop_nested_spans(spans).alias("covered")
    )
    return when(size(spans) > 0, bind_once(inputs, redact)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return concat_ws(
        ",",
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
    )
