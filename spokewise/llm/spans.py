"""Column expressions for finding, formatting and replacing text spans.

A span is a struct with a ``start`` and an exclusive ``end``, both in code points. Every function
here runs in near-linear time in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    array_sort,
    concat,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokewise.functions.expressions import let


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, which must be non-empty."""

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return when(size(values) > 0, zip_with(values, ends, make_span)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum ``end`` before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def split_characters(text: Column) -> Column:
    """Split text into an array of code points, which unlike a string can be sliced at any offset without a scan."""
    return split(text, "")


def between(chars: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a :func:`split_characters` array; empty if ``end <= start``."""
    return array_join(F.slice(chars, start + 1, greatest(end - start, lit(0))), "")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span, width)``. Spans may overlap and need not be sorted.

    ``width`` is the number of code points not covered by an earlier span. Spans with zero width are skipped.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            width = span["end"] - greatest(span["start"], max_ends[i])
            return when(
                width > 0,
                concat(
                    between(chars, max_ends[i], span["start"]), replacement(span, width)
                ),
            )

        suffix = between(chars, element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_sorted(sorted_spans: Column) -> Column:
        return let(
            running_max_end(sorted_spans),
            lambda ends: let(
                split_characters(text),
                lambda chars: rebuild_text(sorted_spans, ends, chars),
            ),
        )

    spans_by_start = array_sort(spans, lambda a, b: a["start"] - b["start"])
    return when(size(spans) > 0, let(spans_by_start, replace_sorted)).otherwise(text)


def listed(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
