"""Array and span expressions that scale near-linearly with document length.

A span is a struct representing the zero-based, half-open interval [``start``, ``end``).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPAN_ARRAY_TYPE = "array<struct<start:int,end:int>>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable so it is evaluated only once."""
    return transform(array(value), lambda x: func(x))[0]


def indexes(count: Column) -> Column:
    """Return the indexes 0 to ``count`` - 1, or an empty array if ``count`` is null or below 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan using the associative function ``combine``.

    Arrays are immutable, so appending one total at a time would be quadratic. This uses a
    Hillis-Steele scan, which doubles the stride in each of log n passes.
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        def combine_at(total: Column, i: Column) -> Column:
            return when(i >= stride, combine(totals[i - stride], total)).otherwise(
                total
            )

        return transform(totals, combine_at)

    def scan(items: Column) -> Column:
        passes = indexes(ceil(log2(size(items))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones."""

    def merge(starts: Column, ends: Column) -> Column:
        def merge_groups(group_offsets: Column) -> Column:
            def build_group_span(offset: Column, i: Column) -> Column:
                next_offset = coalesce(get(group_offsets, i + 1), size(starts))
                return span(starts[offset], ends[next_offset - 1])

            return transform(group_offsets, build_group_span)

        def is_group_start(i: Column) -> Column:
            return coalesce(starts[i] > get(ends, i - 1), lit(True))

        return bind(F.filter(indexes(size(starts)), is_group_start), merge_groups)

    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    def sort_and_merge(input_spans: Column) -> Column:
        return bind(
            struct(
                *(
                    sort_array(input_spans[name]).alias(name)
                    for name in ("start", "end")
                )
            ),
            lambda sorted_bounds: merge(sorted_bounds["start"], sorted_bounds["end"]),
        )

    return bind(spans, sort_and_merge)


def total_span_length(merged: Column) -> Column:
    """Return the total length of already merged spans."""
    return aggregate(
        merged, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def split_around_spans(items: Column, merged: Column) -> Column:
    """Split an array into the n + 1 segments before, between and after n merged spans."""

    def extract_segments(inputs: Column) -> Column:
        elements, spans = inputs["items"], inputs["spans"]

        def extract_segment(n: Column) -> Column:
            start = coalesce(get(spans, n - 1)["end"], lit(0))
            end = coalesce(get(spans, n)["start"], size(elements))
            # Inside a lambda, slice() would copy the whole array on every call.
            return transform(indexes(end - start), lambda i: elements[start + i])

        return transform(indexes(size(spans) + 1), extract_segment)

    return bind(struct(items.alias("items"), merged.alias("spans")), extract_segments)


def match_spans(
    text: Column, pattern: str, group: int = 0, full_span: bool = False
) -> Column:
    """Find the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are in code points. The pattern must not match the empty string, and the reported
    capture ``group`` must end where the match ends. With ``full_span``, the value is still the
    capture group, but the span covers the entire match.
    """

    def expand_to_full_match(group_span: Column, match: Column) -> Column:
        return group_span.withField("start", group_span["end"] - length(match))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = zip_with(
            values,
            prefix_scan(deltas, lambda acc, delta: acc + delta),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        if full_span and group:
            spans = zip_with(spans, matches, expand_to_full_match)
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(text: Column, merged: Column, replacement: str) -> Column:
    """Replace each merged span with ``replacement``. Offsets are in code points."""

    def apply_replacement(spans: Column) -> Column:
        segments = split_around_spans(split(text, ""), spans)
        substrings = transform(segments, lambda characters: array_join(characters, ""))
        return when(size(spans) > 0, array_join(substrings, replacement)).otherwise(
            text
        )

    return bind(merged, apply_replacement)
