"""Column expressions over the words, lines and spans of a single text. Each runs in roughly linear time."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A merged span begins at each start greater than the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_ends = sort_array(spans["end"])
    return let(
        sort_array(spans["start"]),
        lambda starts: let(sorted_ends, lambda ends: merge_sorted(starts, ends)),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps around n sorted, disjoint spans within ``[0, length)``. Gaps may be empty."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), span
    )


def slice_lines(lines: Column, line_span: Column) -> Column:
    return F.slice(lines, line_span["start"] + 1, line_span["end"] - line_span["start"])


def remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans`` from the text. The spans must be sorted and disjoint."""

    def get_remaining_lines(lines: Column) -> Column:
        return flatten(
            transform(
                complement_spans(spans, size(lines)),
                lambda line_span: slice_lines(lines, line_span),
            )
        )

    return when(
        size(spans) > 0, array_join(let(split_lines(text), get_remaining_lines), "\n")
    ).otherwise(text)
