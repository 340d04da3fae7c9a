"""Column expressions for strings and arrays that run in near-linear time in the length of a row."""

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


def let(*values: Column, body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value only once however often the body references it.

    Spark otherwise re-evaluates a column expression for every element when it appears inside an array lambda.
    """
    names = [f"value{index}" for index in range(len(values))]
    bindings = F.array(
        struct(*(value.alias(name) for name, value in zip(names, values)))
    )
    return transform(bindings, lambda row: body(*(row[name] for name in names)))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive Hillis-Steele scan with an associative ``combine`` (prefix sums by default)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, body=scan)


def before(prefixes: Column, index: Column) -> Column:
    """Return the element preceding the 0-based ``index``, or 0 if there is none."""
    return coalesce(get(prefixes, index - 1), lit(0))


def ascii_lower(text: Column, blank: str = "") -> Column:
    """Lowercase A-Z and replace each character listed in ``blank`` with a space."""
    return translate(text, ascii_uppercase + blank, ascii_lowercase + " " * len(blank))


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: (i == 0) | (start > before(max_ends, i)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(starts, ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(sorted_spans, prefix_scan(sorted_spans["end"], greatest), body=merge)

    return let(sort_array(spans), body=merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def split_words(text: Column, separators: str) -> Column:
    """Split the text into non-empty words delimited by the regex character class ``[separators]``."""
    if separators == " ":
        # Splitting on a single literal character bypasses the regex engine and is several times faster.
        return array_remove(split(text, " "), "")
    return regexp_extract_all(text, lit(f"[^{separators}]++"), 0)


def word_count(text: Column, separators: str) -> Column:
    """Count the words in the text. When selected alongside ``split_words``, the text is split only once."""
    return array_size(split_words(text, separators)).cast("long")


def remove_array_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by ``spans``, which must be sorted and non-overlapping."""

    def keep_gaps(array: Column, removed_spans: Column) -> Column:
        starts = array_prepend(removed_spans["end"], 0)
        ends = array_append(removed_spans["start"], size(array))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )
        )

    return let(items, spans, body=keep_gaps)


def remove_word_spans(text: Column, separators: str, spans: Column) -> Column:
    """Remove the words covered by the merged ``spans``, along with their trailing separators."""
    words = regexp_extract_all(text, lit(f"[^{separators}]++[{separators}]*+"), 0)
    leading_separators = regexp_extract(text, f"^[{separators}]*+", 0)
    filtered_text = concat(
        leading_separators, array_join(remove_array_spans(words, spans), "")
    )
    return when(size(spans) > 0, filtered_text).otherwise(text)
