"""DGIM summaries built without bucket expiry, for windows of any length.

Without expiry, the bucket layout depends only on the number of 1-bits, so a 1-bit's rank determines
whether it ends a bucket. All row processing runs in the JVM.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from driftcut.functions.buckets import count_buckets_in_window, estimate_by_half
from driftcut.operators.ordering import number_rows, renumber_rows


def summarize(
    ones_df: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return one summary per key, with ``buckets``, ``rows_seen`` and any ``extra_aggs``.

    ``ones_df`` holds the rows of a numbered stream that count as 1-bits. All keys share that stream's
    row numbering. Aggregates in ``extra_aggs`` can read each row's age from ``one_age``.
    """
    ones_df = ones_df.selectExpr(
        *keys, "age AS one_age", "position + age AS stream_rows"
    )
    rows_seen = expr("coalesce(max(stream_rows), 0) AS rows_seen")
    return (
        _with_buckets(number_rows(ones_df, ["one_age"], keys))
        .groupBy(*keys)
        .agg(rows_seen, _buckets(), *extra_aggs)
    )


def _with_buckets(ones_df: DataFrame) -> DataFrame:
    """Add the ``bucket`` ending at each 1-bit, or null if none does. Rows must be numbered newest first."""
    # With m 1-bits, buckets of size s begin at rank s + (m + 1) mod s, counting from the newest.
    # Counting from the oldest, a bucket of size s ends at a multiple of s.
    bucket_size_sql = (
        "if(position >= power + (position + age + 1) % power, power, power div 2)"
    )
    return (
        ones_df.selectExpr("*", "shiftleft(1L, length(bin(position)) - 1) AS power")
        .selectExpr("*", f"{bucket_size_sql} AS bucket_size")
        .selectExpr(
            "*",
            "if((age + 1) % bucket_size = 0, struct(bucket_size, one_age AS age), NULL) AS bucket",
        )
    )


def _buckets(condition: str = "true") -> Column:
    return expr(
        f"sort_array(collect_list(bucket) FILTER (WHERE {condition}), false) AS buckets"
    )


def extend(summary_df: DataFrame, numbered_df: DataFrame, horizon: int) -> DataFrame:
    """Append new bits to a summary, then drop buckets beyond the horizon.

    ``summary_df`` has at most one row, and ``numbered_df`` is numbered as a single stream. Merging never
    creates a new bucket endpoint, so of the 1-bits already summarized, only existing endpoints can end
    a bucket in the result. They are ranked after the new 1-bits.
    """
    rows_seen, buckets = summary_df.select("rows_seen", "buckets").first() or (0, [])
    (new_rows,) = numbered_df.selectExpr("position + age").first() or (0,)
    end_ranks = list(accumulate(bucket.bucket_size for bucket in buckets))
    old_count = end_ranks[-1] if buckets else 0
    ones_df, new_count = renumber_rows(
        numbered_df.filter("bit").selectExpr("age AS one_age")
    )
    ones_df = ones_df.selectExpr(
        "one_age", "age + 1 AS position", f"position - 1 + {old_count}L AS age"
    )
    if buckets:
        endpoints = (
            f"({b.age + new_rows}L, {old_count + new_count + 1 - rank}L, {rank - 1}L)"
            for b, rank in zip(buckets, end_ranks)
        )
        ones_df = ones_df.union(
            ones_df.sparkSession.sql(f"VALUES {', '.join(endpoints)}").coalesce(1)
        )
    return _with_buckets(ones_df).agg(
        expr(f"{rows_seen + new_rows}L AS rows_seen"), _buckets(f"one_age < {horizon}")
    )


def item_summaries(numbered_df: DataFrame, max_window: int) -> DataFrame:
    """Return one summary per ``item`` over the last ``max_window`` rows, treating each occurrence as a 1-bit."""
    return summarize(
        numbered_df.filter(f"item IS NOT NULL AND age < {max_window}"), ["item"]
    )


def query_windows(summaries_df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add ``window_rows``, ``bucket_count`` and ``estimate`` for each summary and window."""
    windows_sql = ", ".join(f"{window}L" for window in windows)
    return summaries_df.selectExpr(
        "*", f"explode(array({windows_sql})) AS window_rows"
    ).withColumns(
        {
            "bucket_count": count_buckets_in_window("buckets", "window_rows"),
            "estimate": estimate_by_half("buckets", "window_rows", "rows_seen"),
        }
    )


def window_estimates(numbered_df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Return the estimated and exact 1-bit counts for each window of a single bit stream."""
    counts_sql = ", ".join(
        f"{window}L, count_if(one_age < {window})" for window in windows
    )
    summary_df = summarize(
        numbered_df.filter("bit"), [], expr(f"map({counts_sql}) AS exact")
    )
    return query_windows(summary_df, windows).selectExpr(
        "window_rows",
        "bucket_count",
        "estimate AS estimated_ones",
        "exact[window_rows] AS exact_ones",
    )
