"""Expressions over DGIM summaries (Datar, Gionis, Indyk and Motwani, 2002).

A summary is an array of buckets, oldest first. A bucket represents ``bucket_size`` consecutive
ones, and its ``age`` is the number of rows since the most recent of them. Arguments are column
names or other SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BUCKETS_SCHEMA = "array<struct<bucket_size: bigint, age: bigint>>"


def _window_filter_sql(buckets: str, window: int | str) -> str:
    return f"filter({buckets}, b -> b.age < {window})"


def _estimate_ones(buckets: str, window: int | str, halve_condition: str) -> Column:
    return expr(f"""
        aggregate(
            transform(
                {_window_filter_sql(buckets, window)},
                (b, i) -> b.bucket_size - if(i = 0 AND {halve_condition}, shiftright(b.bucket_size, 1), 0)),
            0L, (total, ones) -> total + ones)
    """)


def count_buckets_in_window(buckets: str, window: int | str) -> Column:
    """Count the buckets that end within the last ``window`` rows."""
    return expr(f"size({_window_filter_sql(buckets, window)})")


def estimate_by_size(buckets: str, window: int | str) -> Column:
    """Estimate the number of ones in the last ``window`` rows from the buckets alone.

    The oldest bucket is halved if its age plus its size reaches the window boundary. The estimate
    is within a factor of two of the true count.
    """
    return _estimate_ones(buckets, window, f"b.age + b.bucket_size >= {window}")


def estimate_by_half(buckets: str, window: int | str, rows_seen: str) -> Column:
    """Estimate the number of ones in the last ``window`` rows.

    The estimate is exact while the stream fits in the window. After that the oldest bucket is
    halved, and the relative error is at most 50%.
    """
    return _estimate_ones(buckets, window, f"{rows_seen} > {window}")


def parse_stored_buckets(entries: str) -> Column:
    """Convert a stored bucket list to a summary. Its ``end_timestamp`` is 1 for the most recent row.

    Entries that are null or have a null field are dropped.
    """
    return expr(f"""
        transform(
            sort_array(
                transform(
                    filter({entries}, e -> e.bucket_size IS NOT NULL AND e.end_timestamp IS NOT NULL),
                    e -> struct(e.end_timestamp - 1L AS age, bigint(e.bucket_size) AS bucket_size)),
                false),
            b -> struct(b.bucket_size AS bucket_size, b.age AS age))
    """)


def check_invariants(buckets: str, horizon: int) -> dict[str, Column]:
    """Return one boolean column per DGIM invariant, true when the summary violates it."""
    sizes = f"{buckets}.bucket_size"
    ages = f"{buckets}.age"
    violation_predicates = {
        "bad_size": f"exists({sizes}, s -> s < 1 OR bit_count(s) != 1)",
        "bad_count": f"""
            exists(array_distinct({sizes}), s ->
                size({sizes}) - size(array_remove({sizes}, s)) > 2
                OR (s > 1 AND bit_count(s) = 1 AND NOT array_contains({sizes}, s div 2)))""",
        "bad_end": f"""
            exists({ages}, a -> a NOT BETWEEN 0 AND {horizon - 1})
            OR size(array_distinct({ages})) < size({ages})""",
        "bad_order": f"{sizes} != sort_array({sizes}, false)",
    }
    return {name: expr(sql) for name, sql in violation_predicates.items()}
