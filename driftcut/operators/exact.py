"""Exact counts, used as baselines for the approximate and decayed summaries.

``numbered_df`` is the output of ``number_rows``. Bit streams have a boolean column ``bit``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, struct

from driftcut.defaults import HORIZON, TOP_K
from driftcut.functions.times import interval_end, interval_number
from driftcut.operators.ordering import apply_bounded_window
from driftcut.operators.ranking import top_n_per_period, top_n_per_key


def count_stream_totals(
    bits_df: DataFrame,
    order_by: Sequence[str],
    window: int = HORIZON,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count each stream's rows, total 1-bits, and 1-bits in its last ``window`` rows.

    The input does not need to be numbered. For windows up to Spark's ``windowGroupLimitThreshold``,
    each task shuffles only its latest rows.
    """
    latest_df = top_n_per_key(bits_df, [desc(name) for name in order_by], window, keys)
    return (
        bits_df.unionByName(latest_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr("count_if(place IS NULL) AS rows_seen"),
            expr("count_if(place IS NULL AND bit) AS total_ones"),
            expr("count_if(place IS NOT NULL AND bit) AS recent_ones"),
        )
    )


def with_sliding_count(
    numbered_df: DataFrame, window: int = HORIZON, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``window_ones``, the number of 1-bits in the current row and the preceding ``window - 1`` rows."""

    # A sliding frame would be re-aggregated for every row; subtracting running totals takes one pass.
    def add_window_count(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        cumulative_df = df.withColumn("_ones", count_if("bit").over(window_spec))
        lagged_total = lag("_ones", window, 0).over(window_spec)
        return cumulative_df.withColumn(
            "window_ones", col("_ones") - lagged_total
        ).drop("_ones")

    return apply_bounded_window(numbered_df, window, add_window_count, keys)


def advance_windows(
    state_df: DataFrame, numbered_df: DataFrame, window: int, keys: Sequence[str]
) -> DataFrame:
    """Return the updated exact window state for each stream in ``numbered_df``, resuming from ``state_df``.

    The state consists of ``rows_seen``, ``total_ones`` and ``one_ages``, the ages of the 1-bits still
    in the window.
    """
    batch_stats_df = numbered_df.groupBy(*keys).agg(
        expr("count(1) AS new_rows"),
        expr("count_if(bit) AS new_ones"),
        expr(
            f"sort_array(collect_list(age) FILTER (WHERE bit AND age < {window})) AS new_ages"
        ),
    )
    retained_ages_sql = (
        f"filter(transform(one_ages, a -> a + new_rows), a -> a < {window})"
    )
    return batch_stats_df.join(state_df, list(keys), "left").selectExpr(
        *keys,
        "coalesce(rows_seen, 0) + new_rows AS rows_seen",
        "coalesce(total_ones, 0) + new_ones AS total_ones",
        f"concat(new_ages, coalesce({retained_ages_sql}, array())) AS one_ages",
    )


def item_counts(events_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the occurrence count and the first and last timestamps of each non-null item."""
    return (
        events_df.filter("item IS NOT NULL")
        .groupBy(*keys, "item")
        .agg(
            expr("count(1) AS occurrences"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )


def top_history(
    events_df: DataFrame, order_by: Sequence[str], interval_seconds: int, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` items by cumulative count at the end of each non-empty interval.

    Events must have ``item`` and ``ts`` columns. Ties are broken by first occurrence in ``order_by``
    order. The result has ``snapshot_ts``, ``rows_seen`` and ``leaders``, whose scores are counts.
    """
    events_df = events_df.withColumn("period", interval_number("ts", interval_seconds))
    counts_df = events_df.groupBy("item", "period").agg(
        expr("count(1) AS occurrences"), F.min(struct(*order_by)).alias("first_seen")
    )
    running_window = "OVER (PARTITION BY item ORDER BY period)"
    updates_df = counts_df.selectExpr(
        "period",
        "item",
        f"sum(occurrences) {running_window} AS score",
        f"min(first_seen) {running_window} AS tie",
    )
    periods_df = events_df.groupBy("period").agg(expr("count(1) AS row_count"))
    return top_n_per_period(updates_df, periods_df, k).select(
        interval_end("period", interval_seconds).alias("snapshot_ts"),
        "rows_seen",
        "leaders",
    )
