"""Exponentially decaying windows (Leskovec, Rajaraman and Ullman, Mining of Massive Datasets).

Each row adds 1 to the score of its ``item``, and each subsequent row multiplies all scores in the
stream by ``1 - rate``. Rows with a null item decay the existing scores but add nothing.
``numbered_df`` is the output of ``number_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, desc, expr, lit

from driftcut.defaults import DECAY_RATE, TOP_K, THRESHOLD
from driftcut.functions.scores import double_literal_sql, decay_weight_sql
from driftcut.operators.ordering import number_and_count, number_rows
from driftcut.operators.ranking import top_items, top_n_per_key
from driftcut.operators.skew import find_hot_keys, salted_join
from driftcut.workspace import materialize


def _decayed_score(rate: float) -> Column:
    return expr(f"sum({decay_weight_sql(rate, 'age')})")


def decayed_counts(
    numbered_df: DataFrame,
    rate: float = DECAY_RATE,
    threshold: float = THRESHOLD,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each item's final ``score``, keeping only scores of at least ``threshold``."""
    grouped = numbered_df.filter("item IS NOT NULL").groupBy(*keys, "item")
    return grouped.agg(_decayed_score(rate).alias("score")).filter(
        f"score >= {double_literal_sql(threshold)}"
    )


def rising_items(
    numbered_df: DataFrame, rate: float, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the ``lift`` of each item that meets ``threshold``: its share of decayed weight over its share of rows."""
    scores_df = (
        numbered_df.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(
            _decayed_score(rate).alias("score"),
            expr("count(1) AS occurrences"),
            expr("max(position + age) AS all_rows"),
        )
    )
    total_weight_sql = (
        f"(1 - {decay_weight_sql(rate, 'all_rows')}) / {double_literal_sql(rate)}"
        if rate
        else "all_rows"
    )
    return scores_df.filter(f"score >= {double_literal_sql(threshold)}").selectExpr(
        "item",
        "score",
        "occurrences",
        f"score / ({total_weight_sql}) / (occurrences / all_rows) AS lift",
    )


def rate_sweep(
    numbered_df: DataFrame,
    rates: Sequence[float],
    threshold: float = THRESHOLD,
    top_k: int = TOP_K,
) -> DataFrame:
    """Summarize the tracked and top-ranked items for each decay rate, in a single pass over the rows.

    Returns one row per ``trial``, the index into ``rates``. ``overlap`` is the number of ``top_items``
    that are also in the top ``top_k`` by raw count.
    """
    item_stats_df = materialize(
        numbered_df.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(
            array(*map(_decayed_score, rates)).alias("scores"),
            expr("count(1) AS occurrences"),
            expr("min(position) AS first_seen"),
        )
    )
    tracked_df = item_stats_df.selectExpr(
        "item", "posexplode(scores) AS (trial, score)"
    ).filter(f"score >= {double_literal_sql(threshold)}")
    totals_df = tracked_df.groupBy("trial").agg(
        expr("count(1) AS items"), expr("sum(score) AS total")
    )
    most_frequent_df = top_n_per_key(
        item_stats_df, [desc("occurrences"), "first_seen"], top_k
    )
    top_items_df = (
        top_items(tracked_df, top_k, ["trial"])
        .join(broadcast(most_frequent_df.select("item", "occurrences")), "item", "left")
        .groupBy("trial")
        .agg(
            expr("sort_array(collect_list(struct(place, item))).item AS leaders"),
            expr("count(occurrences) AS shared"),
        )
    )
    trials_df = numbered_df.sparkSession.range(len(rates), numPartitions=1).selectExpr(
        "int(id) AS trial"
    )
    return (
        trials_df.join(totals_df, "trial", "left")
        .join(top_items_df, "trial", "left")
        .selectExpr(
            "trial",
            "coalesce(items, 0) AS tracked_items",
            "coalesce(total, 0) AS tracked_score",
            "coalesce(leaders, array()) AS top_items",
            "int(coalesce(shared, 0)) AS overlap",
        )
    )


def count_batch_rows(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the batch's rows per key, as ``batch_rows``."""
    return batch_df.groupBy(*keys).agg(expr("count(1) AS batch_rows"))


def apply_batch(
    scores_df: DataFrame,
    batch_df: DataFrame,
    order_by: Sequence[str],
    rate: float = DECAY_RATE,
    threshold: float = THRESHOLD,
    keys: Sequence[str] = (),
    batch_sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Decay ``scores_df`` by a batch of rows, evict scores below ``threshold``, then add the batch's scores.

    Returns one row per key and item in either input, with ``old_score`` (null for new items),
    ``new_score`` (null for removed items) and ``forgotten`` (whether the old score was evicted).
    Pass the result of ``count_batch_rows`` as ``batch_sizes_df`` if it is already available.
    """
    drop_cols = [name for name in order_by if name != "item"]
    if keys:
        numbered_df = number_rows(batch_df, order_by, keys, drop_cols)
        batch_sizes_df = (
            count_batch_rows(batch_df, keys)
            if batch_sizes_df is None
            else batch_sizes_df
        )
        hot_keys_df = find_hot_keys(scores_df.groupBy(*keys).count(), keys, "count")
        scores_df = salted_join(
            scores_df, batch_sizes_df, keys, hot_keys_df, "left"
        ).fillna(0, "batch_rows")
    else:
        numbered_df, batch_size = number_and_count(batch_df, order_by, drop_cols)
        scores_df = scores_df.withColumn("batch_rows", lit(batch_size))

    decayed_score_sql = f"score * {decay_weight_sql(rate, 'batch_rows')} AS aged"
    decayed_df = scores_df.selectExpr(
        *keys, "item", "score AS old_score", decayed_score_sql
    )
    increments_df = numbered_df.filter("item IS NOT NULL").selectExpr(
        *keys, "item", f"{decay_weight_sql(rate, 'age')} AS gain"
    )
    return (
        decayed_df.unionByName(increments_df, allowMissingColumns=True)
        .groupBy(*keys, "item")
        .agg(
            expr("max(old_score) AS old_score"),
            expr(
                f"sum(if(aged >= {double_literal_sql(threshold)}, aged, gain)) AS new_score"
            ),
            expr(f"count_if(aged < {double_literal_sql(threshold)}) > 0 AS forgotten"),
        )
    )
