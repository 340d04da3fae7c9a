"""Operators on published history tables, which hold one nested snapshot per key and ``processing_ts``.

Bucket histories store the snapshot in ``computed_buckets``, score histories in ``computed_counts``.
Rows with the same key and timestamp are duplicates. Each row is reduced to the required fields
before any shuffle, and duplicates are removed map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, max_by, struct

from driftcut.defaults import HORIZON, TOP_K, WINDOW
from driftcut.functions.buckets import (
    count_buckets_in_window,
    estimate_by_size,
    parse_stored_buckets,
    check_invariants,
)
from driftcut.functions.evaluation import once
from driftcut.functions.scores import top_k_entries, rank_entries, filter_valid_entries
from driftcut.operators.ordering import with_previous_value
from driftcut.operators.skew import find_hot_keys, salted_join
from driftcut.workspace import materialize


def latest(history: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, by ``processing_ts``."""
    latest_row = max_by(struct(*history.drop(key).columns), "processing_ts")
    return history.groupBy(key).agg(latest_row.alias("newest")).select(key, "newest.*")


def estimate_ones_per_snapshot(
    history: DataFrame, key: str, window: int = WINDOW
) -> DataFrame:
    """Return the bucket count and estimated number of ones within ``window`` for each bucket history row."""
    return history.withColumn(
        "buckets", parse_stored_buckets("computed_buckets")
    ).select(
        key,
        "processing_ts",
        count_buckets_in_window("buckets", window).alias("bucket_count"),
        estimate_by_size("buckets", window).alias("total_ones"),
    )


def audit_buckets(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add the parsed ``buckets``, a violation flag per invariant, and ``sound`` (true if no flag is set)."""
    violation_flags = {"has_nulls": expr("size(buckets) < size(computed_buckets)")}
    violation_flags |= check_invariants("buckets", horizon)
    return (
        history.withColumn("buckets", once(parse_stored_buckets("computed_buckets")))
        .withColumns(violation_flags)
        .withColumn("sound", expr(f"NOT ({' OR '.join(violation_flags)})"))
        .drop("computed_buckets")
    )


def with_top_entries(history: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` entries of each score history row as ``top``, in rank order."""
    ranked = history.withColumn("ranked", rank_entries("computed_counts"))
    return ranked.select(
        key, "processing_ts", once(top_k_entries("ranked", k)).alias("top")
    )


def get_top_item_lists(history: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Return one deduplicated row per snapshot with its ``top_items`` in rank order."""
    top_entries = with_top_entries(history, key, k)
    return top_entries.selectExpr(
        key, "processing_ts", "top.item AS top_items"
    ).distinct()


def compute_rank_changes(history: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Return ``place`` and ``previous_place`` for each item in the current or previous snapshot's top ``k``."""
    top_item_lists = materialize(get_top_item_lists(history, key, k))
    return (
        with_previous_value(top_item_lists, "top_items", ["processing_ts"], [key])
        .selectExpr(
            "*", "explode(array_union(top_items, coalesce(previous, array()))) AS item"
        )
        .selectExpr(
            key,
            "processing_ts",
            "item",
            "int(nullif(array_position(top_items, item), 0)) AS place",
            "int(nullif(array_position(previous, item), 0)) AS previous_place",
        )
    )


def summarize_top_items(history: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Aggregate each item's top-``k`` appearances: snapshot and key counts, best rank and time range."""
    return (
        get_top_item_lists(history, key, k)
        .selectExpr(key, "processing_ts", "posexplode(top_items) AS (index, item)")
        .groupBy("item")
        .agg(
            expr("count(1) AS snapshot_count"),
            expr(f"count(DISTINCT {key}) AS key_count"),
            expr("min(index) + 1 AS best_place"),
            expr("min(processing_ts) AS first_ts"),
            expr("max(processing_ts) AS last_ts"),
        )
    )


def flatten_scores(history: DataFrame, *group_cols: str) -> DataFrame:
    """Explode the score entries and return the highest valid score per ``group_cols`` and item."""
    entries = history.select(
        *group_cols, inline(filter_valid_entries("computed_counts"))
    )
    return entries.groupBy(*group_cols, "item").agg(expr("max(score) AS score"))


def flat_history(history: DataFrame, key: str) -> DataFrame:
    """Flatten a score history to one row per snapshot and item, with an ``is_latest`` flag."""
    key_stats = materialize(
        history.groupBy(key).agg(
            expr("max(processing_ts) AS latest_ts"),
            expr("sum(size(computed_counts.score)) AS entries"),
        )
    )
    scores = flatten_scores(history, key, "processing_ts")
    return salted_join(
        scores, key_stats, [key], find_hot_keys(key_stats, [key], "entries")
    ).selectExpr(
        key, "processing_ts", "item", "score", "processing_ts = latest_ts AS is_latest"
    )
