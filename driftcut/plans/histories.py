"""Queries over published bucket and score history tables."""

from pyspark.sql import DataFrame, SparkSession

from driftcut.defaults import HORIZON, WINDOW
from driftcut.operators import snapshots
from driftcut.sources.catalog import load
from driftcut.sources.tables import write_table
from driftcut.workspace import resolve_results_folder


def latest_ones_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ones in each sensor's last 900 bits from its latest snapshot."""
    latest_snapshots = snapshots.latest(
        load(spark, data_dir, "bucket_snapshots"), "sensor_id"
    )
    return snapshots.estimate_ones_per_snapshot(latest_snapshots, "sensor_id", WINDOW)


def ones_estimate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ones in the last 1000 bits for every snapshot of every sensor."""
    estimates = snapshots.estimate_ones_per_snapshot(
        load(spark, data_dir, "bucket_snapshots"), "sensor_id", HORIZON
    )
    return estimates.drop("bucket_count").distinct()


def bucket_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that violate a DGIM invariant, for which the error bound is not guaranteed."""
    audited = snapshots.audit_buckets(
        load(spark, data_dir, "bucket_snapshots"), HORIZON
    )
    return audited.filter("NOT sound").drop("buckets", "sound").distinct()


def latest_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top five items from its latest snapshot."""
    latest_snapshots = snapshots.latest(
        load(spark, data_dir, "count_snapshots"), "feed_id"
    )
    return (
        snapshots.with_top_entries(latest_snapshots, "feed_id")
        .selectExpr("feed_id", "processing_ts", "posexplode(top) AS (index, entry)")
        .selectExpr(
            "feed_id",
            "index + 1 AS place",
            "processing_ts",
            "entry.item",
            "entry.score",
        )
    )


def top_items_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items of every snapshot, in rank order."""
    return snapshots.get_top_item_lists(
        load(spark, data_dir, "count_snapshots"), "feed_id"
    )


def item_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rank changes in each feed's top five, including items that enter or leave it."""
    return snapshots.compute_rank_changes(
        load(spark, data_dir, "count_snapshots"), "feed_id"
    )


def ever_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot count, feed count and best rank of every item that ever reached a top five."""
    item_stats = snapshots.summarize_top_items(
        load(spark, data_dir, "count_snapshots"), "feed_id"
    )
    return item_stats.withColumnRenamed("key_count", "feed_count")


def flatten_count_history(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Flatten the score history to one row per snapshot and item, and write ``flat_history``."""
    output_dir = resolve_results_folder(spark, results_dir, "flatten_count_history")
    flattened = snapshots.flat_history(
        load(spark, data_dir, "count_snapshots"), "feed_id"
    )
    # Sort within files so that downstream filters on feed and timestamp can skip Parquet row groups.
    return write_table(
        flattened.sortWithinPartitions("feed_id", "processing_ts"),
        output_dir / "flat_history",
    )
