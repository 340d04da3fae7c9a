"""Streaming jobs that run over recorded tables.

When rerun with the same ``results_dir``, each job resumes and processes only the new batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftcut.defaults import THRESHOLD
from driftcut.operators.ranking import top_items
from driftcut.sources.catalog import load, load_stream
from driftcut.sources.lines import parse_items
from driftcut.streaming.bits import OnesCounter, OnesEstimator, GlobalOnesEstimator
from driftcut.streaming.edges import DegreeTracker
from driftcut.streaming.ingest import LateRowRouter, append_to_table
from driftcut.streaming.items import DecayedScores, ItemCounter, KeyedDecayedScores
from driftcut.streaming.replay import replay
from driftcut.workspace import resolve_results_folder

LONG_WINDOWS = tuple(10**power for power in range(3, 8))


def stream_parse_lines(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Parse a stream of event lines into a persistent table of items and timestamps."""
    results = resolve_results_folder(spark, results_dir, "stream_parse_lines")
    parsed = parse_items(load_stream(spark, data_dir, "event_lines")).drop("batch_no")
    append_to_table(parsed, results).awaitTermination()
    return spark.read.schema(parsed.schema).parquet((results / "rows").path)


def stream_late_rows(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Quarantine late events and events with a null timestamp, and return row counts per batch."""
    events = load(spark, data_dir, "item_events")
    results = resolve_results_folder(spark, results_dir, "stream_late_rows")
    job = LateRowRouter(results, events.drop("batch_no").schema.toDDL())
    batch_no = replay(events, job)
    return job.watermark.log.read().select(
        batch_no, "watermark_ts", "accepted_rows", "late_rows", "untimed_rows"
    )


def stream_dgim_by_sensor(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Estimate the number of ones in each sensor's last 900 readings from a streaming DGIM summary."""
    results = resolve_results_folder(spark, results_dir, "stream_dgim_by_sensor")
    job = OnesEstimator(results, "sensor_id bigint", tie_breaker="reading_id")
    replay(load(spark, data_dir, "bit_readings"), job)
    return job.current().selectExpr(
        "sensor_id", "rows_seen", "size(buckets) AS bucket_count", "total_ones"
    )


def stream_exact_ones(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the exact count of ones in each sensor's last 900 readings after each batch that updates it."""
    results = resolve_results_folder(spark, results_dir, "stream_exact_ones")
    job = OnesCounter(results, "sensor_id bigint", tie_breaker="reading_id")
    batch_no = replay(load(spark, data_dir, "bit_readings"), job)
    return job.history().select(
        "sensor_id", batch_no, "rows_seen", "total_ones", "window_ones"
    )


def stream_item_counts(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Maintain exact running counts per feed and item."""
    job = ItemCounter(
        resolve_results_folder(spark, results_dir, "stream_item_counts"),
        "feed_id bigint",
    )
    job.start(load_stream(spark, data_dir, "item_events")).awaitTermination()
    return job.current()


def stream_decayed_by_feed(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Maintain fast-decaying item scores per feed. Late rows are treated as new events."""
    results = resolve_results_folder(spark, results_dir, "stream_decayed_by_feed")
    job = KeyedDecayedScores(
        results, "feed_id bigint", "event_id", rate=1e-3, lateness_seconds=None
    )
    replay(load(spark, data_dir, "item_events"), job)
    return job.current().filter(f"score >= {THRESHOLD}")


def stream_frequent_items(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return all currently frequent items using bounded state. Eviction lowers a score by less than 2."""
    results = resolve_results_folder(spark, results_dir, "stream_frequent_items")
    job = DecayedScores(results, "event_id", rate=1e-4, lateness_seconds=None)
    replay(load(spark, data_dir, "item_events").drop("feed_id"), job)
    return job.current().filter(f"score >= {THRESHOLD}")


def stream_tracked_item_churn(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the number of items added, evicted and tracked in the decaying window for each batch."""
    results = resolve_results_folder(spark, results_dir, "stream_tracked_item_churn")
    job = DecayedScores(results, "event_id", rate=1e-4, monitor=True)
    batch_no = replay(load(spark, data_dir, "item_events").drop("feed_id"), job)
    return job.churn.read().select(
        batch_no, "batch_rows", "forgotten_items", "added_items", "tracked_items"
    )


def stream_vertex_degrees(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Track each vertex's degree over an edge stream and flag whether pruning would retain it."""
    job = DegreeTracker(
        resolve_results_folder(spark, results_dir, "stream_vertex_degrees")
    )
    job.start(load_stream(spark, data_dir, "protein_edges")).awaitTermination()
    return job.current()


def live_ones_count(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the DGIM summary and estimated count of ones in the last 900 bit lines after each batch."""
    job = GlobalOnesEstimator(
        resolve_results_folder(spark, results_dir, "live_ones_count"), "line_id"
    )
    batch_no = replay(load(spark, data_dir, "bit_lines"), job, parse_items)
    return job.estimates(job.history()).select(
        batch_no, "rows_seen", "buckets", "total_ones"
    )


def live_long_window_ones(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Estimate the count of ones across all sensors after each batch, for windows of 1K to 10M readings."""
    results = resolve_results_folder(spark, results_dir, "live_long_window_ones")
    job = GlobalOnesEstimator(
        results, "reading_id", horizon=max(LONG_WINDOWS), windows=LONG_WINDOWS
    )
    batch_no = replay(load(spark, data_dir, "bit_readings").drop("sensor_id"), job)
    buckets_in_window = expr("filter(buckets, b -> b.age < window_rows) AS buckets")
    return job.estimates(job.history()).select(
        batch_no, "window_rows", "rows_seen", buckets_in_window, "total_ones"
    )


def live_top_items(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the top five items by decayed score after each batch of event lines."""
    job = DecayedScores(
        resolve_results_folder(spark, results_dir, "live_top_items"),
        tie_breaker="line_id",
    )
    batch_no = replay(load(spark, data_dir, "event_lines"), job, parse_items)
    return top_items(job.history().select(batch_no, "item", "score"), keys=["batch_no"])
