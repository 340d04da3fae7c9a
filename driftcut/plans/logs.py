"""Ingestion, validation and ranking queries for CSV event logs."""

from pyspark.sql import DataFrame, SparkSession

from driftcut.defaults import SAMPLE_SECONDS
from driftcut.operators import decay_history, exact
from driftcut.operators.ordering import number_rows
from driftcut.sources import event_logs
from driftcut.sources.catalog import load
from driftcut.sources.tables import write_table
from driftcut.streaming.items import LogDecayedScores
from driftcut.workspace import resolve_results_folder, run_concurrently


def load_event_log(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Parse all logs, write ``events`` and ``rejected_lines``, and return the typed events."""
    results = resolve_results_folder(spark, results_dir, "load_event_log")
    return event_logs.load_events(load(spark, data_dir, "event_log_lines"), results)


def event_log_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each log is complete and sorted by timestamp."""
    return event_logs.check_log_order(load(spark, data_dir, "event_log_lines"))


def compare_rankings(lines: DataFrame, seconds: int = SAMPLE_SECONDS) -> DataFrame:
    """Return the exact and decayed top five items in the logs over time, with their overlap."""
    order_cols = ["ts", "line_id"]
    events = event_logs.extract_log_events(lines).select(*order_cols, "item")
    exact_rankings, decayed_rankings = run_concurrently(
        lines.sparkSession,
        lambda: exact.top_history(events, order_cols, seconds),
        lambda: decay_history.top_k_history(number_rows(events, order_cols), seconds),
    )
    return (
        exact_rankings.selectExpr(
            "snapshot_ts", "rows_seen", "leaders.item AS exact_top"
        )
        .join(
            decayed_rankings.selectExpr("snapshot_ts", "leaders.item AS decayed_top"),
            "snapshot_ts",
        )
        .selectExpr("*", "size(array_intersect(exact_top, decayed_top)) AS overlap")
    )


def top_items_accuracy_report(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compare the decayed top five with the exact top five and write ``rankings_over_time``."""
    results = resolve_results_folder(spark, results_dir, "top_items_accuracy_report")
    report = compare_rankings(load(spark, data_dir, "event_log_lines"))
    return write_table(report, results / "rankings_over_time")


def top_items_of_log_folder(
    spark: SparkSession, log_folder: str, results_dir: str | None = None, **options: str
) -> DataFrame:
    """Stream unprocessed log files into the scores in ``results_dir`` and return the top five items.

    Each row includes ``rows_seen``, the cumulative event count. ``options`` are passed to the file source.
    """
    job = LogDecayedScores(
        resolve_results_folder(spark, results_dir, "top_items_of_log_folder")
    )
    with event_logs.small_file_settings(spark):
        lines = event_logs.read_log_stream(spark, log_folder, **options)
        job.start(lines, parse_batch=event_logs.batch_events).awaitTermination()
    return job.current_top().selectExpr("*", f"{job.rows_seen()}L AS rows_seen")
