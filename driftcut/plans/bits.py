"""Sliding-window counts of ones over recorded bit streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from driftcut.defaults import DISPLAY_SECONDS, HORIZON, WINDOW
from driftcut.functions.buckets import (
    BUCKETS_SCHEMA,
    count_buckets_in_window,
    estimate_by_half,
    estimate_by_size,
)
from driftcut.operators import dgim, dgim_unbounded, exact, snapshots
from driftcut.operators.ordering import number_rows
from driftcut.sources.catalog import load
from driftcut.sources.deliveries import IngestionLedger
from driftcut.sources.lines import is_one, parse_items
from driftcut.sources.tables import KeyedTable, write_table
from driftcut.workspace import materialize, resolve_results_folder

SENSOR_KEYS = ["sensor_id"]


def _select_bits(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter("ts IS NOT NULL").select("ts", *columns, is_one().alias("bit"))


def _number_bits(df: DataFrame, id_col: str, keys: Sequence[str] = ()) -> DataFrame:
    return number_rows(_select_bits(df, id_col, *keys), ["ts", id_col], keys)


def _load_readings(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    return _number_bits(load(spark, data_dir, "bit_readings"), "reading_id", keys)


def exact_ones_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's rows, total ones, and ones in its last 1000 rows."""
    readings = _select_bits(
        load(spark, data_dir, "bit_readings"), "reading_id", *SENSOR_KEYS
    )
    return exact.count_stream_totals(
        readings, ["ts", "reading_id"], HORIZON, SENSOR_KEYS
    )


def exact_sliding_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ones in a 1000-row sliding window at every reading, treating all sensors as one stream."""
    window_counts = exact.with_sliding_count(_load_readings(spark, data_dir), HORIZON)
    return window_counts.select("reading_id", "ts", "window_ones")


def dgim_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's DGIM buckets after its last reading."""
    summaries = dgim.summarize(
        _load_readings(spark, data_dir, SENSOR_KEYS), HORIZON, SENSOR_KEYS
    )
    buckets = summaries.select("sensor_id", inline("buckets"))
    return buckets.select("sensor_id", "age", "bucket_size")


def dgim_window_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ones for five window sizes from one summary per sensor, using both halving rules."""
    readings = _load_readings(spark, data_dir, SENSOR_KEYS)
    return dgim.window_estimates(
        readings, [10, 100, 500, 900, 1000], HORIZON, SENSOR_KEYS
    )


def dgim_error_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the 900-row window estimate against the exact count over each sensor's history."""
    return dgim.estimate_errors(
        _load_readings(spark, data_dir, SENSOR_KEYS), WINDOW, HORIZON, SENSOR_KEYS
    )


def dgim_long_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ones in windows of ten to a billion rows from one summary of all readings."""
    window_sizes = [10**exponent for exponent in range(1, 10)]
    return dgim_unbounded.window_estimates(
        _load_readings(spark, data_dir), window_sizes
    )


def dgim_estimate_history(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Estimate the ones in the last 900 readings at ten-second intervals and write ``bucket_history``."""
    output_dir = resolve_results_folder(spark, results_dir, "dgim_estimate_history")
    history = dgim.history(
        _load_readings(spark, data_dir), DISPLAY_SECONDS, HORIZON
    ).drop("exact_ones")
    return write_table(history, output_dir / "bucket_history").select(
        "snapshot_ts",
        "rows_seen",
        estimate_by_half("buckets", WINDOW, "rows_seen").alias("estimated_ones"),
        count_buckets_in_window("buckets", WINDOW).alias("bucket_count"),
    )


def dgim_resume(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Resume each sensor from its latest stored snapshot, if valid, and upsert into ``bit_windows``.

    Each distinct input of snapshots and readings is ingested as one batch of that table. Reruns on
    the same input are idempotent; any other input creates a new batch.
    """
    output_dir = resolve_results_folder(spark, results_dir, "dgim_resume")
    state_table = KeyedTable(
        output_dir / "bit_windows",
        f"sensor_id bigint, resumed boolean, rows_added bigint, buckets {BUCKETS_SCHEMA}",
        SENSOR_KEYS,
    )
    stored_snapshots = load(spark, data_dir, "bucket_snapshots")
    readings = load(spark, data_dir, "bit_readings")
    batch_id = IngestionLedger(
        output_dir / "deliveries", state_table.changes
    ).first_batch(stored_snapshots, readings)
    validated = snapshots.audit_buckets(
        snapshots.latest(stored_snapshots, "sensor_id"), HORIZON
    ).selectExpr(
        "sensor_id", "sound AS resumed", "if(sound, buckets, array()) AS buckets"
    )
    # Use the unfiltered readings so that sensors with only null timestamps also get a state row.
    initial_state = materialize(
        readings.select(SENSOR_KEYS)
        .distinct()
        .join(validated, SENSOR_KEYS, "full")
        .fillna(False, "resumed")
    )
    updated_state = dgim.summarize(
        _load_readings(spark, data_dir, SENSOR_KEYS),
        HORIZON,
        SENSOR_KEYS,
        initial_state,
    )
    state_table.upsert(
        initial_state.select("sensor_id", "resumed").join(
            updated_state.drop("one_ages"), SENSOR_KEYS
        ),
        batch_id,
    )
    return state_table.changes.read([batch_id]).drop("batch_id")


def ones_accuracy_report(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compare estimated and exact counts of ones in the recorded bit lines and write ``ones_over_time``."""
    output_dir = resolve_results_folder(spark, results_dir, "ones_accuracy_report")
    parsed_lines = materialize(
        parse_items(load(spark, data_dir, "bit_lines").drop("batch_no"))
    )
    report = (
        dgim.history(_number_bits(parsed_lines, "line_id"), DISPLAY_SECONDS, HORIZON)
        .withColumn("estimated_ones", estimate_by_size("buckets", HORIZON))
        .withColumn("abs_error", expr("abs(estimated_ones - exact_ones)"))
    )
    return write_table(report, output_dir / "ones_over_time")
