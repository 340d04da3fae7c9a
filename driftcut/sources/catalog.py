"""Schemas and loaders for the input tables of the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

_EDGE_SCHEMA = "src bigint, dst bigint"
_LINE_SCHEMA = "line_id bigint, batch_no int, raw_line string"

SCHEMAS = {
    "item_events": "event_id bigint, batch_no int, feed_id bigint, item string, ts timestamp",
    "bit_readings": "reading_id bigint, batch_no int, sensor_id bigint, item string, ts timestamp",
    "bit_lines": _LINE_SCHEMA,
    "event_lines": _LINE_SCHEMA,
    "event_log_lines": "line_id bigint, file_id bigint, raw_line string",
    "edge_lines": "line_id bigint, file_name string, raw_line string",
    "coauthor_edges": _EDGE_SCHEMA,
    "friend_edges": _EDGE_SCHEMA,
    "protein_edges": _EDGE_SCHEMA,
    "author_profiles": "vertex_id bigint, institute string, funder string",
    "bucket_snapshots": (
        "sensor_id bigint, processing_ts timestamp, "
        "computed_buckets array<struct<bucket_size: int, end_timestamp: int>>"
    ),
    "count_snapshots": (
        "feed_id bigint, processing_ts timestamp, "
        "computed_counts array<struct<item: string, score: double>>"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Read a table as a file stream, with roughly ``batch_bytes`` per micro-batch."""
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )
