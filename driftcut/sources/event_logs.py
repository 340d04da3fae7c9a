"""Readers for CSV event logs with ``event`` and ``timestamp`` header columns in any order.

Spark's CSV reader applies one column order to all files. To parse each file by its own header,
these functions operate on ``file_id``, ``line_id`` (the sort key within a file) and ``raw_line``.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, transform

from driftcut.functions.text import csv_fields, unquoted
from driftcut.functions.times import parse_time
from driftcut.operators.ordering import with_previous_value
from driftcut.operators.skew import find_hot_keys, salted_join
from driftcut.settings import configured
from driftcut.sources.folders import Folder
from driftcut.sources.tables import write_table
from driftcut.workspace import materialize

ITEM_COLUMN = "event"
TIME_COLUMN = "timestamp"

_REJECTED_CONDITION = "kind NOT IN ('header', 'blank', 'event')"


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that configures Spark to list and read many small files per task.

    By default, Spark lists each path in a separate task and reads at most 32 files per task.
    """
    return configured(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
            * spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": 2**16,
        },
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from plain or compressed log files, using the file path as ``file_id``."""
    return _with_line_ids(
        _with_file_metadata(
            spark.read.schema("raw_line string").text(path, recursiveFileLookup=True)
        )
    )


def read_log_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from new log files under ``folder``, recursively. Parse micro-batches with ``batch_events``.

    ``options`` are passed to Spark's text source, for example ``maxFilesPerTrigger`` or ``lineSep``.
    """
    reader = spark.readStream.schema("raw_line string").options(
        recursiveFileLookup=True, **options
    )
    return _with_file_metadata(reader.text(folder))


def batch_events(batch: DataFrame) -> DataFrame:
    """Parse the events in a ``read_log_stream`` micro-batch.

    A micro-batch always contains whole files. It is materialized so that each file is read only once.
    """
    return extract_log_events(materialize(_with_line_ids(batch)))


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "_metadata.file_path AS file_id", "_metadata.file_block_start AS split", "*"
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    line_id_expr = "struct(split, monotonically_increasing_id() AS line) AS line_id"
    return lines.selectExpr("file_id", line_id_expr, "raw_line")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` and extract ``item`` and ``ts`` from event lines.

    ``kind`` is ``header``, ``blank`` or ``event`` for valid lines. For rejected lines it holds the
    rejection reason: ``bad_header``, ``missing_field`` or ``bad_time``.
    """
    headers = lines.groupBy("file_id").agg(
        expr("min(line_id) AS header_id"),
        expr("min_by(raw_line, line_id) AS header"),
        expr("count(1) AS line_count"),
    )
    file_layouts = materialize(
        headers.withColumn(
            "names", transform(csv_fields("header"), unquoted)
        ).selectExpr(
            "file_id",
            "header_id",
            "line_count",
            f"int(array_position(names, '{ITEM_COLUMN}')) - 1 AS item_index",
            f"int(array_position(names, '{TIME_COLUMN}')) - 1 AS time_index",
        )
    )
    kind_expr = """CASE WHEN line_id = header_id THEN 'header'
                   WHEN raw_line = '' THEN 'blank'
                   WHEN item_index < 0 OR time_index < 0 THEN 'bad_header'
                   WHEN item IS NULL OR time_text IS NULL THEN 'missing_field'
                   WHEN ts IS NULL THEN 'bad_time'
                   ELSE 'event' END"""
    return (
        salted_join(
            lines,
            file_layouts,
            ["file_id"],
            find_hot_keys(file_layouts, ["file_id"], "line_count"),
        )
        .withColumn("fields", csv_fields("raw_line"))
        .withColumns(
            {
                "item": unquoted(expr("get(fields, item_index)")),
                "time_text": unquoted(expr("get(fields, time_index)")),
            }
        )
        .withColumn("ts", parse_time("time_text"))
        .selectExpr(
            "file_id", "line_id", "raw_line", f"{kind_expr} AS kind", "item", "ts"
        )
    )


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse, retaining ``raw_line`` only for rejected lines."""
    rejected_text = expr(f"if({_REJECTED_CONDITION}, raw_line, NULL)")
    return materialize(parse_log_lines(lines).withColumn("raw_line", rejected_text))


def extract_log_events(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_id``, ``item`` and ``ts`` for each valid event."""
    return (
        _parse_and_materialize(lines).filter("kind = 'event'").drop("kind", "raw_line")
    )


def load_events(lines: DataFrame, results: Folder) -> DataFrame:
    """Write valid events to ``events``, and invalid lines with their rejection reason to ``rejected_lines``."""
    parsed = _parse_and_materialize(lines)
    rejected = parsed.filter(_REJECTED_CONDITION).selectExpr(
        "file_id", "line_id", "raw_line", "kind AS reason"
    )
    write_table(rejected, results / "rejected_lines")
    events = parsed.filter("kind = 'event'").select("file_id", "item", "ts")
    return write_table(events, results / "events")


def check_log_order(lines: DataFrame) -> DataFrame:
    """Check whether each file is complete and sorted by timestamp, as required for replay."""
    parsed = materialize(
        parse_log_lines(lines).select("file_id", "line_id", "kind", "ts")
    )
    events = with_previous_value(
        parsed.filter("kind = 'event'"), "ts", ["line_id"], ["file_id"]
    )
    non_event_lines = parsed.filter("kind != 'event'").select("file_id", "kind")
    return (
        events.unionByName(non_event_lines, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            expr("count(ts) AS event_count"),
            expr(f"count_if({_REJECTED_CONDITION}) AS rejected_lines"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            expr("count_if(ts < previous) AS steps_back"),
        )
        .selectExpr(
            "*",
            "event_count > 0 AND rejected_lines = 0 AND steps_back = 0 AS replayable",
        )
    )
