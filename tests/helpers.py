"""Test helpers for comparing results and reading tables without Spark."""

import json
import math
import tempfile
from datetime import UTC, datetime, timedelta
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from driftcut.operators.graph import Graph
from driftcut.settings import BLOCK_CELLS, HOT_KEY_ROWS, CHUNK_ROWS
from driftcut.sources.catalog import SCHEMAS

# Two 4-cliques connected by a single edge.
BARBELL_EDGES = [*combinations(range(4), 2), *combinations(range(4, 8), 2), (3, 4)]

# Thresholds low enough for small tables to exercise the hot-key and long-stream code paths.
LOW_THRESHOLD_CONF = {
    HOT_KEY_ROWS.key: 12,
    CHUNK_ROWS.key: 16,
    BLOCK_CELLS.key: 20_000,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def thorough(*values):
    """Mark an additional case of a slow test to run only with ``--thorough``."""
    return pytest.param(*values, marks=pytest.mark.thorough)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def measure_shuffle_bytes(spark, action) -> int:
    """Return the shuffle bytes written while ``action`` runs, using an event log scoped to the call."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        sc.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    task_metrics = (
        json.loads(line).get("Task Metrics")
        for line in (log_dir / "events").read_bytes().splitlines()
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
        if metrics
    )


def list_shuffle_files(spark) -> set[str]:
    """Return the paths of the shuffle data files currently on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        str(file)
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes."""
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def read_column_in_file_order(df: DataFrame, column: str) -> list:
    """Read a column of a published table, ordered by file path and then by row position."""
    return [
        value
        for file in sorted(df.inputFiles())
        for value in pq.read_table(file)[column].to_pylist()
    ]


def make_graph(spark, edges) -> Graph:
    return Graph.from_pairs(spark.createDataFrame(edges, "src bigint, dst bigint"))


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_records(df)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = sorted(value.values(), key=lambda field: isinstance(field, float))
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            _is_close(actual[k], expected[k]) for k in expected
        )
    if isinstance(expected, list):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(_is_close, actual, expected))
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    assert_same_records(collect_records(actual), expected)


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
