"""Readers and parsers for streams of text lines in ``item,time`` format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftcut.functions.evaluation import once
from driftcut.functions.times import parse_time

SOCKET_PREFIX = "socket://"
DEFAULT_SOURCE = f"{SOCKET_PREFIX}localhost:9999"


def read_line_stream(
    spark: SparkSession, source: str = DEFAULT_SOURCE, **options: str
) -> DataFrame:
    """Read a stream of ``raw_line`` from ``socket://host:port`` or a directory of text files.

    Socket sources are not replayable, so only jobs that read files can resume after a restart.
    """
    reader = spark.readStream.options(**options)
    if source.startswith(SOCKET_PREFIX):
        host, port = source.removeprefix(SOCKET_PREFIX).rsplit(":", 1)
        return reader.format("socket").load(host=host, port=int(port)).toDF("raw_line")
    return reader.schema("raw_line string").text(source)


def parse_items(lines: DataFrame) -> DataFrame:
    """Split ``raw_line`` at the first comma and replace it with ``item`` and ``ts`` columns.

    Supports batch and streaming DataFrames. ``ts`` is null if the timestamp is missing or invalid.
    """
    item = expr("substring_index(raw_line, ',', 1) AS item")
    time_text = expr("substr(raw_line, nullif(instr(raw_line, ','), 0) + 1)")
    return lines.select("*", item, once(parse_time(time_text)).alias("ts")).drop(
        "raw_line"
    )


def is_one(item_col: str = "item") -> Column:
    """Return true if the column equals the string ``1``, and false for any other value, including null."""
    return expr(f"{item_col} <=> '1'")
