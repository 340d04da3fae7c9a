"""Tuning parameters, read from the Spark session config so they can be overridden with ``--conf``."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.driftcut.hotKeyRows", 50_000)

# Number of consecutive rows of an ordered stream processed as one chunk.
CHUNK_ROWS = Setting("spark.driftcut.stretchRows", 32_768)

# Number of values (edge endpoints times vectors) per graph block in a matrix multiplication.
BLOCK_CELLS = Setting("spark.driftcut.blockCells", 8_000_000)

# Number of values a chain of matrix multiplications may shuffle before its result is materialized
# and its shuffle files are deleted.
CHAIN_CELLS = Setting("spark.driftcut.chainCells", 1_000_000_000)

# The same limit in bytes, for multiplications that report the bit width of their values.
CHAIN_BYTES = Setting("spark.driftcut.chainBytes", 200_000_000)

# Maximum row count for broadcasting a key table; larger tables are shuffled.
BROADCAST_ROWS = Setting("spark.driftcut.broadcastRows", 1_000_000)

# Lines from compressed files larger than this are repartitioned before parsing.
REPARTITION_FILE_BYTES = Setting("spark.driftcut.spreadFileBytes", 2**24)

# Maximum solver iterations. A solver that has not converged by then stops with a warning.
EIGEN_ITERATIONS = Setting("spark.driftcut.eigenIterations", 200)
KMEANS_ITERATIONS = Setting("spark.driftcut.kmeansPasses", 100)
LAYOUT_ITERATIONS = Setting("spark.driftcut.layoutIterations", 100)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
