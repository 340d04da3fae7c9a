"""Shared infrastructure for streaming jobs: exactly-once micro-batch processing and watermarking.

Windows and decay are count-based, so the rows of a micro-batch must be numbered in order. A per-key
stateful function would do that in a single task per key. Instead, these jobs run the batch operators
on each micro-batch and keep their state in tables with idempotent writes. On restart, Spark retries
the unfinished batch, which reads the same state as before and completes any missing writes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftcut.defaults import LATENESS_SECONDS
from driftcut.functions.times import MICROS_PER_SECOND
from driftcut.sources.folders import Folder
from driftcut.sources.tables import BatchLog
from driftcut.workspace import observe_metrics


def build_trigger_options(interval_seconds: float | None) -> dict:
    """Build keyword arguments for ``trigger``. Without an interval, the job processes available data and stops."""
    if interval_seconds is None:
        return {"availableNow": True}
    return {"processingTime": f"{round(interval_seconds * 1000)} milliseconds"}


def parse_key_name(key: str) -> str:
    """Extract the column name from a key definition such as ``sensor_id bigint``."""
    name, _, key_type = key.partition(" ")
    if not key_type:
        raise ValueError(f"give the key with its type, as in '{name} bigint'")
    return name


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder`` and resume from it."""

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_seconds: float | None = None,
        parse_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start the streaming query. Use ``parse_batch`` for parsing that streaming DataFrames do not support."""

        def parse_and_process(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = parse_batch(batch_df).persist()
            try:
                self.process(parsed_df, batch_id)
            finally:
                parsed_df.unpersist()

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**build_trigger_options(trigger_seconds))
            .foreachBatch(parse_and_process)
            .start()
        )


class Watermark:
    """Classify the rows of each batch as accepted, late or untimed (null ``ts``), and log the counts.

    A row is late if its ``ts`` is more than ``lateness_seconds`` before the maximum ``ts`` of all
    previous batches. If ``lateness_seconds`` is None, no row is late.
    """

    def __init__(self, folder: Folder, lateness_seconds: int | None = LATENESS_SECONDS):
        self.lateness_seconds = lateness_seconds
        self.log = BatchLog(
            folder / "intake",
            "watermark_ts timestamp, newest_ts timestamp, "
            "accepted_rows bigint, late_rows bigint, untimed_rows bigint",
        )
        self._newest_before: dict[int, int | None] = {0: None}

    def classify(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a ``status`` column and log the row count for each status."""
        max_ts_micros = self._newest_micros(batch_id)
        lateness_micros = (
            "NULL"
            if self.lateness_seconds is None
            else self.lateness_seconds * MICROS_PER_SECOND
        )
        watermark_sql = f"timestamp_micros(bigint({max_ts_micros}) - {lateness_micros})"
        status_sql = f"CASE WHEN ts IS NULL THEN 'untimed' WHEN ts < {watermark_sql} THEN 'late' ELSE 'accepted' END"
        classified_df = batch_df.selectExpr("*", f"{status_sql} AS status")
        counts_df = classified_df.selectExpr(
            f"{watermark_sql} AS watermark_ts",
            f"greatest(max(ts), timestamp_micros(bigint({max_ts_micros}))) AS newest_ts",
            *(
                f"count_if(status = '{status}') AS {status}_rows"
                for status in ("accepted", "late", "untimed")
            ),
        )
        counts_df, observation = observe_metrics(
            counts_df, newest="max(unix_micros(newest_ts))"
        )
        if self.log.append(counts_df, batch_id):
            self._newest_before = {batch_id + 1: observation.get["newest"]}
        return classified_df

    def accept(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Filter out late rows and rows with a null ``ts``."""
        if self.lateness_seconds is None:
            return batch_df.filter("ts IS NOT NULL")
        return (
            self.classify(batch_df, batch_id)
            .filter("status = 'accepted'")
            .drop("status")
        )

    def _newest_micros(self, batch_id: int) -> int | str:
        if batch_id not in self._newest_before:
            previous_df = self.log.previous(batch_id).selectExpr(
                "unix_micros(newest_ts)"
            )
            self._newest_before = {batch_id: previous_df.first()[0]}
        max_ts_micros = self._newest_before[batch_id]
        return "NULL" if max_ts_micros is None else max_ts_micros


def resolve_arrival_order(
    df: DataFrame, tie_breaker: str | None
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and its ordering columns: ``ts``, then ``tie_breaker`` or an added read-order column."""
    if tie_breaker:
        return df, ["ts", tie_breaker]
    return df.selectExpr("*", "monotonically_increasing_id() AS arrival"), [
        "ts",
        "arrival",
    ]
