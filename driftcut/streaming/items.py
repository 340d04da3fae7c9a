"""Streaming item popularity. Input streams have ``item`` and ``ts`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftcut.defaults import DECAY_RATE, LATENESS_SECONDS, TOP_K, THRESHOLD
from driftcut.operators.decay import apply_batch, count_batch_rows
from driftcut.operators.ranking import top_items
from driftcut.operators.skew import materialize_keys
from driftcut.sources.folders import Folder
from driftcut.sources.tables import BatchLog, KeyedTable
from driftcut.streaming.job import (
    StreamJob,
    Watermark,
    resolve_arrival_order,
    parse_key_name,
)


class DecayedScores(StreamJob):
    """Maintain a single decaying window over the whole stream, partitioned by item.

    Every batch writes a full snapshot of the scores. With ``monitor``, it also writes a row of churn
    metrics for the tracked items.
    """

    def __init__(
        self,
        folder: Folder,
        tie_breaker: str | None = None,
        rate: float = DECAY_RATE,
        threshold: float = THRESHOLD,
        lateness_seconds: int | None = LATENESS_SECONDS,
        monitor: bool = False,
    ):
        super().__init__(folder)
        self.tie_breaker = tie_breaker
        self.rate = rate
        self.threshold = threshold
        self.monitor = monitor
        self.watermark = Watermark(folder, lateness_seconds)
        # An item that is evicted and not re-added is written one last time with a null score.
        self._scores = BatchLog(
            folder / "scores",
            "item string, score double, forgotten boolean, added boolean, processing_ts timestamp",
        )
        self.churn = BatchLog(
            folder / "churn",
            "batch_rows bigint, forgotten_items bigint, added_items bigint, tracked_items bigint",
        )

    def in_order(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return a batch's accepted rows and the columns to order them by."""
        return resolve_arrival_order(df, self.tie_breaker)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df, order_cols = self.in_order(self.watermark.accept(batch_df, batch_id))
        previous_df = self._scores.previous(batch_id).filter("score IS NOT NULL")
        changes_df = apply_batch(
            previous_df,
            events_df.select("item", *order_cols),
            order_cols,
            self.rate,
            self.threshold,
        )
        scores_df = changes_df.selectExpr(
            "item",
            "new_score AS score",
            "forgotten",
            "new_score IS NOT NULL AND (old_score IS NULL OR forgotten) AS added",
            "current_timestamp() AS processing_ts",
        )
        self._scores.append(scores_df, batch_id)
        if self.monitor:
            churn_df = self._scores.read([batch_id]).selectExpr(
                f"{events_df.count()}L AS batch_rows",
                "count_if(forgotten) AS forgotten_items",
                "count_if(added) AS added_items",
                "count(score) AS tracked_items",
            )
            self.churn.append(churn_df, batch_id)

    def history(self) -> DataFrame:
        """Return the scores after each batch, with ``batch_id`` and ``processing_ts``."""
        return (
            self._scores.read().filter("score IS NOT NULL").drop("forgotten", "added")
        )

    def current(self) -> DataFrame:
        return self._scores.latest().filter("score IS NOT NULL").select("item", "score")

    def current_top(self, k: int = TOP_K) -> DataFrame:
        return top_items(self.current(), k)


class LogDecayedScores(DecayedScores):
    """Maintain a single decaying window over CSV log events from ``event_logs.batch_events``.

    Log files are processed in arrival order, with ties broken by path. Within a file, events are ordered
    by timestamp and line. No events are dropped as late.
    """

    def __init__(
        self, folder: Folder, rate: float = DECAY_RATE, threshold: float = THRESHOLD
    ):
        super().__init__(
            folder, rate=rate, threshold=threshold, lateness_seconds=None, monitor=True
        )

    def in_order(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        return df, ["file_id", "ts", "line_id"]

    def rows_seen(self) -> int:
        return self.churn.read().selectExpr("coalesce(sum(batch_rows), 0)").first()[0]


class KeyedDecayedScores(StreamJob):
    """Maintain a decaying window per key. ``key`` is a column name followed by its type.

    Each batch upserts the scores for the keys it contains, with a null score for evicted items.
    """

    def __init__(
        self,
        folder: Folder,
        key: str,
        tie_breaker: str | None = None,
        rate: float = DECAY_RATE,
        threshold: float = THRESHOLD,
        lateness_seconds: int | None = LATENESS_SECONDS,
    ):
        super().__init__(folder)
        self.key = parse_key_name(key)
        self.tie_breaker = tie_breaker
        self.rate = rate
        self.threshold = threshold
        self.watermark = Watermark(folder, lateness_seconds)
        self.scores = KeyedTable(
            folder / "scores",
            f"{key}, item string, score double, processing_ts timestamp",
            [self.key, "item"],
            deleted_if="score IS NULL",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df, order_cols = resolve_arrival_order(
            self.watermark.accept(batch_df, batch_id), self.tie_breaker
        )
        counts_df = materialize_keys(count_batch_rows(events_df, [self.key]))
        previous_df = self.scores.take(batch_id, only=counts_df.select(self.key)).drop(
            "processing_ts"
        )
        events_df = events_df.select(self.key, "item", *order_cols)
        changes_df = apply_batch(
            previous_df,
            events_df,
            order_cols,
            self.rate,
            self.threshold,
            [self.key],
            counts_df,
        )
        scores_df = changes_df.selectExpr(
            self.key,
            "item",
            "new_score AS score",
            "current_timestamp() AS processing_ts",
        )
        self.scores.upsert(scores_df, batch_id)

    def current(self) -> DataFrame:
        return self.scores.read().drop("processing_ts")


class ItemCounter(StreamJob):
    """Count the exact ``occurrences`` of each non-null item per key. ``key`` is a column name followed by its type.

    Counts are order-independent, so they are kept in Spark's state store; each batch upserts those that changed.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, key: str):
        super().__init__(folder)
        self.key = parse_key_name(key)
        self.counts = KeyedTable(
            folder / "counts",
            f"{key}, item string, occurrences bigint",
            [self.key, "item"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped_items = stream_df.filter("item IS NOT NULL").groupBy(self.key, "item")
        return grouped_items.agg(expr("count(1) AS occurrences"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.counts.changes.has(batch_id):
            # The state store only commits a batch that is consumed, so evaluate it even if the table already has it.
            batch_df.write.format("noop").mode("append").save()
        self.counts.upsert(batch_df, batch_id)

    def current(self) -> DataFrame:
        return self.counts.read()
