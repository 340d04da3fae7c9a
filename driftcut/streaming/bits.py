"""Sliding-window counts of ones in bit streams.

Input streams have ``item`` and ``ts`` columns; only the item ``1`` counts as a one.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, explode, expr, lit

from driftcut.defaults import HORIZON, LATENESS_SECONDS, WINDOW
from driftcut.functions.buckets import BUCKETS_SCHEMA, estimate_by_size
from driftcut.operators import dgim, dgim_unbounded, exact
from driftcut.operators.ordering import number_rows
from driftcut.operators.skew import materialize_keys
from driftcut.sources.folders import Folder
from driftcut.sources.lines import is_one
from driftcut.sources.tables import KeyedTable
from driftcut.streaming.job import (
    StreamJob,
    Watermark,
    resolve_arrival_order,
    parse_key_name,
)


class _BitWindowJob(StreamJob):
    """Base class for jobs that keep one state row per key, or a single row if there is no key.

    ``key`` is a column name followed by its type.
    """

    state_columns: str

    def __init__(
        self,
        folder: Folder,
        key: str | None,
        tie_breaker: str | None,
        lateness_seconds: int | None,
    ):
        super().__init__(folder)
        self.keys = [parse_key_name(key)] if key else []
        self.tie_breaker = tie_breaker
        self.watermark = Watermark(folder, lateness_seconds)
        column_defs = filter(None, [key, self.state_columns, "processing_ts timestamp"])
        self.state = KeyedTable(folder / "snapshots", ", ".join(column_defs), self.keys)

    @abstractmethod
    def advance(self, previous_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
        """Compute the new state from the numbered batch and the previous state of its keys."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, order_cols = resolve_arrival_order(
            self.watermark.accept(batch_df, batch_id), self.tie_breaker
        )
        bits_df = accepted_df.select(*self.keys, *order_cols, is_one().alias("bit"))
        numbered_df = number_rows(bits_df, order_cols, self.keys, drop=order_cols)
        batch_keys_df = (
            materialize_keys(accepted_df.select(*self.keys).distinct())
            if self.keys
            else None
        )
        updates_df = self.advance(
            self.state.read(batch_id, only=batch_keys_df), numbered_df
        )
        self.state.upsert(
            updates_df.withColumn("processing_ts", current_timestamp()), batch_id
        )

    def history(self) -> DataFrame:
        """Return all state snapshots with their ``batch_id``."""
        return self.state.changes.read()

    def current(self) -> DataFrame:
        """Return the latest state snapshot for each key."""
        return self.state.read()


class GlobalOnesEstimator(_BitWindowJob):
    """Maintain a single DGIM summary of the whole stream and write a snapshot after every batch.

    Buckets expire at the end of each batch. ``horizon`` can be arbitrarily large: only the number of
    buckets grows with it, and only logarithmically.
    """

    state_columns = f"rows_seen bigint, buckets {BUCKETS_SCHEMA}"

    def __init__(
        self,
        folder: Folder,
        tie_breaker: str | None = None,
        horizon: int = HORIZON,
        windows: Sequence[int] = (WINDOW,),
        lateness_seconds: int | None = LATENESS_SECONDS,
    ):
        for window in windows:
            dgim.validate_window(window, horizon)
        super().__init__(folder, None, tie_breaker, lateness_seconds)
        self.horizon, self.windows = horizon, windows

    def advance(self, previous_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
        return dgim_unbounded.extend(previous_df, numbered_df, self.horizon)

    def estimates(self, snapshots_df: DataFrame) -> DataFrame:
        """Add ``window_rows`` and ``total_ones`` for each window to the output of ``history`` or ``current``."""
        window_sizes = explode(lit(list(self.windows)).cast("array<bigint>"))
        return snapshots_df.withColumn("window_rows", window_sizes).withColumn(
            "total_ones", estimate_by_size("buckets", "window_rows")
        )


class OnesEstimator(_BitWindowJob):
    """Maintain a DGIM summary per key and write its estimate for ``window`` as ``total_ones``.

    Buckets expire row by row, so the summaries do not depend on batch boundaries.
    With a key, each batch writes a snapshot for the keys it contains. Without one, every batch writes a snapshot.
    """

    state_columns = f"rows_seen bigint, buckets {BUCKETS_SCHEMA}, total_ones bigint"

    def __init__(
        self,
        folder: Folder,
        key: str | None = None,
        tie_breaker: str | None = None,
        horizon: int = HORIZON,
        window: int = WINDOW,
        lateness_seconds: int | None = LATENESS_SECONDS,
    ):
        dgim.validate_window(window, horizon)
        super().__init__(folder, key, tie_breaker, lateness_seconds)
        self.horizon, self.window = horizon, window

    def advance(self, previous_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
        summaries_df = dgim.summarize(numbered_df, self.horizon, self.keys, previous_df)
        previous_counts_df = previous_df.selectExpr(
            *self.keys, "rows_seen AS rows_added"
        )
        return (
            summaries_df.drop("one_ages")
            .unionByName(previous_counts_df, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                expr("coalesce(sum(rows_added), 0) AS rows_seen"),
                expr("any_value(buckets, true) AS buckets"),
            )
            .withColumn("buckets", expr("coalesce(buckets, array())"))
            .withColumn("total_ones", estimate_by_size("buckets", self.window))
        )


class OnesCounter(_BitWindowJob):
    """Maintain the exact ``window_ones`` count per key by storing the age of each one in the current window."""

    state_columns = "rows_seen bigint, total_ones bigint, one_ages array<bigint>, window_ones bigint"

    def __init__(
        self,
        folder: Folder,
        key: str,
        tie_breaker: str | None = None,
        window: int = WINDOW,
        lateness_seconds: int | None = LATENESS_SECONDS,
    ):
        dgim.validate_window(window, window)
        super().__init__(folder, key, tie_breaker, lateness_seconds)
        self.window = window

    def advance(self, previous_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
        windows_df = exact.advance_windows(
            previous_df, numbered_df, self.window, self.keys
        )
        return windows_df.selectExpr("*", "bigint(size(one_ages)) AS window_ones")
