"""Durable Parquet tables with idempotent writes. Files are never modified in place."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from driftcut.sources.folders import Folder
from driftcut.workspace import materialize, materialize_with_metrics

VERSION_PREFIX = "version-"
BATCH_PREFIX = "batch_id="
VOLUME_PREFIX = "volume="

_UNBOUNDED_SIZE = 2**62


def write_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the latest version of a table and return a DataFrame that reads it back.

    A rerun supersedes the previous version instead of appending to it.
    """
    version_name = (
        f"{VERSION_PREFIX}{max(folder.numbers(VERSION_PREFIX), default=0) + 1}"
    )
    if not folder.publish(version_name, df, partition_by):
        raise OSError(f"another job is writing {folder.path}")
    stored_df = folder.spark.read.schema(df.schema).parquet(
        (folder / version_name).path
    )
    return stored_df.select(df.columns) if partition_by else stored_df


def read_table(folder: Folder) -> DataFrame:
    """Read the latest version of a table written by ``write_table``."""
    versions = folder.numbers(VERSION_PREFIX)
    if not versions:
        raise FileNotFoundError(f"no table in {folder.path}")
    return folder.spark.read.parquet((folder / f"{VERSION_PREFIX}{versions[-1]}").path)


class BatchLog:
    """An append-only table, partitioned by ``batch_id``, that writes each batch exactly once.

    Batch IDs are consecutive and start at 0. To limit the number of partitions in a long-running job,
    older batches are compacted into volumes of ``volume_batches`` batches, sorted by ``sort_by``, in the
    table ``<folder>_archive``. The original partitions are deleted if this instance wrote them, and
    ignored otherwise.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        volume_batches: int = 256,
        sort_by: Sequence[str] = ("batch_id",),
    ):
        self.folder = folder
        self._archive = Folder(folder.spark, f"{folder.path.rstrip('/')}_archive")
        self._schema = f"{schema}, batch_id bigint"
        self._volume_batches = volume_batches
        self._sort_by = sort_by
        self._written: set[int] = set()

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it already exists, and return whether it was written."""
        is_new = not self.has(batch_id) and self.folder.publish(
            f"{BATCH_PREFIX}{batch_id}", df
        )
        if is_new:
            self._written.add(batch_id)
        # Leave the latest full volume uncompacted, since readers may still be using its partitions.
        full_volumes, remainder = divmod(batch_id + 1, self._volume_batches)
        if full_volumes > 1 and not remainder:
            self._merge(full_volumes - 2)
        return is_new

    def _merge(self, volume_id: int) -> None:
        batch_ids = range(
            volume_id * self._volume_batches, (volume_id + 1) * self._volume_batches
        )
        self._archive.publish(
            f"{VOLUME_PREFIX}{volume_id}", self.read(batch_ids).orderBy(*self._sort_by)
        )
        for batch_id in self._written.intersection(batch_ids):
            batch_folder = self.folder / f"{BATCH_PREFIX}{batch_id}"
            batch_folder.file_system.delete(batch_folder.location, True)
            self._written.remove(batch_id)

    def _volume_of(self, batch_id: int) -> Folder:
        return self._archive / f"{VOLUME_PREFIX}{batch_id // self._volume_batches}"

    def has(self, batch_id: int) -> bool:
        return (self.folder / f"{BATCH_PREFIX}{batch_id}").exists() or self._volume_of(
            batch_id
        ).exists()

    def size(self) -> int:
        """Return the number of batches.

        Uses exponential search, because a long-running job has too many batches to list on every trigger.
        """
        bound = 1
        while self.has(bound):
            bound *= 2
        return bisect_left(
            range(bound),
            True,
            lo=bound // 2,
            key=lambda batch_id: not self.has(batch_id),
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given consecutive batches (all by default), including the ``batch_id`` column."""
        spark = self.folder.spark
        batch_ids = range(self.size()) if batch_ids is None else batch_ids
        if not batch_ids:
            return spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{self._schema}>>)) LIMIT 0"
            )
        volume_paths, batch_paths, dfs = [], [], []
        for start in range(
            batch_ids[0] - batch_ids[0] % self._volume_batches,
            batch_ids[-1] + 1,
            self._volume_batches,
        ):
            if self._volume_of(start).exists():
                volume_paths.append(self._volume_of(start).path)
            else:
                unarchived_ids = range(
                    max(start, batch_ids[0]),
                    min(start + self._volume_batches, batch_ids[-1] + 1),
                )
                batch_paths += [
                    (self.folder / f"{BATCH_PREFIX}{batch_id}").path
                    for batch_id in unarchived_ids
                ]
        if volume_paths:
            archived_df = spark.read.schema(self._schema).parquet(*volume_paths)
            dfs.append(
                archived_df.filter(col("batch_id").between(batch_ids[0], batch_ids[-1]))
            )
        if batch_paths:
            dfs.append(
                spark.read.schema(self._schema)
                .option("basePath", self.folder.path)
                .parquet(*batch_paths)
            )
        return reduce(DataFrame.unionByName, dfs)

    def previous(self, batch_id: int) -> DataFrame:
        """Read the batch preceding ``batch_id``, or return an empty DataFrame for batch 0."""
        return self.read([batch_id - 1] if batch_id else []).drop("batch_id")

    def latest(self) -> DataFrame:
        return self.previous(self.size())


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each batch writes only its changed rows, to ``changes``. Every ``compact_every`` batches a full
    snapshot is written to ``compacted``, which bounds the number of batches a reader has to merge.
    A row matching the SQL condition ``deleted_if`` is a tombstone that deletes its key. Without keys
    the table has a single row, which every batch must replace.

    A batch that replaces most rows can also write the unchanged rows to ``carried``; see ``take``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        deleted_if: str = "false",
        compact_every: int = 16,
    ):
        self.changes = BatchLog(folder / "changes", schema)
        self._compacted = BatchLog(
            folder / "compacted", schema, volume_batches=_UNBOUNDED_SIZE
        )
        self._carried = BatchLog(
            folder / "carried", schema, volume_batches=_UNBOUNDED_SIZE
        )
        self._keys = list(keys)
        self._deleted_if = deleted_if
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows with unique keys, unless the batch has already been applied."""
        self.changes.append(df, batch_id)
        num_compactions, remainder = divmod(batch_id + 1, self._compact_every)
        if self._keys and not remainder:
            self._compacted.append(self.read(before=batch_id + 1), num_compactions - 1)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state at the start of batch ``before``.

        ``only`` filters the table on a subset of the key columns. The semi join runs before row versions
        are merged, so non-matching rows are not shuffled if ``only`` is broadcast.
        """
        before = self.changes.size() if before is None else before
        if not self._keys:
            return self.changes.previous(before)
        df, max_versions = self._unmerged(before)
        if only is not None:
            df = df.join(only, only.columns, "left_semi").select(df.columns)
        if max_versions > 1:
            value_cols = df.drop(*self._keys, "batch_id").columns
            df = df.groupBy(*self._keys).agg(
                *(expr(f"max_by({c}, batch_id) AS {c}") for c in value_cols)
            )
        return df.filter(f"NOT ({self._deleted_if})").drop("batch_id")

    def take(self, batch_id: int, only: DataFrame) -> DataFrame:
        """Materialize ``read(batch_id, only)`` for a batch that replaces or deletes all of those rows.

        ``only`` must have no duplicates, and the batch must not change rows that do not match it. If the
        table needs no merge and at least half of its rows match, the rest are copied to ``carried``. The
        batch then forms a full snapshot, so readers skip all earlier batches and again need no merge.
        """
        _, max_versions = self._unmerged(batch_id)
        if max_versions != 1:
            return materialize(self.read(batch_id, only))
        flagged_df, metrics = materialize_with_metrics(
            self.read(batch_id).join(
                only.withColumn("_taken", lit(True)), only.columns, "left"
            ),
            size="count(1)",
            taken="count(_taken)",
            keyed=f"count({', '.join(only.columns)})",
        )
        # A null join key never matches, but the batch may still replace that row. Only a merge can resolve this.
        if (
            metrics["keyed"] == metrics["size"]
            and 2 * metrics["taken"] >= metrics["size"]
        ):
            self._carried.append(
                flagged_df.filter("_taken IS NULL").drop("_taken"), batch_id
            )
        return flagged_df.filter("_taken").drop("_taken")

    def _unmerged(self, before: int) -> tuple[DataFrame, int]:
        """Return the unmerged rows at the start of batch ``before``, and an upper bound on versions per key."""
        num_compactions = min(before // self._compact_every, self._compacted.size())
        batch_ids = range(num_compactions * self._compact_every, before)
        base_id = (
            next(filter(self._carried.has, reversed(batch_ids)), None)
            if self._carried.folder.exists()
            else None
        )
        if base_id is not None:
            return (
                self.changes.read(range(base_id, before)).unionByName(
                    self._carried.read([base_id])
                ),
                before - base_id,
            )
        df = self.changes.read(batch_ids)
        if num_compactions:
            df = df.unionByName(
                self._compacted.previous(num_compactions).withColumn(
                    "batch_id", lit(-1)
                )
            )
        return df, len(batch_ids) + bool(num_compactions)
