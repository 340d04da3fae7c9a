"""Detection of previously ingested input, for idempotent reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, xxhash64

from driftcut.sources.folders import Folder
from driftcut.sources.tables import BatchLog


def fingerprint(*columns: str) -> Column:
    """Return an aggregate of row count and checksum that is independent of row order and file layout."""
    checksum = F.sum(xxhash64(*columns).cast("decimal(20, 0)"))
    return concat_ws("/", count(lit(1)), checksum).alias("fingerprint")


class IngestionLedger:
    """Records the fingerprint and first batch ID of each input a batch job applies to a ``target`` log."""

    def __init__(self, folder: Folder, target: BatchLog):
        self._log = BatchLog(folder, "fingerprint string, first_batch bigint")
        self._target = target

    def first_batch(self, *tables: DataFrame) -> int:
        """Return the first batch ID to use when applying these tables.

        Input that matches the previous run reuses its ID, so a rerun only writes the missing batches.
        Any other input is assigned the next available ID.
        """
        input_fingerprint = " ".join(
            table.select(fingerprint(*table.columns)).first()[0] for table in tables
        )
        latest_entry = self._log.latest().first()
        if latest_entry and latest_entry.fingerprint == input_fingerprint:
            return latest_entry.first_batch
        batch_id = self._target.size()
        entry = self._log.folder.spark.sql(
            f"SELECT '{input_fingerprint}' AS fingerprint, {batch_id}L AS first_batch"
        )
        self._log.append(entry, self._log.size())
        return batch_id
