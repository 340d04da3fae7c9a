"""Streaming ingestion into Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftcut.defaults import LATENESS_SECONDS
from driftcut.sources.folders import Folder
from driftcut.sources.tables import BatchLog
from driftcut.streaming.job import StreamJob, Watermark, build_trigger_options


def append_to_table(
    stream_df: DataFrame, folder: Folder, trigger_seconds: float | None = None
) -> StreamingQuery:
    """Append every row exactly once to the Parquet table ``rows`` under ``folder``."""
    return (
        stream_df.writeStream.format("parquet")
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(**build_trigger_options(trigger_seconds))
        .start((folder / "rows").path)
    )


class LateRowRouter(StreamJob):
    """Route on-time rows to ``accepted``, and late rows or rows with a null ``ts`` to ``quarantine``.

    ``schema`` is the schema of the input rows.
    """

    def __init__(
        self, folder: Folder, schema: str, lateness_seconds: int = LATENESS_SECONDS
    ):
        super().__init__(folder)
        self.watermark = Watermark(folder, lateness_seconds)
        self.accepted = BatchLog(folder / "accepted", schema)
        self.quarantine = BatchLog(folder / "quarantine", f"{schema}, status string")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = self.watermark.classify(batch_df, batch_id)
        self.accepted.append(
            classified_df.filter("status = 'accepted'").drop("status"), batch_id
        )
        self.quarantine.append(classified_df.filter("status != 'accepted'"), batch_id)
