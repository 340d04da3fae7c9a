"""Replay a recorded stream through a streaming job, preserving its original batch boundaries."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from driftcut.sources.deliveries import fingerprint
from driftcut.sources.folders import Folder
from driftcut.streaming.job import StreamJob

_WAITING, _DELIVERED = "batch_no=", "batch"


def replay(
    recorded_df: DataFrame,
    job: StreamJob,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Column:
    """Apply ``parse`` to ``recorded_df`` and run the job on it, one micro-batch per ``batch_no`` in ascending order.

    Pending batches are staged, partitioned by ``batch_no``, without a shuffle. Each partition is then
    moved, with all its files, into the job's input folder once the previous batch has finished. A replay
    therefore resumes where it stopped and picks up newly recorded batches. Batches already delivered may
    be missing from the recording, but a ``ValueError`` is raised if their contents have changed.

    Returns a column expression that maps the ``batch_id`` of the job's tables to ``batch_no``.
    """
    staging = job.folder / f"_waiting-{uuid.uuid4().hex}"
    inbox = job.folder / "inbox"
    inbox.create()
    _filter_pending_batches(recorded_df, inbox).write.parquet(
        staging.path, partitionBy="batch_no"
    )
    reader = recorded_df.sparkSession.readStream.schema(
        recorded_df.drop("batch_no").schema
    )
    stream_df = parse(reader.option("recursiveFileLookup", True).parquet(inbox.path))

    query = job.start(stream_df, trigger_seconds=0)
    try:
        _process_available(query)
        for batch_no in staging.numbers(_WAITING):
            (staging / f"{_WAITING}{batch_no}").move_to(
                inbox / f"{_DELIVERED}{batch_no}"
            )
            _process_available(query)
    finally:
        query.stop()
        staging.file_system.delete(staging.location, True)
    batch_nos_sql = ", ".join(map(str, inbox.numbers(_DELIVERED)))
    return expr(
        f"CAST(array({batch_nos_sql}) AS array<int>)[int(batch_id)] AS batch_no"
    )


def _filter_pending_batches(recorded_df: DataFrame, inbox: Folder) -> DataFrame:
    delivered_nos = inbox.numbers(_DELIVERED)
    if not delivered_nos:
        return recorded_df
    schema = recorded_df.drop("batch_no").schema
    inbox_df = (
        recorded_df.sparkSession.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox.path)
    )
    batch_no_col = expr(
        f"int(regexp_extract(_metadata.file_path, '/{_DELIVERED}([^/]+)/[^/]+$')) AS batch_no"
    )
    expected_df = inbox_df.groupBy(batch_no_col).agg(fingerprint(*schema.names))
    actual_df = (
        recorded_df.filter(f"batch_no <= {delivered_nos[-1]}")
        .groupBy("batch_no")
        .agg(fingerprint(*schema.names))
    )
    mismatch = actual_df.subtract(expected_df).orderBy("batch_no").first()
    if mismatch:
        raise ValueError(
            f"batch {mismatch.batch_no} is not as it was when batch {delivered_nos[-1]} was delivered"
        )
    return recorded_df.filter(f"batch_no > {delivered_nos[-1]}")


def _process_available(query: StreamingQuery) -> None:
    # Wait twice: the first call can return on a file listing that started before the batch was delivered.
    query.processAllAvailable()
    query.processAllAvailable()
