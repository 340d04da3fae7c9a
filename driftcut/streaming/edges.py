"""Incremental graph construction from a stream of edges."""

from pyspark.sql import DataFrame

from driftcut.defaults import MIN_DEGREE
from driftcut.operators.graph import degrees, to_undirected_edges
from driftcut.operators.skew import broadcast_if_small
from driftcut.sources.folders import Folder
from driftcut.sources.tables import BatchLog, KeyedTable
from driftcut.streaming.job import StreamJob
from driftcut.workspace import materialize_with_metrics

EDGE_KEYS = ["src", "dst"]


class DegreeTracker(StreamJob):
    """Deduplicate a stream of vertex pairs into ``edges`` and track which vertices meet ``min_degree``."""

    def __init__(self, folder: Folder, min_degree: int = MIN_DEGREE):
        super().__init__(folder)
        self.min_degree = min_degree
        self.edges = BatchLog(
            folder / "edges",
            "src bigint, dst bigint",
            volume_batches=32,
            sort_by=EDGE_KEYS,
        )
        self.degrees = KeyedTable(
            folder / "degrees", "vertex_id bigint, degree bigint", ["vertex_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, metrics = materialize_with_metrics(
            to_undirected_edges(batch_df), size="count(1)"
        )
        # Semi-join the stored edges to the batch first, so that a small batch scans them without shuffling them.
        existing_df = self.edges.read().join(
            broadcast_if_small(incoming_df, metrics["size"]), EDGE_KEYS, "left_semi"
        )
        self.edges.append(
            incoming_df.join(existing_df, EDGE_KEYS, "left_anti"), batch_id
        )
        deltas_df = degrees(self.edges.read([batch_id])).selectExpr(
            "vertex_id", "degree AS gain"
        )
        previous_df = self.degrees.read(
            batch_id,
            only=broadcast_if_small(deltas_df.select("vertex_id"), 2 * metrics["size"]),
        )
        updates_df = deltas_df.join(previous_df, "vertex_id", "left").selectExpr(
            "vertex_id", "coalesce(degree, 0) + gain AS degree"
        )
        self.degrees.upsert(updates_df, batch_id)

    def current(self) -> DataFrame:
        return self.degrees.read().selectExpr(
            "*", f"degree >= {self.min_degree} AS kept"
        )
