"""Crash recovery and idempotency tests: a job restarted after a mid-commit failure must produce the same tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from driftcut.plans import bits, histories, items, items_sql, streams, streams_sql
from driftcut.sources.catalog import load
from driftcut.sources.folders import Folder
from driftcut.sources.tables import read_table
from driftcut.streaming.ingest import LateRowRouter
from driftcut.streaming.replay import replay
from tests.awkward_tables import BATCH_NUMBERS
from tests.helpers import (
    assert_same_rows,
    at,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def inject_publish_failure(
    monkeypatch, table: str, batch_id: int, written: bool
) -> None:
    """Fail once when publishing a table's batch: after its files are moved if ``written``, otherwise before."""
    original_move_to = Folder.move_to

    def failing_move_to(source: Folder, target: Folder) -> None:
        if not target.path.endswith(f"{table}/batch_id={batch_id}"):
            return original_move_to(source, target)
        monkeypatch.undo()
        if written:
            original_move_to(source, target)
        raise OSError("simulated crash")

    monkeypatch.setattr(Folder, "move_to", failing_move_to)


def copy_tables_up_to_batch(data_dir: str, target: Path, max_batch_no: int) -> str:
    """Copy the tables to ``target``, excluding batches after ``max_batch_no``, and return the target path."""
    target.mkdir()
    for file in Path(data_dir).glob("*.parquet"):
        batch_filter = (
            [("batch_no", "<=", max_batch_no)]
            if "batch_no" in pq.read_schema(file).names
            else None
        )
        pq.write_table(pq.read_table(file, filters=batch_filter), target / file.name)
    return str(target)


def compute_expected_rows(spark, query, data_dir: str) -> list[dict]:
    sql = getattr(streams_sql, query.__name__.upper(), None) or getattr(
        items_sql, query.__name__.upper(), None
    )
    return run_sql(data_dir, sql) if sql else collect_records(query(spark, data_dir))


def list_parquet_files(folder: Folder) -> list[Path]:
    return sorted(Path(folder.path).rglob("*.parquet"))


@pytest.mark.parametrize(
    "query, table, written",
    [
        (streams.stream_late_rows, "accepted", True),
        (streams.stream_exact_ones, "changes", False),
        (streams.stream_dgim_by_sensor, "changes", True),
        (streams.stream_decayed_by_feed, "changes", True),
        (streams.stream_frequent_items, "scores", False),
        (streams.stream_tracked_item_churn, "scores", True),
        (streams.live_ones_count, "changes", True),
        (streams.live_long_window_ones, "changes", False),
        (streams.live_top_items, "scores", False),
    ],
)
def test_replay_resumes_after_crash_and_processes_new_batches(
    spark, awkward_dir, tmp_path, folder, monkeypatch, query, table, written
):
    partial_dir = copy_tables_up_to_batch(
        awkward_dir, tmp_path / "early", BATCH_NUMBERS[1]
    )
    output_dir = folder / "results"
    query(spark, partial_dir, output_dir.path)
    inject_publish_failure(monkeypatch, table, 3, written)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        query(spark, awkward_dir, output_dir.path)
    expected = compute_expected_rows(spark, query, awkward_dir)
    assert_same_rows(query(spark, awkward_dir, output_dir.path), expected)
    files_before = list_parquet_files(output_dir)
    assert_same_rows(query(spark, awkward_dir, output_dir.path), expected)
    assert list_parquet_files(output_dir) == files_before


@pytest.mark.parametrize("query", [bits.dgim_resume, items.decayed_counts_upsert])
def test_applies_new_input_and_skips_already_processed_input(
    spark, awkward_dir, tmp_path, folder, query
):
    output_dir = folder / "results"
    initial_rows = collect_records(
        query(
            spark,
            copy_tables_up_to_batch(awkward_dir, tmp_path / "early", BATCH_NUMBERS[1]),
            output_dir.path,
        )
    )
    expected = compute_expected_rows(spark, query, awkward_dir)
    assert any(row not in initial_rows for row in expected)
    assert_same_rows(query(spark, awkward_dir, output_dir.path), expected)
    files_before = list_parquet_files(output_dir)
    assert_same_rows(query(spark, awkward_dir, output_dir.path), expected)
    assert list_parquet_files(output_dir) == files_before


def test_processed_batches_can_be_removed_but_not_modified(spark, folder):
    def replay_and_count(*rows: tuple) -> int:
        job = LateRowRouter(folder, "ts timestamp")
        replay(spark.createDataFrame(rows, "batch_no int, ts timestamp"), job)
        return job.accepted.read().count()

    assert replay_and_count((2, at(0))) == 1
    assert replay_and_count((4, at(1))) == 2
    for modified_batch_no in (1, 2, 4):
        with pytest.raises(
            ValueError, match=f"batch {modified_batch_no} is not as it was"
        ):
            replay_and_count((4, at(1)), (modified_batch_no, at(1)))


@pytest.mark.parametrize(
    "query, table, crash_at",
    [
        (streams.stream_parse_lines, "event_lines", None),
        (streams.stream_item_counts, "item_events", "changes"),
        (streams.stream_vertex_degrees, "protein_edges", "edges"),
    ],
)
def test_appended_rows_are_processed_exactly_once(
    spark, awkward_dir, folder, monkeypatch, query, table, crash_at
):
    input_dir = folder / "input"
    output_dir = folder / "results"
    for index, split_df in enumerate(
        load(spark, awkward_dir, table).randomSplit([1.0, 1.0, 1.0], seed=1)
    ):
        split_df.write.mode("append").parquet((input_dir / f"{table}.parquet").path)
        if crash_at and index == 1:
            inject_publish_failure(monkeypatch, crash_at, index, written=True)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                query(spark, input_dir.path, output_dir.path)
        result_df = query(spark, input_dir.path, output_dir.path)
    assert_same_rows(
        result_df, run_sql(awkward_dir, getattr(streams_sql, query.__name__.upper()))
    )


def test_routed_rows_are_written_exactly_once(spark, awkward_dir, folder):
    streams.stream_late_rows(spark, awkward_dir, folder.path)
    accepted_df, quarantined_df = (
        spark.read.parquet((folder / name).path) for name in ("accepted", "quarantine")
    )
    combined_df = accepted_df.unionByName(quarantined_df.drop("status")).drop(
        "batch_id"
    )
    assert collect_sorted_tuples(combined_df) == collect_sorted_tuples(
        load(spark, awkward_dir, "item_events").drop("batch_no")
    )
    assert collect_sorted_tuples(quarantined_df.select("status").distinct()) == [
        ("late",),
        ("untimed",),
    ]


@pytest.mark.parametrize("written", [False, True])
def test_upsert_is_applied_exactly_once_after_crash(
    spark, awkward_dir, folder, monkeypatch, written
):
    inject_publish_failure(monkeypatch, "changes", 1, written)
    with pytest.raises(OSError, match="simulated crash"):
        items.decayed_counts_upsert(spark, awkward_dir, folder.path)
    changes_df = items.decayed_counts_upsert(spark, awkward_dir, folder.path)
    assert_same_rows(changes_df, run_sql(awkward_dir, items_sql.DECAYED_COUNTS_UPSERT))


def test_dgim_resume_is_idempotent(spark, awkward_dir, folder):
    initial_rows = collect_sorted_tuples(
        bits.dgim_resume(spark, awkward_dir, folder.path)
    )
    files_before = sorted(Path(folder.path).rglob("*"))
    assert (
        collect_sorted_tuples(bits.dgim_resume(spark, awkward_dir, folder.path))
        == initial_rows
    )
    assert sorted(Path(folder.path).rglob("*")) == files_before


@pytest.mark.parametrize(
    "query, table",
    [
        (bits.dgim_estimate_history, "bucket_history"),
        (items.count_snapshot_backfill, "count_history"),
        (histories.flatten_count_history, "flat_history"),
    ],
)
def test_rerun_does_not_write_duplicates(spark, awkward_dir, folder, query, table):
    row_count = query(spark, awkward_dir, folder.path).count()
    query(spark, awkward_dir, folder.path)
    assert read_table(folder / table).count() == row_count > 0
