"""Item popularity queries over recorded event streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftcut.defaults import DISPLAY_SECONDS, SAMPLE_SECONDS
from driftcut.operators import decay, decay_history, dgim_unbounded, exact, snapshots
from driftcut.operators.ordering import number_rows
from driftcut.operators.ranking import explode_rankings, top_items
from driftcut.sources.catalog import load
from driftcut.sources.deliveries import IngestionLedger
from driftcut.sources.tables import KeyedTable, write_table
from driftcut.workspace import resolve_results_folder

FEED_KEYS = ["feed_id"]
ORDER = ["ts", "event_id"]
FAST_DECAY_RATE = 1e-3


def _load_item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "item_events").filter("ts IS NOT NULL")


def _load_numbered_events(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = (), timed: bool = False
) -> DataFrame:
    events = _load_item_events(spark, data_dir).select(*keys, *ORDER, "item")
    return number_rows(events, ORDER, keys, drop=["event_id"] if timed else ORDER)


def row_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's age (the number of later events), both globally and within its feed."""
    numbered = number_rows(
        _load_item_events(spark, data_dir).select(*FEED_KEYS, *ORDER),
        ORDER,
        drop=["ts"],
    )
    global_ages = numbered.selectExpr("event_id", "feed_id", "age AS overall_age")
    return number_rows(global_ages, ["overall_age"], FEED_KEYS).selectExpr(
        "event_id", "feed_id", "overall_age AS age", "position - 1 AS feed_age"
    )


def exact_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count and the first and last event timestamps for each item."""
    return exact.item_counts(load(spark, data_dir, "item_events"))


def exact_top_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by cumulative count at five-second intervals."""
    history = exact.top_history(
        _load_item_events(spark, data_dir).filter("item IS NOT NULL"),
        ORDER,
        SAMPLE_SECONDS,
    )
    return explode_rankings(history).withColumnRenamed("score", "occurrences")


def decayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decayed score across all feeds for each item that meets the threshold."""
    return decay.decayed_counts(_load_numbered_events(spark, data_dir))


def decayed_top_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per feed by current decayed score."""
    return top_items(
        decay.decayed_counts(
            _load_numbered_events(spark, data_dir, FEED_KEYS), keys=FEED_KEYS
        ),
        keys=FEED_KEYS,
    )


def decayed_top_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by decayed score at ten-second intervals."""
    history = decay_history.top_k_history(
        _load_numbered_events(spark, data_dir, timed=True), DISPLAY_SECONDS
    )
    return explode_rankings(history)


def decay_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state size and top five items for decay rates from 1e-2 to 1e-6."""
    exponents = range(2, 7)
    sweep = decay.rate_sweep(
        _load_numbered_events(spark, data_dir),
        [1 / 10**exponent for exponent in exponents],
    )
    return sweep.selectExpr(
        f"trial + {exponents.start} AS decay_exponent", "* EXCEPT (trial)"
    )


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked item's lift: its recent popularity relative to its all-time popularity."""
    return decay.rising_items(_load_numbered_events(spark, data_dir), FAST_DECAY_RATE)


def trending_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five event types in a generic event table by current decayed score."""
    # The table may contain duplicate rows, so add a unique ID as a sort tie-breaker.
    events = (
        load(spark, data_dir, "events")
        .filter("ts IS NOT NULL")
        .selectExpr(
            "ts",
            "event_id",
            "event_type AS item",
            "monotonically_increasing_id() AS copy",
        )
    )
    numbered = number_rows(events, ["ts", "event_id", "item", "copy"])
    return top_items(decay.decayed_counts(numbered, FAST_DECAY_RATE)).withColumnRenamed(
        "item", "event_type"
    )


def dgim_item_counts(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Estimate each item's count over three trailing windows and write ``item_summaries``."""
    results = resolve_results_folder(spark, results_dir, "dgim_item_counts")
    window_sizes = [1_000, 100_000, 10_000_000]
    summaries = dgim_unbounded.item_summaries(
        _load_numbered_events(spark, data_dir), max(window_sizes)
    )
    estimates = dgim_unbounded.query_windows(
        write_table(summaries, results / "item_summaries"), window_sizes
    )
    return estimates.filter("bucket_count > 0").selectExpr(
        "window_rows", "item", "estimate AS estimated_count"
    )


def count_snapshot_backfill(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Backfill end-of-hour snapshots of each feed's decayed counts into ``count_history``."""
    results = resolve_results_folder(spark, results_dir, "count_snapshot_backfill")
    history = decay_history.score_history(
        _load_numbered_events(spark, data_dir, FEED_KEYS, timed=True), 3600, FEED_KEYS
    )
    return write_table(history, results / "count_history")


def decayed_counts_upsert(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Merge events into each feed's latest snapshot, upsert ``scores`` and return the changes.

    Each load of snapshots and events writes two batches to the table: the first resets it to the
    snapshots and the second applies the events. Rerunning with the same input is idempotent; any
    other input is treated as a new load.
    """
    results = resolve_results_folder(spark, results_dir, "decayed_counts_upsert")
    key_cols = [*FEED_KEYS, "item"]
    scores = KeyedTable(
        results / "scores",
        "feed_id bigint, item string, score double, old_score double",
        key_cols,
        "score IS NULL",
    )
    count_snapshots = load(spark, data_dir, "count_snapshots")
    events = _load_item_events(spark, data_dir).drop("batch_no")
    first_batch_id = IngestionLedger(
        results / "deliveries", scores.changes
    ).first_batch(count_snapshots, events)
    initial_scores = snapshots.flatten_scores(
        snapshots.latest(count_snapshots, "feed_id"), "feed_id"
    )
    reset_rows = initial_scores.join(
        scores.read(before=first_batch_id).select(key_cols), key_cols, "full"
    )
    scores.upsert(
        reset_rows.selectExpr(*key_cols, "score", "double(NULL) AS old_score"),
        first_batch_id,
    )

    changes = decay.apply_batch(
        scores.read(before=first_batch_id + 1).drop("old_score"),
        events,
        ORDER,
        keys=FEED_KEYS,
    )
    scores.upsert(
        changes.selectExpr(*key_cols, "new_score AS score", "old_score"),
        first_batch_id + 1,
    )
    return scores.changes.read([first_batch_id + 1]).selectExpr(
        "feed_id",
        "item",
        "old_score",
        "score AS new_score",
        """CASE WHEN old_score IS NULL THEN 'insert' WHEN score IS NULL THEN 'delete'
                ELSE 'update' END AS action""",
    )
