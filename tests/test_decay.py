import random
from collections import defaultdict

import pytest

from driftcut.operators import decay, decay_history
from driftcut.operators.ordering import number_rows
from tests.helpers import assert_same_rows, at, collect_sorted_tuples

EVENT_SCHEMA = "id int, feed int, item string, ts timestamp"


def make_letter_events(spark, letters: str):
    return spark.createDataFrame(
        [(row_id, 1, item, at(row_id)) for row_id, item in enumerate(letters)],
        EVENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def drifting_events() -> list[tuple]:
    """Generate events whose item distribution drifts over time, with a burst of hundreds of rows in one interval."""
    rng = random.Random(5)

    def sample_item(row_id: int) -> str | None:
        return rng.choice([None, "A", *(f"i{row_id // 60 + n}" for n in range(9))])

    return [
        (row_id, rng.choice([1, 1, 1, 2]), sample_item(row_id), at(second))
        for row_id, second in enumerate(
            [*range(700), *[700] * 600, *range(900, 4000, 4)]
        )
    ]


def expected_score_history(events: list[tuple], rate: float, threshold: float) -> dict:
    """Map the end of each ten-second interval to the cumulative row count and the scores at or above the threshold."""
    scores, snapshots = defaultdict(float), {}
    for rows_seen, (_, _, item, ts) in enumerate(events, 1):
        for known_item in scores:
            scores[known_item] *= 1 - rate
        scores[item] += 1
        tracked_items = sorted(
            name for name in scores if name and scores[name] >= threshold
        )
        entries = [{"item": name, "score": scores[name]} for name in tracked_items]
        snapshots[at((ts - at(0)).total_seconds() // 10 * 10 + 10)] = rows_seen, entries
    return snapshots


def test_decayed_counts_match_worked_example(spark):
    numbered_df = number_rows(make_letter_events(spark, "ABACA"), ["ts"])
    assert dict(collect_sorted_tuples(decay.decayed_counts(numbered_df, 0.5, 0))) == {
        "A": 1.3125,
        "B": 0.125,
        "C": 0.5,
    }
    assert collect_sorted_tuples(decay.decayed_counts(numbered_df, 0.5)) == [
        ("A", 1.3125),
        ("C", 0.5),
    ]


def test_apply_batch_evicts_decayed_scores_before_adding_new_events(spark):
    previous_scores_df = spark.createDataFrame(
        [("A", 3.0), ("B", 4.0), ("C", 1.0)], "item string, score double"
    )
    changes_df = decay.apply_batch(
        previous_scores_df, make_letter_events(spark, "DBA"), ["ts"], rate=0.5
    )
    assert collect_sorted_tuples(
        changes_df.select("item", "new_score", "forgotten")
    ) == [
        ("A", 1.0, True),
        ("B", 1.0, False),
        ("C", None, True),
        ("D", 0.25, False),
    ]


@pytest.mark.parametrize("rate", [0.0, 0.01, 0.3, 0.9])
def test_top_k_history_handles_decay_factors_outside_double_range(
    spark, drifting_events, rate
):
    numbered_df = number_rows(
        spark.createDataFrame(drifting_events, EVENT_SCHEMA), ["ts", "id"]
    )
    expected = [
        {
            "snapshot_ts": snapshot_ts,
            "rows_seen": rows_seen,
            "leaders": sorted(entries, key=lambda e: -e["score"])[:5],
        }
        for snapshot_ts, (rows_seen, entries) in expected_score_history(
            drifting_events, rate, 0.003
        ).items()
    ]
    assert_same_rows(
        decay_history.top_k_history(numbered_df, 10, rate, 0.003), expected
    )


@pytest.mark.parametrize(
    "rate, threshold", [(0.01, 0.5), (0.01, 3.0), (0.3, 0.003), (0.9, 0.5)]
)
def test_score_history_drops_items_that_decay_below_threshold(
    spark, drifting_events, rate, threshold
):
    numbered_df = number_rows(
        spark.createDataFrame(drifting_events, EVENT_SCHEMA), ["ts", "id"], ["feed"]
    )
    events_by_feed = {
        feed: [event for event in drifting_events if event[1] == feed]
        for feed in (1, 2)
    }
    expected = [
        {
            "feed": feed,
            "snapshot_ts": snapshot_ts,
            "rows_seen": rows_seen,
            "computed_counts": entries,
        }
        for feed, events in events_by_feed.items()
        for snapshot_ts, (rows_seen, entries) in expected_score_history(
            events, rate, threshold
        ).items()
    ]
    assert_same_rows(
        decay_history.score_history(numbered_df, 10, ["feed"], rate, threshold),
        expected,
    )


@pytest.mark.parametrize("rate", [-0.1, 1.0])
def test_invalid_decay_rate_raises(spark, rate):
    with pytest.raises(ValueError, match="decay rate"):
        decay.decayed_counts(
            make_letter_events(spark, "A").selectExpr("*", "0 AS age"), rate
        )
