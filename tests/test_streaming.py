import random
import re

import pytest
from pyspark.sql.functions import udf

from driftcut.sources.tables import KeyedTable
from driftcut.streaming.bits import OnesCounter, OnesEstimator, GlobalOnesEstimator
from driftcut.streaming.edges import DegreeTracker
from driftcut.streaming.items import DecayedScores, KeyedDecayedScores
from driftcut.streaming.replay import replay
from tests.helpers import at, measure_shuffle_bytes, thorough, collect_sorted_tuples
from tests.models import dgim_states, packed

READING_SCHEMA = "batch_no int, site string, item string, ts timestamp"


@pytest.mark.parametrize("batches", [2, thorough(18)])
def test_summaries_are_independent_of_batch_boundaries(spark, folder, batches):
    rng = random.Random(batches)
    rows = [
        (i * batches // 180, rng.choice("aaab"), rng.choice("110"), at(i))
        for i in range(180)
    ]
    rows.append((0, "silent", "1", at(0)))
    job = OnesEstimator(folder, "site string", horizon=20, window=15)
    replay(spark.createDataFrame(rows, READING_SCHEMA), job)
    expected = []
    for site in ("a", "b", "silent"):
        bits = [item == "1" for _, row_site, item, _ in rows if row_site == site]
        expected.append((site, len(bits), packed(dgim_states(bits, 20)[-1])))
    assert (
        collect_sorted_tuples(job.current().select("site", "rows_seen", "buckets"))
        == expected
    )


def test_summary_is_published_when_all_buckets_expire(spark, folder):
    rows = [
        (0, "a", "1", at(0)),
        *((1, "a", "0", at(second)) for second in range(1, 6)),
    ]
    job = OnesEstimator(folder, "site string", horizon=5, window=5)
    replay(spark.createDataFrame(rows, READING_SCHEMA), job)
    assert collect_sorted_tuples(
        job.history().select("batch_id", "buckets", "total_ones")
    ) == [
        (0, packed([(1, 0)]), 1),
        (1, [], 0),
    ]


def test_global_estimator_buckets_expire_at_horizon(spark, folder):
    batches = ["1111111", "0000", "00"]
    rows = [
        (batch_no, "a", bit, at(batch_no))
        for batch_no, bits in enumerate(batches)
        for bit in bits
    ]
    job = GlobalOnesEstimator(folder, horizon=6, windows=[6])
    replay(spark.createDataFrame(rows, READING_SCHEMA), job)
    assert collect_sorted_tuples(
        job.estimates(job.history()).select("rows_seen", "buckets", "total_ones")
    ) == [
        (7, packed([(4, 3), (2, 1), (1, 0)]), 5),
        (11, packed([(2, 5), (1, 4)]), 2),
        (13, [], 0),
    ]


def test_single_row_batch_shuffles_only_scores_for_its_key(spark, folder):
    events_df = spark.range(200_000).selectExpr(
        "id % 4000 AS feed", "md5(string(id)) AS item", "now() AS ts", "id"
    )
    job = KeyedDecayedScores(folder, "feed bigint", "id")
    assert (
        measure_shuffle_bytes(
            spark, lambda: job.process(events_df.filter("id < 100000"), 0)
        )
        > 2_000_000
    )
    job.process(events_df.filter("id >= 100000"), 1)
    assert (
        measure_shuffle_bytes(spark, lambda: job.process(events_df.filter("id = 7"), 2))
        < 30_000
    )
    assert (
        job.scores.changes.read([2]).count() == 50 and job.current().count() == 200_000
    )


def make_half_decay_job(folder) -> KeyedDecayedScores:
    return KeyedDecayedScores(
        folder, "feed bigint", "id", rate=0.5, lateness_seconds=None
    )


def make_feed_events(spark, *events: tuple):
    rows = [
        (feed, item, at(0), event_id) for event_id, (feed, item) in enumerate(events)
    ]
    return (
        spark.createDataFrame(rows, "feed bigint, item string, ts timestamp, id int")
        .localCheckpoint()
        .coalesce(1)
    )


def get_input_batch_ids(df) -> set[int]:
    return {int(re.search(r"batch_id=(\d+)", file)[1]) for file in df.inputFiles()}


def test_batches_that_rewrite_most_scores_avoid_merge_on_read(spark, folder):
    job = make_half_decay_job(folder)
    job.process(make_feed_events(spark, (1, "a"), (2, "a"), (3, "quiet")), 0)
    job.process(make_feed_events(spark, (1, "b"), (2, "a")), 1)
    job.process(make_feed_events(spark, (1, None), (2, "a"), (2, "a")), 2)
    assert collect_sorted_tuples(job.current()) == [
        (1, "b", 0.5),
        (2, "a", 1.5),
        (3, "quiet", 1),
    ]
    assert (
        get_input_batch_ids(job.current()) == {2}
        and measure_shuffle_bytes(spark, job.current().collect) == 0
    )
    changes_df = job.scores.changes.read([2]).select("feed", "item", "score")
    assert collect_sorted_tuples(changes_df) == [
        (1, "a", None),
        (1, "b", 0.5),
        (2, "a", 1.5),
    ]

    job.process(make_feed_events(spark, (1, None)), 3)
    job.process(make_feed_events(spark), 4)
    job.process(make_feed_events(spark, (3, "quiet")), 5)
    assert collect_sorted_tuples(job.current()) == [(2, "a", 1.5), (3, "quiet", 1.5)]
    assert (folder / "scores" / "carried").numbers("batch_id=") == [1, 2]


def test_crash_after_carry_forward_does_not_lose_or_duplicate_updates(
    spark, folder, monkeypatch
):
    interrupted_job = make_half_decay_job(folder)
    second_batch_df = make_feed_events(spark, (1, "a"))
    interrupted_job.process(make_feed_events(spark, (1, "a"), (2, "quiet")), 0)
    monkeypatch.setattr(interrupted_job.scores, "upsert", lambda rows, batch_id: None)
    interrupted_job.process(second_batch_df, 1)
    assert collect_sorted_tuples(interrupted_job.current()) == [
        (1, "a", 1),
        (2, "quiet", 1),
    ]
    for _ in range(2):
        resumed_job = make_half_decay_job(folder)
        resumed_job.process(second_batch_df, 1)
        assert collect_sorted_tuples(resumed_job.current()) == [
            (1, "a", 1.5),
            (2, "quiet", 1),
        ]


def test_null_key_scores_are_overwritten_and_never_decayed(spark, folder):
    job = make_half_decay_job(folder)
    job.process(make_feed_events(spark), 0)
    job.process(
        make_feed_events(spark, (1, "a"), (2, "a"), (None, "a"), (None, "b")), 1
    )
    job.process(make_feed_events(spark, (1, "a"), (2, "a"), (None, "a")), 2)
    assert collect_sorted_tuples(job.current()) == [
        (None, "a", 1),
        (None, "b", 1),
        (1, "a", 1.5),
        (2, "a", 1.5),
    ]


def test_carry_forward_resumes_after_compaction(spark, folder):
    table = KeyedTable(folder, "id bigint, value int", ["id"], compact_every=3)
    expected = [0] * 4
    table.upsert(spark.range(4).selectExpr("id", "0 AS value"), 0)
    for batch_id, num_keys in enumerate([1, 3, 3, 2, 4, 1], 1):
        table.upsert(
            table.take(batch_id, spark.range(num_keys)).selectExpr(
                "id", "value + 1 AS value"
            ),
            batch_id,
        )
        expected[:num_keys] = [value + 1 for value in expected[:num_keys]]
        assert collect_sorted_tuples(table.read()) == list(enumerate(expected))
    assert (folder / "carried").numbers("batch_id=") == [3, 4, 5]


def test_small_edge_batch_does_not_shuffle_history(spark, folder, tight_limits):
    edges_df = spark.range(100_002).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 1) AS dst", "id"
    )
    job = DegreeTracker(folder)
    assert (
        measure_shuffle_bytes(
            spark, lambda: job.process(edges_df.filter("id < 50000"), 0)
        )
        > 500_000
    )
    job.process(edges_df.filter("id BETWEEN 40000 AND 100000"), 1)
    assert (
        measure_shuffle_bytes(
            spark, lambda: job.process(edges_df.filter("id >= 100000"), 2)
        )
        < 5_000
    )
    assert collect_sorted_tuples(job.current().groupBy("degree").count()) == [
        (1, 2),
        (2, 100_001),
    ]


def test_batch_is_parsed_only_once(spark, folder):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(value):
        call_count.add(1)
        return value

    readings_df = spark.createDataFrame(
        [(0, "a", item, at(0)) for item in "ABCAB"], READING_SCHEMA
    )
    replay(
        readings_df,
        DecayedScores(folder),
        lambda df: df.withColumn("ts", udf(count_calls, "timestamp")("ts")),
    )
    assert call_count.value == 5


def test_rejects_key_without_data_type(folder):
    with pytest.raises(ValueError, match="site bigint"):
        OnesCounter(folder, "site")
