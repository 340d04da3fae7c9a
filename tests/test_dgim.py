from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftcut.operators import dgim, dgim_unbounded
from driftcut.operators.dgim_stretch import StreamSegment
from driftcut.operators.ordering import number_rows
from driftcut.plans import bits, histories_sql, items, streams
from driftcut.plans.common_sql import parse_lines_sql
from driftcut.sources.tables import read_table
from tests.helpers import collect_records, run_sql, collect_sorted_tuples
from tests.models import dgim_estimate, dgim_states, packed, filter_batches_by_watermark

READINGS_SQL = "FROM bit_readings WHERE ts IS NOT NULL ORDER BY ts, reading_id"

BIT_RUNS = st.lists(st.tuples(st.booleans(), st.integers(1, 25)), max_size=40)
BIT_STREAMS = BIT_RUNS.map(
    lambda runs: [bit for bit, length in runs for _ in range(length)]
) | st.lists(st.booleans())


def make_numbered_bits(spark, stream: list[bool]):
    return number_rows(
        spark.createDataFrame(enumerate(stream), "id int, bit boolean"), ["id"]
    )


def group_bits_by_sensor(rows) -> dict[int, list[bool]]:
    bits_by_sensor = defaultdict(list)
    for row in rows:
        bits_by_sensor[row["sensor_id"]].append(row["item"] == "1")
    return bits_by_sensor


def count_rows_at_interval_ends(rows: list[dict]) -> dict[datetime, int]:
    interval_ends = (
        datetime.fromtimestamp(row["ts"].timestamp() // 10 * 10 + 10, UTC)
        for row in rows
    )
    return {
        interval_end: rows_seen
        for rows_seen, interval_end in enumerate(interval_ends, 1)
    }


@settings(max_examples=300, deadline=None)
@given(
    earlier=BIT_STREAMS,
    stream=BIT_STREAMS,
    horizon=st.integers(1, 40),
    extra=st.integers(0, 30),
    data=st.data(),
)
def test_chained_segments_match_sequential_dgim(earlier, stream, horizon, extra, data):
    window = data.draw(st.integers(1, horizon))
    initial_buckets = dgim_states(earlier, horizon)[-1]
    states = dgim_states(stream, horizon, initial_buckets)
    one_positions = [-age for _, age in initial_buckets] + [
        position for position, bit in enumerate(stream, 1) if bit
    ]
    overhang = 0
    for start in range(0, len(stream), horizon + extra):
        stop = min(start + horizon + extra, len(stream))
        visible_positions = np.array(
            [pos for pos in one_positions if start - horizon < pos <= stop],
            dtype=np.int64,
        )
        segment = StreamSegment(
            start,
            stop,
            visible_positions,
            [] if start else [size for size, _ in initial_buckets],
            horizon,
        )
        rows = np.arange(start + 1, stop + 1)
        assert segment.buckets_at(overhang, rows) == states[start + 1 : stop + 1]
        if not initial_buckets:
            exact_counts = {row: sum(stream[:row][-window:]) for row in rows}
            errors = [
                dgim_estimate(states[row], window) - count
                for row, count in exact_counts.items()
                if count
            ]
            assert segment.estimate_errors(overhang, window).tolist() == errors
        overhang = segment.exit_overhangs()[overhang]


def test_worked_example(spark):
    stream = make_numbered_bits(spark, [bit == "1" for bit in "1011011101101"])
    expected = packed([(4, 7), (2, 5), (2, 2), (1, 0)])
    assert collect_records(dgim.summarize(stream, 13))[0]["buckets"] == expected
    assert (
        collect_records(dgim_unbounded.summarize(stream.filter("bit")))[0]["buckets"]
        == expected
    )
    assert collect_sorted_tuples(
        dgim.window_estimates(stream, [1, 4, 8, 12, 13], 13)
    ) == [
        (1, 1, 1, 1),
        (4, 2, 2, 3),
        (8, 7, 7, 6),
        (12, 9, 7, 8),
        (13, 9, 9, 9),
    ]


def test_state_propagates_across_hundreds_of_segments(spark, tight_limits):
    stream = (np.random.default_rng(3).random(5000) < 0.8).tolist()
    summary = collect_records(
        dgim.summarize(make_numbered_bits(spark, stream), horizon=14)
    )
    assert [row["buckets"] for row in summary] == [packed(dgim_states(stream, 14)[-1])]


@pytest.mark.parametrize("window, horizon", [(0, 10), (11, 10), (1, 0)])
def test_rejects_invalid_windows(window, horizon):
    with pytest.raises(ValueError, match="window"):
        dgim.validate_window(window, horizon)


def test_buckets_and_window_estimates(spark, data_dir):
    buckets, estimates = [], []
    for sensor, stream in group_bits_by_sensor(run_sql(data_dir, READINGS_SQL)).items():
        final_state = dgim_states(stream, 1000)[-1]
        buckets += [(sensor, age, size) for size, age in final_state]
        estimates += [
            (
                sensor,
                k,
                dgim_estimate(final_state, k),
                dgim_estimate(final_state, k, len(stream)),
                sum(stream[-k:]),
            )
            for k in (10, 100, 500, 900, 1000)
        ]
    assert collect_sorted_tuples(bits.dgim_buckets(spark, data_dir)) == sorted(buckets)
    assert collect_sorted_tuples(bits.dgim_window_estimates(spark, data_dir)) == sorted(
        estimates
    )


def test_errors_by_sensor(spark, data_dir):
    expected = []
    for sensor, stream in group_bits_by_sensor(run_sql(data_dir, READINGS_SQL)).items():
        errors = [
            dgim_estimate(state, 900) - sum(stream[max(rows_seen - 900, 0) : rows_seen])
            for rows_seen, state in enumerate(dgim_states(stream, 1000))
        ]
        expected.append(
            (
                sensor,
                len(stream),
                sum(errors),
                sum(map(abs, errors)),
                max(map(abs, errors)),
            )
        )
    assert collect_sorted_tuples(bits.dgim_error_by_sensor(spark, data_dir)) == sorted(
        expected
    )


def test_estimate_history_stays_within_error_bound(spark, data_dir):
    rows = run_sql(data_dir, READINGS_SQL)
    stream = [row["item"] == "1" for row in rows]
    cumulative_counts = count_rows_at_interval_ends(rows)
    history = collect_sorted_tuples(bits.dgim_estimate_history(spark, data_dir))
    assert [row[:2] for row in history] == list(cumulative_counts.items())
    for _, rows_seen, estimate, bucket_count in history:
        exact = sum(stream[max(rows_seen - 900, 0) : rows_seen])
        assert abs(estimate - exact) <= (exact / 2 if rows_seen > 900 else 0)
        assert bucket_count <= 20 and (bucket_count == 0) == (exact == 0)


def test_accuracy_report(spark, data_dir):
    rows = run_sql(
        data_dir,
        f"FROM ({parse_lines_sql('bit_lines')}) WHERE ts IS NOT NULL ORDER BY ts, line_id",
    )
    stream = [row["item"] == "1" for row in rows]
    states, expected = dgim_states(stream, 1000), []
    for interval_end, rows_seen in count_rows_at_interval_ends(rows).items():
        exact = sum(stream[max(rows_seen - 1000, 0) : rows_seen])
        estimate = dgim_estimate(states[rows_seen], 1000)
        assert exact / 2 <= estimate <= 2 * exact
        expected.append(
            (
                interval_end,
                rows_seen,
                exact,
                packed(states[rows_seen]),
                estimate,
                abs(estimate - exact),
            )
        )
    assert collect_sorted_tuples(bits.ones_accuracy_report(spark, data_dir)) == expected


def test_resumes_only_from_valid_snapshots(spark, data_dir, folder):
    audit_rows = run_sql(data_dir, histories_sql.BUCKET_SNAPSHOT_AUDIT)
    invalid_keys = {(row["sensor_id"], row["processing_ts"]) for row in audit_rows}
    latest_snapshots = {}
    for row in run_sql(data_dir, "FROM bucket_snapshots ORDER BY processing_ts"):
        is_valid = (row["sensor_id"], row["processing_ts"]) not in invalid_keys
        latest_snapshots[row["sensor_id"]] = (
            row["computed_buckets"] if is_valid else None
        )
    bits_by_sensor = group_bits_by_sensor(run_sql(data_dir, READINGS_SQL))
    expected = []
    active_sensors = {
        row["sensor_id"] for row in run_sql(data_dir, "FROM bit_readings")
    }
    for sensor in sorted({*latest_snapshots, *active_sensors}):
        buckets = sorted(
            latest_snapshots.get(sensor) or [],
            key=lambda bucket: -bucket["end_timestamp"],
        )
        initial_state = [
            (bucket["bucket_size"], bucket["end_timestamp"] - 1) for bucket in buckets
        ]
        final_state = dgim_states(bits_by_sensor[sensor], 1000, initial_state)[-1]
        expected.append(
            (
                sensor,
                latest_snapshots.get(sensor) is not None,
                len(bits_by_sensor[sensor]),
                packed(final_state),
            )
        )
    assert (
        collect_sorted_tuples(bits.dgim_resume(spark, data_dir, folder.path))
        == expected
    )


def test_item_counts_stay_within_error_bound(spark, data_dir, folder):
    rows = run_sql(
        data_dir, "FROM item_events WHERE ts IS NOT NULL ORDER BY ts, event_id"
    )
    windows = (1000, 100_000, 10_000_000)
    exact = Counter(
        (k, row["item"])
        for k in windows
        for row in rows[-k:]
        if row["item"] is not None
    )
    estimates = collect_sorted_tuples(
        items.dgim_item_counts(spark, data_dir, folder.path)
    )
    assert [row[:2] for row in estimates] == sorted(exact)
    assert all(
        abs(estimate - exact[k, item]) <= exact[k, item] / 2
        for k, item, estimate in estimates
    )
    for summary in collect_records(read_table(folder / "item_summaries")):
        assert (
            max(
                Counter(bucket["bucket_size"] for bucket in summary["buckets"]).values()
            )
            <= 2
        )


def test_streaming_summaries_by_sensor(spark, data_dir):
    batches = filter_batches_by_watermark(
        run_sql(data_dir, "FROM bit_readings"), "reading_id"
    )
    expected = []
    for sensor, stream in group_bits_by_sensor(
        row for batch in batches.values() for row in batch
    ).items():
        final_state = dgim_states(stream, 1000)[-1]
        expected.append(
            (sensor, len(stream), len(final_state), dgim_estimate(final_state, 900))
        )
    assert collect_sorted_tuples(
        streams.stream_dgim_by_sensor(spark, data_dir)
    ) == sorted(expected)


def expected_batch_summaries(batches: dict[int, list[dict]], horizon: int):
    """Yield the batch number, cumulative bits and DGIM buckets per batch. Buckets expire only between batches."""
    buckets, stream = [], []
    for batch_no, batch in batches.items():
        new_bits = [row["item"] == "1" for row in batch]
        stream += new_bits
        buckets = [
            (size, age)
            for size, age in dgim_states(new_bits, len(stream), buckets)[-1]
            if age < horizon
        ]
        yield batch_no, stream, buckets


def test_live_count_after_every_batch(spark, data_dir):
    batches = filter_batches_by_watermark(
        run_sql(data_dir, parse_lines_sql("bit_lines")), "line_id"
    )
    expected = []
    for batch_no, stream, buckets in expected_batch_summaries(batches, 1000):
        assert sum(size for size, _ in buckets) >= sum(stream[-1000:])
        assert (
            sum(stream[-900:]) / 2
            <= dgim_estimate(buckets, 900)
            <= 2 * sum(stream[-900:])
        )
        expected.append(
            (batch_no, len(stream), packed(buckets), dgim_estimate(buckets, 900))
        )
    assert collect_sorted_tuples(streams.live_ones_count(spark, data_dir)) == expected


def test_live_long_windows_after_every_batch(spark, data_dir):
    batches = filter_batches_by_watermark(
        run_sql(data_dir, "FROM bit_readings"), "reading_id"
    )
    expected = [
        (
            batch_no,
            window,
            len(stream),
            packed([b for b in buckets if b[1] < window]),
            dgim_estimate(buckets, window),
        )
        for batch_no, stream, buckets in expected_batch_summaries(batches, 10**7)
        for window in streams.LONG_WINDOWS
    ]
    assert (
        collect_sorted_tuples(streams.live_long_window_ones(spark, data_dir))
        == expected
    )
