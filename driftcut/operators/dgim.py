"""DGIM summaries of the last ``horizon`` rows of bit streams.

The result matches the sequential algorithm, in which for each row: all buckets age by one and expire
at age ``horizon``; a 1-bit creates a bucket of size 1; while three buckets share a size, the oldest
two are merged.

Streams are split into segments (the ``stretch`` column) so that no task has to process a whole stream.
Each segment first computes a transition table from every possible input state to its output state. A
parallel prefix scan composes these tables to get the actual state at each boundary, and the segments
are then processed independently. The segment length is at least ``horizon``, so a task needs memory
for that many positions; ``dgim_unbounded`` has no such requirement for any horizon.

``numbered_df`` is the output of ``number_rows`` and has a boolean column ``bit``.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from driftcut.defaults import HORIZON, WINDOW
from driftcut.functions.buckets import (
    BUCKETS_SCHEMA,
    estimate_by_half,
    estimate_by_size,
)
from driftcut.functions.times import interval_end, interval_number
from driftcut.operators.dgim_stretch import StreamSegment
from driftcut.operators.ordering import assign_chunks
from driftcut.operators.scan import prefix_scan
from driftcut.settings import CHUNK_ROWS
from driftcut.workspace import materialize_with_metrics


def validate_window(window: int, horizon: int) -> None:
    if not 1 <= window <= horizon:
        raise ValueError(f"need 1 <= window <= horizon, got {window} and {horizon}")


def summarize(
    numbered_df: DataFrame,
    horizon: int = HORIZON,
    keys: Sequence[str] = (),
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Return each stream's final ``buckets`` and its input row count, ``rows_added``.

    ``initial_state_df`` holds ``buckets`` to resume from, with at most one valid summary per stream.
    Its streams appear in the result even if they have no new rows. ``one_ages`` lists the ages of the
    new 1-bits within the horizon, for comparing estimates with exact counts.
    """
    validate_window(horizon, horizon)
    last_segments_df = _build_segments(
        numbered_df, horizon, keys, initial_state_df
    ).where("stop = stream_rows")
    buckets = _apply_per_segment(
        lambda segment, overhang, stop: segment.buckets_at(overhang, stop)[0],
        BUCKETS_SCHEMA,
        horizon,
        "overhang",
        "array(stop)",
    )
    recent_ones_sql = f"filter(ones, p -> p > greatest(0, stop - {horizon}))"
    return last_segments_df.select(
        *keys,
        expr("stream_rows AS rows_added"),
        buckets.alias("buckets"),
        expr(f"transform({recent_ones_sql}, p -> stop - p) AS one_ages"),
    )


def window_estimates(
    numbered_df: DataFrame,
    windows: Sequence[int],
    horizon: int = HORIZON,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return both DGIM estimates and the exact 1-bit count for each stream and window length."""
    for window in windows:
        validate_window(window, horizon)
    return (
        summarize(numbered_df, horizon, keys)
        .withColumn("window_rows", explode(lit(list(windows))))
        .select(
            *keys,
            "window_rows",
            estimate_by_size("buckets", "window_rows").alias("estimate_by_size"),
            estimate_by_half("buckets", "window_rows", "rows_added").alias(
                "estimate_by_half"
            ),
            expr("bigint(size(filter(one_ages, a -> a < window_rows))) AS exact_ones"),
        )
    )


def history(
    numbered_df: DataFrame,
    interval_seconds: int,
    horizon: int = HORIZON,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the summary at the end of each non-empty epoch-aligned interval.

    Rows must be ordered by ``ts`` first. The result has the key columns, ``snapshot_ts``,
    ``rows_seen``, ``exact_ones`` (the exact count within the horizon) and ``buckets``.
    """
    validate_window(horizon, horizon)
    segment_rows = _rows_per_segment(numbered_df, horizon)
    snapshot_positions_df = (
        numbered_df.groupBy(
            *keys, interval_number("ts", interval_seconds).alias("period")
        )
        .agg(expr("max(position) AS position"))
        .groupBy(*keys, expr(f"(position - 1) div {segment_rows} AS stretch"))
        .agg(expr("collect_list(struct(period, position)) AS marks"))
    )

    def compute_snapshots(segment: StreamSegment, overhang: int, positions) -> list:
        exact_counts = segment.exact_ones(positions, horizon).tolist()
        return list(zip(exact_counts, segment.buckets_at(overhang, positions)))

    result_type = f"array<struct<exact_ones: bigint, buckets: {BUCKETS_SCHEMA}>>"
    snapshots = _apply_per_segment(
        compute_snapshots, result_type, horizon, "overhang", "marks.position"
    )
    return (
        _build_segments(numbered_df, horizon, keys)
        .join(snapshot_positions_df, [*keys, "stretch"])
        .select(*keys, "marks", snapshots.alias("snapshots"))
        .selectExpr(*keys, "inline(arrays_zip(marks, snapshots)) AS (mark, snapshot)")
        .select(
            *keys,
            interval_end("mark.period", interval_seconds).alias("snapshot_ts"),
            expr("mark.position AS rows_seen"),
            "snapshot.*",
        )
    )


def estimate_errors(
    numbered_df: DataFrame,
    window: int = WINDOW,
    horizon: int = HORIZON,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the error of ``estimate_by_size`` per stream, measured against the exact count after every row."""
    validate_window(window, horizon)

    def aggregate_errors(segment: StreamSegment, overhang: int) -> tuple[int, int, int]:
        errors = segment.estimate_errors(overhang, window)
        return errors.sum(), abs(errors).sum(), abs(errors).max(initial=0)

    result_type = "struct<signed: bigint, absolute: bigint, worst: bigint>"
    return (
        _build_segments(numbered_df, horizon, keys)
        .withColumn(
            "errors",
            _apply_per_segment(aggregate_errors, result_type, horizon, "overhang"),
        )
        .groupBy(*keys)
        .agg(
            expr("max(stop) AS rows_seen"),
            expr("sum(errors.signed) AS error_sum"),
            expr("sum(errors.absolute) AS abs_error_sum"),
            expr("max(errors.worst) AS max_abs_error"),
        )
    )


def _rows_per_segment(numbered_df: DataFrame, horizon: int) -> int:
    return max(CHUNK_ROWS.get(numbered_df.sparkSession), horizon)


def _build_segments(
    numbered_df: DataFrame,
    horizon: int,
    keys: Sequence[str],
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per segment, with its ``StreamSegment`` arguments and initial ``overhang``."""
    segment_rows = _rows_per_segment(numbered_df, horizon)

    # 0-bits only affect the positions of 1-bits. Keep each segment's first row so no segment is lost.
    entries_df = assign_chunks(
        numbered_df.where(f"bit OR (position - 1) % {segment_rows} = 0"),
        segment_rows,
        horizon,
    ).selectExpr(
        *keys,
        "stretch",
        "if(bit, position, NULL) AS one",
        "position + age AS stream_rows",
        f"CAST(NULL AS {BUCKETS_SCHEMA}) AS buckets",
    )
    if initial_state_df is not None:
        state_entries_df = initial_state_df.selectExpr(
            *keys, "0L AS stretch", "0L AS stream_rows", "buckets"
        )
        entries_df = entries_df.unionByName(state_entries_df, allowMissingColumns=True)

    segments_df, metrics = materialize_with_metrics(
        entries_df.groupBy(*keys, "stretch")
        .agg(
            expr("sort_array(collect_list(one)) AS ones"),
            expr("max(stream_rows) AS stream_rows"),
            expr("flatten(collect_list(buckets)) AS stored"),
        )
        .selectExpr(
            *keys,
            "stretch",
            "stream_rows",
            f"stretch * {segment_rows} AS start",
            f"least((stretch + 1) * {segment_rows}, stream_rows) AS stop",
            "concat(transform(stored, b -> -b.age), ones) AS ones",
            "stored.bucket_size AS stored_sizes",
        ),
        last="max(stretch)",
    )
    if not metrics["last"]:
        return segments_df.withColumn("overhang", lit(0))

    exit_overhangs = _apply_per_segment(
        StreamSegment.exit_overhangs, "array<int>", horizon
    )
    transitions_df = segments_df.where("stop < stream_rows").select(
        *keys, expr("stretch AS step"), exit_overhangs.alias("value")
    )
    initial_overhangs_df = prefix_scan(
        transitions_df,
        lambda left, right: f"transform({left}, h -> get({right}, h))",
        metrics["last"],
        keys,
    ).selectExpr(*keys, "step + 1 AS stretch", "through[0] AS overhang")
    return segments_df.join(initial_overhangs_df, [*keys, "stretch"], "left").fillna(
        0, "overhang"
    )


def _apply_per_segment(
    func: Callable, result_type: str, horizon: int, *arg_exprs: str
) -> Column:
    """Return a column that calls ``func`` with each segment and the values of ``arg_exprs``.

    Array values are passed as NumPy arrays.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def to_list(column: pa.Array) -> list:
        if not pa.types.is_nested(column.type):
            return column.to_pylist()
        flat_values = column.values.to_numpy()
        offsets = column.offsets.to_pylist()
        return [flat_values[begin:end] for begin, end in zip(offsets, offsets[1:])]

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(to_list, columns))
        return pa.array(
            [func(StreamSegment(*row[:4], horizon), *row[4:]) for row in rows],
            arrow_type,
        )

    columns = ["start", "stop", "ones", "stored_sizes", *map(expr, arg_exprs)]
    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in filters.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*columns)
