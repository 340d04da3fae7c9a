"""Row numbering for large ordered streams, without moving a whole stream to a single partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, expr, lag

from driftcut.operators.skew import split_hot_keys
from driftcut.settings import CHUNK_ROWS
from driftcut.workspace import materialize_with_metrics

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``position`` (the oldest row is 1) and ``age`` (the newest is 0) within each stream.

    A stream is the set of rows with the same ``keys``, which must not be null; without keys it is the
    whole table. ``order_by`` should uniquely identify each row of a stream. Every row is shuffled once:
    small streams are hash-partitioned by key and large ones are range-partitioned. List sort columns
    that are not needed downstream in ``drop`` to exclude them from the checkpoint large streams require.
    """
    if not keys:
        return number_and_count(df, order_by, drop)[0]
    small_df, hot_df = split_hot_keys(df, keys)
    numbered_df = _number_small_streams(small_df, order_by, keys).drop(*drop)
    if hot_df is None:
        return numbered_df
    return numbered_df.unionByName(_number_hot_streams(hot_df, order_by, keys, drop))


def number_and_count(
    df: DataFrame, order_by: Sequence[str], drop: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Number the whole table as a single stream and return it with its row count."""
    indexed_df, metrics = _range_sort_and_count(df, order_by, drop)
    partition_sizes = (
        dict(indexed_df.groupBy("_piece").count().collect())
        if metrics["last"]
        else {0: metrics["size"]}
    )
    return _number_partitioned_rows(indexed_df, partition_sizes)


def renumber_rows(filtered_df: DataFrame) -> tuple[DataFrame, int]:
    """Renumber and count a filtered subset of a table numbered as a single stream, without shuffling its rows."""
    indexed_df = _with_partition_positions(filtered_df.drop("position", "age"))
    return _number_partitioned_rows(
        indexed_df, dict(indexed_df.groupBy("_piece").count().collect())
    )


def _with_partition_positions(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.selectExpr(
        "*", "spark_partition_id() AS _piece", f"{_ROW_IN_PARTITION} AS _row"
    )


def _number_partitioned_rows(
    indexed_df: DataFrame, partition_sizes: dict[int, int]
) -> tuple[DataFrame, int]:
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    position_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_piece] + _row + 1"
    )
    numbered_df = indexed_df.selectExpr("*", f"{position_sql} AS position").drop(
        "_piece", "_row"
    )
    return numbered_df.selectExpr("*", f"{offsets[-1]}L - position AS age"), offsets[-1]


def _range_sort_and_count(
    df: DataFrame, order_by: Sequence[str], drop: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Range-partition and sort the rows, then index them within each partition.

    Range boundaries are sampled, so the result is checkpointed before anything depends on it.
    """
    sorted_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).drop(*drop)
    )
    return materialize_with_metrics(
        _with_partition_positions(sorted_df), last="max(_piece)", size="count(1)"
    )


def _number_small_streams(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_sql})) AS position",
        f"count(1) OVER ({window_sql} {_UNBOUNDED_FRAME}) - row_number() OVER ({window_sql}) AS age",
    )


def _number_hot_streams(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of hot keys. The broadcast table has at most one row per partition plus one per hot key."""
    indexed_df, _ = _range_sort_and_count(df, [*keys, *order_by], drop)
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY _piece"
    offsets_df = (
        indexed_df.groupBy(*keys, "_piece")
        .agg(expr("min(_row) AS _first"), expr("count(1) AS _size"))
        .selectExpr(
            *keys,
            "_piece",
            f"sum(_size) OVER ({window_sql}) - _size - _first + 1 AS _offset",
            f"sum(_size) OVER ({window_sql} {_UNBOUNDED_FRAME}) AS _total",
        )
    )
    return (
        indexed_df.join(broadcast(offsets_df), [*keys, "_piece"])
        .selectExpr("*", "_row + _offset AS position", "_total - _row - _offset AS age")
        .drop("_piece", "_row", "_offset", "_total")
    )


def assign_chunks(
    numbered_df: DataFrame, chunk_rows: int, overlap: int | str
) -> DataFrame:
    """Split each stream into chunks of ``chunk_rows`` rows and add the zero-based chunk index as ``stretch``.

    The last ``overlap`` rows of a chunk are duplicated into the next chunk, if there is one. When
    ``overlap`` is a SQL expression, each row is copied to every chunk within that many rows after it.
    """
    first_chunk = f"(position - 1) div {chunk_rows}"
    last_chunk = f"(position - 1 + least(age, {overlap})) div {chunk_rows}"
    return numbered_df.withColumn(
        "stretch", expr(f"explode(sequence({first_chunk}, {last_chunk}))")
    )


def apply_bounded_window(
    numbered_df: DataFrame,
    lookback: int,
    func: Callable[[DataFrame, WindowSpec], DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply window functions chunk by chunk. They must look back at most ``lookback`` rows."""
    chunk_rows = max(CHUNK_ROWS.get(numbered_df.sparkSession), lookback)
    window_spec = Window.partitionBy(*keys, "stretch").orderBy("position")
    result_df = func(assign_chunks(numbered_df, chunk_rows, lookback), window_spec)
    return result_df.filter(f"stretch = (position - 1) div {chunk_rows}").drop(
        "stretch"
    )


def with_previous_value(
    df: DataFrame, value_col: str, order_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the ``value_col`` of the preceding row in the same stream, or null for the first row."""

    def add_lag(subset_df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return subset_df.withColumn("previous", lag(value_col).over(window_spec))

    small_df, hot_df = split_hot_keys(df, keys)
    result_df = add_lag(small_df, Window.partitionBy(*keys).orderBy(*order_by))
    if hot_df is None:
        return result_df
    numbered_df = _number_hot_streams(hot_df, order_by, keys)
    return result_df.unionByName(
        apply_bounded_window(numbered_df, 1, add_lag, keys).drop("position", "age")
    )
