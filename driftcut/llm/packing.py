"""Histogram-based packing of document pieces into training sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from driftcut.llm.patterns import PackingPattern, plan_patterns
from driftcut.llm.tokens import SEQUENCE_TOKENS
from driftcut.workspace import store

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "taken", "size", "times", "first_sequence", "first_offset")
)


def _build_slots(
    spark: SparkSession, patterns: list[PackingPattern], capacity: int
) -> DataFrame:
    """Build a lookup table with one row per run of equal-length pieces in each pattern.

    A row covers the next ``size`` pieces of its ``length``, after the first ``taken``.
    The capacity bounds the number of patterns, so the table is always small enough to broadcast.
    """
    rows = []
    assigned = [0] * (capacity + 1)
    num_sequences = 0
    for runs, repeats in patterns:
        offset = 0
        for length, count in runs:
            rows.append(
                dict(
                    zip(
                        _SLOT_SCHEMA.names,
                        (
                            length,
                            assigned[length],
                            count * repeats,
                            count,
                            num_sequences,
                            offset,
                        ),
                    )
                )
            )
            assigned[length] += count * repeats
            offset += count * length
        num_sequences += repeats
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SLOT_SCHEMA))


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and 1-based ``position`` within that length.

    To avoid skew, the n pieces of each length are salted into sqrt(n) groups, so no window partition
    has more than about sqrt(n) rows, either when ranking within a group or when summing the group sizes.
    """
    salt_counts = ", ".join(map(str, np.ceil(np.sqrt(histogram)).astype(int)))
    salt = expr(
        f"pmod(xxhash64(doc_id, piece), array({salt_counts})[int(length)]) AS lot"
    )
    salted_pieces = pieces.select(
        "doc_id", "piece", "length", salt, struct("*").alias("row")
    )
    rank_offsets = (
        salted_pieces.groupBy("length", "lot")
        .count()
        .selectExpr(
            "length",
            "lot",
            "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS earlier",
        )
    )
    return salted_pieces.join(
        rank_offsets.hint("shuffle_hash"), ["length", "lot"]
    ).selectExpr(
        "row",
        "length",
        "earlier + row_number() OVER (PARTITION BY length, lot ORDER BY doc_id, piece) AS position",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, depth: int = 3
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Only the length
    histogram is collected to the driver. Patterns of up to ``depth`` pieces are fitted to it by non-negative
    least squares, and each piece is assigned a slot by its rank among pieces of the same length. There are
    about ``capacity ** 2 / 12`` three-piece patterns, so use a depth of 2 for very long sequences.

    Pieces of equal length are ranked using only ``doc_id`` and ``piece``, so packing is deterministic.
    Duplicate rows and rows with null ids each get their own slot. Other columns are preserved, except that
    ``sequence_id`` and ``offset`` are overwritten. Empty input produces empty output.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = _compute_length_histogram(pieces, capacity)
    slots = _build_slots(pieces.sparkSession, plan_patterns(histogram, depth), capacity)
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .filter("position > taken AND position <= taken + size")
        .selectExpr(
            "row.*",
            "first_sequence + (position - taken - 1) div times AS sequence_id",
            "first_offset + (position - taken - 1) % times * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``doc_ids``, their ``offsets`` and the concatenated token ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
