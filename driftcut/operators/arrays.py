"""NumPy helpers for use inside tasks, and moving their arrays in and out of DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SUM_FAN_IN = 64


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists, as one row each."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def uniform_by_id(
    ids: np.ndarray, count: int, seed: int | tuple[int, ...]
) -> np.ndarray:
    """A row of ``count`` numbers in [0, 1) per id, fixed by the id and the seed (SplitMix64)."""
    salts = np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)
    bits = ids.astype(np.uint64)[:, None] * 0x9E3779B97F4A7C15 + salts
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits ^ bits >> 31) >> 11) / 2.0**53


def prepare_grouping(rows: np.ndarray, groups: np.ndarray, group_count: int) -> tuple:
    """Prepare ``sum_groups`` for adding each of ``rows`` to the matching one of ``groups``.

    Groups of equal size are laid side by side, so that each size takes one dense sum.
    """
    sizes = np.bincount(groups, minlength=group_count)
    by_size = sizes.argsort(kind="stable")
    members = rows[groups.argsort(kind="stable")].astype(np.int32)
    starts = (sizes.cumsum() - sizes)[by_size]
    distinct, firsts = np.unique(sizes[by_size], return_index=True)
    runs = zip(distinct, np.split(starts, firsts[1:]))
    tables = [members[run + np.arange(size)[:, None]] for size, run in runs]
    return tables, by_size.argsort().astype(np.int32)


def sum_groups(matrix: np.ndarray, prepared: tuple) -> np.ndarray:
    """One row per group: the sum of its rows of ``matrix``."""
    tables, places = prepared
    matrix = np.ascontiguousarray(matrix)
    # Long sums would lose too many digits in single precision.
    wide = float if matrix.dtype.kind == "f" else matrix.dtype
    sums = [
        matrix.take(t, axis=0).sum(axis=0, dtype=wide if len(t) > 64 else matrix.dtype)
        for t in tables
    ]
    return np.concatenate([matrix[:0], *sums], dtype=matrix.dtype).take(places, axis=0)


def sum_partials(partials: DataFrame, parts: int) -> np.ndarray:
    """Add up the float64 arrays in the binary column ``partial``, one per ``part`` below ``parts``.

    They are summed as a tree, in a fixed order, so the result is the same to the last bit in every
    run and no process holds more than ``SUM_FAN_IN`` of them.
    """

    def total(table: pa.Table) -> np.ndarray:
        arrays = [
            np.frombuffer(data) for data in table.sort_by("part")["partial"].to_pylist()
        ]
        return np.sum(arrays, axis=0)

    def subtotal(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table({"part": [key[0].as_py()], "partial": [total(table).tobytes()]})

    while parts > SUM_FAN_IN:
        groups = partials.groupBy(expr(f"part div {SUM_FAN_IN}"))
        partials = groups.applyInArrow(subtotal, "part bigint, partial binary")
        parts = -(-parts // SUM_FAN_IN)
    return total(partials.toArrow())
