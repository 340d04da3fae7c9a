"""Cheap lower bounds on edit distance, used to select candidate pairs within a block for alignment.

A text's profile is its length and a parity bitmap in which each occurrence-labelled shingle flips one bit.
A substitution flips at most two bits. An insertion or deletion flips one and changes the length by one.
Half the sum of the Hamming distance and the length difference is therefore a lower bound on edit distance.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from driftcut.llm.batches import rebatch_by_key
from driftcut.operators.arrays import to_matrix

PROFILE_SCHEMA = "profile struct<length: int, parity: array<bigint>>"

_BITS_PER_SHINGLE = 4
_BATCH_ROWS = 4096


def build_profiles(shingle_arrays: list[np.ndarray]) -> pa.StructArray:
    """Build a profile from each text's occurrence-labelled shingles. Bitmap sizes are powers of two."""

    def build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
        num_bits = max(1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length(), 64)
        return np.packbits(
            np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits) & 1
        ).view(np.int64)

    fields = [
        pa.array(map(len, shingle_arrays), pa.int32()),
        pa.array(map(build_parity_bitmap, shingle_arrays)),
    ]
    return pa.StructArray.from_arrays(fields, ["length", "parity"])


def _fold_bitmaps(bitmaps: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold each bitmap row down to ``num_words`` 64-bit words. Smaller bitmaps are returned unchanged."""
    if bitmaps.shape[1] <= num_words:
        return bitmaps
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, num_words), axis=1)


class EditDistanceBounds:
    """The profiles of one block, grouped by bitmap size for vectorized one-to-all comparison."""

    def __init__(self, block: pa.StructArray):
        lengths, parity = block.flatten()
        self._lengths = lengths.to_numpy()
        self._offsets = parity.offsets.to_numpy()
        self._words = parity.values.to_numpy().view(np.uint64)
        sizes = np.diff(self._offsets)
        rows_by_size = {
            size: np.flatnonzero(sizes == size) for size in set(sizes.tolist())
        }
        self._by_size = [
            (rows, self._words[self._offsets[rows, None] + np.arange(n)])
            for n, rows in rows_by_size.items()
        ]

    def least_shares(self, row: int) -> np.ndarray:
        """Return a lower bound on the edit distance from ``row`` to each text, normalized by the longer length."""
        query = self._words[None, self._offsets[row] : self._offsets[row + 1]]
        length_diffs = abs(self._lengths - self._lengths[row])
        bit_diffs = np.empty(len(self._lengths))
        for rows, bitmaps in self._by_size:
            bit_diffs[rows] = np.bitwise_count(
                _fold_bitmaps(bitmaps, query.size)
                ^ _fold_bitmaps(query, bitmaps.shape[1])
            ).sum(axis=1)
        return (np.maximum(bit_diffs, length_diffs) + length_diffs) / (
            2 * np.maximum(self._lengths, self._lengths[row])
        )


def spanning_forest(
    block: pa.RecordBatch, max_share: float
) -> Iterator[tuple[int, int]]:
    """Yield minimum spanning forest edges (Prim's algorithm) whose distance bound is at most ``max_share``."""
    bounds = EditDistanceBounds(block["profile"])
    current = 0
    unvisited = np.ones(len(block), bool)
    costs = np.full(len(block), np.inf)
    parents = np.zeros(len(block), np.intp)
    for _ in range(len(block) - 1):
        unvisited[current], costs[current] = False, np.inf
        distances = bounds.least_shares(current)
        is_closer = unvisited & (distances < costs)
        costs[is_closer], parents[is_closer] = distances[is_closer], current
        current = costs.argmin()
        if costs[current] <= max_share:
            yield parents[current], current


def crossing_pairs(
    block: pa.RecordBatch, max_share: float
) -> Iterator[tuple[int, int]]:
    """Pair each ``probe`` row with the non-probe rows of another ``class`` that may be within ``max_share``.

    To avoid duplicates, a pair is emitted only for the lowest of the ``buckets`` that its two texts share.
    """
    bounds = EditDistanceBounds(block["profile"])
    classes = block["class"].to_numpy()
    buckets = to_matrix(block["buckets"])
    is_probe = block["probe"].to_numpy(zero_copy_only=False)
    is_lower_bucket = buckets < block["bucket"][0].as_py()
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            (bounds.least_shares(probe) <= max_share)
            & ~is_probe
            & (classes != classes[probe])
        )
        shares_lower_bucket = (
            (buckets[candidates] == buckets[probe]) & is_lower_bucket[probe]
        ).any(axis=1)
        yield from (
            (probe, candidate) for candidate in candidates[~shares_lower_bucket]
        )


def pairs_by_block(
    batches: Iterable[pa.RecordBatch], choose: Callable, max_share: float
) -> Iterator[pa.RecordBatch]:
    """Apply ``choose`` to each block and yield the selected ``vertex_id`` pairs as ``src`` and ``dst``.

    Input rows must be sorted by ``block``. The larger id of each pair is ``dst``.
    """
    for batch in rebatch_by_key(batches, "block", _BATCH_ROWS):
        _, starts, sizes = np.unique(
            batch["block"].to_numpy(), return_index=True, return_counts=True
        )
        row_pairs = [
            start
            + np.fromiter(choose(batch.slice(start, size), max_share), (np.intp, 2))
            for start, size in zip(starts, sizes)
        ]
        src, dst = np.sort(batch["vertex_id"].to_numpy()[np.concatenate(row_pairs)]).T
        yield pa.record_batch({"src": src, "dst": dst})
