"""Arrow and NumPy helpers for executor-side functions."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2**21

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_rows`` without splitting a key across batches.

    The input must be sorted by the numeric ``key`` column.
    """
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(part.num_rows for part in pending) > target_rows:
            combined = pa.concat_batches(pending)
            keys = combined[key].to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            pending = [combined.slice(last_key_start)]
            if last_key_start:
                yield combined.slice(0, last_key_start)
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row of the unsigned integer columns. The hash depends on column order."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = hashes * _GOLDEN_GAMMA + column
    return mix64(hashes)


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive symbols."""
    n_windows = max(len(symbols) - length + 1, 0)
    return hash_rows(symbols[offset : offset + n_windows] for offset in range(length))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts, tokenized on ASCII whitespace.

    The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike dictionary ids, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]
