"""Order MinHash sketches of word shingles (Marçais et al., 2019)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from driftcut.llm.alignment import is_within_edit_distance
from driftcut.llm.batches import Words, hash_rows, mix64, slice_batches, window_hashes
from driftcut.llm.edit_bounds import build_profiles

SKETCH_SCHEMA = "content binary, buckets array<bigint>"
SHINGLE_SCHEMA = "shingle bigint, needed bigint"

_MAX_CELLS = 2**20
_ROUNDING_TOLERANCE = 1e-9


def _hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index (the number of identical shingles before it)."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_indices = np.empty_like(shingles)
    occurrence_indices[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return hash_rows([occurrence_indices, shingles])


def _bottom_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of each row's ``k`` smallest values. Overwrites those values in place."""
    rows = np.arange(len(values))
    indices = np.empty((len(values), k), np.intp)
    for rank in range(k):
        indices[:, rank] = min_indices = values.argmin(axis=1)
        values[rows, min_indices] = np.iinfo(values.dtype).max
    return np.sort(indices)


@dataclass(frozen=True)
class OrderMinHash:
    """Detects near duplicates: texts whose shingle sequences have an edit similarity of at least ``similarity``.

    Edit similarity is ``1 - edit_distance / longer_length``. Words are lowercased, and a text with fewer
    than ``shingle_words`` words forms a single shingle. Each of the ``hashes`` hash functions selects the
    ``picks`` lowest occurrence-labelled shingles, which are hashed in text order into a bucket id. With the
    defaults, the false negative rate for two long texts right at the threshold is about 1 in 7,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 4
    hashes: int = 40

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.picks, self.hashes) < 1
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def edit_share(self) -> float:
        return 1 - self.similarity + _ROUNDING_TOLERANCE

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Words.of(pc.utf8_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, self.shingle_words)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= self.shingle_words:
                yield shingle_hashes[start : end - self.shingle_words + 1]
            else:
                yield np.array(
                    [xxh3_64_intdigest(word_hashes[start:end].tobytes())], np.uint64
                )

    def _buckets(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        k = min(self.picks, len(shingles))
        chunk_size = max(_MAX_CELLS // len(shingles), 1)
        bottom_k = [
            _bottom_k_indices(multipliers[i : i + chunk_size, None] * shingles, k)
            for i in range(0, self.hashes, chunk_size)
        ]
        return hash_rows([multipliers, *shingles[np.concatenate(bottom_k)].T]).view(
            np.int64
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the ``SKETCH_SCHEMA`` columns. Exact duplicates have the same ``content`` hash."""
        multipliers = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        for batch in slice_batches(batches):
            shingle_arrays = [
                _hash_shingle_occurrences(shingles)
                for shingles in self.shingles(batch["text"])
            ]
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | {
                    "content": [
                        xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_arrays
                    ],
                    "buckets": [
                        self._buckets(shingles, multipliers)
                        for shingles in shingle_arrays
                    ],
                }
            )

    def profile(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``profile`` column, which is about a tenth the size of ``text``."""
        for batch in slice_batches(batches):
            shingle_arrays = [
                _hash_shingle_occurrences(shingles)
                for shingles in self.shingles(batch["text"])
            ]
            yield batch.append_column("profile", build_profiles(shingle_arrays))

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each ``text`` into one row per occurrence-labelled ``shingle``.

        ``needed`` is the minimum number of these shingles that any near duplicate must share.
        """
        for batch in slice_batches(batches):
            shingle_arrays = [
                _hash_shingle_occurrences(shingles)
                for shingles in self.shingles(batch["text"])
            ]
            lengths = np.fromiter(map(len, shingle_arrays), np.int64)
            min_overlap = lengths - (self.edit_share * lengths).astype(np.int64)
            row_indices = np.repeat(np.arange(len(shingle_arrays)), lengths)
            yield pa.record_batch(
                {
                    name: batch[name].take(row_indices)
                    for name in batch.column_names
                    if name != "text"
                }
                | {
                    "shingle": np.concatenate(shingle_arrays).view(np.int64),
                    "needed": min_overlap[row_indices],
                }
            )

    def _align(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_length = max(len(left), len(right))
        shared = np.intersect1d(
            _hash_shingle_occurrences(left),
            _hash_shingle_occurrences(right),
            assume_unique=True,
        )
        max_edits = int(self.edit_share * max_length)
        return max_length - len(shared) <= max_edits and is_within_edit_distance(
            left, right, max_edits
        )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``src`` and ``dst`` for rows whose ``src_text`` and ``dst_text`` meet the similarity threshold."""
        for batch in slice_batches(batches, "src_text"):
            is_similar = map(
                self._align,
                self.shingles(batch["src_text"]),
                self.shingles(batch["dst_text"]),
            )
            yield batch.select(["src", "dst"]).filter(list(is_similar))
