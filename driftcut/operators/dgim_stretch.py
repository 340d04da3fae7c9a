"""DGIM computations for a single stream segment. This code runs on executors.

Merging works like a binary counter, so bucket sizes are determined by the number of 1-bits the
buckets cover. The only history-dependent state is the number of 1-bits dropped with expired buckets.
After ``d`` 1-bits are dropped, an oldest bucket of size ``s`` ends at the 1-bit of rank ``d + s``. It
doubles when the 1-bit of rank ``d + 4s - 1`` arrives, unless it has expired by then.
"""

import numpy as np

_INFINITE_POSITION = 2**62


def floor_power_of_two(values: np.ndarray) -> np.ndarray:
    return np.int64(1) << (np.frexp(values)[1] - 1)


class StreamSegment:
    """The rows of a stream in the position range (``start``, ``stop``].

    ``one_positions`` holds the positions of the segment's 1-bits and of earlier ones still within the
    horizon at ``start``. Its leading entries may be stored buckets, with sizes in ``stored_sizes``.

    The state passed between segments is the overhang: the number of 1-bits in the oldest bucket that
    lie beyond the horizon. One placeholder per possible overhang is prepended to the real entries.
    """

    def __init__(
        self,
        start: int,
        stop: int,
        one_positions: np.ndarray,
        stored_sizes: np.ndarray,
        horizon: int,
    ):
        self.start = start
        self.stop = stop
        self.horizon = horizon
        self.placeholders = 1 << (horizon.bit_length() - 1) if start else 1
        self.position = np.concatenate(
            [
                np.full(self.placeholders, start - horizon),
                one_positions,
                [_INFINITE_POSITION],
            ]
        )
        weights = np.ones(len(self.position) - 1, dtype=np.int64)
        weights[self.placeholders : self.placeholders + len(stored_sizes)] = (
            stored_sizes
        )
        self.count = weights.cumsum()

    def _entry_at(self, positions):
        """Return the index of the latest entry at or before each position."""
        return self.position.searchsorted(positions, "right") - 1

    def _next_drops(self) -> np.ndarray:
        """Map each candidate last-dropped entry to the next entry dropped, or to itself if none is by ``stop``."""
        last_expired = self._entry_at(self.stop - self.horizon)
        next_drops = np.arange(last_expired + 1)
        pending, size = next_drops[:-1].copy(), 1
        while len(pending):
            end_idx = self.count.searchsorted(self.count[pending] + size)
            merge_idx = self.count.searchsorted(self.count[pending] + 4 * size - 1)
            expires_before_merge = (
                self.position[merge_idx] - self.position[end_idx] >= self.horizon
            )
            is_dropped = (
                expires_before_merge
                & (end_idx >= self.placeholders)
                & (end_idx <= last_expired)
            )
            next_drops[pending[is_dropped]] = end_idx[is_dropped]
            pending = pending[~is_dropped & (end_idx <= last_expired)]
            size = 2 * size
        return next_drops

    def _ones_dropped(self, overhang: int, positions: np.ndarray) -> np.ndarray:
        next_drops = self._next_drops()
        drop_indices = [self.placeholders - 1 - overhang]
        while next_drops[drop_indices[-1]] != drop_indices[-1]:
            drop_indices.append(next_drops[drop_indices[-1]])
        latest_drop = (
            self.position[drop_indices].searchsorted(positions - self.horizon, "right")
            - 1
        )
        return self.count[drop_indices][latest_drop]

    def exit_overhangs(self) -> np.ndarray:
        """Return the overhang at ``stop`` for each possible overhang at ``start``."""
        drops = self._next_drops()
        while not np.array_equal(composed := drops[drops], drops):
            drops = composed
        overhangs = self.count[len(drops) - 1] - self.count[drops[: self.placeholders]]
        return overhangs[::-1]

    def exact_ones(self, positions: np.ndarray, window: int) -> np.ndarray:
        return (
            self.count[self._entry_at(positions)]
            - self.count[self._entry_at(positions - window)]
        )

    def buckets_at(
        self, overhang: int, positions: np.ndarray
    ) -> list[list[tuple[int, int]]]:
        """Return the buckets after each given position as (size, age) pairs, oldest first."""
        dropped_counts = self._ones_dropped(overhang, positions)
        covered_counts = self.count[self._entry_at(positions)] - dropped_counts
        summaries = []
        for position, dropped, covered in zip(
            positions, dropped_counts, covered_counts.tolist()
        ):
            levels = reversed(range((covered + 1).bit_length() - 1))
            sizes = [
                1 << level
                for level in levels
                for _ in range(1 + ((covered + 1) >> level & 1))
            ]
            end_positions = self.position[
                self.count.searchsorted(dropped + np.cumsum(sizes, dtype=np.int64))
            ]
            summaries.append(list(zip(sizes, (position - end_positions).tolist())))
        return summaries

    def estimate_errors(self, overhang: int, window: int) -> np.ndarray:
        """Return ``estimate_by_size`` minus the exact count after each row whose window contains a 1-bit."""
        positions = np.arange(self.start + 1, self.stop + 1)
        exact_counts = self.exact_ones(positions, window)
        positions = positions[exact_counts > 0]
        exact_counts = exact_counts[exact_counts > 0]
        dropped_counts = self._ones_dropped(overhang, positions)
        covered_counts = self.count[self._entry_at(positions)] - dropped_counts

        # The oldest bucket in the window is the bucket containing the window's oldest 1-bit.
        size = floor_power_of_two(exact_counts)
        size >>= exact_counts < size + (covered_counts + 1) % size
        ones_outside_window = (covered_counts - exact_counts) % size
        end_rank = (
            dropped_counts + covered_counts - exact_counts - ones_outside_window + size
        )
        age = positions - self.position[self.count.searchsorted(end_rank)]
        return ones_outside_window - np.where(age + size >= window, size // 2, 0)
