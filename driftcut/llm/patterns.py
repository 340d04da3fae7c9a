"""Sequence packing patterns computed from a length histogram (based on Krell et al., 2021).

The cost depends only on the sequence capacity, not on the number of documents.
``histogram[n]`` is the number of pieces of length ``n``, so the capacity is its last index.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_ROUNDS = 12
_STEPS_PER_ROUND = 120


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``runs`` given as ``(piece length, piece count)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_exact_patterns(histogram: np.ndarray, depth: int = 3) -> np.ndarray:
    """Enumerate all combinations of up to ``depth`` lengths from the histogram that fill a sequence exactly.

    Each row holds three lengths in descending order, padded with 0. Rows are sorted by the first length.
    """
    capacity = len(histogram) - 1
    is_available = np.concatenate([[True], histogram[1:] > 0])
    blocks = [np.zeros((0, 3), np.int32)]
    for longest in np.flatnonzero(histogram):
        remaining = capacity - longest
        middle = np.arange(
            (remaining + 1) // 2 if depth == 3 else remaining,
            min(longest, remaining) + 1,
        )
        middle = middle[is_available[middle] & is_available[remaining - middle]]
        blocks.append(
            np.column_stack(
                [np.full_like(middle, longest), middle, remaining - middle]
            ).astype(np.int32)
        )
    return np.concatenate(blocks)


def _compute_demand(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    """Return the histogram of piece lengths that the patterns require at the given repeat counts."""
    return sum(np.bincount(lengths, repeats, size) for lengths in patterns.T)


def _sum_per_pattern(patterns: np.ndarray, values_by_length: np.ndarray) -> np.ndarray:
    return sum(values_by_length.take(lengths) for lengths in patterns.T)


def _run_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with per-pattern step sizes that prevent overshooting."""
    size = len(histogram)
    step_sizes = 1 / _sum_per_pattern(
        patterns, weights * _compute_demand(patterns, np.ones(len(patterns)), size)
    )
    lookahead = repeats
    for iteration in range(_STEPS_PER_ROUND):
        neg_gradient = _sum_per_pattern(
            patterns, weights * (histogram - _compute_demand(patterns, lookahead, size))
        )
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * neg_gradient, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts by non-negative least squares so that their demand approximates the histogram.

    Residuals are measured in tokens, since short leftover pieces fit anywhere. This is an active-set
    method: each round groups patterns by their longest length, activates the inactive pattern with
    the steepest gradient in each group, and solves for the active patterns.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    weights = np.linspace(0, 1, len(histogram)) ** 2
    group_starts = np.flatnonzero(np.diff(patterns[:, 0], prepend=-1))
    # Random scaling stops all groups from selecting the same few complementary lengths in a round.
    jitter = np.random.default_rng(0).random(len(patterns))
    for _ in range(_ROUNDS):
        active = np.flatnonzero(repeats)
        residuals = weights * (
            histogram
            - _compute_demand(patterns[active], repeats[active], len(histogram))
        )
        scores = _sum_per_pattern(patterns, residuals) * jitter
        scores[active] = -np.inf
        active = np.union1d(
            active,
            group_starts
            + [group.argmax() for group in np.split(scores, group_starts[1:])],
        )
        repeats[active] = _run_gradient_descent(
            patterns[active], repeats[active], histogram, weights
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Round repeat counts to integers and return the patterns with a histogram of the leftover pieces.

    Counts are rounded down first, then up where the fraction exceeds 0.5, limited by the available pieces.
    """
    remaining = histogram.tolist()
    pattern_counts = Counter()
    fractions = repeats % 1
    floor_indices = np.flatnonzero(repeats >= 1)
    round_up_indices = np.flatnonzero(fractions > 0.5)
    requests = [(index, int(repeats[index])) for index in floor_indices[::-1]]
    requests += [
        (index, 1)
        for index in round_up_indices[
            np.argsort(-fractions[round_up_indices], kind="stable")
        ]
    ]
    for index, requested in requests:
        runs = tuple(
            Counter(length for length in patterns[index].tolist() if length).items()
        )
        allocated = min(
            requested, *(remaining[length] // n_pieces for length, n_pieces in runs)
        )
        pattern_counts[runs] += allocated
        for length, n_pieces in runs:
            remaining[length] -= allocated * n_pieces
    return [
        PackingPattern(runs, count) for runs, count in pattern_counts.items() if count
    ], remaining


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, updating all sequences with the same pattern in one step."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingPattern((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, pattern = bins.pop(bisect_left(bins, (length,)))
            n_pieces = min(free_space // length, remaining)
            n_sequences = min(pattern.repeats, remaining // n_pieces)
            insort(
                bins,
                (
                    free_space - n_pieces * length,
                    PackingPattern((*pattern.runs, (length, n_pieces)), n_sequences),
                ),
            )
            if n_sequences < pattern.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.runs, pattern.repeats - n_sequences),
                    ),
                )
            remaining -= n_sequences * n_pieces
    return [pattern for _, pattern in bins if pattern.runs]


def plan_patterns(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return packing patterns that cover the histogram exactly.

    Uses the rounded least-squares fit first, then best-fit decreasing for the leftover pieces.
    """
    if depth not in (2, 3):
        raise ValueError("patterns hold up to two or up to three pieces")
    candidates = enumerate_exact_patterns(histogram, depth)
    fitted, remaining = round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    return fitted + best_fit_decreasing(remaining)
