"""Banded bit-parallel edit distance, computed column by column (Hyyrö, 2003)."""

from collections.abc import Iterator

import numpy as np

_INITIAL_BAND_MARGIN = 128


def _iter_match_masks(
    longer: list[int], shorter: list[int], margin: int, width: int
) -> Iterator[int]:
    """For each symbol of ``shorter``, yield a bitmask of its matches in ``longer`` within the band."""
    symbol_masks: dict[int, tuple[int, int]] = {}
    for row in range(len(shorter) + width - margin - 1):
        band_start = row - width + 1
        if row < len(longer):
            offset, mask = symbol_masks.get(longer[row], (row, 0))
            if offset < band_start:
                offset, mask = band_start, mask >> (band_start - offset)
            symbol_masks[longer[row]] = (offset, mask | 1 << (row - offset))
        if band_start + margin >= 0:
            offset, mask = symbol_masks.get(
                shorter[band_start + margin], (band_start, 0)
            )
            yield (
                mask << (offset - band_start)
                if offset >= band_start
                else mask >> (band_start - offset)
            )


def banded_edit_distance(longer: list[int], shorter: list[int], margin: int) -> int:
    """Return the minimum edit cost within a band extending ``margin`` beyond the start and end diagonals.

    The result is exact whenever the true edit distance is at most the length difference plus
    ``2 * margin + 1``.

    Bit vectors follow Hyyrö's notation: ``vp`` and ``vn`` mark positive and negative vertical deltas,
    ``hp`` positive horizontal deltas, and ``d0`` zero diagonal deltas.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    end_diagonal_bit = 1 << (margin + distance)
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for match_mask in _iter_match_masks(longer, shorter, margin, width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & end_diagonal_bit:
            distance += 1
        hp = vn | band_mask ^ (d0 | vp)
        d0_shifted = d0 >> 1
        vp = (d0 & vp) | band_mask ^ (d0_shifted | hp)
        vn = d0_shifted & hp
    return distance


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band is widened progressively, so long, nearly identical sequences take linear time.
    """
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left.tolist(), right.tolist()), key=len)
    max_margin = (max_distance - len(longer) + len(shorter)) // 2
    margin = _INITIAL_BAND_MARGIN
    while margin < max_margin:
        if banded_edit_distance(longer, shorter, margin) <= max_distance:
            return True
        margin *= 8
    return (
        max_margin >= 0
        and banded_edit_distance(longer, shorter, max_margin) <= max_distance
    )
