"""Sparse word-level suffix trees, each small enough to fit in the memory of one task.

Shuffling every suffix would multiply the corpus size by the repeat length. Instead, each window of that
length is represented by its minimizer: the suffix starting inside it with the lowest prefix hash (Grabowski
and Raniszewski, 2015). Identical windows select the same offset, so their suffixes share a prefix and fall
under the same node. Each suffix includes its preceding words, which are used to extend a repeat to the left.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from driftcut.llm.batches import Words, concat_ranges, window_hashes

_POSITION_BITS = np.uint64(32)
_NO_WORD = -1


class Suffixes(NamedTuple):
    """Sampled suffixes: source text index (``owner``), prefix hash, and positions in the flattened word array.

    A suffix starts at ``head`` and represents all windows between ``first`` and ``end``.
    """

    owner: np.ndarray
    prefix: np.ndarray
    head: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes, taking the leftmost on ties."""
    packed = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width = current_width + step
    return packed.astype(np.uint32).astype(np.int64)


def sample_suffixes(words: Words, window: int, prefix_words: int) -> Suffixes:
    """Sample suffixes so that every ``window`` of the texts contains the first ``prefix_words`` words of one."""
    prefix_hashes = window_hashes(words.hashes(), prefix_words)
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    heads = _sliding_argmin(prefix_hashes, window - prefix_words + 1)[starts]
    is_run_start = np.diff(heads, prepend=-1) != 0
    is_run_end = np.diff(heads, append=-1) != 0
    heads = heads[is_run_start]
    text_indices = np.searchsorted(words.bounds, heads, "right") - 1
    return Suffixes(
        text_indices,
        prefix_hashes[heads].view(np.int64),
        heads,
        starts[is_run_start],
        starts[is_run_end] + window,
    )


@dataclass(frozen=True)
class Tree:
    """An array-backed compacted trie: sorted ``leaves`` and the longest common prefix (LCP) lengths of adjacent ones.

    An internal node is a maximal run of leaves whose ``branch_depths`` (LCP lengths) are at least the node's depth.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "Tree":
        """Build a tree from the rows of ``paths``, which hold word ids padded with ``_NO_WORD``."""
        leaves = np.argsort(paths.view(f"V{paths.shape[1] * paths.itemsize}").ravel())
        sorted_paths = paths[leaves]
        matches = (sorted_paths[1:] == sorted_paths[:-1]) & (
            sorted_paths[1:] != _NO_WORD
        )
        return cls(leaves, np.logical_and.accumulate(matches, axis=1).sum(axis=1))

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each path's shallowest node at ``depth`` or deeper, which may be its own leaf."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.branch_depths < depth)
        return node_ids


def _gather_word_ids(words: Words, positions: np.ndarray) -> np.ndarray:
    in_bounds = (positions >= words.bounds[:-1, None]) & (
        positions < words.bounds[1:, None]
    )
    return np.where(in_bounds, words.ids.take(positions, mode="clip"), _NO_WORD)


def find_maximal_repeats(
    passages: Words, heads: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the span in each suffix's passage that is covered by repeats of ``window`` words.

    ``heads`` holds the offset of each suffix within its passage. Leaves under a node of depth d share
    d words. If they also share a node of depth ``window - d`` in the tree of reversed preceding words, they
    share a full window. Words are compared by value, not by hash. The span is empty if there is no repeat.
    """
    positions = (passages.bounds[:-1] + heads)[:, None]
    forward_tree = Tree.of(_gather_word_ids(passages, positions + np.arange(window)))
    backward_tree = Tree.of(
        _gather_word_ids(passages, positions - 1 - np.arange(heads.max() + 1))
    )
    starts = np.zeros_like(heads)
    ends = np.zeros_like(heads)
    for left_extension in range(heads.max() + 1):
        node_pair_ids = forward_tree.nodes(window - left_extension) * len(
            heads
        ) + backward_tree.nodes(left_extension)
        is_repeat = pd.Series(node_pair_ids).duplicated(keep=False).to_numpy()
        starts[is_repeat] = heads[is_repeat] - left_extension
        ends[is_repeat] = np.maximum(ends[is_repeat], starts[is_repeat] + window)
    return starts, ends
