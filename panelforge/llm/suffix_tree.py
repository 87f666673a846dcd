"""Per-task operations on a word-level suffix tree: prefix partitioning and subtree construction.

Each word is a 64-bit symbol, and ``END_SYMBOL`` delimits each document on both sides. A suffix is
encoded as a label of its preceding word, its first ``depth`` words and the following word. That is
enough to find the nodes at that depth and the boundaries of their repeats.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelforge.llm.arrays import mix64, run_start_mask
from panelforge.llm.words import HASH_MULTIPLIER

END_SYMBOL = 0
SYMBOL_DTYPE = np.uint64
EDGE_DTYPE = np.uint32
EDGES_PER_SYMBOL = 2
MIN_PREFIX_LENGTH = 2


def prefix_lengths(depth: int) -> list[int]:
    """Return the lengths to which a hot prefix is successively extended, doubling up to ``depth``."""
    return sorted(
        {min(MIN_PREFIX_LENGTH << step, depth) for step in range(depth.bit_length())}
    )


def prefix_keys(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` words of each suffix."""
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        keys *= HASH_MULTIPLIER
        keys += symbols[offset:][starts]
    return mix64(keys).view(np.int64)


def label_width(depth: int) -> int:
    return depth + 1 + 2 * EDGES_PER_SYMBOL


def suffix_labels(symbols: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Encode each suffix as a row of edges: full preceding word, window, full following word.

    The window has one edge for half of each symbol, plus a final checksum of the other halves. The
    checksum is injective in each of its inputs, so windows are distinguished by at least 64 bits.
    """
    halves = sliding_window_view(symbols, depth + 2)[starts - 1].view(EDGE_DTYPE)
    before, window, after = np.split(
        halves, [EDGES_PER_SYMBOL, -EDGES_PER_SYMBOL], axis=1
    )
    checksum = window[:, 1::2] @ np.cumprod(np.full(depth, HASH_MULTIPLIER)).astype(
        EDGE_DTYPE
    )
    return np.column_stack([before, window[:, ::2], checksum, after])


@dataclass(frozen=True)
class PrefixPartition:
    """The top levels of the tree, tracking hot prefixes with too many suffixes for one group.

    ``crowded`` maps each prefix length to its sorted hot keys; for a missing length, every prefix
    is treated as hot. A prefix that is still hot at full ``depth`` is itself a full-depth node, and
    ``holders`` stores the id of a document known to contain each such prefix.
    """

    depth: int
    crowded: Mapping[int, np.ndarray]
    holders: np.ndarray

    def route(
        self, symbols: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix key and whether it is a known repeat.

        Under a hot full-depth node, a suffix with a larger document id than the ``holders`` entry
        is always a repeat and needs no subtree. Only the few remaining suffixes must be grouped,
        so a passage that occurs in most documents does not cause task skew.
        """
        keys = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        for length, hot_keys in sorted(self.crowded.items()):
            keys[active] = prefix_keys(symbols, starts[active], length)
            hot_idx = np.searchsorted(hot_keys, keys[active])
            is_hot = (hot_idx < len(hot_keys)) & (
                np.append(hot_keys, 0)[hot_idx] == keys[active]
            )
            active, hot_idx = active[is_hot], hot_idx[is_hot]
        is_known_repeat = np.zeros(len(starts), bool)
        is_known_repeat[active] = doc_ids[active] > self.holders[hot_idx]
        return keys, is_known_repeat


def find_repeated_leaves(
    labels: np.ndarray, doc_ids: np.ndarray, margin: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Build subtrees for the given suffixes and find leaves that repeat an earlier document.

    The tree is built top-down, one word per level. A suffix that shares its edge with no other is
    a leaf and is pruned, so those remaining at full depth all sit under internal nodes.

    Returns the remaining leaves that share a node with a smaller document id, and whether each is
    a maximal repeat boundary: no earlier document extends it to the left, or none to the right.
    The first and last ``margin`` edges of a label encode the left and right context words.
    """
    leaves, nodes = np.arange(len(labels)), np.zeros(len(labels), np.int64)
    for level in range(margin, labels.shape[1] - margin):
        order, is_first = _group_by_edge(nodes, labels[leaves, level])
        is_singleton = is_first & np.roll(is_first, -1)
        leaves, nodes = leaves[order[~is_singleton]], np.cumsum(is_first[~is_singleton])

    def matches_earlier_doc(edges: np.ndarray) -> np.ndarray:
        """Flag leaves whose node and edges also occur in a document with a smaller id."""
        keys = [*edges.T, nodes]
        order = np.lexsort(keys)
        is_first = np.any([run_start_mask(key[order]) for key in keys], axis=0)
        leaf_doc_ids = doc_ids[leaves[order]]
        min_doc_ids = np.minimum.reduceat(leaf_doc_ids, np.flatnonzero(is_first))
        has_match = np.empty(len(leaves), bool)
        has_match[order] = leaf_doc_ids > min_doc_ids[np.cumsum(is_first) - 1]
        return has_match

    def extends_repeat(word: np.ndarray) -> np.ndarray:
        return matches_earlier_doc(word) & (word != END_SYMBOL).any(axis=1)

    is_repeat = matches_earlier_doc(labels[leaves, :0])
    is_interior = extends_repeat(labels[leaves, :margin]) & extends_repeat(
        labels[leaves, -margin:]
    )
    return leaves[is_repeat], ~is_interior[is_repeat]


def _group_by_edge(
    nodes: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by edge and a mask of group starts. ``nodes`` must be ascending."""
    edges = nodes << 32 | symbols
    # Few nodes branch deep in the tree, and merge sort handles nearly sorted edges in one pass.
    is_nearly_sorted = 16 * np.count_nonzero(edges[1:] < edges[:-1]) < len(edges)
    order = np.argsort(edges, stable=is_nearly_sorted)
    return order, run_start_mask(edges[order])
