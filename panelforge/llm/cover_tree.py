"""Per-cell cover trees and dual-tree traversal for the lower levels of the embedding tree.

Points are unit vectors, so a cosine similarity threshold is equivalent to a distance threshold.
Each node is centred on one of its points and shares that centre with its first child. Its children
are separated by more than the level's radius and cover the node within that radius, which halves
at each level (Beygelzimer, Kakade and Langford, 2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelforge.llm.arrays import run_start_mask

# Distance bounds must clear the threshold by this margin to prune or accept a node pair.
DISTANCE_TOLERANCE = 1e-6

NODE_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("stop", "i8"),
        ("radius", "f8"),
        ("first_child", "i8"),
        ("n_children", "i8"),
    ]
)
_PAIR_BATCH_SIZE = 1 << 18
_CENTRE_BATCH_SIZE = 128


def cosine_to_euclidean(min_cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Each node is a contiguous range of points, centred on the first.

    A node's ``radius`` is the actual distance to its farthest point. Leaves have radius 0.
    """

    ids: np.ndarray
    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, max_distance: float
    ) -> CoverTree:
        """Build a tree with level radii ``max_distance * 2**k``, skipping levels with no splits."""
        order = np.arange(len(ids))
        base_radius = max(max_distance, DISTANCE_TOLERANCE)
        ranges, nodes = [(0, len(ids))], []
        for start, stop in ranges:
            radius, first_child = 0.0, len(ranges)
            if stop - start > 1:
                offsets = points[order[start:stop]] - points[order[start]]
                radius = np.linalg.norm(offsets, axis=1).max()
            if radius:
                level_radius = base_radius * 2.0 ** math.floor(
                    math.log2(0.99 * radius / base_radius)
                )
                centres = build_epsilon_net(offsets / radius, level_radius / radius)
                centre_order = np.argsort(centres, kind="stable")
                order[start:stop] = order[start:stop][centre_order]
                starts = (
                    start + np.flatnonzero(run_start_mask(centres[centre_order]))
                ).tolist()
                ranges += zip(starts, [*starts[1:], stop])
            nodes.append((start, stop, radius, first_child, len(ranges) - first_child))
        return cls(ids[order], points[order], np.array(nodes, NODE_DTYPE))

    def children(self, node: int) -> np.ndarray:
        return self.nodes["first_child"][node] + np.arange(
            self.nodes["n_children"][node]
        )

    def sizes(self) -> np.ndarray:
        return self.nodes["stop"] - self.nodes["start"]

    def to_points(self, node_values: np.ndarray, skip: int = 0) -> np.ndarray:
        """Sum ``node_values`` per point, excluding the first ``skip`` points of each node."""
        deltas = np.zeros(len(self.ids) + 1, np.int64)
        np.add.at(deltas, self.nodes["start"] + skip, node_values)
        np.subtract.at(deltas, self.nodes["stop"], node_values)
        return np.cumsum(deltas[:-1])


def build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's centre index. Points with no earlier centre in radius become centres."""
    margins = np.einsum("ij,ij->i", points, points) / 2 - radius**2 / 4
    centres = np.empty(len(points), np.int64)
    unassigned = np.arange(len(points))
    while len(unassigned):
        batch = unassigned[:_CENTRE_BATCH_SIZE]
        covers = (
            points[batch] @ points[unassigned].T - margins[unassigned]
            >= margins[batch, None]
        )
        covered_by_earlier = np.triu(covers[:, : len(batch)], 1)
        is_centre = np.ones(len(batch), bool)
        for point in np.flatnonzero(covered_by_earlier.any(axis=0)):
            is_centre[point] = not covered_by_earlier[is_centre, point].any()
        covers = covers[is_centre]
        is_covered = covers.any(axis=0)
        centres[unassigned[is_covered]] = batch[is_centre][
            covers[:, is_covered].argmax(axis=0)
        ]
        unassigned = unassigned[~is_covered]
    return centres


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fully linked node pairs, covering each linked point pair exactly once.

    A pair is pruned if the distance between its centres exceeds the threshold plus both radii, and
    accepted if even its farthest points are within the threshold. Otherwise, the node with the
    larger radius is expanded.
    """
    max_distance = cosine_to_euclidean(min_cosine)
    left_centres, right_centres = (
        tree.points[tree.nodes["start"]] for tree in (left, right)
    )
    left_radii = left.nodes["radius"]
    right_radii = right.nodes["radius"]
    # Append three columns so one matrix product gives (pruning bound**2 - distance**2) / 2.
    left_bounds = max_distance + left_radii
    right_bounds = right_radii
    left_matrix = np.column_stack(
        [left_centres, left_bounds, left_bounds**2 / 2 - 1, np.ones_like(left_bounds)]
    )
    right_matrix = np.column_stack(
        [right_centres, right_bounds, np.ones_like(right_bounds), right_bounds**2 / 2]
    )

    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        right_block = right_matrix[right_nodes].T
        n_batches = math.ceil(len(left_nodes) * len(right_nodes) / _PAIR_BATCH_SIZE)
        for batch in np.array_split(left_nodes, n_batches):
            slack = (left_matrix[batch] @ right_block).ravel()
            candidates = np.flatnonzero(slack >= -DISTANCE_TOLERANCE)
            a = batch[candidates // len(right_nodes)]
            b = right_nodes[candidates % len(right_nodes)]
            radius_sum = left_radii[a] + right_radii[b]
            distance = np.sqrt(
                np.maximum((max_distance + radius_sum) ** 2 - 2 * slack[candidates], 0)
            )

            is_linked = distance + radius_sum <= max_distance - DISTANCE_TOLERANCE
            borderline = np.flatnonzero(~is_linked & (radius_sum == 0))
            cosines = np.einsum(
                "ij,ij->i", left_centres[a[borderline]], right_centres[b[borderline]]
            )
            is_linked[borderline] = cosines >= min_cosine
            if is_linked.any():
                yield a[is_linked], b[is_linked]

            is_unresolved = ~is_linked & (radius_sum > 0)
            expand_left = left_radii[a] >= right_radii[b]
            for node, paired_nodes in _group_pairs_by_node(
                a, b, is_unresolved & expand_left
            ):
                stack.append((left.children(node), paired_nodes))
            for node, paired_nodes in _group_pairs_by_node(
                b, a, is_unresolved & ~expand_left
            ):
                stack.append((paired_nodes, right.children(node)))


def _group_pairs_by_node(
    nodes: np.ndarray, paired_nodes: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.flatnonzero(mask)[np.argsort(nodes[mask], kind="stable")]
    starts = np.flatnonzero(run_start_mask(nodes[order]))
    return zip(nodes[order[starts]], np.split(paired_nodes[order], starts[1:]))
