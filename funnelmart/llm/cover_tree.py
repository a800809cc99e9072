"""Cover trees over unit vectors, with dual-tree traversal.

Each level halves the covering radius. A node's centre is also the centre of its first child, and
sibling centres are separated by more than their radius (Beygelzimer, Kakade and Langford, "Cover
trees for nearest neighbor", 2006).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from funnelmart.llm.arrays import concat_ranges

# A node covers ``size`` contiguous points starting at index ``first``, which is its centre.
NODE_DTYPE = np.dtype(
    [
        ("first", "<i4"),
        ("size", "<i4"),
        ("radius", "<f8"),
        ("first_child", "<i4"),
        ("children", "<i4"),
    ]
)

# Error margin for distances derived from dot products, so rounding never decides a bound check.
DISTANCE_TOLERANCE = 1e-6
_MAX_CELLS_PER_BATCH = 1 << 20


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between two unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Split members into balls of ``radius``, each centred on the first uncovered member."""
    vectors = points[members]
    min_cosine = 1 - radius**2 / 2
    uncovered = np.ones(len(members), bool)
    batch_size = max(_MAX_CELLS_PER_BATCH // len(members) // 4, 1)
    while (pending := np.flatnonzero(uncovered)).size:
        for centre, in_radius in zip(
            pending, vectors[pending[:batch_size]] @ vectors[pending].T >= min_cosine
        ):
            if uncovered[centre]:
                ball = pending[in_radius & uncovered[pending]]
                uncovered[ball] = False
                yield members[ball]


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Node 0 is the root, and a leaf is stored as its own only child."""

    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from one or more points and return it with the permutation of the points."""
        order = np.arange(len(points))
        ranges, nodes = [(0, len(points))], []
        for node_id, (start, size) in enumerate(ranges):
            if size == 1:
                nodes.append((start, 1, 0.0, node_id, 1))
                continue
            members = order[start : start + size].copy()
            radius = float(chord_distance((points[members] @ points[members[0]]).min()))
            if radius > DISTANCE_TOLERANCE:
                # Skip levels at which the node would have only one child.
                balls = list(
                    _greedy_cover(
                        points, members, 2.0 ** math.ceil(math.log2(radius) - 1.01)
                    )
                )
            else:
                balls = np.split(members, size)
            nodes.append((start, size, radius, len(ranges), len(balls)))
            for ball in balls:
                order[start : start + len(ball)] = ball
                ranges.append((start, len(ball)))
                start += len(ball)
        return cls(points[order], np.array(nodes, NODE_DTYPE)), order

    def children(self, parents: np.ndarray) -> np.ndarray:
        """Return the child nodes of ``parents``."""
        return self.nodes[concat_ranges(parents["first_child"], parents["children"])]


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs that cover each point pair with cosine >= ``threshold`` once.

    Both trees are traversed together. A node pair is pruned if the distance between its centres
    exceeds the threshold distance plus both covering radii, and accepted whole if it is below the
    threshold distance minus both radii. Pairs of leaves are compared directly by cosine similarity.
    """
    max_distance = chord_distance(threshold)
    stack = [(left.nodes[:1], right.nodes[:1])]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > (
            batch_size := max(_MAX_CELLS_PER_BATCH // len(right_nodes), 1)
        ):
            stack.append((left_nodes[batch_size:], right_nodes))
            left_nodes = left_nodes[:batch_size]
        cosines = (
            left.points[left_nodes["first"]] @ right.points[right_nodes["first"]].T
        )
        prune_distance = (left_nodes["radius"] + max_distance + DISTANCE_TOLERANCE)[
            :, None
        ] + right_nodes["radius"]
        rows, columns = np.nonzero(cosines >= 1 - prune_distance**2 / 2)
        left_candidates = left_nodes[rows]
        right_candidates = right_nodes[columns]
        cosines = cosines[rows, columns]
        is_leaf_pair = (left_candidates["size"] == 1) & (right_candidates["size"] == 1)
        all_match = (
            chord_distance(cosines)
            + left_candidates["radius"]
            + right_candidates["radius"]
            + DISTANCE_TOLERANCE
            <= max_distance
        )
        is_self_pair = (left_candidates["first"] == right_candidates["first"]) & (
            left is right
        )
        accepted = np.where(
            is_leaf_pair, (cosines >= threshold) | is_self_pair, all_match
        )
        if accepted.any():
            yield left_candidates[accepted], right_candidates[accepted]
        rows = rows[~is_leaf_pair & ~all_match]
        right_candidates = right_candidates[~is_leaf_pair & ~all_match]
        group_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for row, right_group in zip(
            rows[group_starts], np.split(right_candidates, group_starts[1:])
        ):
            stack.append(
                (left.children(left_nodes[row : row + 1]), right.children(right_group))
            )
