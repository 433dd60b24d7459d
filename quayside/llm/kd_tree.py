"""A two-level kd-tree: regions partition points across tasks, and each task builds a local tree.

Both levels split at the median of the widest axis.
"""

from dataclasses import dataclass

import numpy as np

_LEAF_ROWS = 64


@dataclass(frozen=True)
class Regions:
    """Bounding boxes of a complete binary tree where node ``n`` has children ``2n`` and ``2n + 1``.

    The leaves are the regions. They cover the entire space, so they can be fitted on a sample.
    """

    depth: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Regions":
        highs = np.full((2 << depth, sample.shape[1]), np.inf)
        lows, points_by_node = -highs, {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = np.ptp(points, axis=0).argmax() if len(points) else 0
            threshold = np.median(points[:, axis]) if len(points) else highs[node, axis]
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = threshold
            left_mask = points[:, axis] <= threshold
            points_by_node[left], points_by_node[right] = (
                points[left_mask],
                points[~left_mask],
            )
        return cls(depth, lows, highs)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the region that contains each point."""
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points > self.highs[2 * nodes]).any(axis=1)
        return nodes

    def around(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the regions within each point's search radius, excluding its own region.

        Returns parallel arrays of row indices, in ascending order, and region ids.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
            in_radius = (
                _box_distances(points[rows], self.lows[nodes], self.highs[nodes])
                <= squared_radii[rows]
            )
            rows, nodes = rows[in_radius], nodes[in_radius]
        is_other_region = nodes != self.home(points)[rows]
        return rows[is_other_region], nodes[is_other_region]


class KdTree:
    """A task-local kd-tree that stores the row indices and bounding box of each leaf."""

    def __init__(self, points: np.ndarray):
        self.leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= _LEAF_ROWS:
                self.leaves.append(rows)
            else:
                axis = np.ptp(points[rows], axis=0).argmax()
                stack += np.array_split(
                    rows[np.argsort(points[rows, axis], kind="stable")], 2
                )
        self.lows = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.highs = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def nearest_leaves(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's leaves, nearest first, and their squared bounding-box distances."""
        distances = _box_distances(queries[:, None], self.lows, self.highs)
        order = np.argsort(distances, axis=1, kind="stable")
        return order, np.take_along_axis(distances, order, axis=1)


def _box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    deltas = points - np.clip(points, lows, highs)
    return np.einsum("...m,...m->...", deltas, deltas)
