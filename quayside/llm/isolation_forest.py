"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row, in which node ``n`` has children ``2n`` and ``2n + 1``.

    Split features are sampled with probability proportional to their range, as in random cut trees
    (Guha et al., 2016), so a rare but tiny deviation counts for less than a large one. Branches
    that end early are padded with infinite thresholds, so all traversals have the same depth.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        num_samples = min(tree_rows, len(points))
        max_depth = max(num_samples - 1, 0).bit_length()
        features = np.zeros((trees, 1 << max_depth), np.intp)
        thresholds = np.full((trees, 1 << max_depth), np.inf)
        path_lengths = np.zeros((trees, 1 << max_depth))

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            if depth == max_depth or (samples == samples[:1]).all():
                leaf = (node << max_depth - depth) - (1 << max_depth)
                path_lengths[tree, leaf] = depth + expected_path_length(len(samples))
                return
            cumulative_ranges = np.cumsum(np.ptp(samples, axis=0))
            feature = np.searchsorted(
                cumulative_ranges, rng.random() * cumulative_ranges[-1], side="right"
            )
            values = samples[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            features[tree, node], thresholds[tree, node] = feature, threshold
            build_subtree(tree, 2 * node, depth + 1, samples[values <= threshold])
            build_subtree(tree, 2 * node + 1, depth + 1, samples[values > threshold])

        for tree in range(trees):
            build_subtree(
                tree, 1, 0, points[rng.choice(len(points), num_samples, replace=False)]
            )
        return cls(
            features, thresholds, path_lengths, expected_path_length(num_samples)
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: near 1 for outliers, and 0.5 or less for inliers."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        num_trees, num_leaves = self.cuts.shape
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_lengths = np.zeros(len(points))
        for features, thresholds, lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            total_lengths += lengths[nodes - num_leaves]
        return 2 ** (-total_lengths / num_trees / self.usual_length)


def expected_path_length(num_samples: int) -> float:
    """Return the mean depth at which random splits isolate one of ``num_samples`` points."""
    if num_samples <= 2:
        return float(num_samples == 2)
    return (
        2 * (np.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )
