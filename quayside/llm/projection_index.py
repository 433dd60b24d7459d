"""Cosine similarity search over a kd-tree of Gaussian projections, based on SRS (Sun et al., 2014).

Gaussian projections are 2-stable: the ratio of a pair's squared distance in ``m`` projected
dimensions to its true squared distance is chi-square with ``m`` degrees of freedom. The search can
therefore stop early once the next projected neighbour is far enough away, because the remaining
points are unlikely to be true neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

from quayside.llm.kd_tree import KdTree

_VALUES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    powers = shape + np.arange(int(value) + 200)
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(40):
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


@dataclass(frozen=True)
class Points:
    """Vectors with their L2 norms and the random projections of their unit vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    projected: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, n_projections: int, seed: int
    ) -> "Points":
        # Scaling by a power of two preserves cosines exactly and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        scaled = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
        directions = np.random.default_rng(seed).standard_normal(
            (n_projections, vectors.shape[1])
        )
        # Unlike matmul, einsum rounds the same way in any batch, so a row always maps to one region.
        return cls(
            ids,
            scaled,
            norms,
            np.einsum("ij,mj->im", scaled, directions) / norms[:, None],
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "Points":
        return Points(
            self.ids[rows], self.vectors[rows], self.norms[rows], self.projected[rows]
        )


def compute_stopping_radii(scores: np.ndarray, quantile: float) -> np.ndarray:
    """Return the squared projected distances that rows with these cosines are unlikely to exceed.

    ``quantile`` is the chi-square quantile for the target confidence level.
    """
    return quantile * (2 - 2 * scores) + _ROUNDING_TOLERANCE


class Search:
    """Batched kd-tree search that tracks the top ``k`` rows by exact cosine for each query.

    A query stops when its next leaf is outside the stopping radius for its k-th best score. That
    score is bounded below by ``min_scores``, each query's k-th best score from other searches.
    """

    def __init__(
        self,
        indexed: Points,
        queries: Points,
        min_scores: np.ndarray,
        k: int,
        quantile: float,
    ):
        self._indexed = indexed
        self._queries = queries
        self._floors = min_scores
        self._reach = quantile
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.found = np.zeros((len(min_scores), k), np.int64)
        self.verified_pairs = 0

    def run(self, tree: KdTree) -> "Search":
        leaf_order, distances = tree.nearest_leaves(self._queries.projected)
        n_visited = 0
        while n_visited < len(tree.leaves):
            ranks = slice(n_visited, 2 * n_visited + 1)
            radii = compute_stopping_radii(self._bars(), self._reach)
            query_idx, rank_idx = np.nonzero(distances[:, ranks] <= radii[:, None])
            if not len(query_idx):
                break
            leaves = leaf_order[:, ranks][query_idx, rank_idx]
            for leaf in np.unique(leaves):
                self._verify(
                    query_idx[leaves == leaf], self._indexed[tree.leaves[leaf]]
                )
            n_visited = ranks.stop
        return self

    def _bars(self, query_idx: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.maximum(self.scores[query_idx, -1], self._floors[query_idx])

    def _verify(self, query_idx: np.ndarray, leaf: Points) -> None:
        """Update the top k with exact cosines for queries that have a leaf row within their radius."""
        query_proj = self._queries.projected[query_idx]
        leaf_proj = leaf.projected
        sq_dists = (
            (query_proj**2).sum(axis=1)[:, None]
            + (leaf_proj**2).sum(axis=1)
            - 2 * query_proj @ leaf_proj.T
        )
        query_idx = query_idx[
            sq_dists.min(axis=1)
            <= compute_stopping_radii(self._bars(query_idx), self._reach)
        ]
        self.verified_pairs += len(query_idx) * len(leaf.ids)
        scores = _compute_thresholded_cosines(
            self._bars(query_idx), self._queries[query_idx], leaf
        )

        has_candidates = (scores > -np.inf).any(axis=1)
        query_idx = query_idx[has_candidates]
        scores = np.hstack([self.scores[query_idx], scores[has_candidates]])
        candidate_ids = np.hstack(
            [self.found[query_idx], np.tile(leaf.ids, (len(query_idx), 1))]
        )
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.found[query_idx] = np.take_along_axis(candidate_ids, top_k, axis=1)


def _compute_thresholded_cosines(
    thresholds: np.ndarray, queries: Points, rows: Points
) -> np.ndarray:
    """Return query-row cosines, with ``-inf`` for self-matches and scores below the threshold.

    Rounding in a matrix product depends on a pair's position, so the few pairs that meet the
    threshold are recomputed individually. This makes identical vectors tie exactly.
    """
    norms = np.outer(queries.norms, rows.norms)
    meets_threshold = (
        queries.vectors @ rows.vectors.T / norms
        >= thresholds[:, None] - _ROUNDING_TOLERANCE
    )
    pairs = np.argwhere(meets_threshold & (queries.ids[:, None] != rows.ids))
    dots = np.full(norms.shape, -np.inf)
    batch_size = max(_VALUES_PER_BATCH // rows.vectors.shape[1], 1)
    for query_idx, row_idx in (
        pairs[start : start + batch_size].T
        for start in range(0, len(pairs), batch_size)
    ):
        dots[query_idx, row_idx] = np.einsum(
            "ij,ij->i", queries.vectors[query_idx], rows.vectors[row_idx]
        )
    return dots / norms
