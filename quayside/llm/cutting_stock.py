"""Cutting-stock solver for a histogram of piece sizes, using Gilmore-Gomory column generation.

A pattern gives the number of pieces of each size in one sequence. Runtime depends only on the
number of distinct sizes, not on the number of pieces.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_PRICING = 16
# Column generation tails off. Stopping early adds a little padding but never drops a piece.
_MAX_PRICING_ROUNDS = 200


@dataclass(frozen=True)
class PackingPlan:
    """A plan where ``copies[p]`` sequences hold exactly ``patterns[p, size]`` pieces per size."""

    patterns: np.ndarray
    copies: np.ndarray


def plan_cuts(demand: np.ndarray, gap: float = 1e-4) -> PackingPlan:
    """Plan how to pack ``demand[size]`` pieces of each size into a near-minimal set of sequences.

    The capacity is the last index of ``demand``. The LP relaxation is solved to within ``gap`` of
    its optimum and rounded down, and the few remaining pieces are packed first-fit decreasing.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    remaining = demand[sizes].astype(np.int64)
    selected = []
    for pattern, amount in (
        _solve_lp_relaxation(sizes, remaining, capacity, gap) if len(sizes) else []
    ):
        if copies := min(int(amount + 1e-6), _max_pattern_copies(pattern, remaining)):
            selected.append((pattern, copies))
            remaining = remaining - copies * pattern
    while remaining.any():
        pattern = _build_first_fit_pattern(sizes, remaining, capacity)
        selected.append((pattern, copies := _max_pattern_copies(pattern, remaining)))
        remaining = remaining - copies * pattern
    patterns = np.zeros((len(selected), capacity + 1), np.int64)
    for row, (pattern, _) in zip(patterns, selected, strict=True):
        row[sizes] = pattern
    return PackingPlan(patterns, np.array([copies for _, copies in selected], np.int64))


def _solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> list[tuple[np.ndarray, float]]:
    """Solve the LP relaxation by revised simplex, generating patterns with knapsack pricing."""
    basis, amounts = _build_greedy_basis(sizes, demand, capacity)
    # np.linalg.inv can deadlock in OpenBLAS after a fork, and starting Spark forks the process.
    basis_inverse = np.eye(len(sizes))
    for i, pattern in enumerate(basis):
        _pivot(basis_inverse, _matvec(basis_inverse, pattern), i)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, dual_prices, capacity).astype(float)
        lower_bound = max(
            lower_bound, amounts.sum() / _matvec(candidates, dual_prices).max()
        )
        if amounts.sum() <= lower_bound * (1 + gap) + _TOLERANCE:
            break
        for _ in range(_PIVOTS_PER_PRICING):
            pattern_values = _matvec(candidates, dual_prices)
            if pattern_values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[pattern_values.argmax()]
            direction = _matvec(basis_inverse, entering)
            blocking = np.flatnonzero(direction > 1e-7)
            leaving = blocking[(amounts[blocking] / direction[blocking]).argmin()]
            step = amounts[leaving] / direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            basis[leaving], amounts[leaving] = entering, step
            _pivot(basis_inverse, direction, leaving)
            dual_prices = (
                dual_prices + (1 - pattern_values.max()) * basis_inverse[leaving]
            )
    return list(zip(basis, amounts, strict=True))


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product on one thread, which is faster than BLAS at this size."""
    return np.einsum("ij,j->i", matrix, vector.astype(float))


def _pivot(basis_inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    basis_inverse[leaving] = pivot_row


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a feasible triangular basis, using each first-fit pattern until a size is exhausted."""
    remaining = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    amounts = np.zeros(len(sizes))
    while is_active.any():
        pattern = _build_first_fit_pattern(sizes, is_active * capacity, capacity)
        used = np.flatnonzero(pattern)
        limiting = used[(remaining[used] / pattern[used]).argmin()]
        basis[limiting], amounts[limiting] = (
            pattern,
            remaining[limiting] / pattern[limiting],
        )
        remaining, is_active[limiting] = (
            np.maximum(remaining - amounts[limiting] * pattern, 0),
            False,
        )
    return basis, amounts


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, by solving an unbounded knapsack.

    ``sizes`` must be sorted in ascending order.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for limit in range(sizes[0], capacity + 1):
        values = (
            dual_prices[: num_fitting[limit]]
            + best_values[limit - sizes[: num_fitting[limit]]]
        )
        best = values.argmax()
        if values[best] > 0:
            best_values[limit] = values[best]
            best_patterns[limit] = best_patterns[limit - sizes[best]]
            best_patterns[limit, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _build_first_fit_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    while len(
        candidates := np.flatnonzero((sizes <= capacity) & (pattern < remaining))
    ):
        largest = candidates[-1]
        pattern[largest] = min(remaining[largest], capacity // sizes[largest])
        capacity -= pattern[largest] * sizes[largest]
    return pattern


def _max_pattern_copies(pattern: np.ndarray, remaining: np.ndarray) -> int:
    used = pattern > 0
    return int((remaining[used] // pattern[used]).min())
