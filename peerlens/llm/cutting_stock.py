"""Cutting-stock solver for sequence packing, using column generation (Gilmore and Gomory, 1961).

A pattern gives the number of pieces of each size packed into one sequence. The input histogram has
at most one bin per length up to the capacity, so the cost is independent of the corpus size.
"""

from itertools import count, islice

import numpy as np

MAX_SIZES = 256
MAX_PRICING_STEPS = 150
RELATIVE_GAP = 1e-3
_EPSILON = 1e-9


def group_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_sizes: int | None = MAX_SIZES
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket ascending lengths into at most ``max_sizes`` sizes and return the sizes and demands.

    Each length is rounded up to the next size. Merges that add the least padding are applied first.
    """
    sizes, demands = lengths.copy(), counts.copy()
    while max_sizes and len(sizes) > max_sizes:
        merge_idx = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_idx + 1] += demands[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demands = np.delete(demands, merge_idx)
    return sizes, demands


def plan_patterns(
    sizes: np.ndarray,
    demands: np.ndarray,
    capacity: int,
    max_steps: int | None = MAX_PRICING_STEPS,
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that together meet the demands exactly.

    The LP solution is rounded down, then up where the remaining demand allows. The residual demand
    would fill fewer sequences than there are sizes, and is packed greedily, largest first.
    """
    if len(sizes) == 0:
        return []
    patterns, amounts = solve_relaxation(sizes, demands, capacity, max_steps)
    plan, remaining = [], demands.copy()

    def add_pattern(pattern: np.ndarray, max_copies: int) -> None:
        copies = int(
            min(max_copies, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if copies > 0:
            remaining[:] -= copies * pattern
            plan.append((pattern, copies))

    floored = np.floor(amounts + 1e-6)
    for pattern, copies in zip(patterns, floored):
        add_pattern(pattern, copies)
    for pattern in patterns[np.argsort(floored - amounts, kind="stable")]:
        add_pattern(pattern, 1)
    while remaining.any():
        add_pattern(_build_greedy_pattern(sizes, remaining, capacity), remaining.max())
    return plan


def solve_relaxation(
    sizes: np.ndarray,
    demands: np.ndarray,
    capacity: int,
    max_steps: int | None = MAX_PRICING_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns (one per row) and their fractional amounts.

    Minimises the number of sequences with the revised simplex method. Every basis is feasible, so
    stopping before the optimum only adds a little padding.
    """
    basis = _build_greedy_basis(sizes, demands, capacity)
    for _ in islice(count(), max_steps):
        duals = basis.inverse.sum(axis=1)
        candidates = price_patterns(sizes, duals, capacity)
        n_sequences = duals @ demands
        # Duals scaled so that no pattern's value exceeds 1 are feasible, and give a lower bound.
        lower_bound = max(
            n_sequences / (candidates @ duals).max(), sizes @ demands / capacity
        )
        if n_sequences <= lower_bound * (1 + RELATIVE_GAP) + 0.5:
            break
        # Duals oscillate. Smoothing them towards size / capacity yields patterns that stay useful.
        stabilised = price_patterns(
            sizes, 0.02 * duals + 0.98 * sizes / capacity, capacity
        )
        basis.improve(np.unique(np.vstack([candidates, stabilised]), axis=0), demands)
    return basis.patterns, (demands @ basis.inverse).clip(0)


def price_patterns(sizes: np.ndarray, duals: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the pricing problem (unbounded knapsack) for the best pattern containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, value) in enumerate(zip(sizes.tolist(), duals.tolist())):
        while size <= capacity and value > best_value[size] + _EPSILON:
            candidate_values = best_value[:-size] + value
            last_item[size:][candidate_values > best_value[size:] + _EPSILON] = item
            np.maximum(best_value[size:], candidate_values, out=best_value[size:])
            size, value = 2 * size, 2 * value
    patterns = np.eye(len(sizes), dtype=np.int64)
    rows = np.arange(len(sizes))
    free_capacity = capacity - sizes
    while (is_active := last_item[free_capacity] >= 0).any():
        rows = rows[is_active]
        free_capacity = free_capacity[is_active]
        patterns[rows, last_item[free_capacity]] += 1
        free_capacity = free_capacity - sizes[last_item[free_capacity]]
    return patterns


class _Basis:
    """A simplex basis: a square matrix of patterns and its inverse."""

    def __init__(self, n_sizes: int):
        self.patterns = np.eye(n_sizes, dtype=np.int64)
        self.inverse = np.eye(n_sizes)

    def exchange(
        self, leaving: int, pattern: np.ndarray, *tableaus: np.ndarray
    ) -> None:
        """Pivot ``pattern`` in and update ``tableaus`` (rows in basis coordinates) in place."""
        direction = pattern[pattern > 0] @ self.inverse[pattern > 0]
        pivot = direction[leaving]
        direction[leaving] -= 1
        for matrix in (self.inverse, *tableaus):
            nonzero_rows = np.flatnonzero(np.abs(matrix[:, leaving]) > 1e-12)
            matrix[nonzero_rows] -= np.outer(
                matrix[nonzero_rows, leaving] / pivot, direction
            )
        self.patterns[leaving] = pattern

    def improve(self, candidates: np.ndarray, demands: np.ndarray) -> None:
        """Pivot in candidate patterns by steepest edge while they reduce the sequence count."""
        tableau = candidates @ self.inverse
        amounts = demands @ self.inverse
        for _ in demands:
            savings = tableau.sum(axis=1) - 1
            entering = np.argmax(
                savings / np.sqrt(1 + np.einsum("ij,ij->i", tableau, tableau))
            )
            if savings[entering] < 1e-6:
                return
            blocking = np.flatnonzero(tableau[entering] > 1e-6)
            # Epsilon breaks ratio-test ties towards the largest pivot, for numerical stability.
            ratios = (amounts[blocking].clip(0) + _EPSILON) / tableau[
                entering, blocking
            ]
            self.exchange(
                blocking[np.argmin(ratios)],
                candidates[entering],
                tableau,
                amounts[None],
            )


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> _Basis:
    """Build an initial feasible basis of greedy patterns, each exhausting one size's demand."""
    basis = _Basis(len(sizes))
    remaining = demands.astype(float)
    supply = np.full(len(sizes), capacity)
    for _ in sizes:
        pattern = _build_greedy_pattern(sizes, supply, capacity)
        used_items = np.flatnonzero(pattern)
        bottleneck = used_items[np.argmin(remaining[used_items] / pattern[used_items])]
        remaining -= remaining[bottleneck] / pattern[bottleneck] * pattern
        supply[bottleneck] = 0
        basis.exchange(bottleneck, pattern)
    return basis


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for item in np.flatnonzero(available)[::-1]:
        pattern[item] = min(available[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern
