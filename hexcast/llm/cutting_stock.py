"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram with `demand[size]` pieces for each size up to the capacity, so the runtime does not depend on
the number of pieces. A *pattern* specifies how many pieces of each size are packed into one sequence.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_MAX_PRICINGS = 2_000
_PIVOTS_PER_PRICING = 16


class PlacementRun(NamedTuple):
    """Positions in the concatenated sequences for the pieces of one size with ranks `first_rank` to `end_rank`."""

    size: int
    first_rank: int
    end_rank: int
    first_position: int
    stride: int


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size. `sizes` must be in ascending order.

    Solves an unbounded knapsack problem by dynamic programming.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    n_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for limit in range(sizes[0], capacity + 1):
        candidates = (
            best_values[limit - sizes[: n_feasible[limit]]]
            + prices[: n_feasible[limit]]
        )
        best_idx = candidates.argmax()
        if candidates[best_idx] > 0:
            best_values[limit], best_patterns[limit] = (
                candidates[best_idx],
                best_patterns[limit - sizes[best_idx]],
            )
            best_patterns[limit, best_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def solve_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns and fractional sequence counts that hold exactly `counts` pieces.

    Uses the revised simplex method, generating entering columns by solving the knapsack for the dual prices. When no
    pattern's value exceeds 1 + `gap`, the number of sequences is within `gap` of the optimum.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands to break ties that could make the simplex method cycle.
    solution = basis_inv @ (
        counts + np.random.default_rng(0).uniform(0, 1e-6, len(sizes))
    )
    for _ in range(_MAX_PRICINGS):
        columns = find_best_patterns(sizes, basis_inv.sum(axis=0), capacity)
        for n_pivots in range(_PIVOTS_PER_PRICING):
            column_values = np.einsum("ij,j", columns, basis_inv.sum(axis=0))
            if column_values.max() <= 1 + gap:
                break
            entering = columns[column_values.argmax()]
            direction = basis_inv[:, entering > 0] @ entering[entering > 0]
            leaving = np.where(
                direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
            ).argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            solution -= step * direction
            patterns[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
        if n_pivots == 0:
            break
    return patterns.round().astype(np.int64), np.maximum(basis_inv @ counts, 0)


def round_patterns(
    patterns: np.ndarray, solution: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Round sequence counts down, then up in order of largest fractional part while enough pieces remain."""
    rounded = np.zeros(len(solution), np.int64)
    remaining = counts.copy()
    floors = np.floor(solution + 1e-6).astype(np.int64)
    for requested in (floors, np.ones_like(floors)):
        for idx in np.argsort(floors - solution, kind="stable"):
            pattern = patterns[idx]
            allocated = min(
                requested[idx], (remaining[pattern > 0] // pattern[pattern > 0]).min()
            )
            rounded[idx] += allocated
            remaining -= allocated * pattern
    return rounded


def plan_runs(demand: np.ndarray, max_waste: float) -> tuple[list[PlacementRun], int]:
    """Return placements for all pieces and the number of sequences. The capacity is the highest index of `demand`.

    Patterns that leave more than the fraction `max_waste` of a sequence empty are discarded. Their pieces, and those
    left over from rounding, are placed contiguously after the patterns, so some of them cross sequence boundaries.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return [], 0
    patterns, solution = solve_relaxation(sizes, demand[sizes], capacity)
    is_low_waste = patterns @ sizes >= (1 - max_waste) * capacity
    repeats = round_patterns(
        patterns[is_low_waste], solution[is_low_waste], demand[sizes]
    )

    runs = []
    n_placed = [0] * len(demand)
    position = 0
    for pattern, repeat in zip(
        patterns[is_low_waste][repeats > 0], repeats[repeats > 0].tolist()
    ):
        run_start = position
        for size in np.repeat(sizes, pattern)[::-1].tolist():
            runs.append(
                PlacementRun(
                    size, n_placed[size], n_placed[size] + repeat, run_start, capacity
                )
            )
            n_placed[size] += repeat
            run_start += size
        position += repeat * capacity
    for size in sizes[::-1].tolist():
        if remaining := int(demand[size]) - n_placed[size]:
            runs.append(
                PlacementRun(
                    size, n_placed[size], n_placed[size] + remaining, position, size
                )
            )
            position += remaining * size
    return runs, -(-position // capacity)
