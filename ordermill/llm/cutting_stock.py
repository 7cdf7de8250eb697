"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the cost depends on the number of distinct sizes rather
than the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The sizes of the items packed into one bin, in descending order.
Pattern = tuple[int, ...]

_EPSILON = 1e-9
_MAX_PRICINGS = 2000
_PIVOTS_PER_PRICING = 32
_MAX_SPLIT_ROUNDS = 3


class Split(NamedTuple):
    """Rule to split a ``share`` of one size's items into ``step``-sized chunks and a remainder."""

    share: float
    step: int


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern so that every item has exactly one slot.

    ``demand`` maps each size to its item count. The LP relaxation is solved to a relative
    optimality gap of ``gap`` and rounded down. That leaves less than one bin of items per size,
    which are packed into additional bins by best-fit decreasing.
    """
    if not demand:
        return {}
    if not 0 < min(demand) <= max(demand) <= capacity:
        raise ValueError(f"every size must lie between 1 and {capacity}")
    sizes = np.array(sorted(demand, reverse=True))
    counts = np.array([demand[size] for size in sizes])
    patterns, bin_counts = solve_lp_relaxation(sizes, counts, capacity, gap)

    plan: Counter[Pattern] = Counter()
    for pattern, bin_count in zip(patterns, bin_counts):
        in_pattern = pattern > 0
        if whole_bins := min(
            int(bin_count + 1e-6),
            int((counts[in_pattern] // pattern[in_pattern]).min()),
        ):
            plan[tuple(np.repeat(sizes, pattern).tolist())] += whole_bins
            counts = counts - whole_bins * pattern
    plan.update(_pack_best_fit(np.repeat(sizes, counts).tolist(), capacity))
    return dict(sorted(plan.items(), reverse=True))


def plan_splits(
    plan: Mapping[Pattern, int], capacity: int, max_waste: float
) -> list[dict[int, Split]]:
    """Plan rounds of splits by size to reduce waste; none if ``plan`` is within ``max_waste``.

    No pattern packs well when most items fill, say, just over half a bin. In that case, just enough
    of a wasteful pattern's largest items are split to fill the free space left by the others.
    """
    rounds: list[dict[int, Split]] = []
    min_bins = -(
        -sum(sum(pattern) * bin_count for pattern, bin_count in plan.items())
        // capacity
    )
    while (
        sum(plan.values()) * (1 - max_waste) > min_bins
        and len(rounds) < _MAX_SPLIT_ROUNDS
    ):
        demand: Counter[int] = Counter()
        splits: dict[int, tuple[int, int]] = {}
        for pattern, bin_count in plan.items():
            demand.update(
                {size: slots * bin_count for size, slots in Counter(pattern).items()}
            )
            if (
                max_waste * capacity
                < (slack := capacity - sum(pattern))
                < (size := pattern[0])
            ):
                num_items = math.ceil(
                    bin_count * slack / capacity * sum(pattern) / size
                )
                splits[size] = max((num_items, slack), splits.get(size, ()))
        rounds.append(
            {
                size: Split(n / demand[size], slack)
                for size, (n, slack) in splits.items()
            }
        )
        for size, (num_items, slack) in splits.items():
            num_chunks, remainder = divmod(size - 1, slack)
            demand[size] -= num_items
            demand[slack] += num_items * num_chunks
            demand[remainder + 1] += num_items
        plan = solve_cutting_stock(+demand, capacity)
    return rounds


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise bin usage, returning patterns (rows of counts by size) and fractional bin counts.

    Uses the revised simplex method, starting with one pattern per size. A knapsack pricing
    subproblem generates patterns whose value at the current dual prices exceeds the cost of a bin.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1.0 / (capacity // sizes))
    bin_counts = basis_inverse @ counts
    lower_bound = sizes @ counts / capacity
    for _ in range(_MAX_PRICINGS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, dual_prices, capacity)
        # Dividing by the best pattern's value makes the prices dual feasible, giving a lower bound.
        lower_bound = max(
            lower_bound, bin_counts.sum() / (candidates @ dual_prices).max()
        )
        if bin_counts.sum() <= lower_bound * (1 + max(gap, _EPSILON)):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gains = candidates @ dual_prices - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            leaving = _pivot(basis_inverse, bin_counts, candidates[entering])
            patterns[leaving] = candidates[entering]
            dual_prices -= gains[entering] * basis_inverse[leaving]
    return patterns, bin_counts


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(dual_prices, 0)
    # A size with no demand or a non-positive price represents unused capacity.
    one_hot_by_size = np.zeros((capacity + 1, len(sizes)))
    one_hot_by_size[sizes, np.arange(len(sizes))] = dual_prices > 0

    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros_like(one_hot_by_size)
    for sub_capacity in range(1, capacity + 1):
        candidate_values = price_by_size[sub_capacity:0:-1] + best_values[:sub_capacity]
        remaining = candidate_values.argmax()
        best_values[sub_capacity] = candidate_values[remaining]
        best_patterns[sub_capacity] = (
            best_patterns[remaining] + one_hot_by_size[sub_capacity - remaining]
        )
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, pattern: np.ndarray
) -> int:
    """Pivot ``pattern`` into the basis, update both arrays in place and return the leaving index."""
    nonzero = np.flatnonzero(pattern)
    direction = basis_inverse[:, nonzero] @ pattern[nonzero]
    eligible = np.flatnonzero(direction > 1e-7)
    # Break ties in the ratio test by the largest pivot element, for numerical stability.
    leaving = eligible[
        ((bin_counts[eligible] + _EPSILON) / direction[eligible]).argmin()
    ]
    step = bin_counts[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(bin_counts - step * direction, 0, out=bin_counts)
    basis_inverse[leaving], bin_counts[leaving] = pivot_row, step
    return leaving


def _pack_best_fit(sizes: list[int], capacity: int) -> list[Pattern]:
    """Pack each item into the fullest bin it fits. Expects ``sizes`` in descending order."""
    bins: list[list[int]] = [[] for _ in sizes]
    free_space = np.full(len(sizes), capacity)
    for size in sizes:
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        bins[best_bin].append(size)
        free_space[best_bin] -= size
    return [tuple(items) for items in bins if items]
