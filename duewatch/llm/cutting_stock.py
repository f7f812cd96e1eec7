"""Cutting-stock solver for bin packing from a histogram of item widths (Gilmore and Gomory, 1961).

A *pattern* is the number of items of each width in one bin. A linear programme (LP) chooses how
often to use each pattern to fit all items in the fewest bins. There are too many patterns to
enumerate, so the solver uses column generation: the simplex method starts from a greedy basis, and
a knapsack over the dual prices generates improving patterns. Runtime depends on the bin capacity,
not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Relative optimality gap at which the solver stops.
TOLERANCE = 1e-4
# Iteration limit to guard against cycling. Every iterate is feasible, so no item is ever dropped.
MAX_PRICINGS = 2_000
PIVOTS_PER_PRICING = 16
ROUNDING_EPSILON = 1e-9


def plan_bins(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of bins per pattern (a tuple of widths) that packs exactly these items."""
    if not all(0 < width <= capacity for width in histogram):
        raise ValueError(f"every width must be between 1 and {capacity}")
    if not histogram:
        return {}
    widths, demand = np.array(sorted(histogram.items())).T
    plan: Counter[Pattern] = Counter()

    def allocate_bins(counts: np.ndarray, max_bins: float) -> None:
        in_pattern = counts > 0
        if n_bins := int(
            min(max_bins, (demand[in_pattern] // counts[in_pattern]).min())
        ):
            plan[tuple(np.repeat(widths, counts)[::-1].tolist())] += n_bins
            demand[:] -= n_bins * counts

    for counts, amount in zip(*solve_relaxation(widths, demand, capacity)):
        allocate_bins(counts, amount + ROUNDING_EPSILON)
    # Rounding down leaves less than one bin per pattern; pack the residual demand greedily.
    while demand.any():
        allocate_bins(_find_fullest_pattern(widths, demand, capacity), np.inf)
    return dict(plan)


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by column generation.

    Returns the patterns, as item counts by ascending width, and the fractional bin count of each.
    """
    basis = _build_greedy_basis(widths, demand, capacity)
    volume = (demand * (widths / capacity)).sum()
    for _ in range(MAX_PRICINGS):
        candidates = _find_best_patterns(widths, basis.prices(), capacity)
        n_bins = basis.amounts.sum()
        # Two lower bounds on the bin count: total item volume, and the duals scaled to be feasible.
        if n_bins <= (1 + TOLERANCE) * max(
            volume, n_bins / basis.worth(candidates).max()
        ):
            break
        for _ in range(PIVOTS_PER_PRICING):
            values = basis.worth(candidates)
            if values.max() <= 1 + TOLERANCE:
                break
            basis.enter(candidates[values.argmax()])
    return basis.patterns, basis.amounts


class _Basis:
    """Feasible simplex basis with one pattern per width, initialised to single-item patterns."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.amounts = demand.astype(float)
        self._inverse = np.eye(len(demand))

    def prices(self) -> np.ndarray:
        """Return the dual prices: the marginal cost, in bins, of one more item of each width."""
        return self._inverse.sum(axis=0)

    def worth(self, patterns: np.ndarray) -> np.ndarray:
        """Return each pattern's value at the dual prices. Patterns valued above 1 save bins."""
        return np.einsum("ij,j->i", patterns, self.prices())

    def enter(self, pattern: np.ndarray, leaving: int | None = None) -> None:
        """Pivot a pattern into the basis. By default, the minimum ratio test picks ``leaving``."""
        nonzero = np.flatnonzero(pattern)
        direction = np.einsum("ij,j->i", self._inverse[:, nonzero], pattern[nonzero])
        if leaving is None:
            eligible = np.flatnonzero(direction > ROUNDING_EPSILON)
            leaving = eligible[(self.amounts[eligible] / direction[eligible]).argmin()]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > ROUNDING_EPSILON)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.patterns[leaving], self.amounts[leaving], self._inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )


def _build_greedy_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> _Basis:
    """Build an initial basis of greedy patterns, using each until one of its widths is exhausted."""
    basis = _Basis(demand)
    available = np.ones(len(widths), bool)
    while available.any():
        counts = _find_fullest_pattern(widths, capacity * available, capacity)
        leaving = min(
            np.flatnonzero(counts), key=lambda item: basis.amounts[item] / counts[item]
        )
        basis.enter(counts, leaving)
        available[leaving] = False
    return basis


def _find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each width, using one unbounded knapsack pass."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(widths)))
    n_fitting = np.searchsorted(widths, np.arange(capacity + 1), "right")
    for size in range(widths[0], capacity + 1):
        candidates = (
            values[size - widths[: n_fitting[size]]] + prices[: n_fitting[size]]
        )
        item = candidates.argmax()
        if candidates[item] > values[size - 1]:
            values[size], patterns[size] = (
                candidates[item],
                patterns[size - widths[item]],
            )
            patterns[size, item] += 1
        else:
            values[size], patterns[size] = values[size - 1], patterns[size - 1]
    return patterns[capacity - widths] + np.eye(len(widths))


def _find_fullest_pattern(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the pattern that contains the widest remaining item and wastes the least capacity."""
    counts = np.zeros_like(demand)
    counts[np.flatnonzero(demand)[-1]] = 1
    remaining = capacity - int(counts @ widths)
    items = np.repeat(
        np.arange(len(widths)), np.minimum(demand - counts, remaining // widths)
    )[::-1]

    # Subset-sum bitsets: bit k of reachable[i] is set if a subset of the first i items sums to k.
    reachable = [1]
    for width in widths[items].tolist():
        if reachable[-1] >> remaining:
            break
        reachable.append(
            (reachable[-1] | reachable[-1] << width) & ((2 << remaining) - 1)
        )
    target_sum = reachable.pop().bit_length() - 1
    for item, reachable_before in reversed(list(zip(items, reachable))):
        if not reachable_before >> target_sum & 1:
            counts[item] += 1
            target_sum -= int(widths[item])
    return counts
