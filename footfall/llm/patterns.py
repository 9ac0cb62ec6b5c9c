"""Build a bin-packing plan from a histogram of item sizes.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). A pattern is
a list of sizes that share a bin. The planner enumerates patterns of up to three items that fill a
bin exactly, solves for the repeat counts that match the histogram with non-negative least squares
(NNLS), rounds the counts, and packs the remaining items with best-fit decreasing. Runtime depends
on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Maps each pattern to the number of bins that use it.
PackingPlan = Counter[tuple[int, ...]]

_TOLERANCE = 1e-9


def plan_bins(histogram: np.ndarray) -> PackingPlan:
    """Return a plan that packs exactly `histogram[size]` items of each size from 1 to the capacity.

    The capacity is the histogram's last index.
    """
    patterns = exact_fit_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    active = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    roundings = np.floor(repeats[active] + 0.01), np.rint(repeats[active])
    plans = (
        _complete_plan(patterns[active], rounded, histogram) for rounded in roundings
    )
    return min(plans, key=Counter.total)


def exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed sizes that sum to the capacity, padded with 0."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    first, second = (
        sizes.ravel() for sizes in np.meshgrid(*[np.flatnonzero(is_present)] * 2)
    )
    third = capacity - first - second
    patterns = np.column_stack([first, second, third])
    patterns = patterns[(first >= second) & (second >= third) & (third >= 0)]
    return patterns[is_present[patterns[:, 2]]]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram with non-negative least squares.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are sizes
    and so keeps the rounding error small. Squared errors are weighted by size because a large
    leftover item takes more space than a small one.
    """
    weights = np.arange(len(histogram)) / (len(histogram) - 1)
    scale = max(histogram.max(), 1)
    solver = _ActiveSet(patterns, weights, histogram / scale)
    first, second, third = np.ascontiguousarray(patterns.T)
    for _ in range(4 * len(histogram) if len(patterns) else 0):
        residual = solver.weighted_shortfall()
        gains = residual[first] + residual[second] + residual[third]
        best = gains.argmax()
        if gains[best] < _TOLERANCE or not solver.add(best, gains[best]):
            break
    repeats = np.zeros(len(patterns))
    repeats[solver.active] = solver.repeats * scale
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack items, largest first, into the fullest bins they fit, batching identical bins."""
    capacity = len(histogram) - 1
    bins_by_space = [PackingPlan() for _ in histogram]
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        bins_by_space[capacity] = PackingPlan({(): remaining})
        while remaining:
            free_space = next(
                space for space in range(size, capacity + 1) if bins_by_space[space]
            )
            pattern, num_available = bins_by_space[free_space].popitem()
            per_bin = min(free_space // size, remaining)
            num_filled = min(num_available, remaining // per_bin)
            if num_filled < num_available:
                bins_by_space[free_space][pattern] = num_available - num_filled
            bins_by_space[free_space - per_bin * size][
                pattern + (size,) * per_bin
            ] += num_filled
            remaining -= num_filled * per_bin
    return PackingPlan(
        {key: count for bins in bins_by_space[:capacity] for key, count in bins.items()}
    )


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    """Apply the patterns, capped by the available items, then pack the remainder by best fit."""
    plan = PackingPlan()
    remaining = histogram.astype(np.int64)
    for row, target_repeats in zip(patterns.tolist(), repeats.tolist()):
        pattern = tuple(size for size in row if size)
        max_repeats = min(
            int(remaining[size]) // pattern.count(size) for size in pattern
        )
        plan[pattern] = min(int(target_repeats), max_repeats)
        np.subtract.at(remaining, list(pattern), plan[pattern])
    return plan + best_fit_decreasing(remaining)


class _ActiveSet:
    """Least-squares fit over the active patterns that maintains their inverse Gram matrix."""

    def __init__(
        self, patterns: np.ndarray, weights: np.ndarray, target: np.ndarray
    ) -> None:
        self._patterns = patterns
        self._weights = weights
        self._target = target
        self._storage = np.zeros((len(target) + 1, len(target) + 1))
        self.active = np.zeros(0, np.int64)
        self.repeats = np.zeros(0)

    def weighted_shortfall(self) -> np.ndarray:
        """Return the weighted residual (target minus fitted value) for each size."""
        sizes = self._patterns[self.active].ravel()
        fitted = np.bincount(sizes, np.repeat(self.repeats, 3), len(self._target))
        return self._weights * (self._target - fitted)

    def add(self, pattern_index: int, gain: float) -> bool:
        """Add a pattern and refit, or return False if it depends linearly on the active set."""
        column = np.bincount(self._patterns[pattern_index], minlength=len(self._target))
        gram_column = (self._weights * column)[self._patterns[self.active]].sum(axis=1)
        coefficients = self._inverse @ gram_column
        schur_complement = self._weights @ column**2 - gram_column @ coefficients
        if schur_complement < _TOLERANCE or len(self.active) == len(self._target):
            return False
        self.active, self.repeats = np.append(self.active, pattern_index), np.append(
            self.repeats, 0
        )
        direction = np.append(-coefficients, 1)
        self._inverse[-1] = self._inverse[:, -1] = 0
        self._update_inverse(direction, 1 / schur_complement)
        self._move_towards(self.repeats + direction * gain / schur_complement)
        return True

    @property
    def _inverse(self) -> np.ndarray:
        return self._storage[: len(self.active), : len(self.active)]

    def _update_inverse(self, vector: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > _TOLERANCE**2)
        for start in range(0, len(rows), 64):
            block = rows[start : start + 64]
            self._inverse[block] += np.outer(vector[block] * factor, vector)

    def _move_towards(self, optimum: np.ndarray) -> None:
        """Step to the unconstrained optimum, dropping patterns whose count hits 0 on the way."""
        while len(negative := np.flatnonzero(optimum < 0)):
            steps = self.repeats[negative] / (
                self.repeats[negative] - optimum[negative]
            )
            drop_index = negative[steps.argmin()]
            self.repeats = np.maximum(
                self.repeats + steps.min() * (optimum - self.repeats), 0
            )
            pivot_row = self._inverse[drop_index].copy()
            optimum = optimum - pivot_row * optimum[drop_index] / pivot_row[drop_index]
            self._update_inverse(pivot_row, -1 / pivot_row[drop_index])
            for values in (
                self._inverse,
                self._inverse.T,
                self.active,
                self.repeats,
                optimum,
            ):
                values[drop_index] = values[-1]
            self.active, self.repeats, optimum = (
                self.active[:-1],
                self.repeats[:-1],
                optimum[:-1],
            )
        self.repeats = optimum
