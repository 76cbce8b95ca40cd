"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, Combinatorica 1981), on a histogram of lengths.

Large items are sorted into groups of equal cardinality and rounded up to their group's maximum length. That leaves
few enough sizes to solve a linear program (LP) over all bin configurations. The actual items then replace the
rounded ones, and the small items are packed with best-fit decreasing.

Identical bins are stored as one entry with a count, so runtime depends on the capacity rather than the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# An item is large if at most this many items of its length fit in a bin.
LARGE_PER_BIN = 3

# A (length, item count) pair.
Run = tuple[int, int]


class Bins(NamedTuple):
    """A group of `count` identical bins, each holding `content` with `free` capacity remaining."""

    free: int
    count: int
    content: tuple[Run, ...]

    def holding(self, length: int, n_items: int, count: int) -> "Bins":
        return Bins(
            self.free - length * n_items, count, (*self.content, (length, n_items))
        )


def plan_bins(histogram: Mapping[int, int], capacity: int, n_groups: int) -> list[Bins]:
    """Pack all items into bins, given a histogram that maps lengths from 1 to `capacity` to item counts."""
    small = {
        length: n
        for length, n in histogram.items()
        if capacity // length > LARGE_PER_BIN
    }
    large = sorted(
        (length, n) for length, n in histogram.items() if n and length not in small
    )
    bins = []
    if large:
        sizes, demands = _linear_grouping(large, n_groups)
        for configuration, count in sorted(
            _solve_covering_lp(_enumerate_configurations(sizes, capacity), demands)
        ):
            slot_sizes = [
                int(sizes[index]) for index in configuration if index < len(sizes)
            ]
            if len(slot_sizes) > 1:
                bins += _fill_bin_slots(slot_sizes, count, large, capacity)

    # Large items left over from rounding down the LP solution are packed with the small ones. So are items from
    # single-item configurations, since they may be able to share a bin at their actual lengths.
    return _best_fit_decreasing(bins, small | dict(large), capacity)


def _linear_grouping(items: list[Run], n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum length and item count of each equal-sized group, longest first. The last may be smaller."""
    lengths, counts = np.array(items[::-1]).T
    ends = counts.cumsum()
    group_starts = np.arange(0, ends[-1], math.ceil(ends[-1] / n_groups))
    return lengths[ends.searchsorted(group_starts, side="right")], np.diff(
        group_starts, append=ends[-1]
    )


def _enumerate_configurations(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return every multiset of sizes that fits in a bin, as rows of indices where `len(sizes)` marks an empty slot."""
    sizes = np.append(sizes, 0)
    rows = np.arange(len(sizes) - 1)[:, None]
    for _ in range(LARGE_PER_BIN - 1):
        fits = (sizes[rows].sum(axis=1, keepdims=True) + sizes <= capacity) & (
            np.arange(len(sizes)) >= rows[:, -1:]
        )
        row_indices, size_indices = np.nonzero(fits)
        rows = np.column_stack([rows[row_indices], size_indices])
    return rows


def _solve_covering_lp(
    configurations: np.ndarray, demands: np.ndarray
) -> Iterator[tuple[list[int], int]]:
    """Minimize the bins needed to cover `demands` with the revised simplex method, rounding each count down."""
    n = len(demands)
    basis = np.column_stack([np.arange(n), np.full((n, LARGE_PER_BIN - 1), n)])
    # Equal demands make the LP degenerate. Perturb them so every pivot improves the objective and the loop terminates.
    basis_inverse = np.eye(n)
    solution = demands / demands.max() + np.random.default_rng(0).random(n) * 1e-9
    slots = np.ascontiguousarray(configurations.T)
    while True:
        prices = np.append(basis_inverse.sum(axis=0), 0).take(slots).sum(axis=0)
        entering = configurations[prices.argmax()]
        if prices.max() <= 1 + 1e-7:
            break
        direction = basis_inverse[:, entering[entering < n]].sum(axis=1)
        ratios = np.divide(
            solution, direction, out=np.full(n, np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution -= direction * ratios[leaving]
        basis[leaving], basis_inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return zip(
        basis.tolist(), np.floor(basis_inverse @ demands + 1e-6).astype(int).tolist()
    )


def _fill_bin_slots(
    slot_sizes: list[int], count: int, remaining_items: list[Run], capacity: int
) -> list[Bins]:
    """Fill the rounded-up slots of `count` bins with actual items, removing them from the sorted `remaining_items`.

    Each slot takes the longest item that leaves room for the bin's later slots. If that item was meant for another
    slot, the shorter item it displaces fits there, so no extra bins are needed. This concentrates the slack from
    rounding in a few bins, where small items can use it, instead of fragmenting it across all of them.
    """
    bins = [Bins(capacity, count, ())] if count > 0 else []
    for slot in range(len(slot_sizes)):
        pending, bins, reserved = bins, [], sum(slot_sizes[slot + 1 :])
        while pending:
            bin_group = pending.pop()
            n_fitting = bisect_left(remaining_items, (bin_group.free - reserved + 1,))
            if n_fitting == 0:
                bins.append(bin_group)
                continue
            length, n = remaining_items.pop(n_fitting - 1)
            bins.append(bin_group.holding(length, 1, min(bin_group.count, n)))
            if n < bin_group.count:
                pending.append(bin_group._replace(count=bin_group.count - n))
            elif n > bin_group.count:
                insort(remaining_items, (length, n - bin_group.count))
    return [bin_group for bin_group in bins if bin_group.content]


def _best_fit_decreasing(
    bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Put each item, longest first, into the fullest bin that has room, opening a new bin if none does."""
    bins = sorted(bins)
    for length, n in sorted(histogram.items(), reverse=True):
        while n:
            index = bisect_left(bins, (length,))
            best_fit = bins.pop(index) if index < len(bins) else Bins(capacity, n, ())
            items_per_bin = min(best_fit.free // length, n)
            n_bins_used = min(best_fit.count, n // items_per_bin)
            insort(bins, best_fit.holding(length, items_per_bin, n_bins_used))
            if n_bins_used < best_fit.count and best_fit.content:
                insort(bins, best_fit._replace(count=best_fit.count - n_bins_used))
            n -= n_bins_used * items_per_bin
    return bins
