"""Plan a bin packing from a histogram of item sizes.

Items of the same size are interchangeable, so planning time and memory depend only on the bin
capacity, not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of `count` identical bins. `contents` maps item size to item count per bin."""

    contents: Counter[int]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix bins that belong to an optimal packing, then pack the rest by best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter[int]]:
    """Extract sets of up to three items that dominate every other bin for one of their items.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct item
    of A. Swapping them never adds a bin, so the optimum is preserved (Martello and Toth, 1990).
    Removing items only removes alternatives, so a dominating set is fixed as many times as the
    item counts allow. Returns the fixed bins and the remaining items.
    """
    remaining, fixed_bins = +Counter(histogram), []
    prev_n_fixed = None
    while prev_n_fixed != len(fixed_bins):
        prev_n_fixed = len(fixed_bins)
        for size in sorted(remaining, reverse=True):
            while size in remaining and (
                dominating := _find_dominating_set(size, remaining, capacity)
            ):
                contents = Counter(dominating)
                count = min(remaining[item] // n for item, n in contents.items())
                fixed_bins.append(BinGroup(contents, count))
                remaining -= Counter({item: n * count for item, n in contents.items()})
    return fixed_bins, remaining


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin that fits it, or else open a new bin."""

    def free_space(group: BinGroup) -> int:
        return capacity - sum(size * n for size, n in group.contents.items())

    open_bins: list[BinGroup] = []
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            idx = bisect_left(open_bins, size, key=free_space)
            best_fit = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else BinGroup(Counter(), n_remaining)
            )
            # A bin remains the best fit for this size until no more items fit.
            per_bin = min(free_space(best_fit) // size, n_remaining)
            n_filled = min(best_fit.count, n_remaining // per_bin)
            insort(
                open_bins,
                BinGroup(best_fit.contents + Counter({size: per_bin}), n_filled),
                key=free_space,
            )
            if best_fit.contents and n_filled < best_fit.count:
                insort(
                    open_bins,
                    BinGroup(best_fit.contents, best_fit.count - n_filled),
                    key=free_space,
                )
            n_remaining -= n_filled * per_bin
    return open_bins


def _find_dominating_set(
    size: int, remaining: Counter[int], capacity: int
) -> tuple[int, ...] | None:
    free_space = capacity - size
    # Three items per size are enough to represent every set of up to three candidates.
    candidates = [
        other
        for other in sorted(remaining)
        if other <= free_space
        for _ in range(min(remaining[other] - (other == size), 3))
    ]
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if largest == free_space:
        return size, largest
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None

    # At most two candidates fit in the bin together.
    pairs = [
        (larger, candidates[n_fitting - 1])
        for idx, larger in enumerate(candidates)
        if (n_fitting := bisect_right(candidates, free_space - larger, hi=idx))
    ]
    if all(sum(pair) <= largest for pair in pairs):
        return size, largest
    larger, smaller = pairs[-1]
    if larger == largest and all(other <= smaller for _, other in pairs):
        return size, larger, smaller
    return None
