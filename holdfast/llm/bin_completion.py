"""Bin packing for a single group of items, using bin completion (Korf, 2002).

The branch-and-bound search fills one bin at a time, starting from the largest remaining item, and tries only
undominated completions. A branch is pruned once it wastes too much space to improve on the best known packing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bins = list[list[int]]

# Step limit after which the search for a bin's completions moves on to a higher waste range.
_MAX_STALLED_STEPS = 2000


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack sizes (1 to ``capacity``) with best-fit decreasing, then search for fewer bins within a ``steps`` budget."""
    return _BinCompletionSearch(sizes, capacity, steps).improve(
        best_fit_decreasing(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, in decreasing order of size, into the fullest bin that can hold it."""
    bins, residuals = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        residual, bin_idx = (
            residuals.pop(position)
            if position < len(residuals)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        insort(residuals, (residual - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count: total size plus waste that even split small items could not fill."""
    sorted_sizes = sorted(sizes)
    waste = carry = num_used = 0
    for size in reversed(sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]):
        num_fitting = bisect_right(sorted_sizes, capacity - size)
        carry += sum(sorted_sizes[num_used:num_fitting]) - (capacity - size)
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
        num_used = num_fitting
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self._stock = sorted(sizes)
        self._capacity = capacity
        self._steps = steps
        self._spare = 0

    def improve(self, best: Bins) -> Bins:
        """Search depth-first for fewer bins than ``best``. ``_spare`` is the current branch's waste budget."""
        remaining, capacity = self._stock, self._capacity
        lower_bound = bin_count_lower_bound(remaining, capacity)
        self._spare = (len(best) - 1) * capacity - sum(remaining)
        bins, stack = [], [self._fillings()]
        while stack and len(best) > lower_bound and self._steps > 0:
            if len(bins) == len(stack):
                self._spare += capacity - sum(bins[-1])
                for size in bins.pop():
                    insort(remaining, size)
            completion = next(stack[-1], None)
            if completion is None:
                stack.pop()
                continue
            bins.append(completion)
            self._spare -= capacity - sum(completion)
            for size in completion:
                del remaining[bisect_left(remaining, size)]
            if remaining:
                stack.append(self._fillings())
            else:
                best, self._spare = list(bins), -capacity
        return best

    def _fillings(self) -> Iterator[list[int]]:
        """Yield undominated completions containing the largest remaining item, in ranges of increasing waste."""
        min_waste = max_waste = 0
        while min_waste <= min(self._spare, self._capacity - self._stock[-1]):
            yield from self._fillings_wasting(min_waste, min(max_waste, self._spare))
            min_waste = max_waste + 1
            max_waste = 4 * max_waste + 3

    def _fillings_wasting(self, min_waste: int, max_waste: int) -> Iterator[list[int]]:
        remaining = self._stock
        selected = []
        residual = self._capacity - remaining[-1]
        end = len(remaining) - 1
        for _ in range(_MAX_STALLED_STEPS + self._capacity):
            self._steps -= 1
            end = bisect_right(remaining, residual, 0, end)
            if (
                end
                and residual // remaining[0] * remaining[end - 1]
                >= residual - max_waste
            ):
                end -= 1
                selected.append(remaining[end])
                residual -= remaining[end]
                continue
            if (
                not end
                and min_waste <= residual <= min(max_waste, self._spare)
                and not self._dominated(selected, residual)
            ):
                yield [remaining[-1], *selected]
            if not selected:
                return
            residual += selected[-1]
            end = bisect_left(remaining, selected.pop())

    def _dominated(self, selected: list[int], residual: int) -> bool:
        """Check whether an unselected item could be added, replace a smaller item, or replace several items."""
        remaining = self._stock
        used_counts = Counter([self._stock[-1], *selected])
        distinct_sizes, subset_sums = set(), set()
        for size in selected:
            subset_sums |= {total + size for total in subset_sums | distinct_sizes}
            distinct_sizes.add(size)
        swaps = [(size + 1, size + residual) for size in (0, *distinct_sizes)] + [
            (total, total + residual) for total in subset_sums
        ]
        for low, high in swaps:
            num_in_range = bisect_right(remaining, high) - bisect_left(remaining, low)
            if num_in_range > 0 and num_in_range > sum(
                count for size, count in used_counts.items() if low <= size <= high
            ):
                return True
        return False
