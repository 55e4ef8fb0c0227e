"""Bin packing by bin completion (Korf, 2002): a branch-and-bound search over whole bins instead of single items.

Each node takes the largest remaining item and branches over the undominated completions of its bin. A branch is
pruned when its wasted space, plus a lower bound on the waste of the remaining items, rules out using fewer bins than
the incumbent. Incumbents come from best-fit decreasing. Items are represented only by size, so items of equal size
never create symmetric branches.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[Sequence[int]]

# One step is one item tried in a completion. Adding a size to the subset-sum bitset costs this fraction of a step.
_STEPS_PER_SHIFT = 0.25


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, largest first, in the fullest bin that has room for it."""
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        residual, contents = capacity, []
        if feasible_bits := residual_bits >> size:
            residual = size + _lowest_set_bit(feasible_bits)
            contents = bins_by_residual[residual].pop()
            residual_bits ^= (not bins_by_residual[residual]) << residual
        contents.append(size)
        bins_by_residual[residual - size].append(contents)
        residual_bits |= 1 << residual - size
    return [contents for bins in bins_by_residual.values() for contents in bins]


def complete_bins(
    sizes: Sequence[int], capacity: int, max_steps: int, known: Bins | None = None
) -> Bins:
    """Return the packing with the fewest bins, or the best one found within `max_steps`.

    The result never uses more bins than best-fit decreasing or the `known` packing, if given.
    """
    search = _BinCompletionSearch(sizes, capacity, max_steps)
    search.offer(best_fit_decreasing(sizes, capacity))
    if known is not None:
        search.offer(known)
    search.run()
    return search.best


class _BinCompletionSearch:
    """Search state. `counts` holds the remaining item count per size, and `present` is a bitset of remaining sizes."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(sizes)
        self.counts = array("q", bytes(8 * (capacity + 1)))
        self.present = 0
        self.path: Bins = []
        self.best: Bins = [[size] for size in sizes]
        self.waste = 0
        self._move(sizes, 1)

    def offer(self, bins: Bins) -> None:
        """Update the incumbent if the given packing uses fewer bins, breaking ties by less fragmented free space."""
        self.best = min(
            self.best,
            bins,
            key=lambda packing: (
                len(packing),
                -sum(sum(contents) ** 2 for contents in packing),
            ),
        )

    def run(self) -> None:
        if not self.present:
            return
        lower_bound = self._fewest_bins()
        branches = [self._branch()]
        is_first_dive = True
        while branches and len(self.best) > lower_bound:
            has_child = next(branches[-1], False)
            should_expand = (
                has_child and self.present and self._waste_ahead() <= self._spare()
            )
            if (
                not self.present
                or self.steps_left <= 0
                or (is_first_dive and not has_child)
            ):
                remaining_sizes = np.repeat(
                    np.arange(self.capacity + 1), self.counts
                ).tolist()
                self.offer(
                    self.path + best_fit_decreasing(remaining_sizes, self.capacity)
                )
                is_first_dive = False
            if self.steps_left <= 0:
                return
            if should_expand:
                branches.append(self._branch())
            elif not has_child:
                branches.pop()

    def _branch(self) -> Iterator[bool]:
        """Apply each undominated completion of the largest item's bin in turn, backtracking when resumed."""
        largest = self.present.bit_length() - 1
        residual = self.capacity - largest
        self._move([largest], -1)
        for completion in self._fillings(residual):
            free_space = residual - sum(completion)
            self._move(completion, -1)
            self.steps_left -= 1 + len(completion)
            if not self._is_dominated(completion, free_space):
                self.path.append((largest, *completion))
                self.waste += free_space
                yield True
                self.waste -= free_space
                self.path.pop()
            self._move(completion, 1)
        self._move([largest], 1)

    def _fillings(self, residual: int) -> Iterator[tuple[int, ...]]:
        """Yield completions that fit the residual capacity and the waste budget, fullest first, then by fewest items."""
        feasible_bits = self.present & _mask_up_to(residual)
        if not feasible_bits or feasible_bits >> residual:
            yield (residual,) if feasible_bits else ()
            return
        smallest = _lowest_set_bit(feasible_bits)
        largest = feasible_bits.bit_length() - 1
        for total in self._totals(feasible_bits, residual):
            for n_items in range(max(1, -(-total // largest)), total // smallest + 1):
                if residual - total > self._spare() or self.steps_left <= 0:
                    return
                yield from self._subsets(total, n_items, smallest, largest)

    def _totals(self, feasible_bits: int, residual: int) -> Iterator[int]:
        """Yield the subset sums up to `residual` in descending order. An exact fit is yielded as soon as it is found."""
        sums = 1
        mask = _mask_up_to(residual)
        found_exact_fit = False
        for size in _iter_set_bits_descending(feasible_bits):
            for _ in range(min(self.counts[size], residual // size)):
                sums |= sums << size & mask
            self.steps_left -= _STEPS_PER_SHIFT
            if not found_exact_fit and sums >> residual:
                found_exact_fit = True
                yield residual
        yield from _iter_set_bits_descending(sums & mask >> 1)

    def _subsets(
        self, total: int, n_items: int, smallest: int, largest: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield the subsets of `n_items` items, each at most `largest`, that sum to `total`.

        Subsets of similarly sized items come first, which saves the small items for later bins.
        """
        low = -(-total // n_items)
        high = min(largest, total - (n_items - 1) * smallest)
        candidate_bits = (
            self.present >> low & _mask_up_to(high - low) if low <= high else 0
        )
        while candidate_bits and self.steps_left > 0:
            size = low + _lowest_set_bit(candidate_bits)
            candidate_bits = candidate_bits & candidate_bits - 1
            for copies in range(min(self.counts[size], n_items, total // size), 0, -1):
                self.steps_left -= 1
                remainder = total - copies * size
                n_remaining = n_items - copies
                if not n_remaining:
                    yield (size,) * copies
                elif n_remaining * smallest <= remainder <= n_remaining * (size - 1):
                    for subset in self._subsets(
                        remainder, n_remaining, smallest, size - 1
                    ):
                        yield (size,) * copies + subset

    def _is_dominated(self, completion: Sequence[int], free_space: int) -> bool:
        """Return whether a remaining item could be added to the bin, or replace one smaller item or several items."""
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating_bits = (
            _dilate_bits(multi_item_sums, free_space + 1)
            | _dilate_bits(single_item_sums | 1, free_space) << 1
        )
        return bool(dominating_bits & self.present)

    def _waste_ahead(self) -> int:
        """Return a lower bound on future waste: space next to items over half a bin that remaining items cannot fill."""
        counts = np.frombuffer(self.counts, np.int64)
        half = (self.capacity + 1) // 2
        if not self.present >> half:
            return 0
        self.steps_left -= 1 + half // 128
        return int(
            np.cumsum((counts[::-1][:half] - counts[:half]) * np.arange(half)).max()
        )

    def _fewest_bins(self) -> int:
        """Return a lower bound on bins, from the space required and how many items of at least each size fit in one."""
        cumulative_counts = np.cumsum(self.counts[:0:-1])
        cardinality_bound = np.ceil(
            cumulative_counts / (self.capacity // np.arange(self.capacity, 0, -1))
        ).max()
        return max(
            int(cardinality_bound),
            -(-(self.total + self._waste_ahead()) // self.capacity),
        )

    def _spare(self) -> int:
        """Return the remaining waste budget for a packing that beats the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def _move(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] == (delta > 0):
                self.present ^= 1 << size


def _mask_up_to(bit: int) -> int:
    return (2 << bit) - 1


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        yield (highest := bits.bit_length() - 1)
        bits ^= 1 << highest


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of `width` bits starting at that position."""
    dilated, current_width = bits if width else 0, 1
    while current_width < width:
        dilated |= dilated << min(current_width, width - current_width)
        current_width *= 2
    return dilated
