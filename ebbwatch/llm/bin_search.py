"""Bin packing by best-fit decreasing, improved by a swap-based local search.

The search increases the sum of squared bin fills: an underfull bin gains fill by exchanging items
with an emptier one. This consolidates free space in the emptiest bins until they can be removed.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

MAX_SWEEPS = 30

# The sizes of up to two items that move between bins together.
Bundle = tuple[int, ...]


@dataclass(eq=False)
class Bin:
    """A bin's item sizes and total fill. Items of equal size are interchangeable."""

    sizes: list[int] = field(default_factory=list)
    fill: int = 0

    def trade(self, outgoing: Bundle, incoming: Bundle) -> None:
        """Remove the `outgoing` items and add the `incoming` items."""
        for size in outgoing:
            self.sizes.remove(size)
        self.sizes.extend(incoming)
        self.fill += sum(incoming) - sum(outgoing)

    def holds(self, bundle: Bundle) -> bool:
        """Return whether the bin contains every item in the bundle."""
        return all(self.sizes.count(size) >= bundle.count(size) for size in bundle)

    def bundles(self) -> list[Bundle]:
        """Return the distinct single items and pairs that can be moved out of the bin."""
        counts = Counter(self.sizes)
        equal_size_pairs = [(size, size) for size, count in counts.items() if count > 1]
        return [*combinations(counts, 1), *combinations(counts, 2), *equal_size_pairs]


def assign_bins(
    sizes: np.ndarray, capacity: int, max_sweeps: int = MAX_SWEEPS
) -> np.ndarray:
    """Return a zero-based bin id for each item. Sizes must be between 1 and `capacity`.

    The search stops when the bin count reaches its lower bound, a sweep finds no improving
    exchange, or `max_sweeps` is reached.
    """
    bins = _best_fit_decreasing(sizes.tolist(), capacity)
    return _run_local_search(
        bins, sizes, capacity, max_sweeps, fewest=-(-int(sizes.sum()) // capacity)
    )


def improve_bins(sizes: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Improve the assignment in `bin_ids` with the `assign_bins` local search, adding no bins.

    The search continues even when the bin count cannot be reduced, to consolidate free space.
    """
    bins: dict[int, Bin] = defaultdict(Bin)
    for size, bin_id in zip(sizes.tolist(), bin_ids.tolist()):
        bins[bin_id].trade((), (size,))
    return _run_local_search(list(bins.values()), sizes, capacity, MAX_SWEEPS, fewest=0)


def _run_local_search(
    bins: list[Bin], sizes: np.ndarray, capacity: int, max_sweeps: int, fewest: int
) -> np.ndarray:
    for _ in range(max_sweeps):
        if len(bins) == fewest or not _run_sweep(bins, capacity):
            break
        bins = [bin_ for bin_ in bins if bin_.sizes]

    assignments = sorted(
        (size, bin_id) for bin_id, bin_ in enumerate(bins) for size in bin_.sizes
    )
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[np.argsort(sizes, kind="stable")] = [bin_id for _, bin_id in assignments]
    return bin_ids


def _best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append(Bin())
        bins[bin_id].trade((), (size,))
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def _run_sweep(bins: list[Bin], capacity: int) -> bool:
    """Fill underfull bins, fullest first, by swapping with emptier ones. Return True on change."""
    underfull = sorted(
        (bin_ for bin_ in bins if bin_.fill < capacity), key=lambda bin_: -bin_.fill
    )
    candidates = _Market(underfull)
    improved = False
    for target in underfull:
        candidates.withdraw(target)
        while target.sizes and (
            exchange := _find_best_exchange(target, candidates, capacity)
        ):
            donor, outgoing, incoming = exchange
            target.trade(outgoing, incoming)
            donor.trade(incoming, outgoing)
            candidates.advertise(donor)
            improved = True
    return improved


def _find_best_exchange(
    target: Bin, candidates: "_Market", capacity: int
) -> tuple[Bin, Bundle, Bundle] | None:
    """Find the candidate move, 1-for-1 or 2-for-1 swap that most increases the squared fills."""
    best, best_gain = None, 0
    for outgoing in [(), *target.bundles()]:
        for n_incoming in (1, 2) if len(outgoing) == 1 else (1,):
            candidate = candidates.largest(
                n_incoming, sum(outgoing), sum(outgoing) + capacity - target.fill
            )
            if candidate:
                donor, incoming = candidate
                fill_delta = sum(incoming) - sum(outgoing)
                gain = 2 * fill_delta * (fill_delta + target.fill - donor.fill)
                if gain > best_gain:
                    best = (donor, outgoing, incoming)
                    best_gain = gain
    return best


class _Market:
    """Index of candidate bundles by item count and total size. Stale entries are removed lazily."""

    def __init__(self, donors: list[Bin]):
        self._donors = set(donors)
        self._offers: dict[tuple[int, int], list[tuple[Bin, Bundle]]] = {}
        self._kinds: list[tuple[int, int]] = []
        for donor in donors:
            self.advertise(donor)

    def advertise(self, donor: Bin) -> None:
        for bundle in donor.bundles():
            key = len(bundle), sum(bundle)
            if key not in self._offers:
                insort(self._kinds, key)
            self._offers.setdefault(key, []).append((donor, bundle))

    def withdraw(self, donor: Bin) -> None:
        self._donors.remove(donor)

    def largest(
        self, n_items: int, lower: int, upper: int
    ) -> tuple[Bin, Bundle] | None:
        """Return the latest entry of `n_items` items with the largest total in `(lower, upper]`."""
        index = bisect_right(self._kinds, (n_items, upper)) - 1
        while index >= 0 and self._kinds[index] > (n_items, lower):
            entries = self._offers[self._kinds[index]]
            while entries:
                donor, bundle = entries[-1]
                if donor in self._donors and donor.holds(bundle):
                    return donor, bundle
                entries.pop()
            del self._offers[self._kinds.pop(index)]
            index -= 1
        return None
