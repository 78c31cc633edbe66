"""Bin packing on a histogram of item sizes: Martello and Toth's reduction (1990), then best fit decreasing.

Items of equal size are interchangeable, as are bins with the same contents. Both steps therefore work on counts,
and their cost depends on the capacity but not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

# The sizes of the items in one bin, largest first.
Pattern = tuple[int, ...]


def plan_bins(size_counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern, given the item count for each size."""
    if not all(0 < size <= capacity for size in size_counts):
        raise ValueError(f"Item sizes must lie between 1 and {capacity}.")
    fixed_bins, remaining = fix_dominant_bins(size_counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    size_counts: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining items.

    Removing items only removes alternatives, so a bin stays dominant while its items are still available.
    Removal can also make other bins dominant, so the pass over the sizes repeats until nothing changes.
    """
    remaining, fixed_bins = +Counter(size_counts), Counter()
    while True:
        previous_count = remaining.total()
        for size in sorted(remaining, reverse=True):
            while size in remaining:
                dominant_items = _find_dominant_items(
                    remaining - Counter([size]), capacity - size
                )
                if dominant_items is None:
                    break
                items = Counter([size, *dominant_items])
                n_bins = min(remaining[item] // count for item, count in items.items())
                fixed_bins[tuple(sorted(items.elements(), reverse=True))] += n_bins
                remaining -= Counter(
                    {item: count * n_bins for item, count in items.items()}
                )
        if remaining.total() == previous_count:
            return fixed_bins, remaining


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each item, in decreasing size order, to the bin with the least free space that fits it."""
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity)]
    for size in sorted(size_counts, reverse=True):
        n_remaining = size_counts[size]
        while n_remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(size, capacity)
                    if bins_by_space[free_space]
                ),
                capacity,
            )
            pattern, n_available = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), n_remaining)
            )
            # Adding an item makes the best-fit bin an even tighter fit, until this size no longer fits.
            items_per_bin = min(free_space // size, n_remaining)
            n_used = min(n_available, n_remaining // items_per_bin)
            bins_by_space[free_space - items_per_bin * size].append(
                (pattern + (size,) * items_per_bin, n_used)
            )
            if pattern and n_available > n_used:
                bins_by_space[free_space].append((pattern, n_available - n_used))
            n_remaining -= n_used * items_per_bin
    pattern_counts = Counter()
    for pattern, n_bins in (entry for bins in bins_by_space for entry in bins):
        pattern_counts[pattern] += n_bins
    return pattern_counts


def _find_dominant_items(size_counts: Counter[int], free_space: int) -> Pattern | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or ``None`` if none provably do.

    Set A dominates set B if B can be partitioned into subsets that each total no more than a distinct item of A.
    """
    candidate_sizes = sorted(
        (size for size in size_counts if size <= free_space), reverse=True
    )
    if not candidate_sizes:
        return ()
    largest = candidate_sizes[0]
    if (
        largest == free_space
        or _max_subset_sum(size_counts, candidate_sizes, free_space) == largest
    ):
        return (largest,)

    items = [size for size in candidate_sizes for _ in range(min(size_counts[size], 3))]
    three_fit = len(items) >= 3 and sum(items[-3:]) <= free_space
    second = next((size for size in items[1:] if largest + size <= free_space), None)
    if three_fit or second is None:
        return None
    larger_items = [size for size in items if size > second]
    two_larger_fit = len(larger_items) >= 2 and sum(larger_items[-2:]) <= free_space
    return None if two_larger_fit else (largest, second)


def _max_subset_sum(size_counts: Counter[int], sizes: list[int], limit: int) -> int:
    """Return the largest subset sum not exceeding ``limit``. Bit n of the bitset marks sum n as reachable."""
    reachable_sums, limit_mask = 1, (2 << limit) - 1
    for size in sizes:
        for _ in range(min(size_counts[size], limit // size)):
            reachable_sums |= (reachable_sums << size) & limit_mask
    return reachable_sums.bit_length() - 1
