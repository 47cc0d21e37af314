"""Solve the cutting stock problem for a histogram of lengths by column generation (Gilmore and Gomory, 1961).

Sizes are integers from 1 to the capacity. A pattern gives the number of items of each size in one bin. Running time
depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Stop when no pattern's value exceeds the cost of a bin by more than this. It also bounds the relative optimality gap.
TOLERANCE = 1e-4

# Bins that waste more than this fraction of their capacity are repacked using exact lengths.
SLACK = 0.01

Plan = list[tuple[dict[int, int], int]]


def plan_exact_lengths(
    demand: dict[int, int], capacity: int, unit: int, max_waste: float = SLACK
) -> Plan:
    """Return (pattern, bin count) pairs over exact lengths that satisfy ``demand`` exactly.

    Lengths are rounded up to multiples of ``unit`` to keep the linear program small, and its patterns are then mapped
    back to exact lengths. Bins whose waste fraction exceeds ``max_waste`` are repacked without rounding, unless that
    would use more bins.
    """
    by_size: dict[int, Counter[int]] = {}
    for length, count in demand.items():
        by_size.setdefault(-(-length // unit), Counter())[length] = count

    filled, underfilled, to_repack = [], [], Counter()
    for rounded, bins_left in solve_cutting_stock(
        {size: counts.total() for size, counts in by_size.items()}, capacity // unit
    ):
        while bins_left:
            pattern, n_bins = {}, bins_left
            for size, count in rounded.items():
                for length, available in sorted(by_size[size].items(), reverse=True):
                    if assigned := min(count, available):
                        pattern[length], count, n_bins = (
                            assigned,
                            count - assigned,
                            min(n_bins, available // assigned),
                        )
            for length, count in pattern.items():
                by_size[-(-length // unit)][length] -= count * n_bins
            (
                filled
                if waste_fraction(pattern, capacity) <= max_waste
                else underfilled
            ).append((pattern, n_bins))
            bins_left -= n_bins

    for pattern, n_bins in underfilled:
        to_repack.update({length: count * n_bins for length, count in pattern.items()})
    return filled + min(
        _fill_bins(to_repack, capacity),
        underfilled,
        key=lambda plan: sum(n for _, n in plan),
    )


def waste_fraction(pattern: dict[int, int], capacity: int) -> float:
    """Return the fraction of a bin's capacity that a pattern leaves unused."""
    return (capacity - sum(size * count for size, count in pattern.items())) / capacity


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> Plan:
    """Return (pattern, bin count) pairs that satisfy the ``demand`` for each size exactly.

    The solution of the LP relaxation is rounded down. The few remaining items reuse its patterns where they still
    complete one, and the rest are packed first-fit decreasing.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    patterns, bin_counts = solve_relaxation(sizes, remaining, capacity)

    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        used = np.flatnonzero(pattern)
        n_bins = int(min(max_bins, *(remaining[used] // pattern[used])))
        if n_bins > 0:
            remaining[:] -= n_bins * pattern
            plan.append(
                (dict(zip(sizes[used].tolist(), pattern[used].tolist())), n_bins)
            )

    for pattern, bin_count in zip(patterns, bin_counts):
        allocate_bins(pattern, bin_count + 1e-6)
    for index in np.argsort(-(bin_counts % 1), kind="stable"):
        allocate_bins(patterns[index], bin_counts[index] > 1e-6)
    while remaining.any():
        allocate_bins(_first_fit(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method. Each iteration computes dual prices from the basis and pivots in the
    highest-value pattern.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / patterns.diagonal())
    # Perturb the demand slightly to avoid stalling at a degenerate vertex.
    bin_counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-7, 1e-6, len(demand))
    )
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        entering = find_best_pattern(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            return patterns, np.maximum(basis_inverse @ demand, 0)
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts -= step * direction
        basis_inverse -= np.outer(direction, pivot_row)
        patterns[leaving], bin_counts[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value item counts that fit in one bin (unbounded knapsack). ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size] + 1e-12:
            continue
        # Binary splitting: adding 1, 2, 4, ... copies in turn covers every possible count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            improved = candidate_value > best_value[size:] + 1e-12
            best_value[size:][improved], last_added[size:][improved] = (
                candidate_value[improved],
                index,
            )
            size, price = 2 * size, 2 * price

    pattern = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while last_added[free_capacity] >= 0:
        pattern[last_added[free_capacity]] += 1
        free_capacity -= sizes[last_added[free_capacity]]
    return pattern


def _fill_bins(remaining: Counter[int], capacity: int) -> Plan:
    """Pack greedily: start each bin with the largest remaining item, then add the items that minimise waste."""
    plan, remaining = [], Counter(dict(sorted(remaining.items(), reverse=True)))
    while remaining:
        largest = next(iter(remaining))
        pattern = Counter([largest])
        pattern += _max_subset_sum(remaining - pattern, capacity - largest)
        n_bins = min(remaining[size] // count for size, count in pattern.items())
        remaining -= Counter({size: count * n_bins for size, count in pattern.items()})
        plan.append((dict(pattern), n_bins))
    return plan


def _max_subset_sum(available: Counter[int], capacity: int) -> Counter[int]:
    """Return the items with the largest sum not exceeding ``capacity``, preferring earlier items.

    Reachable sums are stored as bitsets, where bit n represents the sum n.
    """
    items = []
    reachable_sums = [1]
    capacity_mask = (2 << capacity) - 1
    for size, count in available.items():
        if reachable_sums[-1] >> capacity:
            break
        for _ in range(min(count, capacity // size)):
            items.append(size)
            reachable_sums.append(
                (reachable_sums[-1] | reachable_sums[-1] << size) & capacity_mask
            )

    selected = Counter()
    total = reachable_sums.pop().bit_length() - 1
    for size, previous_sums in zip(reversed(items), reversed(reachable_sums)):
        if not previous_sums >> total & 1:
            selected[size] += 1
            total -= size
    return selected


def _first_fit(sizes: np.ndarray, available: np.ndarray, capacity: int) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    for index in np.flatnonzero(available)[::-1]:
        pattern[index] = min(available[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern
