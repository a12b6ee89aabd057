"""Column generation solver for the cutting-stock problem on a length histogram (Gilmore and Gomory, 1961).

``demand[size]`` items of each size are packed into bins of capacity ``len(demand) - 1``. A pattern holds the number
of items of each size in one bin. Runtime depends only on the bin capacity, not on the number of items.
"""

import numpy as np

_EPSILON = 1e-9


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack for each capacity, returning its best value and one chosen item size (0 if none)."""
    best_values = np.zeros(len(prices))
    chosen_sizes = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + best_values[:capacity]
        remaining = int(
            np.argmax(candidates >= candidates.max() - _EPSILON / len(prices))
        )
        if candidates[remaining] > 0:
            best_values[capacity], chosen_sizes[capacity] = (
                candidates[remaining],
                capacity - remaining,
            )
    return best_values, chosen_sizes


def _reconstruct_bin(size: int, chosen_sizes: list[int]) -> list[int]:
    """Return the item sizes in the highest-value bin that contains an item of ``size``."""
    sizes = [size]
    remaining = len(chosen_sizes) - 1 - size
    while chosen_sizes[remaining]:
        sizes.append(chosen_sizes[remaining])
        remaining -= chosen_sizes[remaining]
    return sizes


def _find_fullest_pattern(demand: np.ndarray) -> np.ndarray:
    """Find the fullest pattern that contains the largest remaining item, using a bitset of subset sums."""
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)[::-1]
    largest, *other_sizes = np.repeat(
        sizes, np.minimum(demand[sizes], capacity // sizes)
    ).tolist()
    reachable = [1 << largest]
    for size in other_sizes:
        if reachable[-1] >> capacity:
            break
        reachable.append(
            (reachable[-1] | reachable[-1] << size) & (2 ** (capacity + 1) - 1)
        )
    items = [largest]
    total = reachable[-1].bit_length() - 1
    for size, prev_reachable in reversed(list(zip(other_sizes, reachable[:-1]))):
        if not prev_reachable >> total & 1:
            items.append(size)
            total -= size
    return np.bincount(items, minlength=capacity + 1)


def _build_greedy_basis(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis of one pattern per size, with fractional usage counts.

    Each pattern exhausts the demand for one size, so the patterns are linearly independent.
    """
    remaining = demand.copy()
    patterns = []
    counts = []
    while remaining.any():
        pattern = _find_fullest_pattern((remaining > 0) * len(remaining))
        sizes = np.flatnonzero(pattern)
        exhausted_size = sizes[np.argmin(remaining[sizes] / pattern[sizes])]
        patterns.append(pattern)
        counts.append(remaining[exhausted_size] / pattern[exhausted_size])
        remaining[sizes] = (remaining[sizes] - counts[-1] * pattern[sizes]).clip(
            min=_EPSILON
        )
        remaining[exhausted_size] = 0
    return np.array(patterns, np.int64).reshape(-1, len(demand)), np.array(counts)


def solve_lp_relaxation(
    demand: np.ndarray, gap: float = 2e-4, iterations: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within ``gap``, returning the patterns (one per row) and their usage counts.

    Uses the revised simplex method. Each of at most ``iterations`` rounds solves a knapsack over the dual prices to
    generate one candidate column per size. Candidates are repriced in turn and enter the basis if they still improve
    the objective. Every basis is feasible, so stopping early only adds padding.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    size_to_row = np.cumsum(demand > 0) - 1
    # Perturb the demand slightly to break degenerate ties, which could make the simplex method cycle.
    patterns, counts = _build_greedy_basis(
        demand
        + (demand > 0) * np.random.default_rng(0).uniform(1e-7, 1e-6, len(demand))
    )
    basis_inverse = np.linalg.inv(patterns[:, sizes].T)
    prices = np.zeros(capacity + 1)
    lower_bound = demand @ np.arange(capacity + 1) / capacity
    prices[sizes] = basis_inverse.sum(axis=0)
    for _ in range(iterations if len(sizes) else 0):
        best_values, chosen_sizes = _solve_knapsack(
            np.where(demand > 0, prices, -np.inf)
        )
        column_values = prices[sizes] + best_values[capacity - sizes]
        lower_bound = max(lower_bound, counts.sum() / column_values.max())
        if counts.sum() <= lower_bound * (1 + max(gap, 10 * _EPSILON)):
            break
        for size in sizes[
            np.argsort(-column_values)[: np.count_nonzero(column_values > 1 + _EPSILON)]
        ]:
            items = _reconstruct_bin(size, chosen_sizes)
            gain = prices[items].sum() - 1
            if gain <= (column_values.max() - 1) / 4:
                continue
            direction = basis_inverse[:, size_to_row[items]].sum(axis=1)
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            blocking_rows = nonzero_rows[direction[nonzero_rows] > 1e-7]
            leaving = blocking_rows[
                np.argmin(counts[blocking_rows] / direction[blocking_rows])
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            basis_inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
            counts = (counts - step * direction).clip(min=0)
            basis_inverse[leaving], counts[leaving] = pivot_row, step
            prices[sizes] -= gain * pivot_row
            patterns[leaving] = np.bincount(items, minlength=capacity + 1)
    return patterns, counts


def solve_cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer usage counts that meet the demand exactly.

    The LP solution is rounded down, and the few remaining items are packed greedily, largest first.
    """
    remaining, plan = demand.astype(np.int64), []

    def apply_pattern(pattern: np.ndarray, max_count: float) -> None:
        in_pattern = pattern > 0
        if count := int(
            min(max_count, (remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            plan.append((pattern, count))
            remaining[in_pattern] -= count * pattern[in_pattern]

    for pattern, fractional_count in zip(*solve_lp_relaxation(demand)):
        apply_pattern(pattern, fractional_count + 1e-4)
    while remaining.any():
        apply_pattern(_find_fullest_pattern(remaining), np.inf)
    return plan
