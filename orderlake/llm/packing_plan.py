"""Compute a sequence packing plan from the histogram of chunk lengths.

A *configuration* is a list of lengths that fit in one sequence. The cutting-stock linear program
minimizes the number of sequences whose configurations cover the histogram (Gilmore and Gomory,
1961). It has too many columns to enumerate, so multiplicative weight updates maintain a price for
each length, and a knapsack solver generates the highest-value configurations. The solution is
rounded down, and the remaining chunks are packed with best-fit decreasing.

Time and memory depend on the sequence capacity, not on the number of chunks.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]
Plan = Counter[Configuration]

# Covering all chunks of a length multiplies its price by exp(-PRICE_DECAY_RATE).
PRICE_DECAY_RATE = 0.1
# One step covers at most this fraction of the chunks of any length, or one chunk if that is more.
STEP_SIZE = 0.25
# A configuration is used while its value is at least this fraction of the best value.
TARGET_EFFICIENCY = 0.9995
# Maximum number of passes over the demand. Prices are adjusted between passes.
MAX_PASSES = 16
# Fractions of the solution to try keeping when rounding. Lower values leave more small chunks for best fit.
RETAINED_FRACTIONS = (1.0, 0.9)

_EPSILON = 1e-9


def plan_sequences(demand: list[int]) -> Plan:
    """Return sequence counts per configuration, covering exactly ``demand[n]`` chunks of length ``n``.

    The sequence capacity is the last index of ``demand``. ``demand[0]`` must be 0.
    """
    solution = solve_relaxation(demand)
    return min(
        (
            _round_solution(solution, demand, fraction)
            for fraction in RETAINED_FRACTIONS
        ),
        key=Counter.total,
    )


def solve_relaxation(demand: list[int]) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning fractional sequence counts that cover the demand.

    Prices start at the chunk lengths, which is correct when nearly every sequence can be filled.
    Otherwise, prices are raised for lengths that ended up in low-value configurations, and the
    demand is covered again.
    """
    counts = np.array(demand, float)
    prices = np.where(counts > 0, np.arange(len(demand)), 0.0)
    solutions, lower_bound = [], 0.0
    while len(solutions) < MAX_PASSES and prices.any():
        solutions.append(solution := _cover_demand(demand, prices.tolist()))
        values = {lengths: prices[list(lengths)].sum() for lengths in solution}
        max_value = max(values.values())
        lower_bound = max(lower_bound, counts @ prices / max_value)
        if TARGET_EFFICIENCY * sum(solution.values()) <= lower_bound + 1:
            break
        shortfall = np.zeros(len(demand))
        for lengths, amount in solution.items():
            np.add.at(
                shortfall, list(lengths), amount * (1 - values[lengths] / max_value)
            )
        prices = prices * np.exp(shortfall / np.maximum(counts, 1))
    return min(solutions, key=lambda solution: sum(solution.values()), default={})


def _cover_demand(demand: list[int], prices: list[float]) -> dict[Configuration, float]:
    """Cover the demand step by step, lowering the prices of the lengths that each step covers."""
    uncovered = list(map(float, demand))
    solution = defaultdict(float)
    while any(prices):
        for configuration in _iter_best_configurations(prices):
            length_counts = Counter(configuration).items()
            amount = min(
                min(max(STEP_SIZE * demand[length], 1), uncovered[length]) / n
                for length, n in length_counts
            )
            solution[configuration] += amount
            for length, n in length_counts:
                uncovered[length] -= amount * n
                prices[length] *= math.exp(
                    -PRICE_DECAY_RATE * amount * n / demand[length]
                )
                if uncovered[length] <= _EPSILON * demand[length]:
                    prices[length] = 0.0
    return solution


def _iter_best_configurations(prices: list[float]) -> Iterator[Configuration]:
    """Yield the best configuration containing each length, if its value is near the overall best.

    All lengths share one knapsack table. Prices only decrease while the caller consumes the
    configurations, so the initial best value remains a valid upper bound to compare against.
    """
    capacity = len(prices) - 1
    initial_prices = np.array(prices)
    best_values, last_added = _solve_knapsack(initial_prices)
    anchor_values = np.where(initial_prices > 0, initial_prices + best_values[::-1], 0)
    min_value = TARGET_EFFICIENCY * anchor_values.max()
    for anchor in np.flatnonzero(anchor_values >= min_value)[::-1].tolist():
        lengths, free_space = [anchor], capacity - anchor
        while length := last_added[free_space]:
            lengths.append(length)
            free_space -= length
        current_prices = [prices[length] for length in lengths]
        if all(current_prices) and sum(current_prices) >= min_value:
            yield tuple(sorted(lengths, reverse=True))


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning the best value and last added length per capacity.

    Lengths over half the capacity are skipped: only a configuration's anchor can be that long.
    Ties prefer longer chunks, which saves the short ones for gaps that nothing else can fill.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    last_added = np.zeros(capacity + 1, int)
    for length in np.flatnonzero(prices[: capacity // 2 + 1]).tolist():
        size, gain = length, prices[length]
        while size <= capacity and gain > best_values[size] - _EPSILON:
            candidate_values = best_values[:-size] + gain
            should_update = candidate_values > best_values[size:] - _EPSILON
            np.copyto(best_values[size:], candidate_values, where=should_update)
            np.copyto(last_added[size:], length, where=should_update)
            size, gain = 2 * size, 2 * gain
    return best_values, last_added.tolist()


def _round_solution(
    solution: dict[Configuration, float], demand: list[int], fraction: float
) -> Plan:
    plan = +Counter(
        {lengths: int(fraction * amount) for lengths, amount in solution.items()}
    )
    remaining_demand = list(demand)
    for configuration, count in plan.items():
        for length in configuration:
            remaining_demand[length] -= count
    return pack_best_fit(plan, remaining_demand)


def pack_best_fit(plan: Plan, demand: list[int]) -> Plan:
    """Add chunks to a plan by best-fit decreasing: longest first, into the fullest sequence with room."""
    capacity = len(demand) - 1
    by_free_space: list[Plan] = [Counter() for _ in range(capacity)]
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)][configuration] = count
    for length in range(capacity, 0, -1):
        n_chunks = demand[length]
        while n_chunks:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            lengths, n_available = (
                by_free_space[free_space].popitem()
                if free_space < capacity
                else ((), n_chunks)
            )
            copies = min(free_space // length, n_chunks)
            n_filled = min(n_available, n_chunks // copies)
            by_free_space[free_space - copies * length][
                lengths + (length,) * copies
            ] += n_filled
            if lengths and n_filled < n_available:
                by_free_space[free_space][lengths] = n_available - n_filled
            n_chunks -= copies * n_filled
    return Counter(
        {
            lengths: count
            for bucket in by_free_space
            for lengths, count in bucket.items()
        }
    )
