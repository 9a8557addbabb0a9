"""Bin packing over a length histogram using the configuration linear program (LP).

A *pattern* is a multiset of lengths that fits in one sequence. The LP minimises the number of sequences
needed to cover all pieces of every length, allowing fractional pattern counts. Its size depends only
on the capacity, so planning for a trillion pieces costs the same as planning for a million.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np

from fairsketch.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# (length, count) pairs, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

PRICING_ROUNDS = 30
UPDATES_PER_ROUND = 30
ROUNDING_PASSES = 3

# Each update multiplies a pattern's weight by value ** SOFTMAX_SHARPNESS and a price by shortage ** PRICE_STEP_SIZE.
SOFTMAX_SHARPNESS = 60.0
PRICE_STEP_SIZE = 0.1

# Initial weight and pruning threshold, as fractions of the maximum copies that a pattern's scarcest length allows.
NEW_PATTERN_WEIGHT = 0.03
PATTERN_PRUNE_THRESHOLD = 1e-3


@dataclass(frozen=True)
class PackingPlan:
    """The number of sequences per pattern, and a lower bound on the sequence count of any packing."""

    patterns: dict[Pattern, int]
    lower_bound: int

    @property
    def sequences(self) -> int:
        return sum(self.patterns.values())


def _extend_pattern(pattern: Pattern, length: int, count: int) -> Pattern:
    counts = dict(pattern)
    counts[length] = counts.get(length, 0) + count
    return tuple(sorted(counts.items(), reverse=True))


def solve_pricing_problem(prices: np.ndarray) -> tuple[list[Pattern], float]:
    """Return the highest-value pattern containing each length with a nonzero price, and the overall maximum value.

    ``prices`` is indexed by length, up to the capacity. A single unbounded knapsack table serves all lengths.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_patterns: list[Pattern] = [()]
    for size in range(1, capacity + 1):
        candidates = best_values[:size] + prices[size:0:-1]
        remainder = int(candidates.argmax())
        best_values[size] = candidates[remainder]
        best_patterns.append(
            _extend_pattern(best_patterns[remainder], size - remainder, 1)
            if prices[size - remainder]
            else best_patterns[remainder]
        )
    lengths = np.flatnonzero(prices).tolist()
    return [
        _extend_pattern(best_patterns[capacity - length], length, 1)
        for length in lengths
    ], best_values[capacity]


def solve_relaxation(demand: np.ndarray) -> tuple[dict[Pattern, float], float]:
    """Return fractional pattern counts that approximately meet ``demand``, and a proven lower bound on the LP optimum.

    The primal and dual variables both use multiplicative weight updates. The price of an under-covered length
    rises, as does the weight of a pattern whose value exceeds its cost of one sequence. Between rounds of
    updates, knapsack-based column generation adds the highest-value patterns at the current prices. Dividing
    the prices by the maximum pattern value makes them dual feasible, which gives the bound.
    """
    capacity = len(demand) - 1
    has_demand = demand > 0
    prices = np.where(has_demand, np.arange(capacity + 1) / capacity, 0.0)
    rng = np.random.default_rng(0)
    pool: dict[Pattern, float] = {}
    bound = 0.0
    for _ in range(PRICING_ROUNDS):
        # Perturb the prices to break ties among the many patterns that fill a sequence exactly.
        perturbed_prices = prices * (1 + 1e-4 * rng.random(capacity + 1) * prices)
        new_patterns, max_value = solve_pricing_problem(perturbed_prices)
        bound = max(bound, float(perturbed_prices @ demand) / max_value)
        pool = dict.fromkeys(new_patterns, 0.0) | pool

        offsets = lengths_to_offsets(np.fromiter(map(len, pool), np.int64))
        lengths, counts = (
            np.fromiter(chain.from_iterable(chain.from_iterable(pool)), np.int64)
            .reshape(-1, 2)
            .T.copy()
        )
        pattern_indices = offsets_to_row_indices(offsets)
        max_copies = np.minimum.reduceat(demand[lengths] / counts, offsets[:-1])
        weights = np.fromiter(pool.values(), float)
        num_new = len(set(new_patterns))
        weights[:num_new] = np.maximum(
            weights[:num_new], NEW_PATTERN_WEIGHT * max_copies[:num_new]
        )
        for _ in range(UPDATES_PER_ROUND):
            coverage = np.bincount(
                lengths, counts * weights[pattern_indices], capacity + 1
            )
            shortage = np.clip(demand / np.maximum(coverage, 1e-12), 0.2, 5.0) ** (
                1 / SOFTMAX_SHARPNESS
            )
            pattern_values = np.bincount(
                pattern_indices, counts * (prices * shortage)[lengths]
            )
            weights *= np.clip(pattern_values**SOFTMAX_SHARPNESS, 0.2, 5.0)
            prices *= shortage**PRICE_STEP_SIZE
        pool = {
            pattern: weight
            for pattern, weight, keep in zip(
                pool, weights, weights > PATTERN_PRUNE_THRESHOLD * max_copies
            )
            if keep
        }
    return pool, bound


def _dual_feasible_lower_bound(demand: np.ndarray) -> float:
    """Compute a lower bound from dual feasible functions, useful when long pieces leave gaps that cannot be filled.

    For each unit size, a piece under half the capacity is priced either by its number of whole units, or by its
    length if that is at least one unit. A longer piece is priced at 1 minus the price of the space it leaves.
    In both cases no pattern's value exceeds one sequence, so the prices are dual feasible.
    """
    capacity = len(demand) - 1
    lengths, bound = np.arange(capacity + 1), 0.0
    for unit in range(1, (capacity + 1) // 2 + 1):
        for base_prices in (
            lengths // unit / (capacity // unit),
            lengths * (lengths >= unit) / capacity,
        ):
            prices = np.select(
                [2 * lengths < capacity, 2 * lengths > capacity],
                [base_prices, 1 - base_prices[::-1]],
                0.5,
            )
            bound = max(bound, float(prices @ demand))
    return bound


def _round_solution(
    solution: dict[Pattern, float], demand: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Return integer pattern counts and the residual demand.

    Counts are first rounded down, then fractional parts of at least 0.5 are rounded up while pieces remain.
    """
    residual = demand.tolist()
    selected: Counter[Pattern] = Counter()
    floor_counts = [
        (pattern, int(weight))
        for pattern, weight in sorted(solution.items(), reverse=True)
    ]
    round_ups = [
        (p, 1)
        for p in sorted(solution, key=lambda p: -(solution[p] % 1))
        if solution[p] % 1 >= 0.5
    ]
    for pattern, copies in floor_counts + round_ups:
        if copies := min(
            copies, *(residual[length] // count for length, count in pattern)
        ):
            selected[pattern] += copies
            for length, count in pattern:
                residual[length] -= copies * count
    return selected, np.array(residual)


def best_fit_decreasing(
    partial_packing: Counter[Pattern], demand: np.ndarray
) -> Counter[Pattern]:
    """Add each piece, longest first, to the fullest sequence it fits in. Identical sequences are updated in bulk."""
    capacity = len(demand) - 1
    by_free_space: list[Counter[Pattern]] = [Counter() for _ in range(capacity + 1)]
    for pattern, copies in partial_packing.items():
        by_free_space[capacity - sum(length * count for length, count in pattern)][
            pattern
        ] = copies
    by_free_space[capacity][()] = int(demand.sum())
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, available = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            copies = min(available, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length][
                _extend_pattern(pattern, length, per_sequence)
            ] += copies
            if copies < available:
                by_free_space[free_space][pattern] = available - copies
            remaining -= copies * per_sequence
    return Counter(
        {
            pattern: copies
            for patterns in by_free_space[:capacity]
            for pattern, copies in patterns.items()
        }
    )


def plan_packing(demand: np.ndarray) -> PackingPlan:
    """Plan a packing of exactly ``demand[length]`` pieces of each length from 1 to the capacity, ``len(demand) - 1``.

    Each pass solves the LP for the residual demand and rounds the solution. Best-fit decreasing then
    completes the rounded patterns to a full packing. The packing with the fewest sequences is returned.
    """
    capacity = len(demand) - 1
    if not demand.any():
        return PackingPlan({}, 0)
    lower_bound = -(
        -sum(length * count for length, count in enumerate(demand.tolist())) // capacity
    )
    lower_bound = max(
        lower_bound, math.ceil(_dual_feasible_lower_bound(demand) * (1 - 1e-12))
    )
    rounded: Counter[Pattern] = Counter()
    packings = []
    for _ in range(ROUNDING_PASSES):
        solution, bound = solve_relaxation(demand)
        lower_bound = max(lower_bound, math.ceil(bound * (1 - 1e-12)))
        selected, demand = _round_solution(solution, demand)
        rounded += selected
        packings.append(best_fit_decreasing(rounded, demand))
        if packings[-1].total() == lower_bound or not selected or not demand.any():
            break
    return PackingPlan(dict(min(packings, key=Counter.total)), lower_bound)
