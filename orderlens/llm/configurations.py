"""The configuration linear program (LP) for bin packing, over a histogram of lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of
sequences, allowing fractional configurations, subject to covering the demand for every length.
Its size depends only on the sequence length, not on the number of documents.

``demand[length]`` is the number of items of each length, from 0 up to the sequence capacity.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

_TRACES_BEFORE_REBUILD = 30
_ROUNDING_ERROR = 1e-9
# Initial prices are slightly superlinear in length, which reserves short items for filling small gaps.
_PRICE_EXPONENT = 1.1


class Knapsack:
    """Unbounded knapsack solver over item lengths. The caller may lower ``prices`` in place but never raise them.

    ``_best[capacity]`` is the dynamic programming (DP) table. It remains an upper bound after prices
    decrease, so a solution close to that bound is known to be near-optimal without rebuilding the table.
    """

    def __init__(self, prices: np.ndarray):
        self._prices = prices
        self._best = np.zeros(len(prices))
        self._tabulate(len(prices) - 1)

    def fill(self, capacity: int, max_gap: float = 0.0) -> list[int]:
        """Return positive-price lengths that fit ``capacity``, with a total value within ``max_gap`` of the optimum."""
        for _ in range(_TRACES_BEFORE_REBUILD):
            lengths = self._trace(capacity)
            if self._prices[lengths].sum() >= self._best[capacity] - max_gap:
                return lengths
        self._tabulate(capacity)
        return self._trace(capacity)

    def _tabulate(self, max_capacity: int) -> None:
        for capacity in range(1, max_capacity + 1):
            self._settle(capacity)

    def _settle(self, capacity: int) -> int:
        """Recompute one DP table entry and return the longest length that attains its value."""
        values = self._prices[capacity:0:-1] + self._best[:capacity]
        remaining_capacity = int(values.argmax())
        self._best[capacity] = values[remaining_capacity]
        return capacity - remaining_capacity

    def _trace(self, capacity: int) -> list[int]:
        """Reconstruct a solution by backtracking from ``capacity``, refreshing the DP table entries visited."""
        capacities, lengths = [capacity], []
        while capacities[-1]:
            lengths.append(self._settle(capacities[-1]))
            capacities.append(capacities[-1] - lengths[-1])
        for visited_capacity in reversed(capacities[:-2]):
            self._settle(visited_capacity)
        return [length for length in lengths if self._prices[length] > 0]


def solve_relaxation(
    demand: np.ndarray, *, phases: int = 8, rate: float = 0.3, tolerance: float = 0.001
) -> dict[Configuration, float]:
    """Compute fractional configuration amounts that meet every demand exactly, using multiplicative weights.

    Each length's weight is its price. Each of the ``phases`` increases the coverage of every length using
    the highest-value configuration that contains it, to within ``tolerance``. Covering a fraction s of a
    length's demand multiplies its price by exp(-rate * s), so pricing favours under-covered lengths.
    A fully covered length has a price of zero.
    """
    capacity = len(demand) - 1
    demand_counts = demand.tolist()
    prices = np.where(demand > 0, np.arange(capacity + 1) ** _PRICE_EXPONENT, 0.0)
    knapsack = Knapsack(prices)
    coverage = [0.0] * len(demand_counts)
    amounts: dict[Configuration, float] = defaultdict(float)
    for phase in range(1, phases + 1):
        target_coverage = 1.0 if phase == phases else (phase - 0.5) / phases
        for length in np.flatnonzero(prices)[::-1].tolist():
            while prices[length] and coverage[length] < target_coverage:
                max_gap = tolerance * capacity * prices[length] / length
                configuration = tuple(
                    sorted(
                        [length, *knapsack.fill(capacity - length, max_gap)],
                        reverse=True,
                    )
                )
                length_counts = Counter(configuration)
                amount = min(
                    min(1 / phases, 1 - coverage[item])
                    * demand_counts[item]
                    / multiplicity
                    for item, multiplicity in length_counts.items()
                )
                amounts[configuration] += amount
                for item, multiplicity in length_counts.items():
                    fraction = amount * multiplicity / demand_counts[item]
                    coverage[item] += fraction
                    prices[item] *= (
                        math.exp(-rate * fraction)
                        if coverage[item] < 1 - _ROUNDING_ERROR
                        else 0
                    )
    return amounts


def round_solution(
    amounts: Mapping[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution to integer sequence counts that pack every item exactly once.

    Amounts are rounded down. Those with a fractional part of at least 0.5 are then rounded up, largest fraction
    first, while demand remains. The few leftover items are packed with best-fit decreasing.
    """
    remaining_demand = demand.tolist()
    sequences: Counter[Configuration] = Counter()
    rounded_down = [
        (configuration, math.floor(amount)) for configuration, amount in amounts.items()
    ]
    by_fraction = sorted(amounts.items(), key=lambda item: item[1] % 1, reverse=True)
    rounded_up = [
        (configuration, 1) for configuration, amount in by_fraction if amount % 1 >= 0.5
    ]
    for configuration, max_count in rounded_down + rounded_up:
        length_counts = Counter(configuration)
        if count := min(
            max_count,
            *(
                remaining_demand[length] // multiplicity
                for length, multiplicity in length_counts.items()
            ),
        ):
            sequences[configuration] += count
            for length, multiplicity in length_counts.items():
                remaining_demand[length] -= count * multiplicity
    return _pack_best_fit(sequences, remaining_demand)


def _pack_best_fit(
    sequences: Counter[Configuration], remaining_demand: list[int]
) -> Counter[Configuration]:
    capacity = len(remaining_demand) - 1
    bins_by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in remaining_demand
    ]
    bins_by_free_space[capacity].append(((), sum(remaining_demand)))
    for configuration, count in sequences.items():
        bins_by_free_space[capacity - sum(configuration)].append((configuration, count))
    for length in range(capacity, 0, -1):
        for _ in range(remaining_demand[length]):
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if bins_by_free_space[free_space]
            )
            configuration, count = bins_by_free_space[free_space].pop()
            bins_by_free_space[free_space - length].append(
                ((*configuration, length), 1)
            )
            if count > 1:
                bins_by_free_space[free_space].append((configuration, count - 1))
    packed: Counter[Configuration] = Counter()
    for groups in bins_by_free_space[:capacity]:
        for configuration, count in groups:
            packed[tuple(sorted(configuration, reverse=True))] += count
    return packed
