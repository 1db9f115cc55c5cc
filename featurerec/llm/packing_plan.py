"""Bin packing over a length histogram. The problem size depends on the capacity, not on the corpus size.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimizes
the fractional number of sequences whose configurations cover the histogram (Gilmore and Gomory, 1961).
It is solved by multiplicative weights: each length has a dual price, a knapsack solver finds the highest-value
configuration, a small amount of it is added to the solution, and the prices of the lengths it covers are scaled down.
Prices of lengths that end up in underfilled configurations are scaled up for the next attempt.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Configuration = tuple[tuple[int, int], ...]

# Prices start at length ** power, so long pieces are packed first, and decay at the paired rate. The lower pair
# keeps sequences full when there are many short pieces to fill gaps; the higher pair is better when there are few.
_POWERS_AND_RATES = ((1.01, 0.002), (1.2, 0.05))
_ATTEMPTS = 2
_WASTE_RATE = 0.5
# Approximate step budget for one solution, divided among the lengths.
_MAX_COVER_STEPS = 8192
_MAX_PER_LENGTH = 128
_TARGET_APPROXIMATION_RATIO = 1.002


@dataclass(frozen=True)
class Relaxation:
    """A fractional solution that covers a histogram, with a lower bound on the sequence count of any packing."""

    amounts: dict[Configuration, float]
    lower_bound: float

    @property
    def sequences(self) -> float:
        """The total fractional number of sequences."""
        return sum(self.amounts.values())


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences to fill with each configuration of ``(length, copies)`` pairs.

    ``histogram[n]`` is the number of pieces of length ``n``, from 1 to the capacity. The plan has exactly
    one slot per piece.
    """
    return _round_relaxation(solve_relaxation(histogram), histogram)


def solve_relaxation(histogram: np.ndarray) -> Relaxation:
    """Return the best of several approximate LP solutions, stopping early once one is close to the lower bound."""
    candidates = []
    lower_bound = np.arange(len(histogram)) @ histogram / (len(histogram) - 1)
    for candidate in _generate_relaxations(histogram):
        candidates.append(candidate)
        lower_bound = max(lower_bound, candidate.lower_bound)
        if candidate.sequences <= np.ceil(lower_bound * _TARGET_APPROXIMATION_RATIO):
            break
    return Relaxation(
        min(candidates, key=lambda candidate: candidate.sequences).amounts, lower_bound
    )


class Knapsack:
    """Unbounded knapsack solver that finds the highest-value configuration by dynamic programming (DP).

    ``_worth[capacity]`` is the maximum total price of lengths that fit in ``capacity``. The caller only lowers
    ``prices``, so a stale table remains an upper bound and can be reused many times before it is recomputed.
    """

    def __init__(self, prices: np.ndarray) -> None:
        self.prices = prices
        self._worth = np.zeros(len(prices))

    def solve(self) -> float:
        """Recompute the DP table from the current prices and return the value of the best configuration."""
        for capacity in range(1, len(self.prices)):
            self._first_length(capacity)
        return self._worth[-1]

    def configuration(self) -> Configuration:
        """Backtrack through the DP table to build a configuration. It is optimal immediately after :meth:`solve`."""
        free_capacity = len(self.prices) - 1
        lengths = Counter()
        while free_capacity and (length := self._first_length(free_capacity)):
            lengths[length] += 1
            free_capacity -= length
        return tuple(sorted(lengths.items(), reverse=True))

    def _first_length(self, capacity: int) -> int:
        values = self.prices[capacity:0:-1] + self._worth[:capacity]
        remainder = int(values.argmax())
        self._worth[capacity] = max(values[remainder], 0.0)
        return capacity - remainder if values[remainder] > 0 else 0


def _generate_relaxations(histogram: np.ndarray) -> Iterator[Relaxation]:
    for power, decay_rate in _POWERS_AND_RATES:
        prices = np.arange(len(histogram)) ** power
        for _ in range(_ATTEMPTS):
            candidate = _solve_fractional_cover(histogram, prices, decay_rate)
            yield candidate
            for configuration, amount in candidate.amounts.items():
                waste = 1 - _used_capacity(configuration) / (len(histogram) - 1)
                for length, copies in configuration:
                    prices[length] *= np.exp(
                        _WASTE_RATE * waste * amount * copies / histogram[length]
                    )


def _solve_fractional_cover(
    histogram: np.ndarray, initial_prices: np.ndarray, decay_rate: float
) -> Relaxation:
    """Add configurations until every length is covered. Any prices scaled to be dual feasible give a lower bound."""
    demand = histogram.tolist()
    uncovered = dict.fromkeys(np.flatnonzero(histogram).tolist(), 1.0)
    step_size = min(max(len(uncovered) / _MAX_COVER_STEPS, 1 / _MAX_PER_LENGTH), 0.5)
    prices = np.where(histogram > 0, initial_prices, -np.inf)
    knapsack = Knapsack(prices)
    amounts = Counter()
    lower_bound = 0.0
    while uncovered:
        lower_bound = max(lower_bound, prices.clip(0) @ histogram / knapsack.solve())
        for _ in range(max(len(uncovered) // 8, 64)):
            configuration = knapsack.configuration()
            if not configuration:
                break
            # Cover one step of the scarcest length's demand (at least one sequence), capped at the remaining demand.
            amount = min(
                min(
                    max(step_size * demand[length] / copies, 1.0),
                    uncovered[length] * demand[length] / copies,
                )
                for length, copies in configuration
            )
            amounts[configuration] += amount
            for length, copies in configuration:
                covered = amount * copies / demand[length]
                uncovered[length] -= covered
                prices[length] *= np.exp(-decay_rate * covered)
                if uncovered[length] < 1e-12:
                    del uncovered[length]
                    prices[length] = -np.inf
    return Relaxation(dict(amounts), lower_bound)


def _round_relaxation(
    relaxation: Relaxation, histogram: np.ndarray
) -> Counter[Configuration]:
    """Round each amount down, then pack the remaining pieces with best-fit decreasing."""
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    groups = []
    for configuration, amount in relaxation.amounts.items():
        count = min(
            int(amount + 1e-6),
            *(remaining[length] // copies for length, copies in configuration),
        )
        if count:
            for length, copies in configuration:
                remaining[length] -= count * copies
            groups.append(
                (capacity - _used_capacity(configuration), count, configuration)
            )
    groups = sorted([*groups, (capacity, sum(remaining), ())])
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_capacity, count, configuration = groups.pop(
                bisect_left(groups, (length,))
            )
            copies = min(free_capacity // length, remaining[length])
            filled = min(count, remaining[length] // copies)
            remaining[length] -= filled * copies
            insort(
                groups,
                (
                    free_capacity - copies * length,
                    filled,
                    (*configuration, (length, copies)),
                ),
            )
            if filled < count:
                insort(groups, (free_capacity, count - filled, configuration))
    plan = Counter()
    for _, count, configuration in groups:
        if configuration:
            plan[configuration] += count
    return plan


def _used_capacity(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)
