"""Plan sequence packing as a cutting stock problem, using only the histogram of piece lengths.

The configuration LP has one variable per way of packing a sequence and minimises the number of sequences needed to
cover the histogram. It is solved with multiplicative weights, without enumerating the configurations. Each length has
a price, and a knapsack subproblem finds the highest-value configurations. Within a sweep over the histogram, a price
decays as its demand is covered; between sweeps, it increases if that length was packed into underfilled sequences.
Based on Plotkin, Shmoys and Tardos, "Fast Approximation Algorithms for Fractional Packing and Covering Problems"
(1995).

Time and memory depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# The piece lengths packed into one sequence, in descending order.
Configuration = tuple[int, ...]

# A configuration is selected if its value is within _TOLERANCE of the best. Each selection covers at most
# _STEP_FRACTION of any length's demand. Covering a length's full demand multiplies its price by exp(-_DECAY).
_TOLERANCE = 0.01
_STEP_FRACTION = 0.5
_DECAY = 0.02

# Sweeps stop early once the sequence count is within a fraction _NEGLIGIBLE_WASTE of the lower bound, plus one.
_NUM_SWEEPS = 10
_LEARNING_RATE = 0.3
_LENGTH_PREMIUM = 0.08
_NEGLIGIBLE_WASTE = 1e-4

_ROUNDING_PASSES = 3


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, such that every piece is packed exactly once.

    Fractional amounts are rounded down, or up if the configuration fills the capacity and enough pieces remain. The LP
    is then re-solved for the remaining pieces, and any final leftovers are packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    remaining, plan = +Counter(histogram), Counter()
    for _ in range(_ROUNDING_PASSES):
        previous_total = remaining.total()
        for configuration, amount in solve_fractional_plan(
            remaining, capacity
        ).most_common():
            length_counts = Counter(configuration)
            rounded = (
                math.ceil(amount)
                if sum(configuration) == capacity
                else math.floor(amount + 1e-6)
            )
            num_sequences = min(
                rounded,
                *(remaining[length] // n for length, n in length_counts.items()),
            )
            plan[configuration] += num_sequences
            remaining.subtract(
                {length: num_sequences * n for length, n in length_counts.items()}
            )
        remaining = +remaining
        if remaining.total() in (0, previous_total):
            break
    return _pack_best_fit(+plan, remaining, capacity)


def solve_fractional_plan(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return a near-optimal LP solution: fractional configuration amounts that cover the histogram exactly."""
    lower_bound = sequence_count_lower_bound(histogram, capacity)
    prices, solutions = {
        length: float(length) for length in sorted(histogram, reverse=True)
    }, []
    for sweep in range(1, _NUM_SWEEPS + 1):
        solutions.append(_run_greedy_sweep(histogram, dict(prices), capacity))
        if solutions[-1].total() <= lower_bound * (1 + _NEGLIGIBLE_WASTE) + 1:
            break
        if sweep == 1:
            # Long pieces are the hardest to place, so the first price update favours them.
            prices = {
                length: price * (length / capacity) ** _LENGTH_PREMIUM
                for length, price in prices.items()
            }
        else:
            markups = _compute_price_markups(solutions[-1], prices, histogram, capacity)
            prices = {
                length: price * markups[length] ** (_LEARNING_RATE / sweep)
                for length, price in prices.items()
            }
    return min(solutions, key=Counter.total)


def sequence_count_lower_bound(histogram: Mapping[int, int], capacity: int) -> float:
    """Return the Martello-Toth lower bound on the number of sequences.

    For each size threshold, pieces below the threshold are ignored and gaps below it count as filled.
    """
    lengths = np.array(list(histogram), float)
    counts = np.array(list(histogram.values()), float)
    thresholds = range(capacity // 2 + 1)
    adjusted_lengths = (
        np.where(lengths > capacity - k, capacity, lengths * (lengths >= k))
        for k in thresholds
    )
    return max(adjusted @ counts for adjusted in adjusted_lengths) / capacity


def _compute_price_markups(
    amounts: Mapping[Configuration, float],
    prices: Mapping[int, float],
    histogram: Mapping[int, int],
    capacity: int,
) -> Counter[int]:
    """Return the capacity each length consumed per unit of price, splitting each sequence among its pieces by price."""
    markups: Counter[int] = Counter()
    for configuration, amount in amounts.items():
        markup = capacity / sum(map(prices.get, configuration))
        for length in configuration:
            markups[length] += markup * amount / histogram[length]
    return markups


def _run_greedy_sweep(
    histogram: Mapping[int, int], prices: dict[int, float], capacity: int
) -> Counter[Configuration]:
    remaining = {length: float(count) for length, count in histogram.items()}
    amounts: Counter[Configuration] = Counter()
    while prices:
        best_values, choices = _solve_knapsack(prices, capacity)
        cutoff = (1 - _TOLERANCE) * best_values[capacity]
        scores = {
            length: round(price + best_values[capacity - length], 6)
            for length, price in prices.items()
        }
        for first in sorted(
            (length for length in scores if scores[length] >= cutoff),
            key=scores.get,
            reverse=True,
        ):
            lengths, free_space = [first], capacity - first
            while choices[free_space]:
                lengths.append(choices[free_space])
                free_space -= choices[free_space]
            if (
                not all(map(prices.__contains__, lengths))
                or sum(map(prices.get, lengths)) < cutoff
            ):
                continue
            counts = Counter(lengths)
            amount = min(
                min(_STEP_FRACTION * histogram[length], remaining[length]) / n
                for length, n in counts.items()
            )
            amounts[tuple(sorted(lengths, reverse=True))] += amount
            for length, n in counts.items():
                remaining[length] -= amount * n
                prices[length] *= math.exp(-_DECAY * amount * n / histogram[length])
                if remaining[length] <= 1e-12 * histogram[length]:
                    del prices[length]
    return amounts


def _solve_knapsack(
    prices: Mapping[int, float], capacity: int
) -> tuple[list[float], list[int]]:
    """Solve the unbounded knapsack problem for every size up to ``capacity``.

    Return, per size, the maximum total price and one length from that solution for backtracking (0 if nothing fits).
    """
    price_by_length = np.zeros(capacity + 1)
    price_by_length[list(prices)] = list(prices.values())
    reversed_prices = price_by_length[::-1].copy()
    best_values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    reversed_prices[reversed_prices == 0] = -np.inf
    for size in range(min(prices), capacity + 1):
        totals = reversed_prices[capacity - size : capacity] + best_values[:size]
        remainder = totals.argmax()
        best_values[size], choices[size] = totals[remainder], size - int(remainder)
    return best_values.tolist(), choices


def _pack_best_fit(
    plan: Counter[Configuration], pieces: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add the leftover pieces to the plan using best-fit decreasing.

    Sequences with the same configuration are processed as a group, so the cost is independent of the sequence count.
    """
    bins = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length, count in sorted(pieces.items(), reverse=True):
        while count:
            best_fit = bisect_left(bins, (length,))
            free_space, configuration, available = (
                bins.pop(best_fit) if best_fit < len(bins) else (capacity, (), count)
            )
            per_sequence = min(free_space // length, count)
            filled = min(available, count // per_sequence)
            count -= filled * per_sequence
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    configuration + (length,) * per_sequence,
                    filled,
                ),
            )
            if configuration and filled < available:
                insort(bins, (free_space, configuration, available - filled))
    final_plan: Counter[Configuration] = Counter()
    for _, configuration, count in bins:
        final_plan[tuple(sorted(configuration, reverse=True))] += count
    return final_plan
