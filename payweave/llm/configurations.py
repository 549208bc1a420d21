"""Bin packing on a histogram of lengths, using the configuration linear program.

A configuration is a multiset of piece lengths that fits in one sequence. The LP chooses how often
to use each one so that the demand for every length is covered with the fewest sequences (Gilmore
and Gomory, 1961). Its size depends only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import compress

import numpy as np

Configuration = tuple[int, ...]

# One entry per pricing step: how strongly a configuration's usage responds to its value.
_SHARPNESS_SCHEDULE = np.geomspace(5, 50, 40)
_UPDATES_PER_PRICING = 40
# Fraction of each price correction that persists. The rest applies once to damp oscillation.
_MIN_RETAINED_SHARE = 0.07
# Initial and minimum usage of a configuration, as fractions of its maximum possible usage.
_ENTRY_SHARE, _IDLE_SHARE = 3e-3, 1e-4
_ROUNDING_THRESHOLDS = (0.25, 0.5, 0.75, 1.0)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration that packs every piece exactly once."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    if not histogram:
        return {}
    usage = solve_relaxation(histogram, capacity)
    plans = (
        _round_solution(usage, histogram, capacity, threshold)
        for threshold in _ROUNDING_THRESHOLDS
    )
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Find a near-optimal solution to the LP relaxation using multiplicative weights.

    Each length has a dual price, which is scaled up while the length is under-covered and down
    while it is over-covered. A configuration's usage grows while the total price of its pieces
    exceeds its cost of one sequence. Knapsack pricing generates the most valuable configurations.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)

    def init_usage(
        configurations: list[Configuration], share: float
    ) -> dict[Configuration, float]:
        return {c: share * min(map(histogram.get, c)) / len(c) for c in configurations}

    # Start with single-length configurations, plus those of a few long pieces, which convex
    # prices favour.
    usage = init_usage(
        [(length,) * (capacity // length) for length in sorted(histogram)], 0.1
    )
    usage |= init_usage(_find_profitable_configurations(3 * prices**1.05), 1.0)
    for sharpness in _SHARPNESS_SCHEDULE:
        usage = (
            init_usage(_find_profitable_configurations(prices), _ENTRY_SHARE) | usage
        )
        usage, prices = _update_weights(usage, prices, demand, sharpness)
    return _update_weights(usage, prices, demand, _SHARPNESS_SCHEDULE[-1])[0]


def _find_profitable_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length, if its value exceeds 1."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for remaining in range(1, capacity + 1):
        candidates = prices[1 : remaining + 1] + best_value[remaining - 1 :: -1]
        last_piece[remaining] = int(candidates.argmax()) + 1
        best_value[remaining] = candidates[last_piece[remaining] - 1]

    configurations = []
    for length in np.flatnonzero(
        (prices > 0) & (prices + best_value[::-1] > 1)
    ).tolist():
        pieces, remaining = [length], capacity - length
        while remaining:
            pieces.append(last_piece[remaining])
            remaining -= last_piece[remaining]
        # Zero-priced lengths do not occur in the input; in the DP table they represent padding.
        configurations.append(
            tuple(sorted((n for n in pieces if prices[n]), reverse=True))
        )
    return configurations


def _update_weights(
    usage: dict[Configuration, float],
    prices: np.ndarray,
    demand: np.ndarray,
    sharpness: float,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run a round of usage and price updates, then prune idle, low-value configurations."""
    entries = [(i, n, c.count(n)) for i, c in enumerate(usage) for n in set(c)]
    config_ids, lengths, copies = np.array(entries).T.copy()
    weights = np.array(list(usage.values()))
    config_starts = np.flatnonzero(np.diff(config_ids, prepend=-1))
    max_usage = np.minimum.reduceat(demand[lengths] / copies, config_starts)
    # Cap each price just above the piece's share of a sequence packed with only that length.
    max_prices = (
        1.02 * (demand > 0) / ((len(demand) - 1) // np.arange(len(demand)).clip(1))
    )
    for _ in range(_UPDATES_PER_PRICING):
        covered = np.bincount(lengths, copies * weights[config_ids], len(demand))
        shortage = np.log((demand + 1e-9) / (covered + 1e-9)).clip(-2, 2)
        correction = np.exp(shortage / sharpness)
        config_values = np.bincount(config_ids, copies * (prices * correction)[lengths])
        prices = np.clip(
            prices * correction**_MIN_RETAINED_SHARE, max_prices / 100, max_prices
        )
        growth = np.exp(sharpness * (config_values - 1))
        weights = np.clip(weights * growth, _IDLE_SHARE * max_usage, 2 * max_usage)
    is_single_length = np.bincount(config_ids) == 1
    keep_mask = (
        (weights > 2 * _IDLE_SHARE * max_usage) | (growth > 0.75) | is_single_length
    )
    return dict(compress(zip(usage, weights.tolist()), keep_mask)), prices


def _round_solution(
    usage: dict[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    threshold: float,
) -> dict[Configuration, int]:
    """Round usage down, add one where the fraction reaches ``threshold``, and best-fit the rest."""
    floored = [
        (c, int(x))
        for c, x in sorted(usage.items(), key=lambda item: -item[1])
        if x >= 1
    ]
    by_fraction = sorted(usage, key=lambda c: -(usage[c] % 1))
    plan, remaining = Counter(), Counter(histogram)
    for config, requested in floored + [
        (c, 1) for c in by_fraction if usage[c] % 1 >= threshold
    ]:
        required = Counter(config)
        if count := min(
            requested, *(remaining[length] // n for length, n in required.items())
        ):
            plan[config] += count
            remaining.subtract({length: count * n for length, n in required.items()})
    return pack_best_fit_decreasing(+remaining, capacity, plan)


def pack_best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    partial_plan: Mapping[Configuration, int],
) -> dict[Configuration, int]:
    """Complete a partial plan, placing pieces longest first where they leave the least space."""
    groups = sorted((capacity - sum(c), c, count) for c, count in partial_plan.items())
    groups.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, contents, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            filled = min(count, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, contents + (length,) * copies, filled),
            )
            if filled < count:
                insort(groups, (free_space, contents, count - filled))
            remaining -= filled * copies
    plan = Counter()
    for _, contents, count in groups:
        if contents:
            plan[tuple(sorted(contents, reverse=True))] += count
    return dict(plan)
