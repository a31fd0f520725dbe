"""How many bins to fill with which lengths, computed from a histogram of the lengths alone.

The fractional optimum of the configuration program (choose how often to use each filling so that
every length is covered) is approached with multiplicative weights: each turn prices the lengths by
how little they are covered so far, and a knapsack program finds the most valuable filling. Whole
uses of the fillings found are kept; what they leave over is placed by best fit, longest first. The
work depends on the capacity and not on how many pieces there are.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

# Turns of the pricing loop at most, and the coverage of every length at which it ends before.
TURNS = 800
ENOUGH = 3.0
# How fast prices fall with coverage, and how they grow with length.
RATE = 1.0
LENGTH_POWER = 1.1


@dataclass(frozen=True)
class Filling:
    """``times`` bins that each hold the same pieces: pairs of a length and its count."""

    parts: tuple[tuple[int, int], ...]
    times: int


def _best_filling(prices: np.ndarray, capacity: int) -> Counter:
    """The lengths of greatest total price that fit one bin; a length may repeat."""
    lengths = np.flatnonzero(prices)
    value, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    worth = prices[lengths]
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(lengths[0], capacity + 1):
        n = fitting[room]
        options = value[room - lengths[:n]] + worth[:n]
        best = options.argmax()
        if options[best] > value[room - 1]:
            value[room], chosen[room] = options[best], lengths[best]
        else:
            value[room] = value[room - 1]
    filling, room = Counter(), capacity
    while room > 0:
        if chosen[room]:
            filling[int(chosen[room])] += 1
            room -= int(chosen[room])
        else:
            room -= 1
    return filling


def fractional_fillings(histogram: dict[int, int], capacity: int, turns: int) -> dict[tuple, float]:
    """Fractional uses of fillings that cover no length more than once over.

    A length's price starts a little above its tokens' worth if it is long, as long pieces have fewer
    partners, and falls exponentially with the times that it is covered. The uses are scaled back in
    the end by the greatest coverage.
    """
    wanted = np.zeros(capacity + 1)
    wanted[list(histogram)] = list(histogram.values())
    there = wanted > 0
    worth, covered, uses = np.arange(capacity + 1.0) ** LENGTH_POWER, np.zeros(capacity + 1), Counter()
    for _ in range(turns if there.any() else 0):
        filling = _best_filling(np.where(there, worth * np.exp(-RATE * covered), 0.0), capacity)
        step = min(wanted[n] / count for n, count in filling.items())
        uses[tuple(sorted(filling.items(), reverse=True))] += step
        for n, count in filling.items():
            covered[n] += count * step / wanted[n]
        if covered[there].min() >= ENOUGH:
            break
    most = max(1.0, covered.max())
    return {parts: times / most for parts, times in uses.items()}


def _best_fit(left: dict[int, int], capacity: int) -> list[Filling]:
    """Place pieces longest first, each into the fullest bin that has room, in groups of equal bins."""
    open_bins: dict[int, list[tuple[tuple, int]]] = {capacity: []}
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            parts, bins = open_bins[room].pop() if room else ((), count)
            room = room or capacity
            each = min(room // length, count)
            used = min(bins, count // each)
            if bins > used and parts:
                open_bins[room].append((parts, bins - used))
            open_bins.setdefault(room - each * length, []).append(((*parts, (length, each)), used))
            count -= each * used
    return [Filling(parts, bins) for groups in open_bins.values() for parts, bins in groups]


def plan_bins(histogram: dict[int, int], capacity: int, turns: int = TURNS) -> list[Filling]:
    """Fillings that together hold exactly ``histogram`` (count by length, 1 to ``capacity``)."""
    left, plan = {n: count for n, count in histogram.items() if count}, []
    for parts, times in fractional_fillings(left, capacity, turns).items():
        whole = min(int(times + 1e-9), *(left[n] // count for n, count in parts))
        if whole:
            plan.append(Filling(parts, whole))
            for n, count in parts:
                left[n] -= count * whole
    return plan + _best_fit({n: count for n, count in left.items() if count}, capacity)
