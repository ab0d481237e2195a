"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics, 1996).

A packing maps each item to a bin index. Each gene is an entire bin.
"""

from bisect import bisect_left, insort

import numpy as np

_INJECTED_BINS = 24
_DISSOLVED_BINS = 6
_ORDER_NOISE = 0.15


class Island:
    """A population of packings for items with the given ``lengths``. Deterministic for a given ``seed``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, seed: tuple[int, ...]
    ):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._size = size
        self._chance = np.random.default_rng(seed)
        self._fewest_bins = -(-int(self._lengths.sum()) // capacity)
        self._by_cost: dict[tuple[int, int], np.ndarray] = {}

    def packings(self) -> list[np.ndarray]:
        """Return the population sorted by cost, best first."""
        return [self._by_cost[cost] for cost in sorted(self._by_cost)]

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing and evict the worst one if the population exceeds its size limit.

        Packings are ranked by bin count, with ties favoring free space concentrated in fewer bins.
        """
        loads = self._fills(packing)
        self._by_cost.setdefault((len(loads), -int(loads @ loads)), packing)
        if len(self._by_cost) > self._size:
            del self._by_cost[max(self._by_cost)]

    def found(self) -> None:
        """Initialize the population with best-fit decreasing and randomly perturbed variants of its item order."""
        unassigned = np.full(len(self._lengths), -1)
        for i in range(self._size):
            if not self._is_optimal():
                self.admit(self._best_fit(unassigned, _ORDER_NOISE if i else 0.0))

    def evolve(self, generations: int) -> None:
        """Produce one child per generation, stopping early if the bin count reaches its lower bound."""
        for _ in range(generations):
            if self._is_optimal():
                return
            population = self.packings()
            *tournament, donor_index = self._chance.integers(len(population), size=3)
            self.admit(
                self._child(population[min(tournament)], population[donor_index])
            )

    def _is_optimal(self) -> bool:
        return bool(self._by_cost) and min(self._by_cost)[0] <= self._fewest_bins

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _child(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop overlapping parent bins and repack displaced items.

        As a mutation, a few of the parent's underfilled bins are also emptied and repacked.
        """
        donor_loads = self._fills(donor)
        free_space = self._capacity - self._fills(parent)
        well_filled = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_injected = np.isin(donor, self._chance.choice(well_filled, _INJECTED_BINS))
        is_dropped = np.zeros(len(free_space), bool)
        is_dropped[parent[is_injected]] = True
        is_dropped[
            self._chance.choice(
                len(free_space), _DISSOLVED_BINS, p=free_space / free_space.sum()
            )
        ] = True
        child = np.where(
            is_injected,
            donor + len(free_space),
            np.where(is_dropped[parent], -1, parent),
        )
        return self._best_fit(child, self._chance.random() * _ORDER_NOISE)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item (bin -1) in the tightest bin that fits, in roughly decreasing length order."""
        items = np.flatnonzero(packing < 0)
        items = items[
            np.argsort(
                -self._lengths[items] * (1 + noise * self._chance.random(len(items))),
                kind="stable",
            )
        ]
        loads = self._fills(packing)
        free_space = self._capacity - loads
        usable = np.flatnonzero(
            (loads > 0)
            & (free_space >= self._lengths[items].min(initial=self._capacity))
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        n_bins = len(free_space)
        assignments = []
        for length in self._lengths[items].tolist():
            best_index = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (self._capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            insort(open_bins, (remaining - length, bin_id))
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
