"""A single population of an island-model grouping genetic algorithm for bin packing.

The crossover and fitness function follow E. Falkenauer, "A hybrid grouping genetic algorithm for bin
packing" (1996). A packing is an array mapping each item to its bin ID; bin IDs are contiguous.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_DISPLACED = -1
_MAX_INJECTED_BINS = 24
_MAX_EMPTIED_BINS = 8


@dataclass(frozen=True)
class Island:
    """Genetic solver that packs items with positive ``lengths`` into bins of equal ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus increasingly noisy variants unless it is optimal."""
        unassigned = np.full(len(self.lengths), _DISPLACED, np.int32)
        baseline = self.best_fit(unassigned)
        if self.cost(baseline)[0] <= self.fewest_bins():
            return [baseline]
        return [
            baseline,
            *(self.best_fit(unassigned, (i / count) ** 2) for i in range(1, count)),
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Evolve until optimal or ``max_offspring`` is reached. Return the top ``population_size``, best first."""
        population, lower_bound = {
            self.cost(packing): packing for packing in packings
        }, self.fewest_bins()
        for _ in range(max_offspring):
            costs = sorted(population)[:population_size]
            if costs[0][0] <= lower_bound:
                break
            population = {cost: population[cost] for cost in costs}
            receiver = population[costs[self.random.integers(len(costs), size=2).min()]]
            donor = population[costs[self.random.integers(len(costs))]]
            child = self.best_fit(
                self.mutate(self.cross(receiver, donor)), self.random.random() / 2
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return (bin count, negated sum of squared loads). Ties favor uneven loads, which help free a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth lower bound on bin count, which excludes gaps too small for items above a size."""
        sizes = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        thresholds = np.unique(np.append(sizes[2 * sizes <= self.capacity], 0))
        start = np.searchsorted(sizes, thresholds)
        stop = np.searchsorted(sizes, self.capacity - thresholds, "right")
        bounds = (
            len(sizes)
            - stop
            - (prefix_sums[start] - prefix_sums[stop]) // self.capacity
        )
        return int(max(bounds.max(), (2 * sizes > self.capacity).sum()))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a sample of the donor's well-filled bins and unassign the other items in overlapping receiver bins."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        injected = self.random.choice(
            well_filled,
            self.random.integers(min(len(well_filled), _MAX_INJECTED_BINS)) + 1,
        )
        is_moved = np.isin(donor, injected)
        child = np.where(np.isin(receiver, receiver[is_moved]), _DISPLACED, receiver)
        child[is_moved] = (
            receiver.max() + 1 + np.unique(donor[is_moved], return_inverse=True)[1]
        )
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items in a few random bins, weighted by remaining capacity."""
        loads = self.loads(packing)
        weights = np.where(loads > 0, self.capacity + 1 - loads, 0)
        emptied = self.random.choice(
            len(loads),
            self.random.integers(_MAX_EMPTIED_BINS) + 1,
            p=weights / weights.sum(),
        )
        return np.where(np.isin(packing, emptied), _DISPLACED, packing)

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Pack unassigned items using best-fit decreasing, with the sort order perturbed by ``noise``."""
        items = np.flatnonzero(packing == _DISPLACED)
        loads = self.loads(packing)
        packing = np.append(np.cumsum(loads > 0) - 1, _DISPLACED)[packing]
        loads = loads[loads > 0]
        noisy_lengths = self.lengths[items] * (
            1 + noise * self.random.uniform(-1, 1, len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        usable_bins = np.flatnonzero(
            self.capacity - loads >= self.lengths[items].min(initial=self.capacity)
        )
        bins_by_residual = defaultdict(list)
        for bin_id, residual in zip(
            usable_bins.tolist(), (self.capacity - loads[usable_bins]).tolist()
        ):
            bins_by_residual[residual].append(bin_id)
        # Bit r of the mask is set when some bin has a residual capacity of exactly r.
        residual_mask = sum(1 << residual for residual in bins_by_residual)
        num_bins = len(loads)
        assignments = []
        for length in self.lengths[items].tolist():
            if fit_mask := residual_mask >> length:
                residual = length + (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual, bin_id, num_bins = self.capacity, num_bins, num_bins + 1
            bins_by_residual[residual - length].append(bin_id)
            residual_mask |= 1 << (residual - length)
            assignments.append(bin_id)
        packing[items] = assignments
        return packing.astype(np.int32)
