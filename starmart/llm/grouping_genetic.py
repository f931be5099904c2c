"""A grouping genetic algorithm for packing items into equal bins.

A solution is a list of bins.  Crossover puts whole well-filled bins of one
parent into the other, removes the bins there that hold the same items, and
packs the other items of those bins again by best fit.
"""

from __future__ import annotations

import random

POPULATION = 4
GENERATIONS = 12


class Packing:
    """Bins of item numbers; ``free[b]`` is what bin ``b`` has left."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []

    def add(self, bins: list[list[int]], free: list[int]) -> None:
        self.bins += [list(b) for b in bins]
        self.free += free

    def best_fit(self, items: list[int]) -> None:
        """Put each item into the bin that it fills best, or into a new one."""
        by_free: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        levels = 0  # bit f is set if a bin has f left
        for number, left in enumerate(self.free):
            by_free[left].append(number)
            levels |= 1 << left
        for item in items:
            size = self.sizes[item]
            fitting = levels >> size
            if fitting:
                left = size + (fitting & -fitting).bit_length() - 1
                number = by_free[left].pop()
                if not by_free[left]:
                    levels ^= 1 << left
                self.bins[number].append(item)
            else:
                left, number = self.capacity, len(self.bins)
                self.bins.append([item])
                self.free.append(left)
            left -= size
            self.free[number] = left
            by_free[left].append(number)
            levels |= 1 << left

    def cost(self) -> tuple[int, int]:
        """Fewer bins are better; of as many, the less evenly filled ones."""
        return len(self.bins), -sum((self.capacity - left) ** 2 for left in self.free)


def _crossover(one: Packing, other: Packing, chance: random.Random) -> Packing:
    least = sorted(one.free)[len(one.free) // 2]
    chosen = [b for b, left in enumerate(one.free) if left <= least and chance.random() < 0.5]
    injected = {item for b in chosen for item in one.bins[b]}
    child = Packing(one.sizes, one.capacity)
    displaced = []
    for items, left in zip(other.bins, other.free):
        if injected.isdisjoint(items):
            child.add([items], [left])
        else:
            displaced += [item for item in items if item not in injected]
    child.add([one.bins[b] for b in chosen], [one.free[b] for b in chosen])
    child.best_fit(sorted(displaced, key=one.sizes.__getitem__, reverse=True))
    return child


def evolve(sizes: list[int], capacity: int, elites: list[list[int]], seed: int) -> list[int]:
    """The bin of each item in the best packing found.

    ``elites`` are earlier packings, as bins by item; the rest of the first
    population is packed by best fit, largest items first, with slightly
    shuffled orders.  Stops early when no packing can have fewer bins.
    """
    chance = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    population = []
    for elite in elites:
        bins: dict[int, list[int]] = {}
        for item, number in enumerate(elite):
            bins.setdefault(number, []).append(item)
        packing = Packing(sizes, capacity)
        packing.add(list(bins.values()), [capacity - sum(sizes[i] for i in b) for b in bins.values()])
        population.append(packing)
    while len(population) < POPULATION and not any(len(p.bins) == fewest for p in population):
        noise = 0.1 * len(population)
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 - noise * chance.random()))
        packing = Packing(sizes, capacity)
        packing.best_fit(order)
        population.append(packing)
    population.sort(key=Packing.cost)
    for _ in range(GENERATIONS):
        if len(population[0].bins) == fewest:
            break
        one, other = chance.sample(population, 2)
        population[-1] = min(population[-1], _crossover(one, other, chance), key=Packing.cost)
        population.sort(key=Packing.cost)
    best = [0] * len(sizes)
    for number, items in enumerate(population[0].bins):
        for item in items:
            best[item] = number
    return best
