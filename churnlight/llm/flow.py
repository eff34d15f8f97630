"""Compute source quotas and fill them from overlapping document pools using minimum-cost flow.

Documents that belong to the same set of sources form a pool. Tokens flow from a pool to any of its
sources, up to the source's quota. A pool supplies tokens in steps of increasing marginal cost,
following the slope of (passes over the pool)^2. The minimum-cost flow therefore reads every pool as
few times, and as evenly, as the quotas allow. The network has one node per source set and one per
source, regardless of the number of documents.
"""

from __future__ import annotations

from collections import Counter, OrderedDict, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
SourceSet = tuple[Source, ...]
Arc = tuple[SourceSet, Source]

STEPS_PER_PASS = 4


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, int], budget: int
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's limit."""
    shares = {source: Fraction(weights.get(source, 0)) for source in limits}
    targets = dict.fromkeys(limits, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    active_sources = [source for source, share in shares.items() if share]
    for source in sorted(
        active_sources, key=lambda source: limits[source] / shares[source]
    ):
        targets[source] = min(
            Fraction(limits[source]), budget_left * shares[source] / weight_left
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - shares[source]
    return targets


def solve_min_cost_flow(
    pool_sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Arc, int]:
    """Return the token count each pool supplies to each source in a minimum-cost maximum flow.

    Uses the successive shortest path algorithm. Only supply arcs have a cost, so a shortest path
    starts at the cheapest step from which an unfilled quota is still reachable.
    """
    network = _FlowNetwork(quotas)
    pools = sorted(
        pool_sizes, key=lambda pool: (len(pool), list(map(source_order, pool)))
    )
    for step in range(max_passes * STEPS_PER_PASS):
        for pool in pools:
            size = pool_sizes[pool]
            supply = size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            network.offer(pool, supply)
    arcs = ((pool, source) for pool in pools for source in pool)
    return {arc: network.flows[arc] for arc in arcs if network.flows[arc]}


class _FlowNetwork:
    """Current flow state. Path search visits only sources, regardless of the number of pools."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: Counter[Arc] = Counter()
        self._open_quota = Counter(quotas)
        # For each pair of sources, the pools whose flow to the first can be rerouted to the second.
        self._movable: dict[Source, dict] = defaultdict(
            lambda: defaultdict(OrderedDict)
        )
        # Sources that cannot reach an unfilled quota. No augmenting path enters them, so they can
        # be pruned permanently.
        self._dead_ends: set[Source] = set()

    def offer(self, pool: SourceSet, supply: int) -> None:
        """Route as much of a pool's supply as the remaining quotas allow."""
        while supply and (path := self._path_to_open_quota(pool)):
            supply -= self._augment(path, supply)

    def _path_to_open_quota(self, start: SourceSet) -> list[Arc] | None:
        """Find an augmenting path by BFS. Each pool replaces the next pool's flow to a source."""
        queue = deque(
            [(start, source)] for source in start if source not in self._dead_ends
        )
        visited = set(start)
        while queue:
            path = queue.popleft()
            _, source = path[-1]
            if self._open_quota[source]:
                return path
            for neighbour, pools in self._movable[source].items():
                if (
                    pools
                    and neighbour not in visited
                    and neighbour not in self._dead_ends
                ):
                    visited.add(neighbour)
                    queue.append([*path, (next(iter(pools)), neighbour)])
        self._dead_ends |= visited
        return None

    def _augment(self, path: list[Arc], supply: int) -> int:
        _, last_source = path[-1]
        reverse_arcs = [(pool, source) for (_, source), (pool, _) in pairwise(path)]
        delta = min(
            supply,
            self._open_quota[last_source],
            *(self.flows[arc] for arc in reverse_arcs),
        )
        for pool, source in path:
            self._add(pool, source, delta)
        for pool, source in reverse_arcs:
            self._add(pool, source, -delta)
        self._open_quota[last_source] -= delta
        return delta

    def _add(self, pool: SourceSet, source: Source, delta: int) -> None:
        self.flows[pool, source] += delta
        for neighbour in pool:
            if self.flows[pool, source]:
                self._movable[source][neighbour][pool] = None
            else:
                del self._movable[source][neighbour][pool]
