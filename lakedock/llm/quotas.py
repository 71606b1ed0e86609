"""Compute per-source word quotas for a data mix and allocate them across groups of documents."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
# The sources to which a document belongs.
Pattern = tuple[Source, ...]


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed. A source without a positive weight gets a target of zero.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted = sorted(
        (source for source in sizes if weights.get(source, 0) > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in weighted)
    # Sorting by size-to-weight ratio puts the sources that hit their cap first.
    for source in weighted:
        targets[source] = float(
            min(max_epochs * sizes[source], budget * weights[source] / remaining_weight)
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def repetition_cost(epoch: int) -> int:
    """Return the marginal cost of using a word in the given epoch (1-based), so that n uses cost n squared."""
    return 2 * epoch - 1


def min_cost_max_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate words from each pattern to its sources as a maximum flow with minimum repetition cost.

    Each pattern has one supply arc per epoch, with capacity equal to its word count. Costs are convex, so these
    arcs saturate in order. All other arcs have zero cost, so the shortest augmenting path is any path from the
    cheapest supply arc that still has one. An arc with no augmenting path never regains one.
    """
    demand = defaultdict(int, quotas)
    flows: dict[Source, dict[Pattern, int]] = defaultdict(lambda: defaultdict(int))
    arcs = [
        (repetition_cost(epoch), pattern)
        for epoch in range(1, max_epochs + 1)
        for pattern in capacities
    ]
    for _, pattern in sorted(arcs, key=lambda arc: (arc[0], len(arc[1]))):
        residual = capacities[pattern]
        while residual and (path := _find_augmenting_path(pattern, flows, demand)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            delta = min(
                residual,
                demand[path[-1][1]],
                *(flows[source][supplier] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                flows[source][supplier] += delta
            for supplier, source in reverse_arcs:
                flows[source][supplier] -= delta
            demand[path[-1][1]] -= delta
            residual -= delta
    return {
        pattern: {
            source: flows[source][pattern]
            for source in pattern
            if flows[source][pattern]
        }
        for pattern in capacities
    }


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Mapping[Pattern, int]],
    demand: Mapping[Source, int],
) -> list[tuple[Pattern, Source]]:
    """Find an augmenting path of (pattern, source) arcs by breadth-first search, or return an empty list.

    Each pattern takes over flow to its source from the next pattern, and the last one supplies an unmet quota.
    """
    predecessors: dict[Pattern, tuple[Pattern, Source] | None] = {start: None}
    queue, visited = deque([start]), set()
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if demand[source]:
                path = [(pattern, source)]
                while arc := predecessors[path[-1][0]]:
                    path.append(arc)
                return path[::-1]
            if source not in visited:
                visited.add(source)
                neighbors = [
                    other
                    for other, flow in flows[source].items()
                    if flow and other not in predecessors
                ]
                predecessors.update(dict.fromkeys(neighbors, (pattern, source)))
                queue.extend(neighbors)
    return []
