"""Single-machine reference implementations for verifying the distributed algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_page_rank(
    edge_weights: Mapping[tuple, int], iterations: int = 20
) -> list[tuple]:
    """Return each node with its incoming weight, outgoing weight and PageRank score."""
    incoming, outgoing = Counter(), Counter()
    for (source, target), weight in edge_weights.items():
        outgoing[source] += weight
        incoming[target] += weight
    nodes = {*incoming, *outgoing}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not outgoing[node]) / len(nodes),
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / outgoing[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, incoming[node], outgoing[node], scores[node]) for node in nodes]
