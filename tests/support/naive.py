"""Naive reference implementations used to verify the distributed algorithms."""

from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left != right),
                )
            )
    return costs[-1]


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
