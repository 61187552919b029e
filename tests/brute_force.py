"""In-memory reference implementations of the graph and distance algorithms."""

import math
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np


def great_circle_metres(point_a: Sequence, point_b: Sequence) -> float:
    """Return the great-circle distance, computed from the angle between two unit vectors."""

    def to_unit_vector(point: Sequence) -> tuple[float, ...]:
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(
            min(1.0, math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
        )
    )


def find_pairs_within_distance(points: Iterable[tuple], metres: float) -> list[tuple]:
    return [
        pair
        for pair in combinations(sorted(points), 2)
        if great_circle_metres(*pair) < metres
    ]


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def page_rank(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, float]:
    """Compute PageRank by solving for the stationary distribution. Duplicate edges add weight."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        transitions[node_index[src], node_index[dst]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )
