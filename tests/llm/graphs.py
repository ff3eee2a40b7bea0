"""Brute-force reference implementations of adjacency lists and connected components."""

from collections.abc import Callable


def build_adjacency_list(
    values: list, has_edge: Callable[..., bool]
) -> list[list[int]]:
    """Return the indices of each value's neighbours, excluding itself."""
    return [
        [j for j, other in enumerate(values) if j != i and has_edge(value, other)]
        for i, value in enumerate(values)
    ]


def find_component_ids(
    ids: list[int | None], adjacency: list[list[int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each node's connected component, or None if there is none."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in adjacency[node]
                } - component
            component_ids |= dict.fromkeys(
                component,
                min(
                    (ids[node] for node in component if ids[node] is not None),
                    default=None,
                ),
            )
    return [component_ids[node] for node in range(len(ids))]
