"""Brute-force reference implementations of the matching operators."""

from collections.abc import Hashable, Iterable


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return row[-1]


def find_pairs_within_distance(
    probes: Iterable[str], targets: Iterable[str], max_edits: int
) -> list[tuple]:
    """Return (probe, target, distance) for each distinct pair within `max_edits` edits."""
    targets = set(targets)
    return [
        (probe, target, distance)
        for probe in set(probes)
        for target in targets
        if abs(len(probe) - len(target)) <= max_edits
        and (distance := edit_distance(probe, target)) <= max_edits
    ]


def components(edges: Iterable[tuple]) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    by_node: dict[Hashable, frozenset] = {}
    for src, dst, *_ in edges:
        merged = by_node.get(src, frozenset([src])) | by_node.get(dst, frozenset([dst]))
        by_node |= dict.fromkeys(merged, merged)
    return by_node
