"""Brute-force Python reference implementations of logic that SQL cannot express."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta
from itertools import pairwise


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def hops(start, edges: set[tuple]) -> dict:
    """Return the BFS distance and smallest parent of each node reachable from `start`."""
    visited, frontier, distance = {start: (0, None)}, {start}, 0
    while frontier:
        distance += 1
        parents = defaultdict(list)
        for source, target in edges:
            if source in frontier and target not in visited:
                parents[target].append(source)
        visited.update(
            {node: (distance, min(sources)) for node, sources in parents.items()}
        )
        frontier = set(parents)
    return visited


def page_rank(nodes: Iterable, weights: dict[tuple, int]) -> dict:
    """Compute weighted PageRank scores, running enough power iterations to converge."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    nodes = list(nodes)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        contributions = Counter()
        for (source, target), weight in weights.items():
            contributions[target] += (
                0.85 * scores[source] * weight / out_weights[source]
            )
        teleport = (1 - sum(contributions.values())) / len(nodes)
        scores = {node: teleport + contributions[node] for node in nodes}
    return scores


def sorted_artist_listens(listens: list[dict]) -> list[tuple]:
    """Return sorted (listener_id, listened_at, artist) tuples, skipping incomplete listens."""
    rows = [(row["listener_id"], row["listened_at"], row["artist"]) for row in listens]
    return sorted(row for row in rows if None not in row and row[2])


def compute_artist_transitions(listens: list[dict]) -> list[tuple]:
    """Return (listener, source, target) for each change of artist within a session."""
    return [
        (listener, source, target)
        for (listener, ts, source), (next_listener, next_ts, target) in pairwise(
            sorted_artist_listens(listens)
        )
        if listener == next_listener
        and source != target
        and next_ts - ts <= timedelta(minutes=30)
    ]


def normalize_name(name: str) -> str:
    """Normalize a name to lowercase NFC with whitespace collapsed and trimmed."""
    return re.sub(r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", name).lower()).strip(
        " "
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether the strings differ by exactly one insertion, deletion or substitution."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletion_variants = (
        longer[:index] + longer[index + 1 :] for index in range(len(longer))
    )
    return len(longer) == len(shorter) + 1 and shorter in deletion_variants
