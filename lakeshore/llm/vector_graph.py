"""Approximate nearest neighbours in robust-pruned directed graphs, one per shard.

Points enter a shard's graph in growing batches.  A greedy beam search from a
few entry points proposes neighbours for each; pruning keeps the nearest one,
drops those that lie much closer to it than to the point, and goes on with
the rest, so edges point in diverse directions.  Queries search every shard the
same way and the shards' best hits are merged.

Inner products become distances by one added coordinate that gives all indexed
points the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class GraphSettings:
    """Out-degree, width of the search beam, and how relaxed pruning is."""

    degree: int = 24
    beam: int = 64
    relaxation: float = 1.2
    batch: int = 256
    entries: int = 8


def search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points found for each query: numbers (-1: none) and squared distances.

    All queries advance together; each step expands every query's nearest
    point that was not expanded yet.  A point is proposed to a query only once,
    so the search ends also where many distances are equal.
    """
    rows = np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)[:, None]

    def distances(numbers: np.ndarray) -> np.ndarray:
        found = own + norms[numbers] - 2 * np.einsum("bcd,bd->bc", points[numbers], queries)
        return np.where(numbers < 0, np.inf, found)

    numbers = np.broadcast_to(entries, (len(queries), len(entries)))
    near, done = distances(numbers), np.zeros(numbers.shape, bool)
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column stands for no point
    seen[rows, numbers] = seen[:, -1:] = True
    while True:
        waiting = np.where(done | (numbers < 0), np.inf, near)
        at = waiting.argmin(axis=1)[:, None]
        active = np.isfinite(waiting[rows, at])
        if not active.any():
            return numbers, near
        done[rows, at] |= active
        new = np.where(active, edges[numbers[rows, at][:, 0]], -1)
        new = np.where(seen[rows, new], -1, new)
        seen[rows, new] = True
        numbers, near = np.hstack([numbers, new]), np.hstack([near, distances(new)])
        done = np.hstack([done, np.zeros(new.shape, bool)])
        if numbers.shape[1] > beam:
            keep = np.argpartition(near, beam - 1, axis=1)[:, :beam]
            numbers, near, done = numbers[rows, keep], near[rows, keep], done[rows, keep]


def prune(points: np.ndarray, centres: np.ndarray, candidates: np.ndarray,
          settings: GraphSettings) -> np.ndarray:
    """Diverse edges of the points numbered ``centres``, out of each row of ``candidates``."""
    places = points[candidates]
    near = ((places - points[centres][:, None]) ** 2).sum(axis=2)
    near[(candidates < 0) | (candidates == centres[:, None])] = np.inf
    rows, edges = np.arange(len(centres)), np.full((len(centres), settings.degree), -1)
    for n in range(settings.degree):
        best = near.argmin(axis=1)
        left = np.isfinite(near[rows, best])
        if not left.any():
            break
        edges[left, n] = candidates[rows, best][left]
        between = ((places - places[rows, best][:, None]) ** 2).sum(axis=2)
        near[settings.relaxation**2 * between <= near] = np.inf
        near[rows, best] = np.inf
    return edges


def build(points: np.ndarray, settings: GraphSettings = GraphSettings()) -> tuple[np.ndarray, np.ndarray]:
    """Edges (-1: none) and entry points of a graph over distinct ``points``."""
    count = len(points)
    edges = np.full((count, settings.degree), -1)
    first = min(count, settings.batch)
    everyone = np.broadcast_to(np.arange(first), (first, first))
    edges[:first] = prune(points, np.arange(first), everyone, settings)
    entries = np.unique(np.linspace(0, first - 1, settings.entries).astype(int)) if count else np.empty(0, int)
    for start in [*range(first, count, settings.batch), *range(0, count, settings.batch)]:
        batch = np.arange(start, min(count, start + settings.batch))
        found, _ = search(points, edges, entries, points[batch], settings.beam)
        edges[batch] = prune(points, batch, np.hstack([found, edges[batch]]), settings)
        _link_back(points, edges, batch, settings)
    return edges, entries


def _link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings) -> None:
    """Give the ends of the batch's edges an edge back, pruning where there are too many."""
    ends, starts = edges[batch].ravel(), np.repeat(batch, edges.shape[1])
    starts, ends = starts[ends >= 0], ends[ends >= 0]
    order = np.argsort(ends, kind="stable")
    starts = starts[order]
    targets, first, counts = np.unique(ends[order], return_index=True, return_counts=True)
    by_count = np.argsort(counts, kind="stable")  # rows of similar width go together
    for some in np.array_split(by_count, max(1, len(by_count) // settings.batch)):
        if not len(some):
            continue
        offsets = np.arange(counts[some].max())
        inside = offsets < counts[some][:, None]
        incoming = np.where(inside, starts[np.where(inside, first[some][:, None] + offsets, 0)], -1)
        present = (incoming[:, :, None] == edges[targets[some]][:, None, :]).any(axis=2)
        incoming[present] = -1
        edges[targets[some]] = prune(points, targets[some],
                                     np.hstack([edges[targets[some]], incoming]), settings)
