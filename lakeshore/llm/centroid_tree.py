"""A vantage-point tree over centroids that finds each vector's nearest one exactly.

A node holds a vantage centroid and splits the others by their distance from
it.  Each vector always opens its most promising node; a branch is left out
only if all of it lies farther away than the best centroid so far, so equally
near centroids are all compared.  Distances are whole numbers.
"""

from __future__ import annotations

import numpy as np

LEAF_CENTROIDS = 3
#: Distances from square roots are trusted up to this share.
ROUNDING = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    own = np.einsum("ij,ij->i", vectors, vectors)[:, None]
    return own + np.einsum("ij,ij->i", centroids, centroids) - 2 * (vectors @ centroids.T)


class CentroidTree:
    """Nearest-centroid search; ``centroids`` are rows of 64-bit whole numbers."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        #: Per node: the centroids compared there (the vantage point first) and its
        #: branches, each a node with its least and greatest distance from the vantage point.
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        if len(centroids):
            self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF_CENTROIDS:
            self.nodes.append((members, []))
            return number
        vantage, rest = members[:1], members[1:]
        away = np.sqrt(squared_distances(self.centroids[vantage], self.centroids[rest])[0])
        order = np.argsort(away, kind="stable")
        branches: list[tuple[int, float, float]] = []
        self.nodes.append((vantage, branches))
        for half in np.array_split(order, 2):
            branches.append((self._add(rest[half]), away[half].min(), away[half].max()))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number, the smallest of equally near ones, and its squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, :1] = 0
        while True:
            node = bounds.argmin(axis=1)
            open_ = bounds[np.arange(len(vectors)), node] <= np.sqrt(best) * (1 + ROUNDING)
            if not open_.any():
                return cluster, best
            for number in np.unique(node[open_]):
                rows = np.flatnonzero(open_ & (node == number))
                compared, branches = self.nodes[number]
                distances = squared_distances(vectors[rows], self.centroids[compared])
                for centroid, distance in zip(compared, distances.T):
                    nearer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < cluster[rows]))
                    best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], centroid
                bounds[rows, number] = np.inf
                away = np.sqrt(distances[:, 0])
                for branch, least, most in branches:
                    slack = ROUNDING * (away + most)
                    bounds[rows, branch] = np.maximum(np.maximum(away - most, least - away) - slack, 0)
