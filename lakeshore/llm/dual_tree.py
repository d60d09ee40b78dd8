"""Exact ranking of sparse documents for sparse items by a search over two trees.

Both sides are hierarchies whose nodes hold the greatest value of every term
among their rows.  The product of two nodes' greatest values bounds every score
between them, so a pair of nodes whose bound stays below the weakest score
still listed for any of its items is left out whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_ITEMS, LEAF_DOCUMENTS = 8, 64


@dataclass
class Sparse:
    """Rows of whole numbers by term: entries sorted by row, with each row's first entry in ``starts``."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the entries of ``rows`` and, for each, the row's place in ``rows``."""
        counts = self.starts[rows + 1] - self.starts[rows]
        before = np.cumsum(counts) - counts
        place = np.repeat(np.arange(len(rows)), counts)
        return np.arange(counts.sum()) + (self.starts[rows] - before)[place], place


@dataclass
class Node:
    """``terms`` and the ``greatest`` value of each; a leaf has its rows' ``values`` for these terms."""

    rows: np.ndarray
    terms: np.ndarray
    greatest: np.ndarray
    values: np.ndarray | None = None
    branches: list[Node] = field(default_factory=list)


def build(matrix: Sparse, rows: np.ndarray, width: int, leaf: int) -> Node:
    """A tree over ``rows``; each node is split by a term that about half of its rows hold."""
    at, place = matrix.entries(rows)
    terms = matrix.terms[at]
    holders = np.bincount(terms, minlength=width)
    used = np.flatnonzero(holders)
    if len(rows) <= leaf:
        column = np.zeros(width, np.int64)
        column[used] = np.arange(len(used))
        values = np.zeros((len(rows), len(used)), np.int64)
        values[place, column[terms]] = matrix.values[at]
        return Node(rows, used, values.max(axis=0), values)
    half = len(rows) // 2
    splitter = np.abs(holders - half).argmin()
    left = np.zeros(len(rows), bool)
    left[place[terms == splitter]] = True
    if left.all() or not left.any():
        left = np.arange(len(rows)) < half
    branches = [build(matrix, rows[side], width, leaf) for side in (left, ~left)]
    greatest = np.zeros(width, np.int64)
    for branch in branches:
        greatest[branch.terms] = np.maximum(greatest[branch.terms], branch.greatest)
    return Node(rows, used, greatest[used], branches=branches)


class Ranking:
    """The best documents so far for every item; equal scores go to the smaller document id."""

    def __init__(self, items: Sparse, width: int, count: int) -> None:
        number = len(items.starts) - 1
        self.width = width
        self.tree = build(items, np.arange(number), width, LEAF_ITEMS) if number else None
        #: An unfilled place has score 0, which no listed document has.
        self.scores = np.zeros((number, count), np.int64)
        self.documents = np.zeros((number, count), np.int64)

    def add(self, documents: Sparse, ids: np.ndarray) -> None:
        """Rank more documents, whose values are their terms' contributions to a score."""
        if len(ids) and self.tree:
            self._visit(build(documents, np.arange(len(ids)), self.width, LEAF_DOCUMENTS), [self.tree], ids)

    def _visit(self, node: Node, items: list[Node], ids: np.ndarray) -> None:
        """Descend both trees: ``items`` are the item nodes that ``node`` may hold documents for."""
        greatest = np.zeros(self.width, np.int64)
        greatest[node.terms] = node.greatest
        open_ = [item for item in items if self._may_rank(item, greatest)]
        if node.branches:
            below = [part for item in open_ for part in item.branches or [item]]
            if below:
                for branch in node.branches:
                    self._visit(branch, below, ids)
            return
        contributions = np.zeros((len(node.rows), self.width), np.int64)
        contributions[:, node.terms] = node.values
        while open_:
            item = open_.pop()
            if item.branches:
                open_ += [part for part in item.branches if self._may_rank(part, greatest)]
            else:
                self._enter(item.rows, item.values @ contributions[:, item.terms].T, ids[node.rows])

    def _may_rank(self, item: Node, greatest: np.ndarray) -> bool:
        bound = item.greatest @ greatest[item.terms]
        return bound > 0 and bound >= self.scores[item.rows, -1].min()

    def _enter(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """List the documents whose scores reach an item's weakest one."""
        reach = (scores > 0) & (scores >= self.scores[items, -1:])
        for place in np.flatnonzero(reach.any(axis=1)):
            item, new = items[place], reach[place]
            found = np.concatenate([self.scores[item], scores[place, new]])
            names = np.concatenate([self.documents[item], ids[new]])
            best = np.lexsort((names, -found))[:self.scores.shape[1]]
            self.scores[item], self.documents[item] = found[best], names[best]
