"""A cover tree over vectors, and the search of one tree for another's best matches.

Each node covers a run of vectors within a radius of its centre. Its children's
centres lie apart from each other, the first one being its own. For a node of
queries and a node of data, the radii bound every inner product between them,
so a pair whose bound is below the worst kth score of its queries is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vitals.llm.vectors import inner_products

#: Vectors that are compared directly.
LEAF = 1024
#: The most children of a node. More than these are needed only where vectors lie in all directions, and then the radius shrinks by less than half.
FAN_OUT = 16

LOWEST = np.iinfo(np.int64).min


@dataclass
class CoverTree:
    """Nodes in depth-first order. Node ``i`` covers ``values[start[i]:end[i]]``, and its descendants end before ``after[i]``."""

    ids: np.ndarray
    values: np.ndarray
    start: np.ndarray
    end: np.ndarray
    after: np.ndarray
    radius: np.ndarray
    centre: np.ndarray

    def children(self, node: int) -> list[int]:
        found, child = [], node + 1
        while child < self.after[node]:
            found.append(child)
            child = int(self.after[child])
        return found


def build(ids: np.ndarray, values: np.ndarray) -> CoverTree:
    """The tree over ``values``, rows of whole numbers, one or more."""
    points = values.astype(np.float64)
    order, nodes = np.arange(len(ids)), []

    def away(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))

    def add(start: int, end: int, centre: int, distance: np.ndarray) -> None:
        own, radius = len(nodes), distance.max()
        nodes.append([start, end, 0, radius, centre])
        if end - start > LEAF and radius > 0:
            rows, centres, nearest = order[start:end].copy(), [centre], np.zeros(end - start, np.int64)
            while len(centres) < FAN_OUT and distance.max() > radius / 2:
                centres.append(rows[distance.argmax()])
                other = away(rows, centres[-1])
                nearest[other < distance] = len(centres) - 1
                distance = np.minimum(distance, other)
            sort = np.argsort(nearest, kind="stable")
            order[start:end] = rows[sort]
            edges = np.searchsorted(nearest[sort], np.arange(len(centres) + 1))
            for c, a, b in zip(centres, edges, edges[1:]):
                if a < b:
                    add(start + a, start + b, c, distance[sort][a:b])
        nodes[own][2] = len(nodes)

    add(0, len(ids), 0, away(order, 0))
    start, end, after, radius, centre = map(np.array, zip(*nodes))
    return CoverTree(ids[order], values[order], start, end, after, radius, points[centre])


def bounds(centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The highest inner product between vectors of one ball and of each of the others, never too low."""
    length, lengths = np.linalg.norm(centre) + radius, np.linalg.norm(centres, axis=1) + radii
    inner = centres @ centre
    most = inner + length * lengths - (length - radius) * (lengths - radii)
    return most + 1 + 1e-9 * length * lengths


def search(queries: CoverTree, least: np.ndarray, data: CoverTree, k: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, id, score)`` of each query's ``k`` best in ``data``, ties going to the smaller id.

    ``least`` holds a score for each query, below which nothing is wanted. A
    vector with the query's own id doesn't count.
    """
    worst = least.copy()
    best = np.zeros((3, 0), np.int64)
    waiting = [(np.inf, 0, 0)]
    while waiting:
        bound, q, d = waiting.pop()
        asked = slice(queries.start[q], queries.end[q])
        if bound < worst[asked].min():
            continue
        parts, others = queries.children(q), data.children(d)
        if others and (not parts or data.radius[d] >= queries.radius[q]):
            found = bounds(queries.centre[q], queries.radius[q], data.centre[others], data.radius[others])
            waiting += sorted(zip(found, [q] * len(others), others))
        elif parts:
            found = bounds(data.centre[d], data.radius[d], queries.centre[parts], queries.radius[parts])
            waiting += sorted(zip(found, parts, [d] * len(parts)))
        else:
            held = slice(data.start[d], data.end[d])
            scores = inner_products(queries.values[asked], data.values[held], most)
            good = (scores >= worst[asked][:, None]) & (queries.ids[asked][:, None] != data.ids[held])
            row, column = np.nonzero(good)
            if len(row):
                best = np.concatenate((best, (row + asked.start, data.ids[held][column], scores[row, column])), axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                first = np.searchsorted(best[0], best[0])
                place = np.arange(len(first)) - first
                last = best[:, place == k - 1]
                worst[last[0]] = np.maximum(worst[last[0]], last[2])
                best = best[:, place < k]
    return best[0], best[1], best[2]
