"""Searches from some landmarks over a graph that fits into a task, as array operations.

A task follows all its landmarks at once: the pair of landmark number ``l`` and vertex number ``v`` is place
``l * vertices + v`` of one array of distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FAR = np.iinfo(np.int64).max // 2  # the distance of a pair without a route


def numbers(ids: pa.ChunkedArray, vertices: pa.Array) -> np.ndarray:
    """The place of each id among ``vertices``."""
    return pc.index_in(ids, value_set=vertices).to_numpy().astype(np.int64)


class Graph:
    """Directed links between numbered vertices, sorted by where they start."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, weight: np.ndarray, vertices: int):
        order = np.argsort(src, kind="stable")
        self.dst, self.weight, self.vertices = dst[order], weight[order], vertices
        self.first = np.searchsorted(src[order], np.arange(vertices + 1))

    def around(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every link from one of ``pairs``: the number of the pair, the pair it leads to and its weight."""
        at = pairs % self.vertices
        links = self.first[at + 1] - self.first[at]
        of = np.repeat(np.arange(len(pairs)), links)
        link = np.arange(len(of)) + np.repeat(self.first[at] - np.cumsum(links) + links, links)
        return of, (pairs - at)[of] + self.dst[link], self.weight[link]

    def shorten(self, distance: np.ndarray, moving: np.ndarray) -> None:
        """Pass on the distances of the pairs ``moving`` until no pair gets any nearer."""
        while len(moving):
            of, to, weight = self.around(moving)
            offer = distance[moving][of] + weight
            better = offer < distance[to]
            np.minimum.at(distance, to[better], offer[better])
            moving = np.unique(to[better])
