"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

One graph for each shard, its layers kept as flat arrays of neighbour numbers.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import finite, search_shards

LINKS = 12
CANDIDATES = 40
BEAM = 80
SHARD_ROWS = 4096


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def _linked(vectors: np.ndarray, links: int) -> np.ndarray:
    """One layer: for each vector up to 2 * ``links`` neighbours, -1 after them.

    Vectors join in order.  Each links to near earlier ones, passing over one
    that lies nearer to a neighbour already chosen, and the chosen link back;
    so every vector is tied to the first, however the data cluster.
    """
    n = len(vectors)
    forward = np.full((n, links), -1, np.int32)
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        far = _squares(vectors[rows], vectors[:rows[-1] + 1])
        far[np.arange(rows[-1] + 1)[None, :] >= rows[:, None]] = np.inf
        width = min(CANDIDATES, far.shape[1])
        near = np.argpartition(far, width - 1, axis=1)[:, :width]
        order = np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        gaps = np.take_along_axis(far, near, 1)
        own = vectors[near]
        between = ((own * own).sum(2)[:, :, None] + (own * own).sum(2)[:, None, :] - 2 * own @ own.transpose(0, 2, 1))
        closest = np.full((len(rows), width), np.inf)
        used = np.zeros(len(rows), int)
        for c in range(width):
            take = np.flatnonzero((used < links) & np.isfinite(gaps[:, c]) & (gaps[:, c] < closest[:, c]))
            forward[rows[take], used[take]] = near[take, c]
            used[take] += 1
            closest[take] = np.minimum(closest[take], between[take, c])
    source, slot = np.nonzero(forward >= 0)
    target = forward[source, slot]
    ends = np.concatenate([np.stack([source, target]), np.stack([target, source])], axis=1)
    back = np.repeat([0, 1], len(source))
    gaps = ((vectors[ends[0]] - vectors[ends[1]]) ** 2).sum(1)
    order = np.lexsort((gaps, back, ends[0]))
    nodes, others = ends[0][order], ends[1][order]
    place = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
    width = 4 * links  # hubs keep their nearest links
    flat = np.full((n, width), -1, np.int32)
    flat[nodes[place < width], place[place < width]] = others[place < width]
    return flat


class SmallWorldGraph:
    """The index over one shard; layer 0 holds all vectors, each further layer
    about one in ``LINKS`` of the one below."""

    def __init__(self, vectors: np.ndarray, beam: int = BEAM) -> None:
        self.vectors, self.beam = vectors, beam
        rng = np.random.default_rng(len(vectors))
        members, self.layers = np.arange(len(vectors)), []
        while True:
            self.layers.append((members, _linked(vectors[members], LINKS)))
            if len(members) <= 2 * LINKS:
                break
            members = np.sort(rng.choice(members, max(len(members) // LINKS, 1), replace=False))

    def _walk(self, query: np.ndarray, members: np.ndarray, links: np.ndarray, start: list[int], beam: int
              ) -> list[tuple[float, int]]:
        """Best-first search of one layer from ``start``; (distance, place)."""
        seen = np.zeros(len(members), bool)
        seen[start] = True
        gaps = ((self.vectors[members[start]] - query) ** 2).sum(1).tolist()
        ahead = list(zip(gaps, start, strict=True))
        heapq.heapify(ahead)
        best = [(-g, s) for g, s in ahead]
        heapq.heapify(best)
        while ahead:
            gap, node = heapq.heappop(ahead)
            if len(best) >= beam and gap > -best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for gap, other in zip(((self.vectors[members[near]] - query) ** 2).sum(1).tolist(), near.tolist(), strict=True):
                if len(best) < beam or gap < -best[0][0]:
                    heapq.heappush(ahead, (gap, other))
                    (heapq.heappush if len(best) < beam else heapq.heappushpop)(best, (-gap, other))
        return sorted((-g, s) for g, s in best)

    def nearest(self, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        members, links = self.layers[-1]
        found = self._walk(query, members, links, [0], 4 if len(self.layers) > 1 else max(self.beam, k))
        for below, links in self.layers[-2::-1]:
            start = np.searchsorted(below, members[[place for _, place in found]]).tolist()
            members = below
            found = self._walk(query, members, links, start, max(self.beam, k) if below is self.layers[0][0] else 4)
        return found[:k]

    def __call__(self, queries: np.ndarray, k: int, known: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [[place for _, place in self.nearest(q, k)] for q in queries]
        asked = np.repeat(np.arange(len(queries)), [len(f) for f in found])
        rows = np.array([p for f in found for p in f], np.int64)
        return asked, rows, np.sqrt(((self.vectors[rows] - queries[asked]) ** 2).sum(1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` (id, vector)
    the ``k`` nearest rows of ``vectors`` found, its own id excepted, by
    Euclidean distance in double precision, ties to the smaller id.

    Null, empty and zero vectors, and those with null or non-finite components,
    take no part on either side.  A query with fewer candidates gets them all.
    """
    good = lambda rows: rows.select(F.col("id").cast("long"), "vector").where(
        finite("vector") & F.exists("vector", lambda x: x != 0))
    return search_shards(good(vectors), good(queries), SmallWorldGraph, k, shard_rows, smallest=True)
