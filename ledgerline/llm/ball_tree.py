"""Exact top-k search by inner product: branch and bound over ball trees."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import finite, search_shards

LEAF = 64
SHARD_ROWS = 4096


class BallTree:
    """Balls around halves of halves of a shard's integer vectors.

    A query q meets nothing better in a ball than q . centre + |q| * radius.
    Nodes are opened in order of that bound until it falls below the kth score
    so far, which starts as the one that the query brings from another shard.  Bounds are
    floating-point with room for rounding; scores are exact integers.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.exact = vectors.astype(np.int64)
        self.norm = float(np.sqrt((vectors * vectors).sum(1)).max())
        self.rows, self.children = [], []
        centres, radii = [], []
        todo = [(np.arange(len(vectors)), -1)]
        while todo:
            rows, parent = todo.pop()
            own = vectors[rows]
            centre = own.mean(0)
            gaps = ((own - centre) ** 2).sum(1)
            node = len(self.rows)
            if parent >= 0:
                self.children[parent].append(node)
            self.rows.append(rows)
            self.children.append([])
            centres.append(centre)
            radii.append(float(np.sqrt(gaps.max())))
            if len(rows) > LEAF:
                axis = own[gaps.argmax()] - centre
                order = np.argpartition(own @ axis, len(rows) // 2)
                todo += [(rows[order[:len(rows) // 2]], node), (rows[order[len(rows) // 2:]], node)]
        self.centres, self.radii = np.stack(centres), np.array(radii)

    def _scores(self, rows: np.ndarray, query: np.ndarray, whole: np.ndarray, small: bool) -> np.ndarray:
        if small:  # every partial sum is an integer that a double holds
            return (self.vectors[rows] @ query).astype(np.int64)
        return self.exact[rows] @ whole

    def __call__(self, queries: np.ndarray, k: int, known: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        norms = np.sqrt((queries * queries).sum(1))
        bounds = queries @ self.centres.T + norms[:, None] * self.radii
        bounds += 1 + 1e-9 * norms[:, None] * self.norm
        asked, found, scores = [], [], []
        for q, (query, limits) in enumerate(zip(queries, bounds.tolist(), strict=True)):
            small, whole = norms[q] * self.norm < 2 ** 52, query.astype(np.int64)
            ahead, best = [(-limits[0], 0)], (np.empty(0, np.int64), np.empty(0, np.int64))
            kth = -np.inf if known[q] is None else known[q]
            while ahead and -ahead[0][0] >= kth:
                node = heapq.heappop(ahead)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        if limits[child] >= kth:
                            heapq.heappush(ahead, (-limits[child], child))
                    continue
                rows = self.rows[node]
                own = self._scores(rows, query, whole, small)
                good = own >= kth
                best = (np.concatenate([best[0], own[good]]), np.concatenate([best[1], rows[good]]))
                if len(best[0]) > k:
                    kth = np.partition(best[0], -k)[-k]
                    good = best[0] >= kth  # ties stay: the smaller id wins in the end
                    best = best[0][good], best[1][good]
            asked.append(np.full(len(best[0]), q))
            scores.append(best[0])
            found.append(best[1])
        return np.concatenate(asked), np.concatenate(found), np.concatenate(scores)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` (id, vector)
    the ``k`` rows of ``vectors`` with the highest inner product, its own id
    excepted, ties to the smaller id.  Exact.

    Vectors have integer components (any numeric type).  Null and empty ones
    and those with null or non-finite components take no part on either side.
    A query with fewer candidates gets them all.
    """
    good = lambda rows: rows.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(finite("vector"))
    return search_shards(good(vectors), good(queries), BallTree, k, shard_rows, smallest=False, score="long", seeded=True)


def quantized(vector: str, scale: int = 1024):
    """Each component x as floor(scale * x), a whole number; null for a vector
    with a component that is null, infinite or not a number."""
    return F.when(finite(vector), F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double")))
