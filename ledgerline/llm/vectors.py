"""Searching a table of vectors shard by shard.

Equal vectors are searched as one that carries its smallest ids, so a vector
that a large part of the rows share is no heavier than another and can't cut an
index in two.  Each task holds one shard of bounded size and lets a block of the
queries stream past it; every query meets every shard, and the best of all are
merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import materialize

#: Queries that pass one copy of a shard; many, since each copy is indexed anew.
BLOCK_QUERIES = 65536

#: Takes a matrix of distinct vectors; gives a function from (queries, k, the
#: kth score that each query already has or None) to arrays (query number,
#: vector number, score).
IndexBuilder = Callable[[np.ndarray], Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]]


def finite(vector: str) -> Column:
    """True for a vector that has components, all of them finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """(ids, vector): each distinct vector of ``rows`` (id, vector) with its
    ``ids`` smallest ids.  Ranks are cut in every task before the shuffle."""
    order = Window.partitionBy("vector").orderBy("id")
    return (rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= ids)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def search_shards(vectors: DataFrame, queries: DataFrame, build: IndexBuilder, k: int, shard_rows: int,
                  smallest: bool, score: str = "double", seeded: bool = False,
                  block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best rows by score, ties
    to the smaller id, over all ``vectors`` (id, vector) but those with the
    query's own id.  ``queries`` has the same columns; a query takes part with
    vectors of its own length.  The search within a shard is ``build``'s.

    If ``seeded``, each query first meets one shard of its own, spread over all,
    and takes the kth score that it finds there along to the others.
    """
    known = materialize(distinct_vectors(vectors, k + 1))
    shards = -(-known.count() // shard_rows) or 1
    kind = "array<double>"
    blocks = -(-queries.count() // block_queries) or 1
    # A task is one shard and one block of queries.
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    index = known.select(F.explode(F.sequence(shard * blocks, shard * blocks + blocks - 1)).alias("task"),
                         F.lit(False).alias("asks"), "ids", F.col("vector").cast(kind), F.lit(None).cast(score).alias("known"))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    home = F.pmod(F.xxhash64("id", F.lit("home")), F.lit(shards)).cast("int")
    order = F.col("score").asc() if smallest else F.col("score").desc()
    best = Window.partitionBy("query_id").orderBy(order, "id")
    to = pa.int64() if score == "long" else pa.float64()
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", to)])

    def answers(search, ids: list, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        queries, vectors, known = zip(*rows, strict=True)
        asked, found, scores = search(np.stack(vectors), k + 1, known)
        out: list[tuple] = []
        for q, i, s in zip(asked.tolist(), found.tolist(), scores.tolist(), strict=True):
            out += [(queries[q], own, s) for own in ids[i] if own != queries[q]]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, indexes = None, {}, None
        for batch in batches:
            asking: dict[int, list] = {}
            rows = [c.to_pylist() for c in [*batch.columns[:3], batch.column(4)]]
            flat, offsets = batch.column(3).flatten().to_numpy(zero_copy_only=False), batch.column(3).offsets.to_numpy()
            offsets = offsets - offsets[0]

            def flush() -> Iterator[pa.RecordBatch]:
                for size, pairs in asking.items():
                    if size in indexes:
                        yield from answers(*indexes[size], pairs)
                asking.clear()

            for n, (task, asks, ids, known) in enumerate(zip(*rows, strict=True)):
                vector = flat[offsets[n]:offsets[n + 1]]
                if task != at:
                    if asking:
                        yield from flush()
                    at, held, indexes = task, {}, None
                if not asks:
                    held.setdefault(len(vector), []).append((ids, vector))
                    continue
                if indexes is None:
                    indexes = {size: (build(np.stack([v for _, v in rows])), [i for i, _ in rows])
                               for size, rows in held.items()}
                    held = {}
                asking.setdefault(len(vector), []).append((ids[0], vector, known))
            if asking:
                yield from flush()

    def search(queries: DataFrame, meets: Column) -> DataFrame:
        """The answers of the shards in the array ``meets`` of each query."""
        asked = queries.select(F.explode(meets).alias("shard"), "*").select(
            F.col("shard") * blocks + block, F.lit(True), F.array("id"), F.col("vector").cast(kind), "known")
        return (index.union(asked).repartitionById(shards * blocks, F.col("task"))
                .sortWithinPartitions("task", "asks")
                .mapInArrow(run, f"query_id long, id long, score {score}"))

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    every = F.sequence(F.lit(0), F.lit(shards - 1))
    fresh = queries.withColumn("known", F.lit(None).cast(score))
    if not seeded or shards == 1:
        return ranked(search(fresh, every)).select("query_id", "rank", "id", "score")
    found = materialize(ranked(search(fresh, F.array(home))))
    kth = found.where(F.col("rank") == k).select(F.col("query_id").alias("_q"), F.col("score").alias("known"))
    asking = queries.join(kth, F.col("id") == F.col("_q"), "left")
    return ranked(found.drop("rank").union(search(asking, F.array_remove(every, home)))).select(
        "query_id", "rank", "id", "score")
