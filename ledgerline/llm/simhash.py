"""Near-duplicate documents by SimHash fingerprints and Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.components import connected_components, merge_labels
from ledgerline.llm.rows import bound_batches, broadcast_if_small, per_text, utf8
from ledgerline.session import materialize

SEED = 42
TILE = 1024
GROUP = 8 * TILE


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    ASCII letters are lower-cased, words are runs without ASCII white space,
    and each shingle of consecutive words counts as often as it occurs.  A
    text with fewer words is one shingle; a text without words has fingerprint
    zero.  A bit is set if it is set in more than half of the shingle hashes.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    if len(spaces) + 1 < shingle_words:
        digests = xxhash.xxh64_digest(words, SEED)
    else:
        starts = [0, *(spaces + 1).tolist()]
        ends = [*spaces.tolist(), len(words)][shingle_words - 1:]
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(words[a:b], SEED) for a, b in zip(starts, ends, strict=False)])
    count = len(digests) // 8
    votes = np.zeros(64, np.int64)
    for at in range(0, len(digests), 8 * 65536):  # bounds the unpacked bits of a very long text
        part = np.frombuffer(digests[at:at + 8 * 65536], np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) for every row of ``docs`` (doc_id, text)."""
    bound_batches(docs)
    schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), utf8("text")).mapInArrow(
        per_text(lambda text: (fingerprint(text, shingle_words),), schema), "doc_id long, fp long")


def _block_masks(radius: int) -> list[int]:
    """Masks of which two fingerprints within ``radius`` bits agree on one.

    The word is cut into radius + 2 blocks; at most ``radius`` of them can
    differ, so some pair of blocks is equal.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tile_links(values: np.ndarray, labels: np.ndarray, start: int, end: int, radius: int) -> np.ndarray:
    """Compare rows start..end of one bucket with each other, tile by tile.

    Rows are ordered by population count, and two tiles whose counts differ by
    more than the radius cannot hold a link.
    """
    counts = np.bitwise_count(values[start:end]).astype(np.int16)
    order = start + np.argsort(counts, kind="stable")
    counts.sort()
    for a in range(0, end - start, TILE):
        last = counts[min(a + TILE, end - start) - 1]
        for b in range(a, end - start, TILE):
            if counts[b] - last > radius:
                break
            rows, columns = order[a:a + TILE], order[b:b + TILE]
            near = np.bitwise_count(values[rows][:, None] ^ values[columns][None, :]) <= radius
            i, j = np.nonzero(near)
            labels = merge_labels(labels, rows[i], columns[j])
    return labels


def _links(radius: int):
    """A ``mapInArrow`` function over rows (bucket, fp) sorted by bucket: one
    link (u, v) from each fingerprint to the least one of its local group."""
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def found(bucket: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        values, labels = fp.view(np.uint64), np.arange(len(fp))
        edges = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1, append=bucket[-1:] + 1))
        starts, sizes = edges[:-1], np.diff(edges)
        size_at = np.repeat(sizes, sizes)
        small = size_at <= 32
        for step in range(1, int(sizes[sizes <= 32].max(initial=1))):  # all small buckets at once
            i = np.flatnonzero(small[:-step] & (bucket[:-step] == bucket[step:]))
            near = np.bitwise_count(values[i] ^ values[i + step]) <= radius
            labels = merge_labels(labels, i[near], i[near] + step)
        for start, size in zip(starts[sizes > 32].tolist(), sizes[sizes > 32].tolist(), strict=True):
            labels = _tile_links(values, labels, start, start + size, radius)
        moved = np.flatnonzero(labels != np.arange(len(fp)))
        return pa.RecordBatch.from_arrays([pa.array(fp[moved]), pa.array(fp[labels[moved]])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            columns = [np.concatenate([h, c.to_numpy(zero_copy_only=False)])
                       for h, c in zip(held, batch.columns, strict=True)]
            if not len(columns[0]):
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last bucket may go on
            if cut:
                yield found(columns[0][:cut], columns[1][:cut])
            held = [c[cut:] for c in columns]
        if len(held[0]):
            yield found(*held)

    return run


def linked_fingerprints(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints (fp) within
    ``radius`` differing bits, directly or through each other.

    Fingerprints meet in buckets of those that agree on two blocks of bits,
    which any two within the radius share for some pair of blocks, so the exact
    comparison runs on small tiles instead of on all pairs.  A bucket of more
    than GROUP rows is dealt out as pairs of tiles to several tasks.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("m"))
                      for k, m in enumerate(_block_masks(radius))])
    spread = (distinct.select("fp", F.explode(masks).alias("x"))
              .select("fp", F.xxhash64("x.k", F.col("fp").bitwiseAND(F.col("x.m"))).alias("bucket")))
    shared = spread.groupBy("bucket").count().where("count > 1")
    tiles = F.ceil(F.col("count") / F.lit(GROUP)).cast("int")
    own = F.pmod(F.xxhash64(F.lit(1), "fp"), F.col("tiles")).cast("int")
    dealt = (spread.join(shared, "bucket").withColumn("tiles", tiles).withColumn("own", own)
             .select("fp", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fp"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(radius), "u long, v long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id among the documents that are reachable
    over links of at most ``radius`` differing fingerprint bits, the document
    itself included.  Null and blank texts have fingerprint zero and link like
    others; rows with a null doc_id take part but never name a group.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = materialize(connected_components(linked_fingerprints(prints.select("fp").distinct(), radius)))
    named = (first.join(parts, first.fp == parts.node, "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("root")))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(least, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the
    smallest doc_id.  Of several rows with that doc_id one stays; rows without
    a doc_id cannot be told apart and stay.
    """
    groups = materialize(near_duplicate_groups(docs, shingle_words, radius))
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(extra), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = materialize(repeated)
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    one = (kept.join(repeated, "doc_id", "left_semi").withColumn("_nth", F.row_number().over(order))
           .where("_nth = 1").select(docs.columns))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(one)
