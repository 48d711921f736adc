"""Removal of passages that occur more than once in a corpus.

A repeat is a run of at least ``window`` words that starts at two places.  The
job keeps the texts in chunks of bounded size and sends only hashes between
them:

1. Anchors.  Each document is cut into non-overlapping reference blocks, short
   enough that every window holds a whole one.  Every rolling block of the
   corpus probes these anchors, and an anchor met at two places is a hit.
2. Extension.  The windows around each hit are compared in full length; those
   found twice are exact repeats, and neighbouring ones join to maximal spans.

Hashes meet in buckets whose number follows the size of the corpus.  Each chunk
reports a hash once, however often it occurs there, so that a passage shared by
most documents is no heavier than another.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import table_of, utf8

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

HASHES = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary())])
HASHES_SQL = "bucket int, chunk long, hashes binary"
HITS = pa.schema([("chunk", pa.int64()), ("hashes", pa.binary())])
RESULT_SQL = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, without a Python call per word."""
    if not words:
        return np.empty(0, np.uint64)
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(text == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), _ODD, np.uint64))
    return _mixed(np.add.reduceat(_BYTES[text] * powers[np.arange(len(text)) - np.repeat(starts, sizes)], starts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total *= _ODD
        total += words[k:k + count]
    return _mixed(total)


def _report(chunk: int, hashes: np.ndarray, marks: np.ndarray, bits: int, short: bool) -> pa.Table:
    """A chunk's distinct hashes by bucket, which the top ``bits`` name.

    The two lowest bits say whether the chunk marks the hash and whether it has
    it more than once.  ``short`` keeps the 30 bits below the bucket's and
    these two, which halves what is shuffled.
    """
    low = np.uint64(3)
    order = np.argsort(hashes | low, kind="stable")
    ordered = hashes[order] | low
    starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    if not len(starts):
        return HASHES.empty_table()
    many = (np.diff(starts, append=len(ordered)) > 1).astype(np.uint64)
    marked = np.maximum.reduceat(marks[order], starts).astype(np.uint64)
    flags = marked | (many << np.uint64(1))
    distinct = ordered[starts]
    bucket = (distinct >> np.uint64(64 - bits)).astype(np.int64)
    if short:
        packed = ((((distinct << np.uint64(bits)) >> np.uint64(34)) << np.uint64(2)) | flags).astype(np.uint32)
    else:
        packed = (distinct ^ low) | flags
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pa.Table.from_batches([table_of({
        "bucket": bucket[cuts].tolist(), "chunk": [chunk] * len(cuts),
        "hashes": [part.tobytes() for part in np.split(packed, cuts[1:])]}, HASHES)])


class RepeatFinder:
    """The steps over one chunk of texts; ``bits`` is the bucket count's log2."""

    def __init__(self, window: int, bits: int) -> None:
        self.window, self.bits, self.block = window, bits, (window + 1) // 2

    def _short(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket and 30 further bits of an anchor's hash, as one number."""
        return hashes >> np.uint64(64 - self.bits - 30)

    def probes(self, texts: pa.Table) -> pa.Table:
        found, marks = [], []
        for text in texts.column("text").to_pylist():
            hashes = window_hashes(word_hashes(text.split()), self.block)
            mark = np.zeros(len(hashes), np.uint8)
            mark[::self.block] = 1
            found.append(hashes)
            marks.append(mark)
        chunk = texts.column("chunk")[0].as_py()
        keep = np.uint64(64 - self.bits - 30)
        hashes = (np.concatenate(found) >> keep) << keep
        return _report(chunk, hashes, np.concatenate(marks), self.bits, short=True)

    def windows(self, words: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold one of the document's own anchors
        among ``hits``."""
        anchors = window_hashes(words, self.block)[::self.block]
        at = np.flatnonzero(_member(self._short(anchors), hits)) * self.block
        last = len(words) - self.window
        near = np.zeros(max(last + 1, 0) + 1, np.int64)
        if last < 0 or not len(at):
            return np.empty(0, np.int64)
        first = np.clip(at + self.block - self.window, 0, last + 1)
        np.add.at(near, first, 1)
        np.add.at(near, np.clip(at + 1, 0, last + 1), -1)
        return np.flatnonzero(np.cumsum(near[:-1]) > 0)

    def candidates(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        hits = _joined(replies)
        if not len(hits) or not texts.num_rows:
            return HASHES.empty_table()
        found = []
        for text in texts.column("text").to_pylist():
            words = word_hashes(text.split())
            starts = self.windows(words, hits)
            if len(starts):
                found.append(window_hashes(words, self.window)[starts])
        if not found:
            return HASHES.empty_table()
        hashes = np.concatenate(found)
        marks = np.ones(len(hashes), np.uint8)
        return _report(texts.column("chunk")[0].as_py(), hashes, marks, self.bits, short=False)

    def removed(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        repeats = _joined(replies)
        out: dict[str, list] = {name: [] for name in RESULT.names}
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist(), strict=True):
            words = text.split()
            cover = np.zeros(len(words) + 1, np.int64)
            if len(repeats) and len(words) >= self.window:
                starts = np.flatnonzero(_member(window_hashes(word_hashes(words), self.window) >> np.uint64(2), repeats))
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + self.window, -1)
            gone = np.cumsum(cover[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
            out["doc_id"].append(doc_id)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(gone.sum()))
            out["spans"].append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            out["kept"].append(b" ".join(compress(words, (~gone).tolist()) if edges else words))
        return pa.Table.from_batches([table_of(out, RESULT)])


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _joined(replies: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint64) for x in replies.column("hashes").to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def _met_twice(width: type):
    """Reduce one bucket: tell each chunk which of its anchors (or windows)
    are found at a second place, in it or in another chunk."""

    def run(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, width).astype(np.uint64) for x in rows.column("hashes").to_pylist()]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        flagged = np.concatenate(parts)
        hashes, many = flagged >> np.uint64(2), (flagged >> np.uint64(1)) & np.uint64(1)
        _, inverse = np.unique(hashes, return_inverse=True)
        places = np.bincount(inverse, weights=1 + many.astype(np.float64))
        hit = (places[inverse] > 1) & ((flagged & np.uint64(1)) == 1)
        if width is np.uint32:
            hashes |= np.uint64(rows.column("bucket")[0].as_py()) << np.uint64(30)
        owner, hashes = owner[hit], hashes[hit]
        chunks = rows.column("chunk").to_pylist()
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        return pa.Table.from_batches([table_of(
            {"chunk": [chunks[i] for i in owner[cuts]],
             "hashes": [p.tobytes() for p in np.split(hashes, cuts[1:])] if len(cuts) else []}, HITS)])

    return run


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each document without the words that lie in a repeated window.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_words, n_removed, spans (maximal removed runs as
    word positions, end exclusive) and kept (the other words joined by single
    spaces, UTF-8 bytes).  Words are runs without ASCII white space.  Windows
    are judged on the input, a second start in the same document counts, and
    all copies of a repeat go.  Null and blank texts have no words; texts
    shorter than the window lose nothing.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    bits = min(max(int(size) // BUCKET_BYTES, 1).bit_length(), 30)
    steps = RepeatFinder(window, bits)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"),
        F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    anchors = (texts.groupBy("chunk").applyInArrow(lambda t: steps.probes(t), HASHES_SQL)
               .groupBy("bucket").applyInArrow(_met_twice(np.uint32), "chunk long, hashes binary"))
    repeats = (texts.groupBy("chunk").cogroup(anchors.groupBy("chunk"))
               .applyInArrow(lambda t, hits: steps.candidates(t, hits), HASHES_SQL)
               .groupBy("bucket").applyInArrow(_met_twice(np.uint64), "chunk long, hashes binary"))
    return texts.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        lambda t, hits: steps.removed(t, hits), RESULT_SQL)
