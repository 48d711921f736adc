"""Collocations: word sequences that occur together more often than apart.

Counts of phrases are kept as two ordered streams, one by first word and one by
last.  In such an order a phrase follows its own beginnings (or endings), so their
counts are the last ones passed, and the two streams then merge phrase by phrase.
No lookup table is built.

Phrases of three words and more are counted in a second pass over the texts, which
skips those with a pair of words that is too rare.  The frequent pairs are passed to
it as a bitmap of bounded size: what it lets through wrongly is counted and dropped.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.rows import bound_batches, utf8
from ledgerline.session import materialize

LONGEST = 4
STRETCH = 1 << 20
HELD_PHRASES = 200_000
MOST_BITS = 1 << 27
BITMAP_BITS = 32768  # of one row of Spark's bitmap functions
PIECE = re.compile(r"[^.,;:!?\x0A-\x0D]+")
WORD = re.compile(r"[^ \t]+")
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])


def word_runs(text: str) -> Iterator[tuple[list[str], int]]:
    """The words of each piece of a text, and at how many of them phrases start.

    A piece of over STRETCH characters comes in parts.  Each repeats the first
    words of the next one, where no phrase starts yet.
    """
    for piece in PIECE.finditer(text):
        at, end = piece.span()
        while end - at > STRETCH:
            stop = WORD.search(text, at + STRETCH, end)
            stop = stop.end() if stop else end
            ahead = [word.end() for word, _ in zip(WORD.finditer(text, stop, end), range(LONGEST - 1))]
            starts = len(WORD.findall(text, at, stop))
            yield WORD.findall(text, at, ahead[-1] if ahead else stop), starts
            at = stop
        words = WORD.findall(text, at, end)
        yield words, len(words)


def _counted(count: Callable[[Counter, str, list[str], int], None]):
    """A ``mapInArrow`` function over (lang, text) that sums what ``count`` adds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for words, starts in word_runs(text.as_py().lower().decode("utf-8", "replace")):
                    count(held[lang], lang, words, starts)
                    if sum(map(len, held.values())) > HELD_PHRASES:
                        yield from map(_batch, held, held.values())
                        held.clear()
        yield from map(_batch, held, held.values())

    return run


def _batch(lang: str, counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=COUNTS)


def _short(counts: Counter, lang: str, words: list[str], starts: int) -> None:
    """Counts words, pairs and, as the empty phrase, all words together."""
    counts[""] += starts
    own = words if starts == len(words) else words[:starts]
    counts.update(own)
    counts.update([f"{a} {b}" for a, b in zip(own, words[1:])])


def _long(bitmap: np.ndarray):
    """Counts longer phrases whose pairs of words are all in ``bitmap``."""
    bits, last = bitmap.tobytes(), len(bitmap) * 8 - 1

    def count(counts: Counter, lang: str, words: list[str], starts: int) -> None:
        seed = zlib.crc32(f"{lang} ".encode())
        places = [zlib.crc32(f"{a} {b}".encode(), seed) & last for a, b in zip(words, words[1:])]
        good = [bits[place >> 3] >> (place & 7) & 1 for place in places]
        for i, pair in enumerate(zip(good[:starts], good[1:])):
            if pair == (1, 1):
                counts[" ".join(words[i:i + 3])] += 1
                if i + 2 < len(good) and good[i + 2]:
                    counts[" ".join(words[i:i + 4])] += 1

    return count


def _frequent(texts: DataFrame, count, least: int) -> DataFrame:
    """(lang, phrase, f) of what occurs at least ``least`` times."""
    counts = texts.mapInArrow(_counted(count), "lang string, phrase string, f long")
    return materialize(counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of (lang, phrase), about 16 bits for each up to
    MOST_BITS in all."""
    bits = min(max(1 << (16 * pairs.count()).bit_length(), BITMAP_BITS), MOST_BITS)
    place = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % bits + 1
    rows = pairs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, f) of all phrases of up to LONGEST words that occur at
    least ``least`` times in ``docs`` (lang, text).  The empty phrase counts all
    words of the language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("text"))
    short = _frequent(texts, _short, least)
    counts = short.unionByName(_frequent(texts, _long(pair_bitmap(short.where(F.contains("phrase", F.lit(" "))))), least))
    return counts.select("lang", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")).alias("words"), "f")


def counts_before(counts: DataFrame, out: str) -> DataFrame:
    """(lang, words, f, out) where ``out`` holds the counts of the first 0, 1, ...
    words of ``words``.

    The phrases are range-sorted, so each of these counts is the last one of its
    length that was passed.  Those of a range's first phrase may lie in an earlier
    range; they are looked up for each range.
    """
    stream = materialize(counts.repartitionByRange("lang", "words").select("lang", "words", "f", F.spark_partition_id().alias("part")))
    first = stream.groupBy("part").agg(F.min(F.struct("lang", "words")).alias("at")).select("part", "at.lang", "at.words")
    sought = first.where(F.size("words") > 0).select(
        "part", "lang", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("size"), F.col("words").alias("whole")).select(
        "part", "lang", "size", F.slice("whole", F.lit(1), F.col("size")).alias("words"))
    of = lambda size: F.when(F.col("size") == size, F.col("f"))
    earlier = stream.select("lang", "words", "f").join(F.broadcast(sought), ["lang", "words"]).groupBy("part").agg(
        *[F.max(of(size)).alias(f"f{size}") for size in range(LONGEST)])
    passed = Window.partitionBy("part").orderBy("lang", "words").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = [F.coalesce(F.last(of(size), ignorenulls=True).over(passed), F.col(f"f{size}")) for size in range(LONGEST)]
    return (stream.withColumn("size", F.size("words")).join(F.broadcast(earlier), "part", "left")
            .select("lang", "words", "f", F.slice(F.array(*before), F.lit(1), F.col("size")).alias(out)))


def _whole_quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def score_phrases(counts: DataFrame, covered: int = 80) -> DataFrame:
    """(lang, words, a, l, r, n, score) of the phrases of two words and more in
    ``counts``, without those that a longer one mostly covers: a phrase goes if a
    longer one that contains it occurs ``covered`` per cent as often or more.

    A phrase is cut where its parts, counted l and r, score lowest: two million
    times a / (l + r), rounded down.  Ties go to the shorter first part.
    """
    wide = lambda c: c.cast("decimal(28,0)")
    heads, tails = counts_before(counts, "heads"), counts_before(counts.withColumn("words", F.reverse("words")), "tails")
    both = heads.where(F.size("words") > 1).hint("merge").join(
        tails.select("lang", F.reverse("words").alias("words"), "tails"), ["lang", "words"])

    longer = counts.where(F.size("words") > 2)
    size = F.size("words") - 1
    # Whatever contains a phrase occurs no more often than one of its extensions by a word.
    extended = (longer.select("lang", F.slice("words", F.lit(1), size).alias("words"), "f")
                .unionByName(longer.select("lang", F.slice("words", F.lit(2), size).alias("words"), "f"))
                .groupBy("lang", "words").agg(F.max("f").alias("longest")))

    def cut(k: Column) -> Column:
        left, right = F.get("heads", k), F.get("tails", F.size("words") - k)
        return F.struct(_whole_quotient(wide(F.col("f")) * 2000000, wide(left) + wide(right)).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    kept = both.join(extended.hint("merge"), ["lang", "words"], "left").where(
        F.col("longest").isNull() | (wide(F.col("longest")) * 100 < wide(F.col("f")) * covered))
    return kept.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), size), cut))).select(
        "lang", "words", F.col("f").alias("a"), "cut.l", "cut.r", F.get("heads", F.lit(0)).alias("n"), "cut.score")


def top_collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of
    ``docs`` (lang, text), best score first, then the more frequent, then in byte
    order.  Null texts are empty, and a null language reads as ``und``."""
    bound_batches(docs)
    scored = score_phrases(count_phrases(docs, least)).withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
