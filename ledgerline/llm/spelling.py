"""Spelling variants: frequent words that differ by one edit.

Two words of one edit agree on all but one stretch of their characters.  Words are
therefore dealt into groups by what surrounds a stretch, at first one third of the
word, and each group is a sorted list.  A word scans the list with the edit matrix
against it, of which three diagonals matter.  Neighbours in the list share the rows
of their common prefix, and a prefix of more than one edit skips all words with it.

A group that is too large is dealt again by halves of its stretch, down to single
characters, so no task has to hold a group that grows with the vocabulary.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import bound_batches, utf8
from ledgerline.session import materialize

LEAST_CHARS = 5
LEAST_COUNT = 3
SLIP = 97
HELD_WORDS = 300_000
STRETCH = 1 << 20
GROUP_WORDS = 20_000
RUN = re.compile("[a-zÀ-ÿ]+")
GAP = re.compile("[^a-zÀ-ÿ]")
COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def runs(text: str) -> Iterator[list[str]]:
    """The runs of letters of a lower-cased text, about STRETCH characters at a time."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + STRETCH)
        stop = gap.start() if gap else len(text)
        yield RUN.findall(text, at, stop)
        at = stop


def slipped(doc_id: int | None, run: str) -> str:
    """The run as this document spells it: one in SLIP loses a character."""
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    if h % SLIP:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1:]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=COUNTS)
        counts.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for found in runs(text.as_py().lower().decode("utf-8", "replace")):
                for run, n in Counter(found).items():
                    word = slipped(doc_id, run)
                    if len(word) >= LEAST_CHARS:
                        counts[word] += n
                if len(counts) > HELD_WORDS:
                    yield flushed()
    yield flushed()


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n) of the words of LEAST_CHARS characters and LEAST_COUNT
    occurrences or more in ``docs`` (doc_id, text)."""
    counts = docs.select("doc_id", utf8("text").alias("text")).mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _next_rows() -> dict[tuple[int, int, int], list[tuple[int, int, int]]]:
    """The row of the edit matrix that follows each row, by which of three
    characters of the query equal the word's next one (1, 2 and 4 added up).

    Row d holds the distances of a word's first d characters to the query's first
    d - 1, d and d + 1.  Above one edit all distances count as two.
    """
    after: dict = {}
    for row in product(range(3), repeat=3):
        after[row] = []
        for equal in range(8):
            short = min(row[0] + 1 - (equal & 1), row[1] + 1, 2)
            even = min(row[1] + 1 - (equal >> 1 & 1), row[2] + 1, short + 1, 2)
            after[row].append((short, even, min(row[2] + 1 - (equal >> 2), even + 1, 2)))
    return after


NEXT_ROWS = _next_rows()
TOO_FAR = (2, 2, 2)


def one_edit_away(query: str, words: list[str], shared: list[int], at: int = 0) -> Iterator[int]:
    """Where in sorted ``words``, from ``at`` on, those stand that differ from
    ``query`` by exactly one character inserted, deleted or replaced.  ``shared``
    holds the length of the prefix that each word shares with the one before."""
    none, this, ahead = f"\0{query}", f"{query}\0", f"{query[1:]}\0\0"
    longest = len(query) + 1
    rows = [(2, 0, 1)]
    while at < len(words):
        word = words[at]
        del rows[shared[at] + 1:]
        row = rows[-1]
        for depth in range(len(rows) - 1, min(len(word), longest)):
            char = word[depth]
            row = NEXT_ROWS[row][(none[depth] == char) + 2 * (this[depth] == char) + 4 * (ahead[depth] == char)]
            rows.append(row)
            if row == TOO_FAR:
                at = bisect_left(words, word[:depth + 1] + "\uffff", at + 1)
                break
        else:
            gap = len(query) - len(word)
            if -1 <= gap <= 1 and row[gap + 1] == 1:
                yield at
            at += 1


def common_prefix(a: str, b: str) -> int:
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def _pairs(words: list[str], counts: list[int], size: int, start: int, end: int) -> Iterator[tuple[str, str, int]]:
    """Near pairs of one group, in both directions.  A pair belongs to the stretch
    of its first difference, and two words of the larger size to another group."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(words, words[1:])]
    for i, query in enumerate(words):
        for j in one_edit_away(query, words, shared, i + 1):
            first = common_prefix(query, words[j])
            if min(len(query), len(words[j])) == size and start <= first and (first < end or end == size):
                yield query, words[j], counts[j]
                yield words[j], query, counts[i]


def _scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of rows (size, start, end, key, word, n) sorted in that order."""
    group, words, counts, found = None, [], [], []

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], field.type) for i, field in enumerate(NEAR)], schema=NEAR)
        found.clear()
        return batch

    for batch in batches:
        for *key, word, n in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if key != group:
                if len(words) > 1:
                    found += _pairs(words, counts, *group[:3])
                    if len(found) > HELD_WORDS:
                        yield flushed()
                group, words, counts = key, [], []
            words.append(word)
            counts.append(n)
    if len(words) > 1:
        found += _pairs(words, counts, *group[:3])
    yield flushed()


def _keyed(rows: DataFrame) -> DataFrame:
    """Adds the key of a row's group: a hash of what stands around the stretch."""
    return rows.withColumn("key", F.xxhash64(
        F.expr("substring(word, 1, start)"), F.expr("substring(word, char_length(word) - size + end + 1)")))


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n) that are one edit
    apart, in both directions."""
    third = lambda i: F.floor(F.col("size") * i / 3).cast("int")
    todo = (words.withColumn("size", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)))
            .withColumn("cut", F.explode(F.array(*[F.struct(third(i).alias("start"), third(i + 1).alias("end")) for i in range(3)])))
            .select("size", "cut.start", "cut.end", "word", "n"))
    group = ["size", "start", "end", "key"]
    ready = None
    while True:
        todo = materialize(_keyed(todo))
        large = materialize(todo.where("end - start > 1").groupBy(*group).count().where(F.col("count") > group_words).drop("count"))
        last = large.isEmpty()
        done = todo if last else todo.join(large, group, "left_anti")
        ready = done if ready is None else ready.unionByName(done)
        if last:
            break
        middle = F.expr("(start + end) div 2").cast("int")
        todo = (todo.join(large, group, "left_semi")
                .withColumn("cut", F.explode(F.array(F.struct(F.col("start"), middle.alias("end")), F.struct(middle.alias("start"), F.col("end")))))
                .select("size", "cut.start", "cut.end", "word", "n"))
    return (ready.select(*group, "word", "n").repartition(*group).sortWithinPartitions(*group, "word")
            .mapInArrow(_scan_groups, "word string, near string, near_n long"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Adds root, the last word that is reached from word by following form.  Each
    round follows twice as many forms; counts double with every form, so a few do."""
    links = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        links = materialize(links)
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(ahead, "root")
        if further.isEmpty():
            break
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the vocabulary of ``docs`` (doc_id,
    text), see ``vocabulary``.

    A word's form is the most frequent of the words one edit away, the first in
    code-point order if several are, provided it occurs at least twice as often;
    root follows the forms to the last.  Null texts hold no words.
    """
    bound_batches(docs)
    words = materialize(vocabulary(docs))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    better = -F.col("best.less") >= 2 * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.near")).alias("form"), F.when(better, -F.col("best.less")).alias("form_n")))
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
