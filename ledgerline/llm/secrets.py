"""Finding credentials in texts: known patterns, and formats learned from them.

The patterns find credentials that their surroundings or prefixes give away.
Their values, as labelled examples, train one probabilistic automaton for each
kind, and every other token that could be a credential is scored by how likely
the automata make its format against the way the corpus's ordinary words are
spelled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.automata import FormatAutomaton
from ledgerline.llm.rows import bound_batches, per_text, utf8
from ledgerline.session import materialize

#: (kind, pattern, group that is measured, least characters); letters of an
#: assignment's name count in either case.
PATTERNS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = tuple(p[0] for p in PATTERNS)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
LEAST_CHARS = 16
MAX_EXAMPLES = 1000
MARGIN = 0.3
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(ALPHABET.encode())] = np.arange(1, SYMBOLS)

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_SQL = "array<struct<kind: string, start: long, end: long>>"


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each kind's leftmost non-overlapping
    matches, the short ones dropped, by start and then kind as listed."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


def count_pairs(docs: DataFrame) -> np.ndarray:
    """How often each character of ALPHABET follows another, or the start (0),
    in the words of ``docs`` that are too short for a credential."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                symbols = _SYMBOL[np.frombuffer(b" " + text.as_py() + b" ", np.uint8)]
                gaps = np.flatnonzero(symbols == 0)
                sizes = np.diff(gaps)
                short = np.repeat(sizes <= LEAST_CHARS, sizes) & (symbols[1:] > 0)
                total += np.bincount((symbols[:-1] * SYMBOLS + symbols[1:])[short], minlength=SYMBOLS ** 2)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    rows = docs.select(utf8("text")).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS ** 2, np.int64)
    counts[[r["pair"] for r in rows]] = [r["n"] for r in rows]
    return counts.reshape(SYMBOLS, SYMBOLS)


class OrdinaryWords:
    """How likely the spelling of ordinary words makes a token."""

    def __init__(self, pairs: np.ndarray) -> None:
        single = (pairs.sum(axis=0) + 1) / (pairs.sum() + SYMBOLS)
        self._logs = np.log((pairs + SYMBOLS * single) / (pairs.sum(axis=1, keepdims=True) + SYMBOLS))

    def log_likelihood(self, token: str) -> float:
        """Of each character given the one before.  Capitals throughout are
        spelled like small letters, and a number may have any digits."""
        if token.isdecimal():
            return -len(token) * math.log(10)
        symbols = _SYMBOL[np.frombuffer(b" " + (token.lower() if token.isupper() else token).encode(), np.uint8)]
        return float(self._logs[symbols[:-1], symbols[1:]].sum())


def learn_formats(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict[str, FormatAutomaton]:
    """An automaton for each of KINDS from ``examples`` (kind, value).

    At most ``max_examples`` distinct values a kind are used, those with the
    smallest hash; formats need no more, and the bound keeps the fit local.
    """
    formats = {}
    for kind in KINDS:
        rows = (examples.where(F.col("kind") == kind).select("value").distinct()
                .orderBy(F.xxhash64("value"), "value").limit(max_examples).collect())
        if rows:
            formats[kind] = FormatAutomaton([r["value"] for r in rows])
    return formats


def labelled_values(docs: DataFrame) -> DataFrame:
    """(kind, value) of every credential that the patterns find in ``docs``."""
    schema = pa.schema([("doc_id", pa.int64()), ("found", pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))])

    def values(text: bytes) -> tuple:
        return ([{"kind": kind, "value": value} for *_, kind, value in pattern_spans(text.decode("utf-8", "replace"))],)

    return (docs.select(F.lit(0).cast("long"), utf8("text"))
            .mapInArrow(per_text(values, schema), "doc_id long, found array<struct<kind: string, value: string>>")
            .select(F.inline("found")).distinct())


def scan_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton] | None = None) -> DataFrame:
    """``docs`` with patterns and learned, the spans (kind, start, end) found
    in the whole text, in code points with the end exclusive.

    learned holds tokens of LEAST_CHARS characters or more that no pattern
    covers and whose format one of ``formats`` makes likelier than the spelling
    of ordinary words in ``docs``, by MARGIN a character.  Without ``formats`` they are learned from the
    credentials that the patterns find in ``docs``.  Null texts are empty.
    """
    bound_batches(docs)
    if formats is None:
        formats = learn_formats(materialize(labelled_values(docs)))
    ordinary = OrdinaryWords(count_pairs(docs))

    def spans(text: bytes) -> tuple:
        text = text.decode("utf-8", "replace")
        known = pattern_spans(text)
        learned = []
        for match in CANDIDATE.finditer(text):
            token, start, end = match[0], match.start(), match.end()
            if any(a < end and start < b for a, b, *_ in known):
                continue
            score, kind = max(((f.log_likelihood(token), k) for k, f in formats.items()), default=(-math.inf, ""))
            if score > ordinary.log_likelihood(token) + MARGIN * len(token):
                learned.append({"kind": kind, "start": start, "end": end})
        return [{"kind": kind, "start": a, "end": b} for a, b, kind, _ in known], learned

    @F.arrow_udf(f"patterns {SPANS_SQL}, learned {SPANS_SQL}")
    def scan(texts: pa.Array) -> pa.Array:
        found = [spans(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], SPANS) for i in (0, 1)], ["patterns", "learned"])

    names = [c for c in docs.columns if c not in ("patterns", "learned")]
    return docs.select(*names, scan(utf8("text")).alias("_found")).select(*names, "_found.patterns", "_found.learned")


def all_spans(patterns, learned):
    """Both span columns as one, by start and then kind as listed."""
    rank = F.array(*[F.lit(k) for k in KINDS])
    return F.transform(
        F.array_sort(F.transform(F.concat(patterns, learned), lambda s: F.struct(
            s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def redact(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every credential in text replaced by ``mask``; spans that
    overlap are replaced as one.  Null texts stay null."""
    scanned = scan_secrets(docs)
    spans = all_spans(F.col("patterns"), F.col("learned"))
    state = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    text = F.col("text")

    def cut(done, span):
        ahead = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.when(ahead, F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate(spans, state, cut, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    found = F.size("patterns") + F.size("learned") > 0
    return scanned.withColumn("text", F.when(found, clean).otherwise(text)).select(docs.columns)
