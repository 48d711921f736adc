"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives every prefix of a word one encoding, whose
last token is therefore unique.  An automaton over the vocabulary reports the
tokens that end at each position; the one that is compatible with the last
token of the prefix before it is that position's last token.  Following these
back from the end gives the ids.  Many words go at a time, by one letter of each
in a step.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import bound_batches, return_memory, utf8

#: The split of byte-level vocabularies: contractions, letters, numbers, other
#: signs, each with a space before it, and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a sign starts a new piece, so texts part there first, unless
#: they hold a space that white space or the end follows.
PHRASE_GAP = re.compile(r" (?:\s|\Z)")
CACHED_PHRASES = 100_000
SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary file: the
    printable Latin-1 characters for themselves, then 256 and on for the rest."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(tokenizer: dict) -> list[bytes]:
    """What each id of a tokenizer file stands for, added tokens included."""
    vocab, letters, added = tokenizer["model"]["vocab"], byte_letters(), tokenizer["added_tokens"]
    found = [b""] * (max([*vocab.values(), *[t["id"] for t in added]]) + 1)
    for token, number in vocab.items():
        found[number] = bytes([letters[c] for c in token])
    for token in added:
        found[token["id"]] = token["content"].encode()
    return found


class Memo:
    """What ``work`` gave for whole numbers from 0, looked up for many at a time
    in a hash table that is emptied when half full."""

    def __init__(self, work: Callable[[int], int], bits: int) -> None:
        self._work = work
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self._bits, self._held = bits, 0
        self._asked, self._answers = np.full(1 << bits, -1), np.zeros(1 << bits, np.int32)

    def _slots(self, asked: np.ndarray) -> np.ndarray:
        """Where each number stands, or the free slot where it may."""
        slots = (asked.astype(np.uint64) * _ODD >> np.uint64(64 - self._bits)).astype(np.int64)
        there = self._asked[slots]
        taken = np.flatnonzero((there != asked) & (there >= 0))
        while len(taken):
            slots[taken] = slots[taken] + 1 & len(self._asked) - 1
            there = self._asked[slots[taken]]
            taken = taken[(there != asked[taken]) & (there >= 0)]
        return slots

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        slots = self._slots(asked)
        new = asked[self._asked[slots] < 0]
        if not len(new):
            return self._answers[slots]
        new = np.unique(new)
        if 2 * (self._held + len(new)) > len(self._asked):
            new = np.unique(asked)
            self._clear(max(self._bits, len(new).bit_length() + 1))
        self._held += len(new)
        rest = new
        while len(rest):  # of those that meet in a free slot one stays
            slots = self._slots(rest)
            self._asked[slots] = rest
            rest = rest[self._asked[slots] != rest]
        self._answers[self._slots(new)] = list(map(self._work, new.tolist()))
        return self._answers[self._slots(asked)]


class BytePairEncoder:
    """Encodes with the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        model, of = tokenizer["model"], token_bytes(tokenizer)
        specials = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._sizes = np.array([len(b) for b in of], np.int32)
        self._tokens = {of[n].decode("latin-1"): n for t, n in model["vocab"].items() if t not in specials}
        self._names = list({t[:k] for t in self._tokens for k in range(len(t) + 1)})
        self._states = {name: i for i, name in enumerate(self._names)}
        self._next = Memo(self._step, 18)
        self._last = Memo(lambda state: self._ending(self._names[state]), 17)
        self._shorter = Memo(lambda token: self._ending(of[token].decode("latin-1")[1:]), 17)
        self._fits = Memo(lambda pair: self.compatible(*divmod(pair, len(of))), 20)
        self._specials = specials
        self._special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        vocab = model["vocab"]
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[a], vocab[b]] = rank
            self._parts.setdefault(vocab[a + b], (vocab[a], vocab[b], rank))
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of ``token`` while it is merged,
        each with the rank of the merge that takes it in."""
        found = self._edges[side].get(token)
        if found is None:
            found, at, until = [(token, float("inf"))], token, 0
            while at in self._parts:
                until, at = self._parts[at][2], self._parts[at][1 - side]
                found.append((at, until))
            self._edges[side][token] = found
        return found

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of a and b together gives a, b again: no
        pair across the border may merge while both its sides stand there.  Of
        equal pairs the left one merges first."""
        rank, right = self._ranks.get, self._edge(b, 1)
        for x, till_x in self._edge(a, 0):
            for y, till_y in right:
                merged = rank((x, y))
                if merged is not None and merged < till_x and merged <= till_y:
                    return False
        return True

    def _step(self, move: int) -> int:
        """The automaton's state after 256 * state + letter: the longest ending
        of what was read that begins a token."""
        read = self._names[move >> 8] + chr(move & 255)
        return next(self._states[read[k:]] for k in range(len(read) + 1) if read[k:] in self._states)

    def _ending(self, read: str) -> int:
        """The longest token that ``read`` ends with."""
        return next((self._tokens[read[k:]] for k in range(len(read)) if read[k:] in self._tokens), -1)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as packed integers."""
        pieces = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")  # those that go on are always the first
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        begins, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1), "right")
        last = np.empty(len(letters), np.int32)  # the last token of the prefix that ends at each letter
        states = np.full(len(pieces), self._states[""], np.int64)
        for end in range(len(going) - 1):
            at = begins[:going[end + 1]] + end
            states = self._next(states[:len(at)] * 256 + letters[at]).astype(np.int64)
            tokens, first = self._last(states), begins[:len(at)]
            while len(at):
                last[at] = tokens
                before = at - self._sizes[tokens]
                open_ = np.flatnonzero(before >= first)
                open_ = open_[self._fits(last[before[open_]].astype(np.int64) * len(self._sizes) + tokens[open_]) == 0]
                at, first, tokens = at[open_], first[open_], self._shorter(tokens[open_])
        counts, found, at, own = np.zeros(len(pieces), np.int64), [], begins + lengths - 1, np.arange(len(pieces))
        while len(own):
            tokens = last[at]
            found.append((own, tokens))
            counts[own] += 1
            at = at - self._sizes[tokens]
            on = at >= begins[own]
            at, own = at[on], own[on]
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), np.int32)
        for back, (own, tokens) in enumerate(found, 1):
            ids[ends[own] - back] = tokens
        packed, out = ids.tobytes(), [b""] * len(pieces)
        for i, start, end in zip(order.tolist(), (4 * (ends - counts)).tolist(), (4 * ends).tolist(), strict=True):
            out[i] = packed[start:end]
        return out

    def _recall(self, phrases: list[str]) -> list[bytes | None]:
        """The ids of the phrases that are known.  Of two generations of known
        phrases the older one is forgotten when the newer one is full, so what
        keeps occurring stays."""
        if len(self._known) >= CACHED_PHRASES:
            self._known, self._older = {}, self._known
        found = list(map(self._known.get, phrases))
        if self._older:
            older = self._older.get
            for i, ids in enumerate(found):
                if ids is None and (ids := older(phrases[i])) is not None:
                    found[i] = self._known[phrases[i]] = ids
        return found

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece."""
        pieces = list(pieces)
        found = dict(zip(pieces, self._recall(pieces), strict=True))
        new = [p for p, ids in found.items() if ids is None]
        learnt = dict(zip(new, self._encode_pieces(new), strict=True))
        self._known |= learnt
        return found | learnt

    @staticmethod
    def _split(phrase: str) -> str | list[str]:
        """The pieces of a phrase that begins with a space, or its only one."""
        if phrase[1:].isalpha():
            return phrase
        if phrase[-1] in ",." and phrase[1:-1].isalpha():
            return [phrase[:-1], phrase[-1]]
        return SPLIT.findall(phrase)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of added tokens get their own id."""
        parts, at = [], 0
        for match in self._special.finditer(text) if self._special else ():
            parts += [*SPLIT.findall(text[at:match.start()]), self._specials[match[0]]]
            at = match.end()
        parts += SPLIT.findall(text[at:])
        known = self._learn({p for p in parts if isinstance(p, str)})
        return np.frombuffer(b"".join([
            known[p] if isinstance(p, str) else array("i", [p]).tobytes() for p in parts]), np.int32)

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """The ids of many texts.  Their phrases are numbered first, and each
        different one is put together once."""
        plain = [i for i, t in enumerate(texts) if "\0" not in t and not PHRASE_GAP.search(t)
                 and not (self._special and self._special.search(t))]
        # a zero marks the phrase that begins a text and has no space before it
        phrases = pc.split_pattern(pa.array(["\0" + texts[i] for i in plain], pa.large_string()), " ")
        numbered = phrases.values.dictionary_encode()
        numbers, ends = numbered.indices.to_numpy(), phrases.offsets.to_numpy()
        texts_of = [p if p[:1] == "\0" else " " + p for p in numbered.dictionary.to_numpy(zero_copy_only=False).tolist()]
        ids = self._recall(texts_of)
        new = [i for i, known in enumerate(ids) if known is None]
        pieces = [SPLIT.findall(p[1:]) if p[0] == "\0" else self._split(p) for p in map(texts_of.__getitem__, new)]
        known = self._learn({p for p in pieces if type(p) is str}.union(*[p for p in pieces if type(p) is list]))
        for i, own in zip(new, pieces, strict=True):
            if type(own) is str:
                ids[i] = known[own]
            else:
                ids[i] = self._known[texts_of[i]] = b"".join([known[p] for p in own])
        del pieces, known, texts_of
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), np.int32)
        found: list[np.ndarray | None] = [None] * len(texts)
        for i, start, end in zip(plain, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            own = numbers[start:end]
            length = sizes[own]
            found[i] = flat[np.repeat(starts[own] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        found = [self.encode(t) if f is None else f for t, f in zip(texts, found, strict=True)]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *found]))


def decode_all(ids: pa.ListArray, of: pa.Array) -> pa.Array:
    """The texts of lists of ids, each of which stands for its bytes in ``of``."""
    joined = pc.fill_null(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, of.take(ids.values), mask=ids.is_null()), b""), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # ids that are no encoding of a text
        return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in runs of about SLICE_BYTES, which bounds what a task holds."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py().decode("utf-8", "replace"))
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    yield held


def _definition(docs: DataFrame, tokenizer: str):
    bound_batches(docs)
    with open(tokenizer, encoding="utf-8") as file:  # a vocabulary, so of bounded size
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ids (array<int>), the encoding of each whole text by the
    tokenizer file at ``tokenizer``.  A null or empty text has no ids."""
    definition = _definition(docs, tokenizer)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None  # lives as long as the task: the process goes on to other work
        for texts in batches:
            encoder = encoder or BytePairEncoder(definition.value)
            yield pa.concat_arrays(list(map(encoder.encode_all, _slices(texts))))
            return_memory()
        del encoder
        return_memory()

    return docs.select(*[c for c in docs.columns if c != "ids"], ids(utf8("text")).alias("ids"))


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with decoded, the text of its ids; null ids decode to ''."""
    definition = _definition(encoded, tokenizer)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = None
        for ids in batches:
            of = of or pa.array(token_bytes(json.loads(definition.value)), pa.binary())
            yield decode_all(ids, of)

    return encoded.select(*[c for c in encoded.columns if c != "decoded"], text("ids").alias("decoded"))
