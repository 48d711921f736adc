"""Exact copies, collocations and spelling variants against plain Python, over small
texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import digests, phrases, spelling

ODD = [None, "", "   ", "...", "\t\n", "É À é", "İı ẞ", "x" * 50_000]


def lower(text):
    return (text or "").encode().lower().decode()


def prose(seed, n, words):
    rng = random.Random(seed)
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]) for _ in range(n))


# -- exact copies

def documents(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, digest string")


@pytest.fixture()
def index(spark, tmp_path):
    return digests.DigestIndex(spark, str(tmp_path / "digests"), buckets=4)


def test_the_last_of_equal_texts_stays(spark, index):
    texts = [*ODD, "One two", "one TWO", "one two ", "ÉÀ", "éà", *["copy"] * 300]
    rows = list(enumerate(texts))
    random.Random(3).shuffle(rows)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).digest()) for text, ids in groups.items() for i in ids}
    got = digests.find_copies(documents(spark, rows), index).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in got} == want
    assert len(got) == len(texts)


def test_later_batches_lose_what_the_index_holds(spark, index):
    first = digests.find_copies(documents(spark, [(1, "a"), (2, "b"), (None, "n")]), index, "monday")
    second = digests.find_copies(documents(spark, [(7, "A"), (8, "c"), (9, "c"), (None, "N")]), index, "tuesday")
    again = digests.find_copies(documents(spark, [(1, "a"), (2, "b"), (None, "n")]), index, "monday")
    kept = lambda found: {(r.doc_id, r.keep_id) for r in found.collect() if r.kept}
    assert kept(first) == kept(again) == {(1, 1), (2, 2), (None, None)}
    assert kept(second) == {(9, 9)}
    assert {(r.doc_id, r.keep_id) for r in second.collect()} == {(7, 1), (8, 9), (9, 9), (None, None)}
    assert index.table().count() == 4


def test_rows_that_repeat_an_id_leave_one(spark, index):
    found = digests.find_copies(documents(spark, [(5, "t")] * 3 + [(None, "t"), (None, "u"), (None, "u")]), index).collect()
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 2, False), (0, 2, True), (0, 4, False), (5, 4, False), (5, 4, False), (5, 4, True)]


def test_no_documents_give_no_copies(spark, index):
    assert digests.find_copies(documents(spark, []), index).collect() == []


# -- collocations

def plain_collocations(docs, least, top):
    counts = defaultdict(Counter)
    for lang, text in docs:
        own = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   for q in [p[i:i + k]] if 100 * a >= 80 * found[q]}
        ranked = []
        for p in found.keys() - covered:
            score, k = min((2000000 * found[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, own[()], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("stretch", [phrases.STRETCH, 40])
def test_collocations_match_plain_counts(spark, monkeypatch, stretch):
    monkeypatch.setattr(phrases, "STRETCH", stretch)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 50)
    words = ["Red", "fox", "red", "é", "\x01", "a", "a", "the", "end\x01", "of"]
    docs = [(lang, prose(i, 150, words)) for i, lang in enumerate(["en", "de", None, "en", "en"] * 4)]
    docs += [("en", text) for text in ODD] + [("fr", "too few")] + [("en", "a a a a a a")] * 9
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, text string, phrase string, n int")
    got = [tuple(r) for r in phrases.top_collocations(frame.repartition(3), least=5, top=40).collect()]
    assert sorted(got) == plain_collocations(docs, 5, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a = 5_000_000_000_000_000
    counts = spark.createDataFrame([("en", [], 4 * a), ("en", ["x"], a), ("en", ["y"], a + 1), ("en", ["x", "y"], a)], "lang string, words array<string>, f long")
    assert [(r.a, r.score) for r in phrases.score_phrases(counts).collect()] == [(a, 2000000 * a // (2 * a + 1))]


def test_no_texts_give_no_collocations(spark):
    assert phrases.top_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# -- spelling

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[a-zÀ-ÿ]+", lower(text)):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=w) for w in n}
    form = {w: best[w] if n[best[w]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_match_plain_edit_distance(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    docs = [(i or None, prose(i, 80 * (1 + i % 7), words[:10 + 10 * (i % 15)])) for i in range(40)] + [(99, text) for text in ODD]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, word string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(frame.repartition(3)).collect()]
    want = plain_variants(docs)
    assert len(got) == len(want) and set(got) == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_large_groups_are_dealt_again(spark):
    rng = random.Random(8)
    words = {"start" + "".join(rng.choice("xyz") for _ in range(rng.randint(3, 5))) + "end" for _ in range(150)}
    frame = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    pairs = [(r.word, r.near) for r in spelling.near_words(frame, group_words=5).collect()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
