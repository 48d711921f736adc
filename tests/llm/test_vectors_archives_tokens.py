"""Vector search, web archives and byte-pair coding, each against brute force
or an exact round trip, over small rows made up for the tests."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import ball_tree, bpe, hnsw, warc
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.vectors import search_shards


def vectors(spark, n=900, hot=300, whole=False):
    """Clustered vectors, one of them many times, and rows that can't be searched."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 8)) + 4 * rng.normal(size=(6, 8))[rng.integers(0, 6, n)]
    x[rng.choice(n, hot, replace=False)] = x[0]
    x = np.floor(x * 50) if whole else x
    bad = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(10 ** 6 + 100 * i, v) for i, v in enumerate(bad)]
    return x, spark.createDataFrame(rows, "id long, vector array<double>")


def test_graph_search_finds_nearly_all_neighbours(spark):
    x, rows = vectors(spark)
    rows = rows.union(spark.createDataFrame([(5000, [0.0] * 8)], rows.schema))
    found = hnsw.nearest_neighbours(rows, rows.where("id % 20 = 0"), 10, shard_rows=200).toPandas()
    hits = total = 0
    for q, own in found.groupby("query_id"):
        gaps = np.sqrt(((x - x[q]) ** 2).sum(1))
        gaps[q] = np.inf
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], gaps[own["id"]])
        hits += len(set(own["id"]) & set(np.lexsort((np.arange(len(x)), gaps))[:10].tolist()))
        total += 10
    assert total == 450 and hits >= 0.9 * total


@pytest.mark.parametrize("shard_rows", [100, 4096])
def test_tree_search_is_exact(spark, shard_rows):
    x, rows = vectors(spark, whole=True)
    found = ball_tree.top_inner_products(rows, rows.where("id % 20 = 0"), 10, shard_rows=shard_rows).toPandas()
    assert found["query_id"].nunique() == 45
    for q, own in found.groupby("query_id"):
        scores = (x @ x[q]).astype(int)
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)).tolist() if i != q][:10]
        own = own.sort_values("rank")
        assert own["id"].tolist() == best and own["score"].tolist() == scores[best].tolist()


def test_few_candidates_and_large_components(spark):
    big = 3_000_000_001
    rows = spark.createDataFrame([(0, [big, 1]), (1, [1, big]), (2, [1, big])], "id long, vector array<long>")
    found = ball_tree.top_inner_products(rows, rows.where("id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2 * big), (0, 2, 2, 2 * big)]
    assert hnsw.nearest_neighbours(rows.limit(0), rows).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.test/{i} x\r\n", f"<p>é {i % 40}</p>" * (i % 5 + 1)) for i in range(300)]
    rows += [(900, None, None), (901, "u", ""), (901, "u", ""), (None, "u", "<p>é 0</p>")]
    pages = spark.createDataFrame(rows, "id long, uri string, payload string").repartition(3)
    found = warc.archive_and_read(pages, f"file://{tmp_path}/archives", payloads=True).collect()
    assert len(found) == len(rows) and not any(r.error for r in found)
    first = {}
    for i, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault((html or "").encode(), i)
    by_id = {}
    for r in found:
        by_id.setdefault(r.record_id, []).append(r)
    for i, _, html in rows:
        data = (html or "").encode()
        for r in by_id["" if i is None else str(i)]:
            assert (r.payload_bytes, r.payload_digest) == (len(data), warc.payload_digest(data))
            assert r.record_type == "revisit" or r.payload == data
            assert r.refers_to == (None if r.record_type == "response" else str(first[data]))
    assert sum(r.record_type == "response" for r in found) == len(first)
    assert warc.archive_and_read(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_faulty_records_are_reported():
    good = warc.write_record("1", "u", b"payload", None, "2020-01-01T00:00:00Z")
    archive = warc.archive_frames([good, good[:-1], good.replace(b"payload", b"paYload"), b"junk", good])
    errors = [r["error"] for r in warc.decode_archive(archive)]
    assert errors[0] is None and all(errors[1:4]) and errors[4] is None
    assert list(warc.decode_archive(archive[:-3]))[-1]["error"].startswith("frame")
    assert [r["payload"] for r in warc.decode_archive(zstandard.compress(good))] == [b"payload"]


def test_the_dictionary_may_be_compressed():
    records = [warc.write_record(str(i), f"u{i}", b"<p>made up for the test</p> %d" % (i * i), None, "2020-01-01T00:00:00Z") for i in range(300)]
    archive = warc.archive_frames(records)
    end = 8 + int.from_bytes(archive[4:8], "little")
    for size in (True, False):
        packed = zstandard.ZstdCompressor(write_content_size=size).compress(archive[8:end])
        head = archive[:4] + len(packed).to_bytes(4, "little")
        found = list(warc.decode_archive(head + packed + archive[end:]))
        assert found == list(warc.decode_archive(archive)) and [r["record_id"] for r in found] == [str(i) for i in range(300)]
    assert [r["error"][:10] for r in warc.decode_archive(head + packed[:4] + b"\xff" * (len(packed) - 4) + archive[end:])] == ["dictionary"]


def test_ids_are_those_of_the_tokenizers_library(spark, tiny):
    library = Tokenizer.from_file(tokenizer_file())
    odd = [None, "", " ", "a" * 3000, " " * 500 + "b", "it's  we'll\n\n x<|endoftext|> y", "١٢ ½ 한국어 🎉́\x1c \x85z", "naïve Ünïcode, sí."]
    docs = spark.createDataFrame([(10 ** 9 + i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, ids int")
    docs = docs.union(spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text", F.lit(1)))
    for r in bpe.decode_texts(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file()).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_words_that_keep_occurring_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PHRASES", 50)
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    library, encode, encoded = Tokenizer.from_file(tokenizer_file()), encoder._encode_pieces, []
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: encoded.extend(pieces) or encode(pieces))
    for i in range(40):
        texts = ["so often " + " ".join(f"w{chr(97 + i % 26)}{chr(97 + k)}é" for k in range(20)), "", "=" * i]
        assert encoder.encode_all(texts).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoded.count(" often") == 1


def test_answers_are_remembered_until_the_table_is_half_full():
    asked = []
    memo = bpe.Memo(lambda n: asked.append(n) or n % 1000, 4)
    for numbers in ([5, 5, 21], [21, 5], range(7), range(100), range(100)):
        assert memo(np.array(numbers, np.int64)).tolist() == [n % 1000 for n in numbers]
    assert asked[:7] == [5, 21, 0, 1, 2, 3, 4] and len(asked) == 8 + 100


def test_ids_that_are_no_text_decode_with_marks(spark):
    with open(tokenizer_file(), encoding="utf-8") as file:
        of = bpe.token_bytes(json.loads(file.read()))
    rows = spark.createDataFrame([(0, [of.index(b"\xc3"), of.index(b"a")]), (1, []), (2, None)], "i int, ids array<int>")
    assert [r.decoded for r in bpe.decode_texts(rows, tokenizer_file()).orderBy("i").collect()] == ["\ufffda", "", ""]


def test_vectors_with_non_finite_components_are_not_rounded_into_the_search(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(0, [1.0, 1.0]), (1, [nan, 5.0]), (2, [inf, 5.0]), (3, [None, 5.0]), (4, None), (5, [0.5, 0.0004])],
                                 "id long, raw array<double>").select("id", ball_tree.quantized("raw").alias("vector"))
    found = ball_tree.top_inner_products(rows, rows.where("id < 4")).collect()
    assert [(r.query_id, r.id, r.score) for r in found] == [(0, 5, 512 * 1024)]


@pytest.mark.parametrize("seeded", [False, True])
def test_blocks_of_queries_give_the_same_answers(spark, seeded):
    rng = np.random.default_rng(5)
    points = rng.integers(-9, 9, (300, 4))
    rows = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "id long, vector array<double>")
    found = search_shards(rows, rows.where("id % 3 = 0"), ball_tree.BallTree, 5, 40, smallest=False, score="long",
                          seeded=seeded, block_queries=15).collect()
    scores = points @ points.T
    want = {(q, n + 1, i) for q in range(0, 300, 3)
            for n, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:5])}
    assert {(r.query_id, r.rank, r.id) for r in found} == want and len(found) == len(want)
