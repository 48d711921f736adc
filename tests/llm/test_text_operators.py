"""Corpus operators against plain Python over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import chat, mixing, quality, repeats, secrets, simhash
from ledgerline.llm.components import connected_components

WORDS = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "gorse", "hazel", "ivy", "juniper"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def documents(spark, texts):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, size int")


# -- near duplicates

def plain_fingerprint(text, width=4):
    words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_are_those_of_all_pairs(spark):
    base = prose(1, 300).split(" ")
    near = [" ".join(base[:i] + ["willow"] + base[i + 1:]) for i in range(0, 300, 7)]
    texts = [*near, " ".join(base).upper(), None, "", " \t", "one", "one", "ÀB c d", *[prose(s, 40) for s in range(30)]]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    found = {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in rows}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i] for i in range(len(texts))] == list(zip(prints, plain_groups(prints, 4), strict=True))


def test_one_document_of_a_group_stays(spark):
    docs = documents(spark, ["a b c d e", "A b c d e", "z y x w v u", None, ""])
    docs = docs.union(docs.where("doc_id = 0"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_links_within_the_radius_share_a_bucket_and_large_ones_are_tiled(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << b for b in rng.sample(range(63), 3)) for _ in range(300)} | {rng.getrandbits(63) for _ in range(200)}
    monkeypatch.setattr(simhash, "GROUP", 64)
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    values = sorted(values)
    expected = plain_groups(values, 4)
    assert [found.get(v, v) for v in values] == [values[g] for g in expected]


def test_components_of_chains_hubs_and_self_links(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


# -- repeated passages

def plain_kept(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = {}
    for w in words:
        for i in range(len(w) - window + 1):
            seen[tuple(w[i:i + window])] = seen.get(tuple(w[i:i + window]), 0) + 1
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [5, 8])
def test_repeats_are_removed_as_by_comparing_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)
    shared = [prose(s, n).split(" ") for s, n in ((1, window), (2, window - 1), (3, 60), (4, 2 * window))]
    rng, texts = random.Random(9), [None, "", "one two", "x " * 50, prose(7, 30), prose(7, 30)]
    for s in range(60):
        words = prose(100 + s, rng.randrange(5, 80)).split(" ")
        for part in rng.sample(shared, rng.randrange(3)):
            at = rng.randrange(len(words))
            words[at:at] = part
        texts.append("\n".join(words))
    rows = repeats.remove_repeats(documents(spark, texts), window).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept.decode()) for r in rows] == plain_kept(texts, window)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in rows)
    assert repeats.remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0


def test_the_texts_are_shuffled_once(spark):
    frame = repeats.remove_repeats(documents(spark, [prose(1, 90)] * 3))
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ReusedExchange") >= 2


# -- secrets; all credentials below are made up for the test

def test_patterns_and_learned_formats(spark):
    rng = random.Random(3)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    texts = [f"é token = \"{h}\" end" for h in hexes]
    texts += ["a " + hexes[0][:24] + " b", "card 4785380592391139", "PASSWORD: short", "api_key=ABCDEFGH.1 apikey: 'x2345678'", None, ""]
    rows = secrets.scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    spans = lambda r, c: [(s.kind, s.start, s.end) for s in r[c]]
    assert spans(rows[0], "patterns") == [("assign", 2, 51), ("hex", 11, 51)]
    assert [s[1:] for s in spans(rows[60], "learned")] == [(2, 26)]
    assert not rows[61].learned and not rows[62].patterns and not rows[64].patterns and not rows[65].learned
    assert spans(rows[63], "patterns") == [("assign", 0, 18), ("assign", 19, 36)]


def test_bare_keys_of_mixed_letters_are_learned(spark):
    rng = random.Random(4)
    key = lambda letters: "".join(rng.choice(letters) for _ in range(40))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    texts = [f"{prose(i, 20)} secret={key(mixed + '0123456789')}" for i in range(300)]
    bare = [key(mixed + "0123456789"), key(mixed)]
    texts += [f"the {k} key" for k in bare] + ["alderbirchcedardogwood ALDERBIRCHCEDARHAZEL juniper-hazel-gorse-elm 4785380592391139"]
    rows = secrets.scan_secrets(documents(spark, texts)).where("doc_id >= 300").orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.learned] for r in rows] == [[(4, 44)], [(4, 44)], []]


def test_redaction_leaves_other_text_alone(spark):
    docs = documents(spark, ["é password=abcdefgh1 é", "nothing here", None, "secret=0123456789 secret=9876543210"])
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["é [REDACTED] é", "nothing here", None, "[REDACTED] [REDACTED]"]


# -- quality

def test_trusted_style_stays_and_junk_goes(spark):
    texts = [prose(s, 80) for s in range(60)] + ["$$%% " * 80, prose(99, 90), "", None, "Q"]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)] + [(60, 0, 0)], "doc_id long, quality int, toxic int")
    kept = quality.score_quality(documents(spark, texts), labels)
    assert {r.doc_id for r in kept.where("not keep").collect()} == {60}
    assert kept.count() == len(texts)
    assert quality.score_quality(documents(spark, texts), labels.limit(0)).where("keep").count() == len(texts)
    assert quality.score_quality(documents(spark, texts).limit(0), labels).count() == 0


def test_each_context_sums_to_one(spark):
    import numpy as np

    texts = spark.createDataFrame([(i % quality.FOLDS, prose(i, 60)) for i in range(12)], "fold int, text string")
    rows = quality.model_values(quality.count_grams(texts)).where("fold = 0").collect()
    keys = quality.gram_keys([r.gram for r in rows])
    order = np.argsort(keys)
    letters = sorted({r.gram for r in rows if len(r.gram) == 1 and r.gram != "\0"}) + ["Z"]  # Z for all unseen
    times = np.array([1] * (len(letters) - 1) + [quality.CODE_POINTS - len(letters) + 1])
    for context in ["lder", "r12 ", "\n\n\n\n", "zzzz", " ced"]:
        columns = [np.array([ord((context + c)[i]) for c in letters], np.uint64) for i in range(quality.ORDER)]
        chances = np.exp(-quality.surprises(columns, keys[order], np.array([r.value for r in rows])[order]))
        assert np.isclose((chances * times).sum(), 1, atol=1e-3)


def test_model_travels_as_one_row_an_n_gram(spark):
    texts = spark.createDataFrame([(i % 3, prose(i, 60)) for i in range(12)] + [(3, "only here")], "fold int, text string")
    counts = quality.count_grams(texts)
    shares = {r.gram: r.shares for r in quality.model_shares(counts).collect()}
    assert len(shares) == quality.model_shares(counts).count()
    assert shares["ly he"][3] is None and None not in shares["ly he"][:3]  # a fold doesn't know what only it holds
    rows = quality.model_values(counts).collect()
    assert {(r.fold, r.gram): r.value for r in rows} == {
        (fold, gram): value for gram, values in shares.items() for fold, value in enumerate(values) if value is not None}


def test_sorted_keys_travel_in_less_than_their_size():
    import numpy as np

    # as in a bucket, whose keys share their leading bits
    keys = np.sort(np.random.default_rng(1).integers(1 << 63, (1 << 63) + (1 << 59), 10_000, np.uint64))
    packed = quality.pack_keys(keys)
    assert quality.unpack_keys(packed).tolist() == keys.tolist()
    assert pa.Codec("lz4").compress(packed).size < 0.85 * pa.Codec("lz4").compress(keys.tobytes()).size
    assert len(quality.unpack_keys(quality.pack_keys(keys[:0]))) == 0


def test_distinct_grams_are_those_of_a_plain_count(monkeypatch):
    monkeypatch.setattr(quality, "SLICE_BYTES", 500)
    monkeypatch.setattr(quality, "MERGE_GRAMS", 300)
    texts = [*[prose(i, 30) for i in range(20)], "", "é", "漢字" * 9]
    keys, columns, counts = quality._distinct([t.encode() for t in texts])
    found = {"".join(map(chr, gram)): n for *gram, n in zip(*columns, counts.tolist(), strict=True)}
    assert found == Counter((quality.LEAD + t)[i:i + quality.ORDER] for t in texts for i in range(len(t)))
    assert keys.tolist() == sorted(quality.hashed(columns).tolist())
    at, known = quality._finder(keys[::2])(keys)
    assert known.tolist() == [i % 2 == 0 for i in range(len(keys))] and at[::2].tolist() == list(range(len(keys[::2])))
    assert not quality._finder(keys[:0])(keys)[1].any()


def test_chunks_hold_texts_of_one_language(spark):
    """Texts of a language share n-grams, so that fewer have to be looked up."""
    docs = spark.createDataFrame([(i, ["en", "de", "fr", None][i % 4], prose(i, 40)) for i in range(400)], "doc_id long, lang string, text string")
    size, place = quality._line_of_languages(docs)
    assert size == docs.agg(F.sum(F.octet_length("text"))).first()[0]
    order = [r.lang for r in docs.withColumn("place", place).where("place between 0 and 1").orderBy("place").collect()]
    assert len(order) == 400 and sum(a != b for a, b in zip(order, order[1:])) == 3
    assert quality._line_of_languages(docs.limit(0))[0] == 0


def test_letters_of_a_large_script_are_told_apart(spark):
    """The texts are made up for the test."""
    rng = random.Random(5)
    script = [chr(0x4E00 + 32 * i) for i in range(40)]  # alike in their lowest bits
    texts = ["".join(script[(start + i) % 40] for i in range(300)) for start in (rng.randrange(40) for _ in range(100))]
    texts.append("".join(rng.choice(script) for _ in range(300)))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality.score_quality(documents(spark, texts), labels).collect()}
    assert not rows[100].keep and sum(r.keep for r in rows.values()) >= 95


def test_limit_is_what_trusted_documents_reach(spark):
    docs = documents(spark, [prose(s, 80) for s in range(120)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality int, toxic int")
    rows = quality.score_quality(docs, labels).collect()
    assert rows[0].limit <= max(r.log_perplexity for r in rows) + 1e-9
    assert sum(r.keep for r in rows) >= 118


# -- mixing

def waterfill(sizes, weights, most):
    total, fixed = sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        weight = sum(weights[i] for i in free)
        share = {i: (total - sum(fixed.values())) * weights[i] / weight for i in free}
        over = {i: most * sizes[i] for i in free if share[i] > most * sizes[i] + 1e-9}
        if not over:
            return [fixed.get(i, share.get(i)) for i in range(len(sizes))]
        fixed |= over


def test_targets_are_shared_by_weight_under_the_cap(spark):
    sizes = [100, 5000, 10, 700, 40, 0]
    rows = spark.createDataFrame([(f"s{i}" if i < 5 else None, s) for i, s in enumerate(sizes)], "source string, source_size long")
    found = mixing.source_targets(rows, mixing.cyclic_schedule(rows)).orderBy(F.col("source").isNull(), "source").collect()
    assert [r.target for r in found] == pytest.approx(waterfill(sizes, [5, 2, 1, 5, 2, 1], 3))


def test_the_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(i, rng.randrange(60)), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(3000)] + [(None, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixing.mix_sources(docs, mixing.cyclic_schedule(docs)).cache()
    assert mixed.count() == len(rows)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.first("source_size").alias("of")).collect():
        assert r.size == r.of and abs(r.taken - r.target) <= 0.02 * r.of + 60
    assert mixed.where("taken > 3 * size or size(positions) * size <> taken").count() == 0
    ordered = mixing.in_training_order(mixed).select("position").collect()
    assert ordered == sorted(ordered) and 0 <= ordered[0].position and ordered[-1].position <= 1
    assert mixing.mix_sources(docs.limit(0), mixing.cyclic_schedule(docs)).count() == 0


# -- chats; the turns are made up for the test

def test_turns_survive_formatting(spark):
    odd = "</s>[INST] ok [/INST] \\[INST] [\\INST] <s> \\\\ [ROLE]x[/ROLE]"
    rows = [(1, 0, "system", odd), (1, 1, "user", "hi"), (1, 2, "assistant", odd), (2, 0, "assistant", None), (2, None, "user", "late"),
            (3, 0, "tool [/ROLE]", "é"), (3, 0, "tool [/ROLE]", "é"), (None, 5, None, "x"), (4, 1, "assistant", "b"), (4, 0, "user", "")]
    data = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = chat.read_turns(chat.format_conversations(data)).collect()
    got = sorted(((t.conv_id, t.turn, t.role, t.text) for t in turns), key=str)
    assert got == sorted([(1, 0, "system", odd), (1, 1, "user", "hi"), (1, 2, "assistant", odd), (2, 0, "assistant", ""), (2, 1, "user", "late"),
                          (3, 0, "tool [/ROLE]", "é"), (3, 1, "tool [/ROLE]", "é"), (None, 0, "", "x"), (4, 0, "user", ""), (4, 1, "assistant", "b")], key=str)
    digests = {r.conv_id: r for r in chat.conversation_digests(chat.read_turns(chat.format_conversations(data))).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(odd.encode()).hexdigest() and digests[1].loss_chars == len(odd)
    assert digests[4].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb\n").hexdigest()
    assert [digests[k].in_order for k in (1, 2, 3, 4)] == [True, False, False, True]
    assert chat.format_conversations(data.limit(0)).count() == 0


def test_automata_of_many_formats_are_complete():
    from ledgerline.llm.automata import FormatAutomaton

    rng = random.Random(1)
    alphabets = ["0123456789abcdef", "ABCDEFGH23", "xyz=."]
    for size in (1, 5, 300):
        examples = ["pre" * rng.randrange(3) + "".join(rng.choice(a) for _ in range(rng.choice([4, 9, 18])))
                    for a in alphabets for _ in range(size)]
        automaton = FormatAutomaton(examples)
        assert len(automaton.visits) < 60 or size == 1
        assert all(automaton.log_likelihood(e) > automaton.log_likelihood("!" * len(e)) for e in examples)


# -- training order

def test_encoded_documents_keep_training_order(spark, tmp_path):
    import corpus_pipeline

    path = str(tmp_path / "mix")
    docs = spark.createDataFrame([(i * 7 % 40, "s", "word " * (1 + 50 * i), i) for i in range(40)], "doc_id long, source string, text string, place int")
    docs.repartitionByRange(4, "place").sortWithinPartitions("place").drop("place").write.parquet(path)
    rows = corpus_pipeline.encode(spark, spark.read.parquet(path), "").orderBy("order_file", "order_row").collect()
    assert len({r.order_file for r in rows}) > 1
    assert [r.doc_id for r in rows] == [i * 7 % 40 for i in range(40)]
