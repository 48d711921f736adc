"""Text quality from a character n-gram model of trusted documents.

An interpolated modified Kneser-Ney model over ORDER characters is counted on
all trusted text.  A document is scored by its mean surprise per character (the
logarithm of its perplexity) and rejected if that lies above what nearly all
trusted documents of its language show.

Texts are dealt by hash into FOLDS parts, and each is scored by the trusted
text of the other parts, so a trusted document never vouches for itself and its
score compares with that of any other document.

The model grows with the corpus and no task holds all of it.  Chunks of texts
send the hashes of their distinct n-grams to the buckets that hold the model's
values for them, and get the values back in the same order.  A chunk holds texts
of one language, or of few, as these share most n-grams.  Texts travel compressed,
many together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import bound_batches, broadcast_if_small, lean, return_memory, table_of, utf8
from ledgerline.session import materialize

ORDER = 5
FOLDS = 4
CODE_POINTS = 0x110000
PRIOR_CHARS = 100
CHUNK_BYTES = 16 << 20
BUCKET_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
MERGE_GRAMS = 1 << 21
LANGUAGE_SLOTS = 64
LEAD = "\n" * (ORDER - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(29)

COUNTS = pa.schema([("fold", pa.int32()), ("gram", pa.string()), ("n", pa.int64())])
VALUES = pa.schema([("part", pa.int32()), ("key", pa.int64()), *[(f"value{fold}", pa.float32()) for fold in range(FOLDS)]])
VALUES_SQL = "part int, key long, " + ", ".join(f"value{fold} float" for fold in range(FOLDS))
WANTED = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary())])
KNOWN = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("values", pa.binary())])
PACKED = pa.schema([("chunk", pa.int32()), ("h", pa.binary()), ("g", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary())])
SCORES = pa.schema([("h", pa.int64()), ("g", pa.int32()), ("surprise", pa.float64()), ("chars", pa.int64())])


def gram_columns(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram that ends at each character of the texts, as ORDER columns of
    code points, and the length of each text; line breaks stand before it."""
    plain = [text.decode("utf-8", "replace") for text in texts]
    sizes = np.array([len(text) for text in plain], np.int64)
    points = np.frombuffer((LEAD + LEAD.join(plain)).encode("utf-32-le"), np.uint32)
    points = np.maximum(points, 1)  # zero stands for no character
    own = np.arange(sizes.sum()) + np.repeat(len(LEAD) * np.arange(len(sizes)), sizes)
    return [points[own + i] for i in range(ORDER)], sizes


def hashed(columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each row of code points; zeros in front do not count."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = (key ^ column) * _ODD
        key ^= key >> _TURN
    return key


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about SLICE_BYTES."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _finder(ordered: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that tells where keys stand in ``ordered``, and whether they do.

    Keys are hashes, so few share the leading bits at whose first key the search
    begins, and nearly all are found at once.
    """
    shift = np.uint64(63 - len(ordered).bit_length())
    starts = np.searchsorted(ordered, np.arange(1 << (64 - int(shift)), dtype=np.uint64) << shift)
    ended = np.append(ordered, ~np.uint64(0))

    def find(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = starts[keys >> shift]
        behind = np.flatnonzero(ended[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[ended[at[behind]] < keys[behind]]
        return at, (ended[at] == keys) & (at < len(ordered))

    return find


def _sorted_set(keys: np.ndarray) -> np.ndarray:
    """What ``np.unique`` returns, by sorting, which is faster for hashes."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _united(keys: np.ndarray, columns: list[np.ndarray], counts: np.ndarray | None = None
            ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The distinct n-grams among rows of them, sorted by hash, with their sums
    of ``counts`` or their numbers of rows."""
    distinct = _sorted_set(keys)
    at, _ = _finder(distinct)(keys)
    row = np.empty(len(distinct), np.int64)
    row[at] = np.arange(len(keys))
    return distinct, [c[row] for c in columns], np.bincount(at, counts, len(distinct)).astype(np.int64)


def _distinct(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The distinct n-grams of texts: sorted hashes, columns and counts."""
    held = [(np.empty(0, np.uint64), [np.empty(0, np.uint32)] * ORDER, np.empty(0, np.int64))]

    def merged() -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        keys, columns, counts = zip(*held, strict=True)
        return _united(np.concatenate(keys), [np.concatenate(c) for c in zip(*columns, strict=True)], np.concatenate(counts))

    for part in _slices(texts):
        found, _ = gram_columns(part)
        held.append(_united(hashed(found), found))
        if sum(len(keys) for keys, _, _ in held) > MERGE_GRAMS:
            held = [merged()]
    return merged()


def _lookups(columns: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from one character up, the keys of the n-grams and of
    their contexts."""
    none = np.zeros(len(columns[0]), np.uint64)
    for order in range(1, ORDER + 1):
        tail = columns[ORDER - order:]
        yield hashed(tail), hashed([*tail[:-1], none])


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over the whole of all texts (fold, text), n holding the count in
    each fold; added up in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            for fold in np.unique(folds):
                _, columns, n = _distinct(texts.filter(pa.array(folds == fold)).to_pylist())
                text = np.stack(columns, axis=1).astype("<u4").tobytes().decode("utf-32-le")
                grams = [text[i:i + ORDER] for i in range(0, len(text), ORDER)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), fold, np.int32)), pa.array(grams, pa.string()), pa.array(n)], schema=COUNTS)
                del columns, n, text, grams
            return_memory()

    sums = [F.sum(F.when(F.col("fold") == fold, F.col("n")).otherwise(0)) for fold in range(FOLDS)]
    return (texts.select("fold", utf8("text")).mapInArrow(run, "fold int, gram string, n long")
            .groupBy("gram").agg(F.array(*sums).alias("n")))


def model_shares(counts: DataFrame) -> DataFrame:
    """(gram, shares) from the counts (gram, n) of ``count_grams``; shares holds
    the n-gram's value in the model that scores each fold, null if it is unknown
    there.

    An n-gram's value is its discounted share of its context.  A context, with
    a zero character in place of the next, has the share that is left to the
    shorter context.  Lower orders count the distinct characters that precede,
    not occurrences.
    """
    folds = range(FOLDS)
    n = [F.col("n")[fold] for fold in folds]
    level = counts.select("gram", F.array(*[sum(n, F.lit(0)) - own for own in n]).alias("n"))
    levels = level
    for _ in range(ORDER - 1):
        level = level.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.array(*[F.count_if(own > 0) for own in n]).alias("n"))
        levels = levels.union(level)
    levels = materialize(levels.withColumn("size", F.char_length("gram")))
    seen = {r["size"]: r["of"] for r in levels.groupBy("size").agg(
        F.array(*[F.array(*[F.count_if(own == k) for k in range(1, 5)]) for own in n]).alias("of")).collect()}
    cuts = [F.array(*[F.lit(cut) for size in range(1, ORDER + 1) for cut in _discounts(seen[size][fold] if size in seen else [0] * 4)])
            for fold in folds]
    place = [((F.col("size") - 1) * 3 + F.least(own, F.lit(3))).cast("int") for own in n]
    cut = [F.when(n[fold] > 0, F.element_at(cuts[fold], place[fold])) for fold in folds]
    context = F.concat(F.expr("substring(gram, 1, size - 1)"), F.lit("\0"))
    total = [F.col("total")[fold] for fold in folds]
    shares = lambda values: F.array(*[(values[fold] / total[fold]).cast("float") for fold in folds])
    return (levels.groupBy(context.alias("context"))
            .agg(F.array(*[F.sum(F.when(own > 0, own)) for own in n]).alias("total"), F.array(*[F.sum(c) for c in cut]).alias("spare"),
                 F.collect_list(F.struct("gram", F.array(*[own - c for own, c in zip(n, cut, strict=True)]).alias("value"))).alias("next"))
            .select("total", F.inline(F.concat(F.array(F.struct(F.col("context").alias("gram"), F.col("spare").alias("value"))), F.col("next"))))
            .select("gram", shares(F.col("value")).alias("shares")))


def model_values(counts: DataFrame) -> DataFrame:
    """(fold, gram, value) of all that each fold's model knows, one row each."""
    return (model_shares(counts).select("gram", F.posexplode("shares").alias("fold", "value"))
            .where("value is not null").select("fold", "gram", "value"))


def _discounts(of: list[int]) -> list[float]:
    """What n-grams seen once, twice and more often give up, from how many were
    seen one to four times."""
    base = of[0] / max(of[0] + 2 * of[1], 1)
    return [float(min(max(k - (k + 1) * base * of[k] / of[k - 1], 0.1), k - 0.1)) if of[k - 1] else 0.5 * k for k in (1, 2, 3)]


def _bucketed(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int32)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, all first bytes before all second
    ones and so on: the leading bytes are mostly zero and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def gram_keys(grams: list[str]) -> np.ndarray:
    """The hashes of n-grams and contexts of up to ORDER characters."""
    text = "".join(gram.rjust(ORDER, "\0") for gram in grams)
    return hashed(list(np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, ORDER).astype(np.uint64).T))


def _keyed(bits: int):
    """A ``mapInArrow`` function from (gram, shares) to VALUES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = gram_keys(batch.column(0).to_pylist())
            shares = batch.column(1).flatten()
            yield pa.RecordBatch.from_arrays(
                [pa.array(_bucketed(keys, bits)), pa.array(keys.view(np.int64)), *[shares[fold::FOLDS] for fold in range(FOLDS)]], schema=VALUES)

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (chunk, h, g, text) as one compressed row for each chunk in a batch."""
    codec = pa.Codec("zstd", compression_level=7)
    for batch in batches:
        chunks = batch.column(0).to_numpy()
        for chunk in np.unique(chunks):
            own = batch.filter(pa.array(chunks == chunk))
            texts = own.column(3).to_pylist()
            yield table_of({
                "chunk": [chunk], "h": [own.column(1).to_numpy().tobytes()], "g": [own.column(2).to_numpy().tobytes()],
                "sizes": [np.array([len(t) for t in texts], np.int64).tobytes()],
                "texts": [codec.compress(b"".join(texts), asbytes=True)]}, PACKED)


def _unpacked(rows: pa.Table) -> list[bytes]:
    texts = []
    for sizes, packed in zip(rows.column("sizes").to_pylist(), rows.column("texts").to_pylist(), strict=True):
        ends = np.cumsum(np.frombuffer(sizes, np.int64)).tolist()
        joined = pa.decompress(packed, ends[-1], "zstd", asbytes=True) if ends[-1] else b""
        texts += [joined[a:b] for a, b in zip([0, *ends], ends)]
    return texts


def _keys_of(columns: list[np.ndarray]) -> np.ndarray:
    """The sorted keys of all n-grams and contexts that scoring looks up."""
    return _sorted_set(np.concatenate([_sorted_set(k) for pair in _lookups(columns) for k in pair]))


def _wanted(bits: int):
    """The keys that a chunk of texts needs, by bucket."""

    def run(rows: pa.Table) -> pa.Table:
        chunk = rows.column("chunk")[0].as_py()
        _, columns, _ = _distinct(_unpacked(rows))
        keys = _keys_of(columns)
        part = _bucketed(keys, bits)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        return pa.Table.from_batches([table_of(
            {"part": part[cuts].tolist(), "chunk": [chunk] * len(cuts),
             "keys": [pack_keys(k) for k in np.split(keys, cuts[1:])] if len(cuts) else []}, WANTED)])

    return run


def _found(keys: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the sorted keys stands in ``ordered``, and whether it does."""
    at = np.minimum(np.searchsorted(ordered, keys), max(len(ordered) - 1, 0))
    return at, ordered[at] == keys if len(ordered) else np.zeros(len(keys), bool)


def _answered(wanted: pa.Table, values: pa.Table) -> pa.Table:
    """One bucket's value for each key that a chunk wants; what the model does not
    know is not a number."""
    keys = values.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, of_fold = keys[order], [values.column(f"value{fold}").to_numpy()[order] for fold in range(FOLDS)]
    out: dict[str, list] = {name: [] for name in KNOWN.names}
    for part, chunk, asked in zip(*[wanted.column(c).to_pylist() for c in ("part", "chunk", "keys")], strict=True):
        at, known = _found(unpack_keys(asked), keys)
        values = np.full(len(at), np.nan, np.float32)
        values[known] = of_fold[chunk % FOLDS][at[known]]
        out["chunk"].append(chunk)
        out["part"].append(part)
        out["values"].append(values.tobytes())
    return pa.Table.from_batches([table_of(out, KNOWN)])


def surprises(columns: list[np.ndarray], keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """-log P(last character | those before) of n-grams, from the model's
    values by sorted key; an unknown context leaves all to the shorter one."""
    chance = np.full(len(columns[0]), 1 / CODE_POINTS)
    if not len(keys):
        return -np.log(chance)
    find, values = _finder(keys), np.append(values, values[:1])
    for grams, contexts in _lookups(columns):
        at, known = find(contexts)
        chance *= np.where(known, values[at], 1)
        at, known = find(grams)
        chance += np.where(known, values[at], 0)
    return -np.log(chance)


def _scored(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Surprise and length of each text of a chunk."""
    texts = _unpacked(rows)
    grams, columns, _ = _distinct(texts)
    # Buckets follow the order of the keys.
    values = np.frombuffer(b"".join(known.sort_by("part").column("values").to_pylist()), np.float32)
    found = ~np.isnan(values)
    each = surprises(columns, _keys_of(columns)[found], values[found])
    surprise, chars, find = [], [], _finder(grams)
    for part in _slices(texts):
        found, sizes = gram_columns(part)
        sums = np.concatenate([[0.0], np.cumsum(each[find(hashed(found))[0]])])
        ends = np.cumsum(sizes)
        surprise.append(sums[ends] - sums[ends - sizes])
        chars.append(sizes)
    names = [pa.array(np.frombuffer(b"".join(rows.column(c).to_pylist()), kind)) for c, kind in (("h", np.int64), ("g", np.int32))]
    return pa.table([*names, pa.array(np.concatenate(surprise)) if surprise else pa.array([], pa.float64()),
                     pa.array(np.concatenate(chars)) if chars else pa.array([], pa.int64())], schema=SCORES)


def _line_of_languages(docs: DataFrame) -> tuple[int, Column]:
    """The size of all texts, and a place from 0 to 1 for each: a language's
    texts lie together, evenly spread over its share of the whole size."""
    slot = F.pmod(F.hash("lang"), F.lit(LANGUAGE_SLOTS))
    sizes = {r["slot"]: r["bytes"] or 0 for r in docs.groupBy(slot.alias("slot")).agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    size = sum(sizes.values())
    shares = np.array([sizes.get(i, 0) for i in range(LANGUAGE_SLOTS)]) / max(size, 1)
    of_slot = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), slot)
    within = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return size, of_slot(np.cumsum(shares) - shares) + of_slot(shares) * within


def text_surprise(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(h, g, surprise, chars) of every distinct text of ``docs`` (doc_id, lang,
    text), named by its two hashes; surprise is the sum over the text."""
    size, place = _line_of_languages(docs)
    chunks = -(-size // (CHUNK_BYTES * FOLDS)) or 1
    bits = max(int(size) // BUCKET_BYTES, 1).bit_length()
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    model = model_shares(count_grams(trusted.select(fold.alias("fold"), "text"))).mapInArrow(_keyed(bits), VALUES_SQL)
    texts = docs.select((F.least(F.floor(place * chunks), F.lit(chunks - 1)) * FOLDS + fold).cast("int").alias("chunk"),
                        *_names(), utf8("text").alias("text")).mapInArrow(_pack, "chunk int, h binary, g binary, sizes binary, texts binary")
    known = (texts.groupBy("chunk").applyInArrow(lambda rows: lean(_wanted(bits), rows), "part int, chunk int, keys binary")
             .groupBy("part").cogroup(model.groupBy("part")).applyInArrow(lambda wanted, values: lean(_answered, wanted, values), "chunk int, part int, values binary"))
    scores = texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(lambda rows, known: lean(_scored, rows, known), "h long, g int, surprise double, chars long")
    return scores.groupBy("h", "g").agg(F.first("surprise").alias("surprise"), F.first("chars").alias("chars"))


def _names() -> list:
    return [F.xxhash64("text").alias("h"), F.hash("text").alias("g")]


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``labels`` (doc_id, quality, toxic) call good and
    not toxic; a document with any other label is not trusted."""
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t"))
            .where("q = 1 and coalesce(t, 0) = 0").select("doc_id"))
    return docs.join(broadcast_if_small(good), "doc_id", "left_semi")


def score_quality(docs: DataFrame, labels: DataFrame, trust: float = 0.99) -> DataFrame:
    """``docs`` with log_perplexity, its limit and keep.

    A language's limit is the ``trust`` quantile of its trusted documents' own
    scores.  The score of a short text is drawn towards their median, as if it
    had PRIOR_CHARS further characters of median surprise.  A language without
    trusted documents takes the quantiles of all.  Null texts and those too
    short for an n-gram score as the median and stay, and without any trusted
    text everything stays.
    """
    bound_batches(docs)
    plain = docs.select("doc_id", "lang", "text")
    trusted = trusted_documents(plain, labels)
    scores = broadcast_if_small(materialize(text_surprise(plain, trusted)))
    held = materialize(trusted.select("lang", *_names()).join(scores, ["h", "g"]).where("chars > 0").select("lang", "surprise", "chars"))
    middles = _by_language(held, F.col("surprise") / F.col("chars"), 0.5, "middle")
    score = F.when(F.col("chars") < ORDER, F.col("middle")).otherwise(
        (F.col("surprise") + PRIOR_CHARS * F.col("middle")) / (F.col("chars") + PRIOR_CHARS))
    limits = _by_language(middles(held), score, trust, "limit")
    names = [c for c in docs.columns if c not in ("log_perplexity", "limit", "keep")]
    named = docs.select(*names, *[n.alias(f"_{c}") for n, c in zip(_names(), "hg", strict=True)])
    scored = named.join(scores, (F.col("_h") == F.col("h")) & (F.col("_g") == F.col("g")), "left")
    return (limits(middles(scored)).withColumn("log_perplexity", score)
            .withColumn("keep", F.coalesce(F.col("log_perplexity") <= F.col("limit"), F.lit(True)))
            .select(*names, "log_perplexity", "limit", "keep"))


def _by_language(rows: DataFrame, value, share: float, name: str):
    """A function that adds to a frame with lang the quantile ``share`` of
    ``value`` in that language, or in all ``rows`` if they lack it."""
    found = materialize(rows.rollup("lang").agg(F.percentile_approx(value, F.lit(share), F.lit(10000)).alias("_q"), F.grouping("lang").alias("_all")))
    overall = found.where("_all = 1").first()
    by_lang = broadcast_if_small(found.where("_all = 0").select(F.col("lang").alias("_lang"), "_q"))
    rest = F.lit(overall["_q"] if overall else None).cast("double")
    return lambda df: (df.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
                       .withColumn(name, F.coalesce("_q", rest)).drop("_lang", "_q"))
