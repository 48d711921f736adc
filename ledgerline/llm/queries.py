"""Corpus reports and filters over a folder of tables.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import ball_tree, bpe, chat, digests, hnsw, mixing, phrases, quality, repeats, secrets, simhash, spelling, warc
from ledgerline.llm.rows import read_table
from ledgerline.session import checkpoint_root

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back and digest what the
    reader finds, to verify that roles, texts and loss marks survive."""
    return chat.conversation_digests(chat.read_turns(chat.format_conversations(conversations)))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of those that known
    patterns find, and the spans of all, learned formats included."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(joined(F.col("patterns")), 256).alias("base_sha256"),
        joined(secrets.all_spans(F.col("patterns"), F.col("learned"))).alias("spans"))


def _embeddings(spark: SparkSession, tables_dir: str, vector) -> tuple[DataFrame, DataFrame]:
    """All vectors, and the queries among them: every hundredth id."""
    rows = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return rows, rows.where("id % 100 = 0")


def _ranked(found: DataFrame) -> DataFrame:
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, found by graph search, of every hundredth."""
    return _ranked(hnsw.nearest_neighbours(*_embeddings(spark, tables_dir, F.col("embedding"))))


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product, exactly, of every
    hundredth, over components rounded down to 1/1024."""
    return _ranked(ball_tree.top_inner_products(*_embeddings(spark, tables_dir, ball_tree.quantized("embedding"))))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and list their records."""
    pages = read_table(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    number = lambda name: F.expr(f"try_cast({name} as bigint)")
    return warc.archive_and_read(pages).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "error")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix takes from each document, in training order, with
    the sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.cyclic_schedule(docs))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken",
                         F.try_element_at("positions", F.lit(1)).alias("position"))
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words or more
    that occur elsewhere too, and a digest of the text without them."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the quality model keeps, with their perplexity."""
    scored = quality.score_quality(
        read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text"), read_table(spark, tables_dir, "labels"))
    return scored.where("keep").select("doc_id", "lang", F.exp("log_perplexity").alias("perplexity"), F.exp("limit").alias("limit"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    both = bpe.decode_texts(bpe.encode_texts(docs, tokenizer_file()).drop("text"), tokenizer_file())
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of each language."""
    return phrases.top_collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text, over a new digest index."""
    index = digests.DigestIndex(spark, f"{checkpoint_root(spark)}/digests/{uuid.uuid4().hex}")
    found = digests.find_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words and the more frequent spellings that they vary."""
    return spelling.spelling_variants(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
