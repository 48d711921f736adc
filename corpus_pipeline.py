"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``.  ``run`` writes each stage's result to
shared storage before the next one reads it, so a restart or a lost executor
costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, mixing, quality, secrets, simhash
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.rows import read_table
from ledgerline.session import checkpoint_root


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text surprises the quality model too much."""
    return quality.score_quality(docs, read_table(spark, tables_dir, "labels")).where("keep").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weight, each as often as the mix asks for, and
    put them in training order."""
    mixed = mixing.mix_sources(docs, mixing.cyclic_schedule(docs))
    return mixing.in_training_order(mixed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with its place in training order.

    ``docs`` is read from the files of the mix, which are numbered in that
    order; a scan takes them in another, so order_file and order_row carry it.
    """
    placed = docs.select("doc_id", "source", "text", F.col("_metadata.file_name").alias("order_file"), F.col("_metadata.row_index").alias("order_row"))
    ids = bpe.encode_texts(placed, tokenizer_file()).drop("text")
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last result;
    sorted by order_file and order_row it is in training order."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
