"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
reduced to one row per text, and a sort-merge anti-join with the index finds the
texts that it lacks, which are appended.  Only the batch is shuffled; the index is
read bucket by bucket.
"""

from __future__ import annotations

import string
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

HEAVY_GROUPS = 1000


def normalised(text: Column) -> Column:
    """Text in which A-Z alone are lower-cased; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


@dataclass(frozen=True)
class DigestIndex:
    """Texts seen so far: digest, keep_id (the document that stands for the
    text) and the batch that brought it, in a folder of shared storage."""

    spark: SparkSession
    folder: str
    buckets: int = 64

    @property
    def name(self) -> str:
        return f"digests_{zlib.crc32(self.folder.encode()):08x}"

    def table(self) -> DataFrame:
        """The index; a folder without one starts empty."""
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.folder}'""")
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add (digest, keep_id, batch), one file for each bucket."""
        rows.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def find_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row of ``docs``
    (doc_id, text); texts that ``index`` lacks are added to it.

    Texts are equal if they are once A-Z are lower-cased.  Of equal texts new to
    the index the row with the largest doc_id stays, a null id being the smallest,
    and of rows that repeat an id one stays.  A text that an earlier batch brought
    is dropped, with that batch's document as keep_id.  group_size counts the rows
    of this batch.  A batch that is run again under its name gives the same result.
    """
    batch = batch or uuid.uuid4().hex
    known = index.table()
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    best = F.max(F.struct("doc_id", "row"))
    groups = materialize(rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")))
    fresh = groups.join(known.hint("merge"), "digest", "left_anti")
    index.append(fresh.select("digest", "best.doc_id", F.lit(batch)))
    stands = groups.join(index.table().hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", F.when(F.col("batch") == batch, F.col("best.row")).alias("kept_row"))
    return _with_group(rows, materialize(stands)).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), "digest")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row beside its group.  Groups of more than one in HEAVY_GROUPS rows,
    of which there are fewer than that, are broadcast, so that none has to pass
    through one task."""
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    heavy = F.col("group_size") * HEAVY_GROUPS > total
    large, small = F.broadcast(groups.where(heavy)), groups.where(~heavy)
    rest = rows.join(large, "digest", "left_anti").join(small.hint("merge"), "digest")
    return rows.join(large, "digest").unionByName(rest)
