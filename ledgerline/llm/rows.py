"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import SourceTables

BROADCAST_ROWS = 2_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return SourceTables(spark, tables_dir).table(name)


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def bound_batches(df: DataFrame) -> None:
    """Hand texts to Python 8 MB at a time in this session, unless it has a
    setting of its own; Spark's default of 64 MB is held several times over."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING) == "67108864b":
        conf.set(BATCH_SETTING, "8m")


def return_memory() -> None:
    """Give freed memory back to the system.  Python processes wait for further
    tasks, and what they keep is missing to those that work meanwhile."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def lean(work: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """What ``work`` makes of the tables; the memory it took is given back."""
    made = work(*tables)
    return_memory()
    return made


def table_of(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def per_text(measure: Callable[[bytes], tuple], schema: pa.Schema
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function over rows (id, text bytes): the first field of
    ``schema`` takes the id, the others the tuple that ``measure`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text.as_py()) for text in batch.column(1)]
            columns = list(zip(*found, strict=True)) or [()] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(schema[0].type)]
                + [pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True)],
                schema=schema)

    return run


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only for a measured table of at most ``rows`` narrow
    rows; a larger one is left to a shuffled join with the same result."""
    return F.broadcast(df) if df.count() <= rows else df
