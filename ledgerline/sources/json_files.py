"""JSON batch files: responses kept as JSON documents rather than rows.

A batch may be one JSON array per file (multi-line), or one document per
line.  Reading with a declared schema skips the inference pass and keeps
nested fields typed; inference remains available for exploration.
Multi-line files cannot be split, so a batch should be many files rather
than one large array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_batch(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Documents of a JSON batch, one row per document (per array element
    for multi-line files).  A malformed document gives a row of nulls in the
    declared columns."""
    reader = spark.read.option("multiLine", multi_line).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_batch(df: DataFrame, path: str) -> None:
    """Replace a batch with one JSON document per row, rebalanced into
    evenly sized line-delimited files."""
    df.hint("rebalance").write.mode("overwrite").json(path)


def payload_texts(df: DataFrame) -> DataFrame:
    """Rows of a DataFrame as JSON text, the inverse of a declared read."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("payload"))
