"""Numbering rows in a total order without a single-partition window.

Rows are range-partitioned by (group, order) and sorted inside each
partition, so every partition holds a contiguous run of the order.
``monotonically_increasing_id`` then counts rows inside each partition, and
a small table of per-(partition, group) counts gives each run its offset.
The partitioned rows are checkpointed before counting, so the ranges cannot
move between the counting job and the numbering job; the numbers depend only
on the order, never on where the range bounds fell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

_LOW_BITS = (1 << 33) - 1


def number_within(df: DataFrame, group_cols: list[str], order: list[Column | str],
                  out_col: str, start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start+1, start+2, ... following ``order`` within
    each group of ``group_cols`` (over the whole frame when there are none).
    ``order`` must be a total order inside a group for the numbers to be
    repeatable."""
    n = num_partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranked = materialize(ranged.select("*", F.monotonically_increasing_id().alias("_mid")))
    ranked = ranked.select("*", F.shiftright("_mid", 33).cast("int").alias("_pid"),
                           F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_local")).drop("_mid")
    runs = ranked.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.count("*").alias("_n")).collect()
    # One row per partition and group: bounded by partitions x groups.
    offsets, running = [], {}
    for r in sorted(runs, key=lambda r: r["_pid"]):
        g = tuple(r[c] for c in group_cols)
        base = running.get(g, start)
        offsets.append((r["_pid"], *g, r["_first"], base))
        running[g] = base + r["_n"]
    spark = df.sparkSession
    schema = ranked.select("_pid", *group_cols, F.lit(0).cast("bigint").alias("_first"),
                           F.lit(0).cast("bigint").alias("_base")).schema
    table = spark.createDataFrame(offsets, schema)
    joined = ranked.join(F.broadcast(table), [ranked[c].eqNullSafe(table[c]) for c in
                                              ["_pid", *group_cols]], "inner")
    number = (table["_base"] + ranked["_local"] - table["_first"] + 1).cast("bigint")
    return joined.select(*[ranked[c] for c in df.columns], number.alias(out_col))
