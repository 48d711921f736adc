"""Silver jobs: bronze payloads -> flat typed tables and the transformation
dead-letter table.

Each source is described by data: its flattener, its ordered null gate and
its output columns.  The flatten and the gate are one narrow stage (no
shuffle).  One write sends valid rows to the date's silver partition and rejects
to the date's dead-letter rows, so payloads are parsed once and nothing is cached.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import check_processing_date
from ledgerline.plans.concurrency import run_side_by_side
from ledgerline.plans.ingest import bronze_path, observed_metrics
from ledgerline.operators.flatten import fact_observations, flatten_prices, flatten_recent_filings
from ledgerline.operators.gate import FACT_GATE, FORM_GATE, PRICE_GATE, NullGate
from ledgerline.sources.payloads import parsed_bodies, valid_bodies
from ledgerline.sources.storage import Warehouse, date_by_date, register_snapshot_view
from ledgerline.sources.tables import PAYLOAD_SOURCES, SourceTables


@dataclass(frozen=True)
class SilverSpec:
    table: str
    flatten: Callable[[DataFrame], DataFrame]
    gate: NullGate
    columns: tuple[str, ...]


def _forms(bodies: DataFrame) -> DataFrame:
    return flatten_recent_filings(bodies).drop("request_key")


SILVER = {
    "alpha_vantage": SilverSpec(
        "prices", flatten_prices, PRICE_GATE,
        ("processing_date", "symbol", "date", "open", "high", "low", "close", "volume")),
    "company_forms": SilverSpec(
        "forms", _forms, FORM_GATE,
        ("processing_date", "cik", "accessionNumber", "filingDate", "reportDate", "form",
         "primaryDocument", "isXBRL", "isInlineXBRL")),
    "company_facts": SilverSpec(
        "facts", fact_observations, FACT_GATE,
        ("processing_date", "cik", "entityName", "fact_name", "unit_name", "start", "end", "val",
         "accn", "fy", "fp", "form", "filed", "frame")),
}

def silver_rows(bodies: DataFrame, source: str) -> DataFrame:
    """Flatten and gate parsed bronze bodies: the silver columns plus
    ``error_reason`` (null for valid rows)."""
    spec = SILVER[source]
    flat = spec.flatten(bodies).select(*[F.col(f"`{c}`") for c in spec.columns])
    return spec.gate.tag(flat)


def source_silver_rows(tables: SourceTables, source: str) -> DataFrame:
    """Silver rows of every date, from the valid latest fetch of each key."""
    return silver_rows(valid_bodies(tables.payloads(source), source), source)


VALID, REJECTED = "valid", "rejected"


def silver_parts(source: str) -> tuple[str, ...]:
    return ("silver", source, f"outcome={VALID}")


def transform_dlq_parts(source: str) -> tuple[str, ...]:
    return ("silver", source, f"outcome={REJECTED}")


def write_silver(wh: Warehouse, tagged: DataFrame, source: str, dates: list[_dt.date],
                 keep_last_good: bool = True, by_date: bool = False) -> dict[_dt.date, tuple[int, int]]:
    """Write valid rows as the dates' silver partitions (a date with no valid
    row gets no new silver output; what an earlier run left there stays, or is
    emptied without ``keep_last_good``) and rejects as the dates' dead-letter
    rows, replacing them even when empty.  Audit columns ``processed_at`` and
    ``processing_date`` are added to written rows.  Rows that lie ``by_date``, as
    those of ``bronze_bodies`` do, are not shuffled.  Returns valid and rejected
    counts per date."""
    rows = tagged.select("*", F.current_timestamp().alias("processed_at"),
                         F.when(F.col("error_reason").isNull(), VALID).otherwise(REJECTED).alias("outcome"))
    written = wh.write_split(rows, ("silver", source), "outcome", (VALID, REJECTED), dates,
                             keep=(VALID,) if keep_last_good else (), by_date=by_date)
    return {d: (written[VALID].get(d, 0), written[REJECTED].get(d, 0))
            for d in {*dates, *written[VALID], *written[REJECTED]}}


def stored_silver_rows(wh: Warehouse, source: str, counts: dict) -> DataFrame | None:
    """What a silver run stored for its dates: silver rows (error_reason null)
    of dates that wrote silver, plus the dead-letter rows."""
    spec = SILVER[source]
    cols = [F.col(f"`{c}`") for c in spec.columns]
    silver_dates = [d for d, (v, _) in counts.items() if v > 0]
    dates = list(counts)
    parts = []
    silver = wh.read_dated(silver_parts(source))
    if silver is not None and silver_dates:
        parts.append(silver.where(F.col("processing_date").isin(silver_dates)).select(
            *cols, F.lit(None).cast("string").alias("error_reason")))
    dlq = wh.read_dated(transform_dlq_parts(source))
    if dlq is not None and dates:
        parts.append(dlq.where(F.col("processing_date").isin(dates)).select(*cols, "error_reason"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_silver(spark: SparkSession, tables_dir: str, source: str,
               root: str | None = None) -> DataFrame:
    """Silver job of one source over every processing date; returns the
    stored rows with their ``error_reason``."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    tagged = source_silver_rows(tables, source)
    dates = [r[0] for r in tables.payloads(source).select("processing_date").distinct().collect()]
    counts = write_silver(wh, tagged, source, dates)
    stored = stored_silver_rows(wh, source, counts)
    if stored is None:
        return spark.createDataFrame([], tagged.schema)
    return stored


def silver_prices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One typed bar per valid price payload and day, with the first failing
    rule of rejected bars."""
    return run_silver(spark, tables_dir, "alpha_vantage", root)


def silver_forms(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One row per recent filing of each valid submissions payload, with the
    first missing required field of rejected rows."""
    return run_silver(spark, tables_dir, "company_forms", root)


def silver_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One row per us-gaap observation of each valid company-facts payload,
    with the first missing required field of rejected rows."""
    return run_silver(spark, tables_dir, "company_facts", root)


# ----------------------------------------------------------- all sources

def bronze_bodies(wh: Warehouse, source: str, dates: list[_dt.date]) -> DataFrame | None:
    """The stored bronze batches of ``dates`` with parsed bodies, read date by
    date; the date filters prune the scans to those partitions."""
    if not wh.exists("landing", source, "destination=bronze"):
        return None
    bronze = wh.spark.read.format(wh.fmt).schema(
        "request_key string, fetched_at timestamp, payload string, processing_date date").load(
        bronze_path(wh, source))
    return parsed_bodies(date_by_date(bronze, dates), source, checked=True).drop("has_shape")


def silver_from_bronze(spark: SparkSession, root: str, source: str,
                       processing_date: str) -> dict[_dt.date, tuple[int, int]]:
    """The silver job of one source and date reading the stored bronze batch
    written by the landing job, as a scheduled run does.  The date must be a
    real yyyy-MM-dd date and is checked before anything is read.  Returns
    the valid and rejected row counts; a date without bronze is reported as
    (0, 0) and writes nothing."""
    d = check_processing_date(processing_date)
    wh = Warehouse.of(spark, root)
    bodies = bronze_bodies(wh, source, [d])
    if bodies is None:
        return {d: (0, 0)}
    return write_silver(wh, silver_rows(bodies, source), source, [d], by_date=True)


STATS_SCHEMA = ("processing_date date, source string, status string, valid_rows long, "
                "rejected_rows long")


def silver_for_dates(spark: SparkSession, wh: Warehouse, tables: SourceTables,
                     dates: list[_dt.date]) -> list[tuple]:
    """Silver of the three sources for ``dates``, run side by side with one
    write per table; the per-date counts and status of every source.  A
    failing source is logged and reported as failed without stopping the
    others."""
    def run(source: str) -> tuple[set, dict]:
        payloads = tables.payloads(source).where(F.col("processing_date").isin(dates))
        # Dates with a valid payload, which may have no rows, are noted in passing.
        seen = Observation()
        bodies = valid_bodies(payloads, source).observe(seen, F.collect_set("processing_date").alias("dates"))
        counts = write_silver(wh, silver_rows(bodies, source), source, dates)
        return set(observed_metrics(seen).get("dates") or []), counts

    outcomes = run_side_by_side({s: (lambda s=s: run(s)) for s in SILVER})
    rows = []
    for source in SILVER:
        outcome = outcomes[source]
        if isinstance(outcome, Exception):
            _log(spark, f"silver of {source} failed: {outcome!r}")
            rows += [(d, source, "failed", 0, 0) for d in dates]
            continue
        loaded, counts = outcome
        for d in dates:
            valid, rejected = counts.get(d, (0, 0))
            rows.append((d, source, "loaded" if d in loaded else "missing", valid, rejected))
    return rows


def _log(spark: SparkSession, message: str) -> None:
    spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("ledgerline").warn(message)


def payload_dates(tables: SourceTables) -> list[_dt.date]:
    return sorted({r[0] for s in PAYLOAD_SOURCES for r in
                   tables.payloads(s).select("processing_date").distinct().collect()})


def silver_all_sources(spark: SparkSession, tables_dir: str, root: str | None = None,
                       processing_date: str | None = None) -> DataFrame:
    """Run the three silver jobs and report valid and rejected row counts per
    date and source; a source with no valid payload for a date is
    'missing'.  ``processing_date``, when given, must be a real yyyy-MM-dd
    date (checked before any read) and limits the run to that date."""
    only = check_processing_date(processing_date) if processing_date is not None else None
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    dates = [d for d in payload_dates(tables) if only is None or d == only]
    return spark.createDataFrame(silver_for_dates(spark, wh, tables, dates), STATS_SCHEMA)


def silver_backfill_resume(spark: SparkSession, tables_dir: str,
                           root: str | None = None) -> DataFrame:
    """Backfill silver date by date in ascending order, resumable.

    A date is marked done only after all its silver and dead-letter writes
    and its counts are stored and no source failed; a restart skips done dates and redoes any
    other date whole.  Every write replaces the date's partitions, so a
    redone date never duplicates dead-letter rows."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    base = ("silver_backfill",)
    done = {n.split("=", 1)[1] for n in wh.list_dirs(*base, "_done")}
    dates = payload_dates(tables)
    for d in dates:
        if d.isoformat() in done:
            continue
        stats = silver_for_dates(spark, wh, tables, [d])
        spark.createDataFrame(stats, STATS_SCHEMA).drop("processing_date").write.mode(
            "overwrite").format(wh.fmt).save(wh.path(*base, "_stats", f"processing_date={d.isoformat()}"))
        if any(status == "failed" for _, _, status, *_ in stats):
            continue
        spark.createDataFrame([(d,)], "done date").write.mode("overwrite").format(wh.fmt).save(
            wh.path(*base, "_done", f"processing_date={d.isoformat()}"))
    stats = spark.read.format(wh.fmt).load(wh.path(*base, "_stats"))
    return stats.withColumn("processing_date", F.col("processing_date").cast("date")).where(
        F.col("processing_date").isin(dates)).select(
        "processing_date", "source", "status", "valid_rows", "rejected_rows")


# ------------------------------------------------------------ maintenance

def compact_silver(wh: Warehouse, source: str) -> DataFrame | None:
    """Rewrite every date partition of a stored silver table into evenly
    sized files: adaptive rebalancing splits each date into partitions of
    the advisory size.  The result is a new version of the table, so readers
    never meet a partition half rewritten.  Returns each date's row count."""
    stored = wh.read_dated(silver_parts(source))
    if stored is None:
        return None
    before = {r[0]: r[1] for r in stored.groupBy("processing_date").count().collect()}
    wh.write_version(stored, silver_parts(source))
    after = wh.read_dated(silver_parts(source)).groupBy("processing_date").count().collect()
    rows = [(SILVER[source].table, d, n) for d, n in after]
    for d, n in after:
        if before.get(d) != n:
            raise RuntimeError(f"compaction changed {source} {d}: {before.get(d)} -> {n} rows")
    return wh.spark.createDataFrame(rows, "table_name string, processing_date date, rows long")


def compact_silver_tables(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Run the silver jobs, then compact each silver table's date partitions;
    one row per table and date with its unchanged row count."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    silver_for_dates(spark, wh, tables, payload_dates(tables))
    parts = [df for df in (compact_silver(wh, s) for s in SILVER) if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_silver_snapshot(wh: Warehouse, source: str, d: _dt.date, name: str) -> DataFrame:
    """Point a session view name at one date of a stored silver table."""
    return register_snapshot_view(wh, silver_parts(source), d, name, list(SILVER[source].columns))


SNAPSHOT_VIEW = "silver_facts_snapshot"


def silver_snapshot_view(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The latest date's valid silver facts under the session view
    ``silver_facts_snapshot``."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    latest = tables.fact_payloads.agg(F.max("processing_date")).collect()[0][0]
    silver_for_dates(spark, wh, tables, [latest])
    return register_silver_snapshot(wh, "company_facts", latest, SNAPSHOT_VIEW)
