"""Dimension jobs: staging snapshots, type-2 loads, replay and audits.

Snapshots come from the silver tables (companies from valid facts, filings
from valid filings) and from the staged ticker directory (listings).  States
are written per load date under ``<root>/dimensions/<name>/as_of=<d>/``, next
to, never over, the state they were read from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import OPEN_END, amendment_flag, digits_to_long
from ledgerline.operators.gate import NullGate
from ledgerline.operators.scd2 import (
    COMPANY, DIMENSIONS, FILING, DimensionSpec, LoadResult, apply_snapshot, reduce_snapshot, state_bounds)
from ledgerline.plans.concurrency import run_side_by_side
from ledgerline.plans.ingest import staged_listings
from ledgerline.plans.silver import source_silver_rows
from ledgerline.sources.storage import Warehouse, materialize
from ledgerline.sources.tables import SourceTables

HISTORY_TABLE = {"company": "company_history", "ticker": "listing_history",
                 "filing": "filing_history"}


# ------------------------------------------------------------------ staging

def company_snapshot_rows(tables: SourceTables) -> DataFrame:
    """Distinct (processing_date, cik, company_name) of valid reported facts."""
    return company_rows(NullGate.valid(source_silver_rows(tables, "company_facts")))


def company_rows(facts: DataFrame) -> DataFrame:
    return facts.select("processing_date", "cik", F.col("entityName").alias("company_name")).distinct()


def ticker_snapshot_rows(tables: SourceTables) -> DataFrame:
    """Staged listings as dimension input, one row per staged line."""
    return listing_rows(staged_listings(tables.ticker_directory, tables.watchlist))


def listing_rows(staged: DataFrame) -> DataFrame:
    return staged.select(F.col("snapshot_date").alias("processing_date"),
                         digits_to_long("cik").alias("cik"), "ticker", "exchange")


def filing_snapshot_rows(tables: SourceTables) -> DataFrame:
    """Valid filings as dimension input with an integer cik and an
    amendment flag; filing and report dates are dropped."""
    return filing_rows_with_dates(tables).drop("filing_date")


def filing_rows_with_dates(tables: SourceTables) -> DataFrame:
    return filing_rows(NullGate.valid(source_silver_rows(tables, "company_forms")))


def filing_rows(forms: DataFrame) -> DataFrame:
    return forms.select(
        "processing_date", digits_to_long("cik").alias("cik"),
        F.col("accessionNumber").alias("accession_number"), F.col("form").alias("form_type"),
        F.col("primaryDocument").alias("primary_document"), F.col("isXBRL").alias("is_xbrl"),
        F.col("isInlineXBRL").alias("is_inlinexbrl"), amendment_flag("form").alias("is_amendment"),
        F.col("filingDate").alias("filing_date"))


SNAPSHOT_ROWS = {"company": company_snapshot_rows, "ticker": ticker_snapshot_rows,
                 "filing": filing_snapshot_rows}


def stage_company_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's distinct companies and names from valid reported facts."""
    return company_snapshot_rows(SourceTables(spark, tables_dir))


def stage_ticker_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's staged listings as ticker-dimension input."""
    return ticker_snapshot_rows(SourceTables(spark, tables_dir))


def stage_filing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's valid filings as filing-dimension input."""
    return filing_snapshot_rows(SourceTables(spark, tables_dir))


# -------------------------------------------------------------------- loads

def latest_date(df: DataFrame, col: str = "processing_date") -> _dt.date:
    return df.agg(F.max(col)).collect()[0][0]


# The input whose dates a dimension's snapshots follow, and its date column.
SNAPSHOT_INPUT = {"company": ("fact_payloads", "processing_date"),
                  "ticker": ("ticker_directory", "snapshot_date"),
                  "filing": ("submission_payloads", "processing_date")}


def latest_input_date(tables: SourceTables, name: str) -> _dt.date:
    """The latest processing date of a dimension's input: a one-column scan
    of the input table, answered from Parquet statistics where possible."""
    table, col = SNAPSHOT_INPUT[name]
    return latest_date(tables.table(table), col)


def default_clock(as_of: _dt.date) -> _dt.datetime:
    """Load timestamp used when none is given: midnight UTC of the load
    date, so that reruns reproduce the same rows."""
    return _dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=_dt.timezone.utc)


def state_parts(name: str) -> tuple[str, ...]:
    return ("dimensions", name)


def load_dimension(spark: SparkSession, tables_dir: str, name: str,
                   as_of: _dt.date | None = None, clock: _dt.datetime | None = None,
                   root: str | None = None, state: DataFrame | None = None) -> DataFrame:
    """Apply the snapshot of ``as_of`` (default: the latest date) to the
    stored history.  Writes the versions that are open afterwards, those that
    this load closed and the rejected keys; versions closed earlier are neither
    read nor written again.  Returns the whole new state."""
    spec = DIMENSIONS[name]
    tables = SourceTables(spark, tables_dir)
    rows = SNAPSHOT_ROWS[name](tables)
    as_of = as_of or latest_input_date(tables, name)
    state = state if state is not None else tables.table(HISTORY_TABLE[name])
    snapshot = rows.where(F.col("processing_date") == F.lit(as_of))
    result = apply_snapshot(state, snapshot, spec, as_of, clock or default_clock(as_of))
    wh = Warehouse.for_tables(spark, tables_dir, root)
    try:
        path = write_load(wh, state_parts(name), spec, result, as_of)
    finally:
        result.release()
    written = spark.read.format(wh.fmt).load(path).select(*spec.columns)
    return state.where(~F.col("is_current")).select(*spec.columns).unionByName(written)


def write_load(wh: Warehouse, parts: tuple[str, ...], spec: DimensionSpec, result: LoadResult,
               as_of: _dt.date) -> str:
    """Write what a load changed as a new version of its date, next to the
    state it read: ``segment=open``, the versions open after it, and
    ``segment=closed``, those that it closed.  The rejected keys are written
    first, so a complete version has them too."""
    day = f"as_of={as_of.isoformat()}"
    result.rejected.write.mode("overwrite").format(wh.fmt).save(
        wh.path(*parts[:-1], parts[-1] + "_rejected", day))
    rows = result.closed_now.select("*", F.lit("closed").alias("segment")).unionByName(
        result.open_after.select("*", F.lit("open").alias("segment")))
    if spec.cluster_by:
        # Range-clustered by cik so readers skip files by min/max statistics.
        # The range also covers the rest of the key, so an issuer holding a
        # large share of the rows spreads over several files.
        n = max(1, wh.spark.sparkContext.defaultParallelism)
        order = [spec.cluster_by, *[k for k in spec.keys if k != spec.cluster_by]]
        rows = rows.repartitionByRange(n, *order).sortWithinPartitions("segment", *order)
    else:
        rows = rows.hint("rebalance")
    path = wh.new_version(*parts, day)
    rows.write.partitionBy("segment").format(wh.fmt).save(path)
    return path


def load_dim_company(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the latest date's company snapshot to the company dimension."""
    return load_dimension(spark, tables_dir, "company", root=root)


def load_dim_ticker(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the latest snapshot's listings to the ticker dimension."""
    return load_dimension(spark, tables_dir, "ticker", root=root)


def load_dim_filing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the latest date's valid filings to the filing dimension."""
    return load_dimension(spark, tables_dir, "filing", root=root)


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the filing versions the latest load inserts: dense, above every
    stored id, in (valid_from_date, cik, accession_number) order."""
    tables = SourceTables(spark, tables_dir)
    rows = filing_snapshot_rows(tables)
    as_of = latest_input_date(tables, "filing")
    result = apply_snapshot(tables.filing_history, rows.where(F.col("processing_date") == as_of),
                            FILING, as_of, default_clock(as_of))
    try:
        # Keep the numbered versions, then drop the cached decisions.
        return materialize(result.inserted.select("cik", "accession_number", "dwh_id_filing"))
    finally:
        result.release()


def insert_dimension_rows(spark: SparkSession, tables_dir: str,
                          rows: list[tuple[int, str]] | None = None,
                          as_of: _dt.date = _dt.date(2026, 10, 1),
                          clock: _dt.datetime | None = None) -> DataFrame:
    """Add explicit companies as open versions with new ids, in the given
    order; existing open versions are not closed."""
    rows = rows if rows is not None else [(3999999, "Manual Entry Holdings Inc"),
                                          (2990017, "Manual Override Corp")]
    clock = clock or default_clock(as_of)
    history = SourceTables(spark, tables_dir).company_history
    max_id = history.agg(F.max("dwh_id_company")).collect()[0][0] or 0
    new = spark.createDataFrame(
        [(max_id + i + 1, clock, cik, name, as_of, OPEN_END, True)
         for i, (cik, name) in enumerate(rows)],
        "dwh_id_company long, created_at timestamp, cik long, company_name string, "
        "valid_from_date date, valid_to_date date, is_current boolean")
    return history.select(*COMPANY.columns).unionByName(new)


# -------------------------------------------------------------- change set

def dimension_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every processing date, the company-dimension changes that date's
    snapshot would make against the stored history: INSERT, UPDATE, DELETE.

    Each date is compared with the same stored state without copying the
    state per date.  Snapshot keys of every date meet their key's open
    versions in one equi join (a key has a handful of open versions), which
    decides INSERT and UPDATE.  For DELETE, each open version meets the set
    of dates its key appears on (at most one entry per batch date) and emits
    one row per date it is missing from, so the work follows the output."""
    tables = SourceTables(spark, tables_dir)
    snap = company_snapshot_rows(tables)
    dates = sorted(r[0] for r in snap.select("processing_date").distinct().collect())
    if not dates:
        return spark.createDataFrame(
            [], "processing_date date, action string, cik long, company_name string, "
                "dwh_id_company long")
    # The reduced snapshot feeds three branches: compute it once.
    reduced = materialize(reduce_snapshot(snap, COMPANY, "processing_date"))
    opened = tables.company_history.where(F.col("is_current")).select(
        "dwh_id_company", "cik", "company_name")
    accepted = reduced.where(F.col("reject_reason").isNull()).select(
        "processing_date", "cik", F.col("attrs.company_name").alias("new_name"))
    pairs = accepted.join(opened, accepted.cik.eqNullSafe(opened.cik), "left").select(
        "processing_date", accepted.cik, "new_name", "dwh_id_company",
        F.col("company_name").alias("old_name"))
    unchanged = F.max(F.coalesce(F.col("old_name").eqNullSafe(F.col("new_name"))
                                 & F.col("dwh_id_company").isNotNull(), F.lit(False)))
    per_key = pairs.groupBy("processing_date", "cik", "new_name").agg(unchanged.alias("same"))
    inserts = per_key.where(~F.col("same")).select(
        "processing_date", F.lit("INSERT").alias("action"), "cik",
        F.col("new_name").alias("company_name"), F.lit(None).cast("bigint").alias("dwh_id_company"))
    changed = per_key.where(~F.col("same")).select("processing_date", "cik")
    updates = pairs.where(F.col("dwh_id_company").isNotNull()).join(
        changed, ["processing_date", "cik"], "left_semi").select(
        "processing_date", F.lit("UPDATE").alias("action"), "cik",
        F.col("old_name").alias("company_name"), "dwh_id_company")
    # Dates each key appears on, rejected or not: one entry per batch date.
    present = reduced.groupBy("cik").agg(F.collect_set("processing_date").alias("seen"))
    all_dates = F.array(*[F.lit(d) for d in dates])
    missing = F.array_except(all_dates, F.coalesce(F.col("seen"), F.array().cast("array<date>")))
    deletes = opened.join(present, opened.cik.eqNullSafe(present.cik), "left").select(
        F.explode(missing).alias("processing_date"), F.lit("DELETE").alias("action"), opened.cik,
        "company_name", "dwh_id_company")
    return inserts.unionByName(updates).unionByName(deletes)


# ------------------------------------------------------------------ replay

def replay_dimensions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the three dimensions by applying every date's snapshots in
    order, each load starting from the previous date's state.

    Snapshots of all dates are staged once per dimension, partitioned by
    date, and each day's load reads its own partition.  A dimension's state
    is kept as the starting history's closed versions, one immutable
    ``segment=closed`` part per day with the versions that day closed, and a
    ``segment=open`` part with the open versions after that day: a load reads
    and writes only open versions and the day's snapshot, never the
    accumulated history, and a day whose snapshot is empty writes nothing.
    The day's statistics are written last and mark the day done; a restart
    resumes after the last day marked done and redoes a half-written day
    whole (its parts are overwritten)."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    dates = sorted({r[0] for t in ("submission_payloads", "fact_payloads", "price_payloads")
                    for r in tables.table(t).select("processing_date").distinct().collect()}
                   | {r[0] for r in tables.ticker_directory.select("snapshot_date").distinct().collect()})
    base = ("replay",)
    done = {r["processing_date"]: r for r in _stored_stats(wh, base)}
    def stage(n: str) -> dict:
        parts = (*base, "_snapshots", n)
        if not wh.exists(*parts, "_SUCCESS"):
            wh.write_dated(SNAPSHOT_ROWS[n](tables), parts)
        return {r[0]: r[1] for r in wh.read_dated(parts).groupBy("processing_date").count().collect()}

    snapshot_sizes = run_side_by_side({n: (lambda n=n: stage(n)) for n in DIMENSIONS})
    for n, sizes in snapshot_sizes.items():
        if isinstance(sizes, Exception):
            raise sizes
    history = {n: tables.table(HISTORY_TABLE[n]).select(*DIMENSIONS[n].columns) for n in DIMENSIONS}
    bounds = {n: state_bounds(history[n], DIMENSIONS[n]) for n in DIMENSIONS}
    open_day: dict[str, _dt.date | None] = {n: None for n in DIMENSIONS}
    open_count = {n: history[n].where(F.col("is_current")).count() for n in DIMENSIONS}

    def open_state(n: str) -> DataFrame:
        if open_day[n] is None:
            return history[n].where(F.col("is_current"))
        return _read_segment(wh, (*base, n), open_day[n], "open", DIMENSIONS[n])

    for d in dates:
        day_stats = done.get(d)
        if day_stats is not None and all(n in day_stats for n in DIMENSIONS):
            for n in DIMENSIONS:
                s = day_stats[n]
                if s["loaded"]:
                    open_day[n] = d
                    bounds[n] = (bounds[n][0] + s["inserted"], d if s["inserted"] else bounds[n][1])
                open_count[n] = s["open_after"]
            continue

        def load(n: str, d: _dt.date = d) -> tuple:
            spec = DIMENSIONS[n]
            if snapshot_sizes[n].get(d, 0) == 0:
                return (n, d, 0, 0, open_count[n], 0, False)
            snapshot = wh.read_dated((*base, "_snapshots", n)).where(
                F.col("processing_date") == F.lit(d))
            result = apply_snapshot(open_state(n), snapshot, spec, d, default_clock(d),
                                    bounds=bounds[n], check_empty=False)
            try:
                c = result.counts()
                segments = result.closed_now.select("*", F.lit("closed").alias("segment")).unionByName(
                    result.open_after.select("*", F.lit("open").alias("segment")))
                segments.write.mode("overwrite").partitionBy("segment").format(wh.fmt).save(
                    wh.path(*base, n, f"as_of={d.isoformat()}"))
            finally:
                result.release()
            return (n, d, c["inserted"], c["closed"],
                    c["open_before"] - c["closed"] + c["inserted"], c["rejected"], True)

        # The three dimensions of a day are independent: load them side by side.
        outcomes = run_side_by_side({n: (lambda n=n: load(n)) for n in DIMENSIONS})
        stats = []
        for n in DIMENSIONS:
            outcome = outcomes[n]
            if isinstance(outcome, Exception):
                raise outcome
            stats.append(outcome)
            _, _, inserted, _, opened, _, loaded = outcome
            if loaded:
                bounds[n] = (bounds[n][0] + inserted, d if inserted else bounds[n][1])
                open_day[n] = d
            open_count[n] = opened
        spark.createDataFrame(stats, _STATS_SCHEMA).drop("processing_date").write.mode(
            "overwrite").format(wh.fmt).save(wh.path(*base, "_stats", f"processing_date={d.isoformat()}"))
    stats_df = wh.read_dated((*base, "_stats"))
    return stats_df.where(F.col("processing_date").isin(dates)).select(
        "dimension", "processing_date", "inserted", "closed", "open_after", "rejected")


def _stored_stats(wh: Warehouse, base: tuple[str, ...]) -> list[dict]:
    """Per finished day, the statistics of each dimension's load."""
    stats = wh.read_dated((*base, "_stats"))
    if stats is None or "loaded" not in stats.columns:
        return []
    days: dict = {}
    for r in stats.where(F.col("loaded").isNotNull()).collect():
        days.setdefault(r["processing_date"], {"processing_date": r["processing_date"]})[
            r["dimension"]] = r.asDict()
    return list(days.values())


def replayed_state(spark: SparkSession, tables_dir: str, name: str, as_of: _dt.date,
                   root: str | None = None) -> DataFrame:
    """The whole state of one dimension after the replayed loads up to
    ``as_of``: the starting history's closed versions, every closed part up
    to that day, and the open part of the last day loaded."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    spec = DIMENSIONS[name]
    history = SourceTables(spark, tables_dir).table(HISTORY_TABLE[name]).select(*spec.columns)
    days = sorted(_dt.date.fromisoformat(x.split("=", 1)[1])
                  for x in wh.list_dirs("replay", name) if x.startswith("as_of="))
    days = [x for x in days if x <= as_of]
    if not days:
        return history
    parts = spark.read.format(wh.fmt).option("basePath", wh.path("replay", name)).load(
        wh.path("replay", name)).withColumn("as_of", F.col("as_of").cast("date"))
    closed = parts.where((F.col("segment") == "closed") & (F.col("as_of") <= F.lit(as_of)))
    opened = parts.where((F.col("segment") == "open") & (F.col("as_of") == F.lit(days[-1])))
    return (history.where(~F.col("is_current")).unionByName(closed.select(*spec.columns))
            .unionByName(opened.select(*spec.columns)))


def _read_segment(wh: Warehouse, parts: tuple[str, ...], d: _dt.date, segment: str,
                  spec: DimensionSpec) -> DataFrame:
    return wh.spark.read.format(wh.fmt).load(
        wh.path(*parts, f"as_of={d.isoformat()}", f"segment={segment}")).select(*spec.columns)


_STATS_SCHEMA = ("dimension string, processing_date date, inserted long, closed long, "
                 "open_after long, rejected long, loaded boolean")




# ------------------------------------------------------------------- audits

NATURAL_KEY = {"company": "company_name", "ticker": "ticker", "filing": "accession_number"}


def current_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open versions of the three stored dimensions in one shape."""
    tables = SourceTables(spark, tables_dir)
    parts = []
    for name, spec in DIMENSIONS.items():
        parts.append(tables.table(HISTORY_TABLE[name]).where(F.col("is_current")).select(
            F.lit(name).alias("dimension"), F.col(spec.id_col).alias("dwh_id"), "cik",
            F.col(NATURAL_KEY[name]).alias("natural_key"), "valid_from_date", "valid_to_date"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dimension_as_of(spark: SparkSession, tables_dir: str,
                    t: _dt.date = _dt.date(2026, 6, 30)) -> DataFrame:
    """Each company's name and its listings as the stored dimensions said on
    day ``t`` (half-open validity, closed or open versions alike)."""
    tables = SourceTables(spark, tables_dir)

    def valid_at(df: DataFrame) -> DataFrame:
        return df.where((F.col("valid_from_date") <= F.lit(t)) & (F.lit(t) < F.col("valid_to_date")))

    companies = valid_at(tables.company_history).select("cik", "company_name")
    listings = valid_at(tables.listing_history).select("cik", "ticker", "exchange")
    return companies.join(listings, "cik", "left").select("cik", "company_name", "ticker", "exchange")


def history_changes(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per key, every stored version after the key's first with the tracked
    attributes that differ (null-safely) from the version before it, in
    (valid_from_date, id) order.  Each window group is one key's versions."""
    keys = list(spec.keys)
    w = Window.partitionBy(*keys).orderBy("valid_from_date", spec.id_col)
    previous = F.lag(F.struct(spec.id_col, *spec.tracked)).over(w)
    rows = history.select(*keys, spec.id_col, "valid_from_date", *spec.tracked,
                          previous.alias("prev"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev.{c}")), F.lit(c))
                                 for c in spec.tracked]), lambda x: x.isNotNull())
    return rows.where(F.col("prev").isNotNull()).select(
        *keys, spec.id_col, "valid_from_date",
        F.col(f"prev.{spec.id_col}").alias("previous_id"), changed.alias("changed_attributes"))


def filing_history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of restated filings: every stored filing version after its
    key's first, with the attributes that changed from the version before
    (an empty list marks a version that repeats its predecessor)."""
    return history_changes(SourceTables(spark, tables_dir).filing_history, FILING)


def duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing versions stored more than once (equal in everything but the id)."""
    cols = [c for c in FILING.columns if c != FILING.id_col]
    history = SourceTables(spark, tables_dir).filing_history
    return history.groupBy(*cols).agg(F.count("*").alias("copies")).where("copies > 1")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing keys with several stored versions and how many are open."""
    history = SourceTables(spark, tables_dir).filing_history
    return history.groupBy("cik", "accession_number").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("is_current")).alias("open_versions")).where("versions > 1")


def integrity_counts(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Violations of the five type-2 invariants in one stored dimension."""
    keys = list(spec.keys)
    empty = F.col("valid_to_date") <= F.col("valid_from_date")
    open_mismatch = ((F.col("is_current") & (F.col("valid_to_date") != F.lit(OPEN_END)))
                     | (~F.col("is_current") & (F.col("valid_to_date") == F.lit(OPEN_END))))
    checks = {
        "several_open": history.groupBy(*keys).agg(
            F.count_if(F.col("is_current")).alias("n")).agg(F.count_if(F.col("n") > 1)),
        "overlap": overlapping_pairs(history.where(~empty), keys),
        "empty_interval": history.agg(F.count_if(empty)),
        "open_not_open_ended": history.agg(F.count_if(open_mismatch)),
        "duplicate_id": history.groupBy(spec.id_col).count().agg(F.count_if(F.col("count") > 1)),
    }
    parts = [df.select(F.lit(spec.name).alias("dimension"), F.lit(name).alias("check"),
                       F.coalesce(F.col(df.columns[0]).cast("bigint"), F.lit(0)).alias("violations"))
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overlapping_pairs(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Number of version pairs of one key whose non-empty half-open intervals
    share a day, without forming pairs: per key, all pairs minus the pairs
    where one interval ends on or before the other starts; the latter are
    counted with a running count of interval ends in a sweep over the key's
    boundary dates."""
    ends = versions.select(*keys, F.col("valid_to_date").alias("t"), F.lit(0).alias("kind"))
    starts = versions.select(*keys, F.col("valid_from_date").alias("t"), F.lit(1).alias("kind"))
    w = (Window.partitionBy(*keys).orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = ends.unionByName(starts).select(
        *keys, "kind", F.sum(1 - F.col("kind")).over(w).alias("ended"))
    per_key = swept.groupBy(*keys).agg(
        F.sum("kind").alias("n"), F.sum(F.when(F.col("kind") == 1, F.col("ended"))).alias("apart"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2 - F.col("apart")),
                                  F.lit(0)).cast("bigint").alias("pairs"))


def dimension_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each type-2 invariant in the three stored dimensions."""
    tables = SourceTables(spark, tables_dir)
    parts = [integrity_counts(tables.table(HISTORY_TABLE[n]), spec) for n, spec in DIMENSIONS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables registered under their names; the
# tests compare each query with its statement.

CURRENT_DIMENSION_ROWS_SQL = """
SELECT 'company' AS dimension, dwh_id_company AS dwh_id, cik, company_name AS natural_key,
       valid_from_date, valid_to_date FROM company_history WHERE is_current
UNION ALL
SELECT 'ticker', dwh_id_ticker, cik, ticker, valid_from_date, valid_to_date
FROM listing_history WHERE is_current
UNION ALL
SELECT 'filing', dwh_id_filing, cik, accession_number, valid_from_date, valid_to_date
FROM filing_history WHERE is_current
"""

DIMENSION_AS_OF_SQL = """
WITH c AS (SELECT cik, company_name FROM company_history
           WHERE valid_from_date <= DATE '2026-06-30' AND DATE '2026-06-30' < valid_to_date),
     l AS (SELECT cik, ticker, exchange FROM listing_history
           WHERE valid_from_date <= DATE '2026-06-30' AND DATE '2026-06-30' < valid_to_date)
SELECT c.cik, c.company_name, l.ticker, l.exchange FROM c LEFT JOIN l ON c.cik = l.cik
"""

DUPLICATE_VERSIONS_SQL = """
SELECT cik, accession_number, form_type, primary_document, is_xbrl, is_inlinexbrl,
       is_amendment, valid_from_date, valid_to_date, is_current, count(*) AS copies
FROM filing_history
GROUP BY cik, accession_number, form_type, primary_document, is_xbrl, is_inlinexbrl,
         is_amendment, valid_from_date, valid_to_date, is_current
HAVING count(*) > 1
"""

DUPLICATE_KEYS_SQL = """
SELECT cik, accession_number, count(*) AS versions,
       count(*) FILTER (WHERE is_current) AS open_versions
FROM filing_history GROUP BY cik, accession_number HAVING count(*) > 1
"""

DIMENSION_INTEGRITY_REPORT_SQL = """
WITH dims AS (
    SELECT 'company' AS dimension, dwh_id_company AS id, cik, NULL::VARCHAR AS k2,
           valid_from_date AS f, valid_to_date AS t, is_current AS c FROM company_history
    UNION ALL SELECT 'ticker', dwh_id_ticker, cik, ticker, valid_from_date, valid_to_date,
           is_current FROM listing_history
    UNION ALL SELECT 'filing', dwh_id_filing, cik, accession_number, valid_from_date,
           valid_to_date, is_current FROM filing_history),
numbered AS (SELECT *, row_number() OVER () AS rn FROM dims),
names AS (SELECT * FROM (VALUES ('company'), ('ticker'), ('filing')) v(dimension)),
several AS (SELECT dimension, count(*) AS n FROM (
    SELECT dimension, cik, k2 FROM dims GROUP BY dimension, cik, k2
    HAVING count(*) FILTER (WHERE c) > 1) GROUP BY dimension),
overlap AS (SELECT a.dimension, count(*) AS n FROM numbered a JOIN numbered b
    ON a.dimension = b.dimension AND a.cik IS NOT DISTINCT FROM b.cik
   AND a.k2 IS NOT DISTINCT FROM b.k2 AND a.rn < b.rn
   AND a.t > a.f AND b.t > b.f AND greatest(a.f, b.f) < least(a.t, b.t)
    GROUP BY a.dimension),
empty AS (SELECT dimension, count(*) FILTER (WHERE t <= f) AS n FROM dims GROUP BY dimension),
open_end AS (SELECT dimension, count(*) FILTER (
    WHERE (c AND t <> DATE '9999-12-31') OR (NOT c AND t = DATE '9999-12-31')) AS n
    FROM dims GROUP BY dimension),
dup AS (SELECT dimension, count(*) AS n FROM (
    SELECT dimension, id FROM dims GROUP BY dimension, id HAVING count(*) > 1)
    GROUP BY dimension)
SELECT names.dimension, 'several_open' AS "check", CAST(coalesce(several.n, 0) AS BIGINT) AS violations
FROM names LEFT JOIN several USING (dimension)
UNION ALL SELECT names.dimension, 'overlap', CAST(coalesce(overlap.n, 0) AS BIGINT)
FROM names LEFT JOIN overlap USING (dimension)
UNION ALL SELECT names.dimension, 'empty_interval', CAST(coalesce(empty.n, 0) AS BIGINT)
FROM names LEFT JOIN empty USING (dimension)
UNION ALL SELECT names.dimension, 'open_not_open_ended', CAST(coalesce(open_end.n, 0) AS BIGINT)
FROM names LEFT JOIN open_end USING (dimension)
UNION ALL SELECT names.dimension, 'duplicate_id', CAST(coalesce(dup.n, 0) AS BIGINT)
FROM names LEFT JOIN dup USING (dimension)
"""

INSERT_DIMENSION_ROWS_SQL = """
WITH m AS (SELECT coalesce(max(dwh_id_company), 0) AS m FROM company_history)
SELECT dwh_id_company, created_at, cik, company_name, valid_from_date, valid_to_date, is_current
FROM company_history
UNION ALL SELECT m + 1, TIMESTAMPTZ '2026-10-01 00:00:00+00', 3999999,
       'Manual Entry Holdings Inc', DATE '2026-10-01', DATE '9999-12-31', true FROM m
UNION ALL SELECT m + 2, TIMESTAMPTZ '2026-10-01 00:00:00+00', 2990017,
       'Manual Override Corp', DATE '2026-10-01', DATE '9999-12-31', true FROM m
"""

FILING_HISTORY_CHANGES_SQL = """
WITH h AS (
    SELECT *,
           lag(dwh_id_filing) OVER w AS previous_id, lag(form_type) OVER w AS p_form_type,
           lag(primary_document) OVER w AS p_primary_document, lag(is_xbrl) OVER w AS p_is_xbrl,
           lag(is_inlinexbrl) OVER w AS p_is_inlinexbrl, lag(is_amendment) OVER w AS p_is_amendment
    FROM filing_history
    WINDOW w AS (PARTITION BY cik, accession_number ORDER BY valid_from_date, dwh_id_filing))
SELECT cik, accession_number, dwh_id_filing, valid_from_date, previous_id,
       list_filter([
           CASE WHEN form_type IS DISTINCT FROM p_form_type THEN 'form_type' END,
           CASE WHEN primary_document IS DISTINCT FROM p_primary_document THEN 'primary_document' END,
           CASE WHEN is_xbrl IS DISTINCT FROM p_is_xbrl THEN 'is_xbrl' END,
           CASE WHEN is_inlinexbrl IS DISTINCT FROM p_is_inlinexbrl THEN 'is_inlinexbrl' END,
           CASE WHEN is_amendment IS DISTINCT FROM p_is_amendment THEN 'is_amendment' END],
           lambda x: x IS NOT NULL) AS changed_attributes
FROM h WHERE previous_id IS NOT NULL
"""
