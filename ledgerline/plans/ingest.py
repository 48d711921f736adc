"""Landing jobs: raw responses -> bronze and the ingestion dead-letter table.

For each source and processing date the latest fetch of every key is
shape-checked once; valid bodies replace that date's bronze batch and the rest
replace that date's dead-letter rows.  Both are written in one partitioned
write covering every date, and the returned report is read back from what was
written, so it always describes the stored outcome.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import pad_cik
from ledgerline.operators.flatten import flatten_ticker_lines
from ledgerline.plans.concurrency import run_side_by_side
from ledgerline.session import materialize
from ledgerline.sources.fetch import FETCH_FAILED, fetch_payloads
from ledgerline.sources.payloads import PAYLOAD_COLUMNS, shape_checked, tagged_fetches
from ledgerline.sources.storage import Warehouse, date_by_date
from ledgerline.sources.tables import PAYLOAD_SOURCES, TICKER_SOURCE, SourceTables

REPORT_COLUMNS = ["source", "processing_date", "request_key", "fetched_at", "destination",
                  "reason_error"]
DATES_PER_WRITE = 31


def landing_parts(source: str) -> tuple[str, ...]:
    """One landing table per source, partitioned by destination and date:
    ``destination=bronze`` is the bronze batch (valid bodies) and
    ``destination=dlq`` the ingestion dead-letter table."""
    return ("landing", source)


def bronze_path(wh: Warehouse, source: str) -> str:
    return wh.path(*landing_parts(source), "destination=bronze")


def ingest_dlq_path(wh: Warehouse, source: str) -> str:
    return wh.path(*landing_parts(source), "destination=dlq")


LANDING_SCHEMA = ("source string, request_key string, fetched_at timestamp, payload string, "
                  "reason_error string, raw_data string")


def land_payloads(wh: Warehouse, payloads: DataFrame, source: str, covered: tuple = ()) -> DataFrame:
    """Shape-check the latest fetch per key and date, write bronze and the
    dead-letter table, and return the per-fetch report."""
    return land_tagged(wh, tagged_fetches(payloads, source), source, covered)


def landed_fetches(wh: Warehouse, source: str, dates: list) -> DataFrame:
    """The stored fetches of ``dates``, bronze and dead letters alike, read date by
    date: the payload columns, destination and the reason of dead letters."""
    stored = wh.spark.read.format(wh.fmt).schema(
        LANDING_SCHEMA + ", destination string, processing_date date").load(wh.path(*landing_parts(source)))
    return date_by_date(stored, dates).select(
        "request_key", "processing_date", "fetched_at", F.coalesce("payload", "raw_data").alias("payload"), "destination", "reason_error")


def renew_keys(wh: Warehouse, fetches: DataFrame, keys: DataFrame, source: str, dates: list) -> DataFrame:
    """Land further ``fetches``, whose keys and dates are ``keys``, in the stored
    ``dates``.  Only these keys' bodies are compared, checked and shuffled; all
    others are copied as they lie.  Returns the report of what is stored then."""
    stored = landed_fetches(wh, source, dates)
    same = stored["processing_date"].eqNullSafe(keys["processing_date"]) & stored["request_key"].eqNullSafe(keys["request_key"])
    others = stored.join(keys, same, "left_anti").select(
        F.lit(source).alias("source"), *PAYLOAD_COLUMNS, (F.col("destination") == "bronze").alias("is_valid"), "reason_error")
    rivals = stored.join(keys, same, "left_semi").select(*PAYLOAD_COLUMNS).unionByName(fetches.select(*PAYLOAD_COLUMNS))
    renewed = tagged_fetches(rivals, source).select(*others.columns).hint("rebalance", "is_valid", "processing_date")
    return land_tagged(wh, others.unionByName(renewed), source, tuple(dates), by_date=True)


def ingest_fetched(spark: SparkSession, keys: DataFrame, transport, source: str,
                   processing_date, root: str, tasks: int = 8,
                   requests_per_second: float | None = None) -> DataFrame:
    """Fetch every key through ``transport`` and land the responses of
    ``processing_date``: valid bodies to bronze, malformed ones to the
    dead-letter table with INVALID_JSON_STRUCTURE and failed requests with
    FETCH_FAILED.  The responses are checkpointed first, so no request is
    ever repeated by a retried stage."""
    fetched = materialize(fetch_payloads(keys, transport, processing_date, tasks,
                                         requests_per_second))
    return land_fetched(Warehouse.of(spark, root), fetched, source)


def land_fetched(wh: Warehouse, fetched: DataFrame, source: str, covered: tuple = ()) -> DataFrame:
    """Land the answers to requests: those that pass the source's shape check
    to bronze, malformed ones and failed requests to the dead-letter table.  An
    answer of the ticker directory is landed as it is."""
    failed = F.col("fetch_error").isNotNull()
    answered = fetched.where(~failed)
    if source == TICKER_SOURCE:
        checked = answered.select(F.lit(source).alias("source"), *PAYLOAD_COLUMNS, F.lit(True).alias("is_valid"),
                                  F.lit(None).cast("string").alias("reason_error"))
    else:
        checked = shape_checked(answered, source, bodies=False)
    rejected = fetched.where(failed).select(
        F.lit(source).alias("source"), *PAYLOAD_COLUMNS, F.lit(False).alias("is_valid"),
        F.lit(FETCH_FAILED).alias("reason_error"))
    return land_tagged(wh, checked.unionByName(rejected), source, covered)


def land_tagged(wh: Warehouse, tagged: DataFrame, source: str, covered: tuple = (), by_date: bool = False) -> DataFrame:
    """Write shape-checked fetches (one per key and date) in one pass: valid
    bodies to the bronze batch and the rest, with their reason, to the
    dead-letter table, both replacing the dates they cover.  The dates each
    destination received are observed during that same write, so no fetch
    is cached or read twice.  A destination without rows for a date gets no
    partition; one that an earlier run of that date left there is emptied.  So
    are those of ``covered`` dates, which may have no fetch at all.
    Dead letters keep the body as ``raw_data``, bronze rows as ``payload``.
    Rows are shuffled into even files, unless they lie ``by_date`` already.  They may
    come from the table itself: its old files go when all new ones are written.
    Returns the report of what was stored."""
    rows = tagged.select(
        "source", "request_key", "fetched_at", F.when(F.col("is_valid"), F.col("payload")).alias("payload"),
        "reason_error", F.when(~F.col("is_valid"), F.col("payload")).alias("raw_data"),
        F.when(F.col("is_valid"), F.lit("bronze")).otherwise(F.lit("dlq")).alias("destination"),
        "processing_date")
    seen = Observation(f"landing {source}")
    observed = rows.observe(
        seen,
        F.collect_set(F.when(F.col("destination") == "bronze", F.col("processing_date")))
        .alias("bronze"),
        F.collect_set(F.when(F.col("destination") == "dlq", F.col("processing_date")))
        .alias("dlq"))
    path = wh.path(*landing_parts(source))
    spread = observed if by_date else observed.hint("rebalance", "destination", "processing_date")
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**wh.compression)
        .partitionBy("destination", "processing_date").format(wh.fmt).save(path))
    # One entry per batch date: the observed sets are bounded by the dates.
    written = {k: set(observed_metrics(seen).get(k) or []) for k in ("bronze", "dlq")}
    dates = sorted(written["bronze"] | written["dlq"] | set(covered))
    empty = wh.spark.createDataFrame([], LANDING_SCHEMA)
    for destination, have in written.items():
        for d in dates:
            partition = f"destination={destination}", f"processing_date={d.isoformat()}"
            if d not in have and wh.exists(*landing_parts(source), *partition):
                empty.write.mode("overwrite").format(wh.fmt).save(
                    "/".join([path, *partition]))
    return ingest_report(wh, source, dates)


def observed_metrics(seen: Observation) -> dict:
    """The observed metrics of a finished write.  Spark removes the observation
    together with an input that turns out to be empty, and then has none to give."""
    try:
        return seen.get
    except Py4JJavaError:
        return {}


def ingest_report(wh: Warehouse, source: str, dates: list) -> DataFrame:
    """The stored outcome of a landing run over ``dates``: the landing table
    read without its payload column."""
    if not dates:
        return wh.spark.createDataFrame([], _report_schema())
    stored = wh.spark.read.format(wh.fmt).schema(
        LANDING_SCHEMA + ", destination string, processing_date date").load(
        wh.path(*landing_parts(source)))
    return stored.where(F.col("processing_date").isin(dates)).select(
        F.lit(source).alias("source"), "processing_date", "request_key", "fetched_at",
        "destination", "reason_error")


def _report_schema() -> str:
    return ("source string, processing_date date, request_key string, fetched_at timestamp, "
            "destination string, reason_error string")


def fetch_digests(fetches: DataFrame) -> dict:
    """Date -> number and digest of its fetches, one of each key, without payloads."""
    rows = fetches.groupBy("processing_date").agg(
        F.count("*"), F.bit_xor(F.xxhash64("request_key", "fetched_at"))).where("processing_date is not null")
    return {d: (n, digest) for d, n, digest in rows.collect()}


def complete_dates(wh: Warehouse, wanted: dict, source: str) -> set:
    """Those dates of ``wanted`` (as from ``fetch_digests``) for which exactly these
    fetches are stored.  The tables themselves tell, so it does not matter which job
    wrote them or where one stopped.  A fetch is known by its key and moment: a
    payload changed in place goes unnoticed."""
    if not wh.exists(*landing_parts(source)):
        return set()
    stored = fetch_digests(ingest_report(wh, source, sorted(wanted)))
    return {d for d, digest in wanted.items() if stored.get(d) == digest}


def ingest_source(spark: SparkSession, tables_dir: str, source: str,
                  root: str | None = None, resume: bool = False) -> DataFrame:
    """Land every date of a source.  With ``resume``, dates whose latest fetches are
    stored completely are left alone, and the others are written DATES_PER_WRITE at
    a time, so that a stopped run loses no more than that."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    payloads = SourceTables(spark, tables_dir).payloads(source)
    if not resume:
        return land_payloads(wh, payloads, source)
    wanted = fetch_digests(payloads.groupBy("processing_date", "request_key").agg(F.max("fetched_at").alias("fetched_at")))
    missing = sorted(wanted.keys() - complete_dates(wh, wanted, source))
    for start in range(0, len(missing), DATES_PER_WRITE):
        dates = missing[start:start + DATES_PER_WRITE]
        land_payloads(wh, payloads.where(F.col("processing_date").isin(dates)), source, tuple(dates))
    return ingest_report(wh, source, sorted(wanted))


def ingest_company_forms(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every date's submissions responses; one report row per key and date."""
    return ingest_source(spark, tables_dir, "company_forms", root)


def ingest_company_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every date's company-facts responses; one report row per key and date."""
    return ingest_source(spark, tables_dir, "company_facts", root)


def ingest_daily_prices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every date's daily-price responses; one report row per key and date."""
    return ingest_source(spark, tables_dir, "alpha_vantage", root)


# ------------------------------------------------------------ ticker directory

def staged_listings(directory: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Directory lines of watched companies: fields named by each line's
    header, cik padded to ten characters, repeated lines kept.  The
    watchlist is reduced to distinct ids before the semi join, so repeated
    entries never multiply lines; Spark broadcasts it only when its measured
    size is under the broadcast threshold."""
    lines = flatten_ticker_lines(directory).withColumn("cik", pad_cik("cik"))
    watched = watchlist.select("cik").where(F.col("cik").isNotNull()).distinct()
    return lines.join(watched, "cik", "left_semi").select(
        "snapshot_date", "cik", "name", "ticker", "exchange")


def ingest_ticker_directory(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Stage the watched companies' listings of every directory snapshot.

    Writes the raw directory lines as the company_tickers bronze batch and
    the staged listings as the staging table, each replacing its snapshot
    dates, and returns the staged rows as stored."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    tables = SourceTables(spark, tables_dir)
    return land_directory(wh, tables.ticker_directory, tables.watchlist)


def land_directory(wh: Warehouse, directory: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Write directory snapshots and the listings of watched companies in
    them; returns the staged listings of these snapshots as stored."""
    wh.write_dated(directory.select("fields", "data", "snapshot_date"),
                   ("bronze", TICKER_SOURCE), date_col="snapshot_date")
    staged = staged_listings(directory, watchlist)
    dates = [r[0] for r in directory.select("snapshot_date").distinct().collect()]
    have = {r[0] for r in staged.select("snapshot_date").distinct().collect()}
    wh.write_dated(staged, ("staging", TICKER_SOURCE), date_col="snapshot_date",
                   empty_dates=tuple(d for d in dates if d not in have))
    stored = wh.read_dated(("staging", TICKER_SOURCE), date_col="snapshot_date")
    return stored.where(F.col("snapshot_date").isin(dates)).select(
        "snapshot_date", "cik", "name", "ticker", "exchange")


def ingest_all_sources(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the four landing jobs side by side and count, per source and
    date, the keys landed in bronze and those dead-lettered.  A restart lands
    only dates that are not stored completely.  A failing source is logged and
    reported with no rows instead of stopping the others."""
    jobs = {TICKER_SOURCE: lambda: ingest_ticker_directory(spark, tables_dir, root)}
    for source in PAYLOAD_SOURCES:
        jobs[source] = (lambda s=source: ingest_source(spark, tables_dir, s, root, resume=True))
    outcomes = run_side_by_side(jobs)
    parts = []
    for source, outcome in outcomes.items():
        if isinstance(outcome, Exception):
            _log(spark, f"ingest of {source} failed: {outcome!r}")
        elif source == TICKER_SOURCE:
            # Every snapshot date is reported, also one without watched lines.
            snapshots = SourceTables(spark, tables_dir).ticker_directory.select(
                "snapshot_date").distinct()
            landed = outcome.groupBy("snapshot_date").agg(F.count("*").alias("landed"))
            parts.append(snapshots.join(landed, "snapshot_date", "left").select(
                F.lit(TICKER_SOURCE).alias("source"),
                F.col("snapshot_date").alias("processing_date"),
                F.coalesce(F.col("landed"), F.lit(0)).cast("bigint").alias("landed"),
                F.lit(0).cast("bigint").alias("rejected")))
        else:
            parts.append(outcome.groupBy("source", "processing_date").agg(
                F.count_if(F.col("destination") == "bronze").alias("landed"),
                F.count_if(F.col("destination") == "dlq").alias("rejected")))
    if not parts:
        return spark.createDataFrame(
            [], "source string, processing_date date, landed long, rejected long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _log(spark: SparkSession, message: str) -> None:
    logger = spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("ledgerline")
    logger.warn(message)
