"""Directory, watchlist and bookkeeping reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import fetch_label, pad_cik, strict_date
from ledgerline.operators.flatten import (
    flatten_recent_filings, flatten_ticker_lines, price_series, price_symbol)
from ledgerline.operators.gate import NullGate
from ledgerline.operators.ranking import number_within
from ledgerline.plans.dimensions import filing_rows_with_dates, latest_input_date
from ledgerline.plans.facts import form_bodies
from ledgerline.plans.ingest import staged_listings
from ledgerline.plans.silver import source_silver_rows
from ledgerline.sources.payloads import (
    INGEST_OUTCOMES_SQL, PAYLOAD_COLUMNS, PAYLOADS_SQL, STRUCTURE_OK_SQL, shape_checked,
    tagged_fetches, valid_bodies)
from ledgerline.sources.storage import Warehouse, materialize
from ledgerline.sources.tables import INPUT_TABLES, PAYLOAD_SOURCES, SourceTables


# -------------------------------------------------------- ticker directory

def flatten_ticker_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positional directory line as named columns, cik as given."""
    return flatten_ticker_lines(SourceTables(spark, tables_dir).ticker_directory)


def tickers_per_company_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, company names ranked by distinct tickers listed, most
    first, then by name."""
    lines = flatten_ticker_lines(SourceTables(spark, tables_dir).ticker_directory)
    counts = lines.where(F.col("name").isNotNull()).groupBy("snapshot_date", "name").agg(
        F.count_distinct("ticker").alias("tickers"))
    # A snapshot holds every listed name, so it is numbered across partitions
    # rather than inside one window task.  Strings order by code point.
    return number_within(counts, ["snapshot_date"], [F.desc("tickers"), F.col("name")],
                         "position").select("snapshot_date", "name", "tickers", "position")


def first_watchlist_companies(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` distinct watched ids in text order, with the earliest
    date each was added (a trial-run subset)."""
    wl = SourceTables(spark, tables_dir).watchlist
    return (wl.where(F.col("cik").isNotNull()).groupBy("cik")
            .agg(F.min("added_on").alias("added_on"))
            .orderBy(F.col("cik").cast("binary")).limit(n))


def watchlist_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, the distinct tickers of watched companies: the symbols
    that drive the daily price fetch."""
    tables = SourceTables(spark, tables_dir)
    return staged_listings(tables.ticker_directory, tables.watchlist).where(
        F.col("ticker").isNotNull()).select("snapshot_date", "ticker").distinct()


def directory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings added, removed or changed between consecutive snapshots.

    Each listing key keeps one line per snapshot (the greatest name and
    exchange).  Every snapshot is joined with its predecessor by an equi full
    outer join on (snapshot date, cik, ticker), the predecessor's rows being
    re-dated to the snapshot that follows them."""
    lines = flatten_ticker_lines(SourceTables(spark, tables_dir).ticker_directory).where(
        F.col("cik").isNotNull() & F.col("ticker").isNotNull()).withColumn("cik", pad_cik("cik"))
    best = F.max(F.struct(F.col("name"), F.col("exchange"))).alias("b")
    listings = lines.groupBy("snapshot_date", "cik", "ticker").agg(best).select(
        "snapshot_date", "cik", "ticker", "b.name", "b.exchange")
    # One row per snapshot day: the mapping to the following day is tiny.
    days = sorted(r[0] for r in SourceTables(spark, tables_dir).ticker_directory.select(
        "snapshot_date").distinct().collect())
    follow = spark.createDataFrame(list(zip(days, days[1:])), "snapshot_date date, next_date date")
    cur = listings.join(F.broadcast(follow.select(F.col("next_date").alias("snapshot_date"))),
                        "snapshot_date", "left_semi").withColumn("has_new", F.lit(True))
    old = listings.join(F.broadcast(follow), "snapshot_date").select(
        F.col("next_date").alias("snapshot_date"), "cik", "ticker",
        F.col("name").alias("old_name"), F.col("exchange").alias("old_exchange"),
        F.lit(True).alias("has_old"))
    j = cur.join(old, ["snapshot_date", "cik", "ticker"], "full_outer")
    both = F.col("has_new") & F.col("has_old")
    none = F.lit(None).cast("string")

    def change(cond, name, old_value, new_value):
        return F.when(cond, F.struct(F.lit(name).alias("change"), old_value.alias("old_value"),
                                     new_value.alias("new_value")))

    changes = F.array(
        change(F.col("has_new") & F.col("has_old").isNull(), "added", none, none),
        change(F.col("has_old") & F.col("has_new").isNull(), "removed", none, none),
        change(both & ~F.col("exchange").eqNullSafe(F.col("old_exchange")), "exchange_changed",
               F.col("old_exchange"), F.col("exchange")),
        change(both & ~F.col("name").eqNullSafe(F.col("old_name")), "name_changed",
               F.col("old_name"), F.col("name")))
    return j.select("snapshot_date", "cik", "ticker", F.explode(changes).alias("c")).where(
        F.col("c").isNotNull()).select("snapshot_date", "c.change", "cik", "ticker", "c.old_value",
                                       "c.new_value")


def non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot of the staged directory: rows and non-null values per column."""
    tables = SourceTables(spark, tables_dir)
    staged = staged_listings(tables.ticker_directory, tables.watchlist)
    return staged.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"), *[F.count(c).alias(c) for c in ("cik", "name", "ticker", "exchange")])


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table."""
    tables = SourceTables(spark, tables_dir)
    parts = [tables.table(t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ payloads

def _all_payloads(tables: SourceTables) -> DataFrame:
    parts = [tables.payloads(s).select(F.lit(s).alias("source"), *PAYLOAD_COLUMNS)
             for s in PAYLOAD_SOURCES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def shape_check_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored response of the three payload sources, structurally
    valid or not, with the reason."""
    tables = SourceTables(spark, tables_dir)
    parts = [shape_checked(tables.payloads(s), s, bodies=False).select(
        "source", "request_key", "processing_date", "fetched_at", "is_valid", "reason_error")
        for s in PAYLOAD_SOURCES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fetch_history_rows(tables: SourceTables) -> DataFrame:
    """Distinct fetches of every source, labelled with the path-safe local
    fetch time."""
    return _all_payloads(tables).distinct().select(
        "source", "request_key", "processing_date", "fetched_at",
        fetch_label("fetched_at").alias("fetch_label"), "payload")


FETCH_HISTORY_KEY = ["source", "request_key", "processing_date", "fetched_at", "payload_sha256"]


def bronze_fetch_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append every fetch not yet kept to the append-only fetch history and
    return the history.

    The history is partitioned by source and processing date and keeps a
    SHA-256 digest of each payload; fetches already stored are found by an
    anti join on the key columns and the digest, which reads no payload text
    from the stored side and, by dynamic partition pruning, only the dates
    being appended.  Appending the same rows again adds nothing and earlier
    files are never rewritten."""
    wh = Warehouse.for_tables(spark, tables_dir, root)
    parts = ("bronze", "fetch_history")
    rows = fetch_history_rows(SourceTables(spark, tables_dir)).withColumn(
        "payload_sha256", F.sha2(F.col("payload"), 256))
    if wh.exists(*parts):
        stored = wh.read_dated(parts).select(*FETCH_HISTORY_KEY)
        new = rows.join(stored, FETCH_HISTORY_KEY, "left_anti")
        # The append reads the table it extends: cut the lineage first.
        new = materialize(new)
    else:
        new = rows
    (new.select("request_key", "fetched_at", "fetch_label", "payload", "payload_sha256",
                "source", "processing_date")
        .write.mode("append").partitionBy("source", "processing_date").format(wh.fmt)
        .save(wh.path(*parts)))
    return wh.read_dated(parts).select(
        "source", "request_key", "processing_date", "fetched_at", "fetch_label", "payload")


def bronze_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fetch volume per source and date: rows, distinct keys and
    payload bytes (UTF-8)."""
    payloads = _all_payloads(SourceTables(spark, tables_dir))
    size = F.octet_length("payload")
    return payloads.groupBy("source", "processing_date").agg(
        F.count("*").alias("fetch_rows"), F.count_distinct("request_key").alias("distinct_keys"),
        F.sum(size).cast("bigint").alias("payload_bytes"),
        F.max(size).cast("bigint").alias("max_payload_bytes"))


def ingest_outcomes(tables: SourceTables) -> DataFrame:
    """Routing of the latest fetch of every key, date and source."""
    parts = [tagged_fetches(tables.payloads(s), s).select(
        "source", "processing_date", "request_key", "fetched_at", "destination", "reason_error")
        for s in PAYLOAD_SOURCES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ingest_dlq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered payloads per date, source and reason, with distinct keys."""
    dlq = ingest_outcomes(SourceTables(spark, tables_dir)).where(F.col("destination") == "dlq")
    return dlq.groupBy("processing_date", "source", "reason_error").agg(
        F.count("*").alias("rejected_payloads"),
        F.count_distinct("request_key").alias("distinct_keys"))


def transformation_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected silver rows per date, source and reason."""
    tables = SourceTables(spark, tables_dir)
    parts = [NullGate.rejected(source_silver_rows(tables, s)).select(
        "processing_date", F.lit(s).alias("source"), "error_reason") for s in PAYLOAD_SOURCES]
    rej = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rej.groupBy("processing_date", "source", "error_reason").agg(
        F.count("*").alias("rejected_rows"))


def missing_sources_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and source, the expected keys without a valid payload:
    'rejected' when a fetch was dead-lettered, else 'not_fetched'.  Expected
    keys are the distinct watched ids for filings and facts, and the
    watched companies' symbols of that day's directory for prices."""
    tables = SourceTables(spark, tables_dir)
    outcomes = ingest_outcomes(tables)
    dates = outcomes.select("processing_date").distinct()
    days = [r[0] for r in dates.collect()]
    # Every watched id is expected on every batch day (a handful of days).
    per_date = tables.watchlist.where(F.col("cik").isNotNull()).select(
        F.col("cik").alias("request_key")).distinct().select(
        F.explode(F.array(*[F.lit(d) for d in days])).alias("processing_date"), "request_key")
    company = [per_date.select("processing_date", F.lit(s).alias("source"), "request_key")
               for s in ("company_forms", "company_facts")]
    symbols = staged_listings(tables.ticker_directory, tables.watchlist).where(
        F.col("ticker").isNotNull()).select(F.col("snapshot_date").alias("processing_date"),
                                            F.col("ticker").alias("request_key")).distinct()
    prices = symbols.join(dates, "processing_date", "left_semi").select(
        "processing_date", F.lit("alpha_vantage").alias("source"), "request_key")
    expected = company[0].unionByName(company[1]).unionByName(prices)
    status = outcomes.groupBy("processing_date", "source", "request_key").agg(
        F.max(F.col("destination") == "bronze").alias("landed"),
        F.max(F.col("destination") == "dlq").alias("rejected"))
    j = expected.join(status, ["processing_date", "source", "request_key"], "left")
    return j.where(~F.coalesce(F.col("landed"), F.lit(False))).select(
        "processing_date", "source", "request_key",
        F.when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("not_fetched")).alias("status"))


def invalid_date_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts in valid payloads that are not real yyyy-MM-dd dates:
    filing and report dates of submissions, and price series keys."""
    tables = SourceTables(spark, tables_dir)
    forms = flatten_recent_filings(form_bodies(tables))
    form_dates = forms.select(
        F.lit("company_forms").alias("source"), "processing_date",
        F.col("cik").alias("request_key"),
        F.explode(F.array(F.struct(F.lit("filingDate").alias("field"), F.col("filingDate").alias("value")),
                          F.struct(F.lit("reportDate").alias("field"), F.col("reportDate").alias("value"))))
        .alias("f")).select("source", "processing_date", "request_key", "f.field", "f.value")
    bodies = valid_bodies(tables.payloads("alpha_vantage"), "alpha_vantage")
    price_dates = bodies.select(
        F.lit("alpha_vantage").alias("source"), "processing_date",
        price_symbol(F.col("v")).alias("request_key"), F.lit("date").alias("field"),
        F.explode(F.map_keys(price_series(F.col("v")))).alias("value"))
    values = form_dates.unionByName(price_dates).where(
        F.col("value").isNotNull() & (F.col("value") != ""))
    return values.where(strict_date("value").isNull()).distinct()


def filings_by_form_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per form type and filing month in the latest valid filing
    lists, amendments counted apart."""
    tables = SourceTables(spark, tables_dir)
    rows = filing_rows_with_dates(tables)
    latest = latest_input_date(tables, "filing")
    filings = rows.where(F.col("processing_date") == F.lit(latest)).select(
        "cik", "accession_number", "form_type", "filing_date", "is_amendment").distinct()
    return filings.groupBy("form_type", F.substring("filing_date", 1, 7).alias("month")).agg(
        F.count("*").alias("filings"), F.count_if(F.col("is_amendment") == 1).alias("amendments"))


def approx_top_request_keys(spark: SparkSession, tables_dir: str,
                            support: float = 0.01) -> DataFrame:
    """Hot keys per source: every key holding at least ``support`` of the
    source's fetches, with its count.

    Counting is a partial aggregate: each map task sends one count per key,
    so a key holding a third of the rows costs one row per task.  The counts
    are exact (within any error bound) and the threshold compares them with
    the exact total."""
    payloads = _all_payloads(SourceTables(spark, tables_dir))
    counts = payloads.groupBy("source", "request_key").agg(F.count("*").alias("fetches"))
    totals = counts.groupBy("source").agg(F.sum("fetches").alias("n"))
    return counts.join(totals, "source").where(F.col("fetches") >= F.lit(support) * F.col("n")).select(
        "source", "request_key", "fetches", (F.col("fetches") / F.col("n")).alias("share"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables registered under their names; the
# tests compare each query with its statement.

ROW_COUNTS_SQL = """
SELECT 'ticker_directory' AS table_name, count(*) AS rows FROM ticker_directory
UNION ALL SELECT 'watchlist', count(*) FROM watchlist
UNION ALL SELECT 'submission_payloads', count(*) FROM submission_payloads
UNION ALL SELECT 'fact_payloads', count(*) FROM fact_payloads
UNION ALL SELECT 'price_payloads', count(*) FROM price_payloads
UNION ALL SELECT 'company_history', count(*) FROM company_history
UNION ALL SELECT 'listing_history', count(*) FROM listing_history
UNION ALL SELECT 'filing_history', count(*) FROM filing_history
"""


BRONZE_VOLUME_REPORT_SQL = f"""
WITH p AS ({PAYLOADS_SQL})
SELECT source, processing_date, count(*) AS fetch_rows,
       count(DISTINCT request_key) AS distinct_keys,
       CAST(sum(strlen(payload)) AS BIGINT) AS payload_bytes,
       CAST(max(strlen(payload)) AS BIGINT) AS max_payload_bytes
FROM p GROUP BY source, processing_date
"""

SHAPE_CHECK_PAYLOADS_SQL = f"""
WITH p AS ({PAYLOADS_SQL}), c AS (SELECT *, {STRUCTURE_OK_SQL} AS ok FROM p)
SELECT source, request_key, processing_date, fetched_at, ok AS is_valid,
       CASE WHEN NOT ok THEN 'INVALID_JSON_STRUCTURE' END AS reason_error
FROM c
"""


def ingest_source_sql(source: str) -> str:
    """Reference SQL of one source's landing report."""
    return f"SELECT * FROM ({INGEST_OUTCOMES_SQL}) WHERE source = '{source}'"


INGEST_DLQ_SUMMARY_SQL = f"""
SELECT processing_date, source, reason_error, count(*) AS rejected_payloads,
       count(DISTINCT request_key) AS distinct_keys
FROM ({INGEST_OUTCOMES_SQL}) WHERE destination = 'dlq'
GROUP BY processing_date, source, reason_error
"""

APPROX_TOP_REQUEST_KEYS_SQL = f"""
WITH p AS ({PAYLOADS_SQL}),
c AS (SELECT source, request_key, count(*) AS fetches FROM p GROUP BY source, request_key),
t AS (SELECT source, sum(fetches) AS n FROM c GROUP BY source)
SELECT source, request_key, fetches, fetches / n AS share
FROM c JOIN t USING (source) WHERE fetches >= 0.01 * n
"""

BRONZE_FETCH_HISTORY_SQL = f"""
SELECT DISTINCT source, request_key, processing_date, fetched_at,
       strftime(timezone('Europe/Warsaw', fetched_at), '%Y%m%d_%H%M%S') AS fetch_label, payload
FROM ({PAYLOADS_SQL})
"""

FLATTEN_TICKER_DIRECTORY_SQL = """
SELECT snapshot_date,
       data[list_position(fields, 'cik')] AS cik,
       data[list_position(fields, 'name')] AS name,
       data[list_position(fields, 'ticker')] AS ticker,
       data[list_position(fields, 'exchange')] AS exchange
FROM ticker_directory
"""

INGEST_TICKER_DIRECTORY_SQL = f"""
WITH lines AS ({FLATTEN_TICKER_DIRECTORY_SQL})
SELECT snapshot_date,
       CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END AS cik,
       name, ticker, exchange
FROM lines
WHERE (CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END)
      IN (SELECT cik FROM watchlist)
"""

WATCHLIST_SYMBOLS_SQL = f"""
SELECT DISTINCT snapshot_date, ticker FROM ({INGEST_TICKER_DIRECTORY_SQL})
WHERE ticker IS NOT NULL
"""

NON_NULL_COUNTS_SQL = f"""
SELECT snapshot_date, count(*) AS rows, count(cik) AS cik, count(name) AS name,
       count(ticker) AS ticker, count(exchange) AS exchange
FROM ({INGEST_TICKER_DIRECTORY_SQL}) GROUP BY snapshot_date
"""

TICKERS_PER_COMPANY_RANKED_SQL = f"""
WITH c AS (
    SELECT snapshot_date, name, count(DISTINCT ticker) AS tickers
    FROM ({FLATTEN_TICKER_DIRECTORY_SQL}) WHERE name IS NOT NULL
    GROUP BY snapshot_date, name)
SELECT snapshot_date, name, tickers,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY tickers DESC, name) AS position
FROM c
"""

FIRST_WATCHLIST_COMPANIES_SQL = """
SELECT cik, min(added_on) AS added_on FROM watchlist WHERE cik IS NOT NULL
GROUP BY cik ORDER BY cik LIMIT 50
"""

DIRECTORY_CHANGES_SQL = f"""
WITH lines AS (
    SELECT snapshot_date,
           CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END AS cik,
           name, ticker, exchange
    FROM ({FLATTEN_TICKER_DIRECTORY_SQL}) WHERE cik IS NOT NULL AND ticker IS NOT NULL),
l AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, cik, ticker
                               ORDER BY name DESC NULLS LAST, exchange DESC NULLS LAST) = 1),
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT snapshot_date FROM ticker_directory)),
cur AS (SELECT l.* FROM l JOIN days USING (snapshot_date) WHERE days.prev_date IS NOT NULL),
old AS (SELECT days.snapshot_date, l.cik, l.ticker, l.name AS old_name,
               l.exchange AS old_exchange
        FROM l JOIN days ON l.snapshot_date = days.prev_date),
j AS (
    SELECT coalesce(c.snapshot_date, o.snapshot_date) AS snapshot_date,
           coalesce(c.cik, o.cik) AS cik, coalesce(c.ticker, o.ticker) AS ticker,
           c.name, c.exchange, o.old_name, o.old_exchange,
           c.cik IS NOT NULL AS has_new, o.cik IS NOT NULL AS has_old
    FROM cur c FULL JOIN old o
      ON c.snapshot_date = o.snapshot_date AND c.cik = o.cik AND c.ticker = o.ticker)
SELECT snapshot_date, 'added' AS change, cik, ticker, NULL::VARCHAR AS old_value,
       NULL::VARCHAR AS new_value FROM j WHERE has_new AND NOT has_old
UNION ALL
SELECT snapshot_date, 'removed', cik, ticker, NULL, NULL FROM j WHERE has_old AND NOT has_new
UNION ALL
SELECT snapshot_date, 'exchange_changed', cik, ticker, old_exchange, exchange FROM j
WHERE has_new AND has_old AND exchange IS DISTINCT FROM old_exchange
UNION ALL
SELECT snapshot_date, 'name_changed', cik, ticker, old_name, name FROM j
WHERE has_new AND has_old AND name IS DISTINCT FROM old_name
"""

STAGE_TICKER_SNAPSHOT_SQL = f"""
SELECT snapshot_date AS processing_date,
       CASE WHEN regexp_full_match(cik, '[0-9]+') THEN TRY_CAST(cik AS BIGINT) END AS cik,
       ticker, exchange
FROM ({INGEST_TICKER_DIRECTORY_SQL})
"""

INGEST_ALL_SOURCES_SQL = f"""
SELECT source, processing_date,
       count(*) FILTER (WHERE destination = 'bronze') AS landed,
       count(*) FILTER (WHERE destination = 'dlq') AS rejected
FROM ({INGEST_OUTCOMES_SQL}) GROUP BY source, processing_date
UNION ALL
SELECT 'company_tickers', d.snapshot_date, count(s.snapshot_date), CAST(0 AS BIGINT)
FROM (SELECT DISTINCT snapshot_date FROM ticker_directory) d
LEFT JOIN ({INGEST_TICKER_DIRECTORY_SQL}) s ON s.snapshot_date = d.snapshot_date
GROUP BY d.snapshot_date
"""

MISSING_SOURCES_REPORT_SQL = f"""
WITH o AS ({INGEST_OUTCOMES_SQL}),
dates AS (SELECT DISTINCT processing_date FROM o),
watched AS (SELECT DISTINCT cik AS request_key FROM watchlist WHERE cik IS NOT NULL),
symbols AS (SELECT DISTINCT snapshot_date AS processing_date, ticker AS request_key
            FROM ({INGEST_TICKER_DIRECTORY_SQL}) WHERE ticker IS NOT NULL),
expected AS (
    SELECT dates.processing_date, s.source, watched.request_key
    FROM dates JOIN watched ON true
    JOIN (VALUES ('company_forms'), ('company_facts')) s(source) ON true
    UNION ALL
    SELECT symbols.processing_date, 'alpha_vantage', symbols.request_key
    FROM symbols JOIN dates USING (processing_date)),
status AS (
    SELECT processing_date, source, request_key, bool_or(destination = 'bronze') AS landed,
           bool_or(destination = 'dlq') AS rejected
    FROM o GROUP BY processing_date, source, request_key)
SELECT e.processing_date, e.source, e.request_key,
       CASE WHEN status.rejected THEN 'rejected' ELSE 'not_fetched' END AS status
FROM expected e LEFT JOIN status USING (processing_date, source, request_key)
WHERE NOT coalesce(status.landed, false)
"""

