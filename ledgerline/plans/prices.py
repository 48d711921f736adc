"""Price jobs: consolidated daily bars and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import strict_date
from ledgerline.operators import bars as B
from ledgerline.operators.flatten import price_series, price_symbol
from ledgerline.operators.gate import PRICE_GATE, NullGate
from ledgerline.plans.silver import source_silver_rows
from ledgerline.sources.payloads import VALID_BODIES_SQL, valid_bodies
from ledgerline.sources.storage import Warehouse, materialize
from ledgerline.sources.tables import SourceTables


def valid_price_bars(tables: SourceTables) -> DataFrame:
    return NullGate.valid(source_silver_rows(tables, "alpha_vantage"))


def consolidated_bars(tables: SourceTables) -> DataFrame:
    return B.consolidate_bars(valid_price_bars(tables))


def daily_bars(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One current bar per symbol and trading day across every batch, later
    batches replacing earlier ones.  The consolidated table is stored
    partitioned by trading day and only days whose bars changed are
    rewritten."""
    bars = consolidated_bars(SourceTables(spark, tables_dir))
    return store_consolidated(Warehouse.for_tables(spark, tables_dir, root), bars)


def store_consolidated(wh: Warehouse, bars: DataFrame) -> DataFrame:
    """Merge consolidated bars into the stored table, rewriting only the
    trading-day partitions holding a changed or new bar; returns the stored
    table."""
    parts = ("gold", "daily_bars")
    cols = list(B.BAR_COLUMNS)
    stored = wh.read_dated(parts, date_col="date")
    if stored is None:
        merged = bars.select(*cols)
    else:
        stored = stored.select(*cols)
        # A batch older than the one that supplied a stored bar never changes it.
        batch = bars.select("symbol", "date", F.col("processing_date").alias("_batch"))
        newer = stored.join(batch, ["symbol", "date"]).where("processing_date > _batch").select("symbol", "date")
        bars = bars.join(newer, ["symbol", "date"], "left_anti").select(*cols)
        changed_days = bars.select(*cols).exceptAll(stored).select("date").distinct()
        keep = stored.join(changed_days, "date", "left_semi").join(
            bars.select("symbol", "date"), ["symbol", "date"], "left_anti")
        merged = bars.join(changed_days, "date", "left_semi").select(*cols).unionByName(
            keep.select(*cols))
        # The rewrite reads the table it replaces: cut the lineage first.
        merged = materialize(merged)
    wh.write_dated(merged, parts, date_col="date")
    return wh.read_dated(parts, date_col="date").select(*cols)


def daily_bars_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidated_bars(SourceTables(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return of each symbol's bar over its previous bar."""
    return B.daily_returns(daily_bars_view(spark, tables_dir))


def moving_average_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 20-bar mean close per symbol."""
    return B.moving_average(daily_bars_view(spark, tables_dir), 20)


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days inside a symbol's span on which it has no bar."""
    return B.price_gaps(daily_bars_view(spark, tables_dir))


def price_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated bars whose values contradict each other."""
    return B.quality_flags(daily_bars_view(spark, tables_dir))


def weekly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bars per symbol from the consolidated daily bars."""
    return B.weekly_bars(daily_bars_view(spark, tables_dir))


def approx_close_quantiles(spark: SparkSession, tables_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Median and 95th-percentile close per symbol with Spark's mergeable
    quantile sketch (relative rank error 1/accuracy) and the exact count."""
    bars = daily_bars_view(spark, tables_dir)
    q = F.percentile_approx("close", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return bars.groupBy("symbol").agg(F.count("*").alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].alias("median_close"), F.col("q")[1].alias("p95_close"))


# ------------------------------------------------------------ batch grids

def _valid_price_bodies(tables: SourceTables) -> DataFrame:
    return valid_bodies(tables.payloads("alpha_vantage"), "alpha_vantage")


def _payload_series(tables: SourceTables) -> DataFrame:
    """Per valid price payload: its symbol and its series keys, computed
    once for the grid reports that read them in several branches."""
    bodies = _valid_price_bodies(tables)
    return materialize(bodies.select(
        "processing_date", "request_key", price_symbol(F.col("v")).alias("symbol"),
        F.map_keys(price_series(F.col("v"))).alias("keys")))


def price_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, every symbol of a valid payload against every real bar
    date found in that batch."""
    series = _payload_series(SourceTables(spark, tables_dir))
    symbols = series.select("processing_date", "symbol").where(
        F.col("symbol").isNotNull()).distinct()
    dates = series.select("processing_date", F.explode("keys").alias("k")).select(
        "processing_date", strict_date("k").alias("date")).where(F.col("date").isNotNull()).distinct()
    return symbols.join(dates, "processing_date").select("processing_date", "symbol", "date")


def dense_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver price rows plus, per batch, an all-null rejected bar for every
    symbol lacking a date key that another payload of the batch has."""
    tables = SourceTables(spark, tables_dir)
    series = _payload_series(tables)
    present = series.select("processing_date", "symbol", F.explode("keys").alias("date_key")).distinct()
    symbols = series.select("processing_date", "symbol").distinct()
    keys = present.select("processing_date", "date_key").distinct()
    grid = symbols.join(keys, "processing_date")
    # Spark can't estimate how many keys come out of a payload, and would take
    # those of every symbol for few enough to copy to each executor.
    present = present.hint("merge")
    missing = grid.join(present, [grid.processing_date == present.processing_date,
                                  grid.symbol.eqNullSafe(present.symbol),
                                  grid.date_key == present.date_key], "left_anti")
    filler = missing.select(
        "processing_date", "symbol", strict_date("date_key").alias("date"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("open", "double"), ("high", "double"),
                                                     ("low", "double"), ("close", "double"),
                                                     ("volume", "bigint"))])
    silver = source_silver_rows(tables, "alpha_vantage")
    return silver.unionByName(PRICE_GATE.tag(filler))


def price_bar_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar keyed by each valid payload's own processing date, as text; a bar
    that is not an object has no fields, so they are null."""
    bodies = _valid_price_bodies(SourceTables(spark, tables_dir))
    day = F.date_format("processing_date", "yyyy-MM-dd")
    bar = F.try_element_at(price_series(F.col("v")), day)
    listed = F.map_contains_key(F.col("v").getField("Time Series (Daily)"), day)
    picked = bodies.where(listed).select("processing_date", "request_key",
                           price_symbol(F.col("v")).alias("symbol"), bar.alias("bar"))
    names = {"1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close",
             "5. volume": "volume"}
    return picked.select(
        "processing_date", "request_key", "symbol",
        *[F.col("bar").getField(k).alias(v) for k, v in names.items()])


# ------------------------------------------------------------ reference SQL
# A DuckDB statement over the input tables registered under their names; the
# tests compare the query with it.

def _price_bar_on_date_sql() -> str:
    return f"""
WITH v AS (SELECT * FROM ({VALID_BODIES_SQL}) WHERE source = 'alpha_vantage'),
b AS (
    SELECT processing_date, request_key,
           json_extract_string(payload, '$."Meta Data"."2. Symbol"') AS symbol,
           json_extract(payload, '$."Time Series (Daily)"."' || strftime(processing_date, '%Y-%m-%d')
                                 || '"') AS bar
    FROM v)
SELECT processing_date, request_key, symbol,
       json_extract_string(bar, '$."1. open"') AS open,
       json_extract_string(bar, '$."2. high"') AS high,
       json_extract_string(bar, '$."3. low"') AS low,
       json_extract_string(bar, '$."4. close"') AS close,
       json_extract_string(bar, '$."5. volume"') AS volume
FROM b WHERE bar IS NOT NULL
"""


PRICE_BAR_ON_DATE_SQL = _price_bar_on_date_sql()
