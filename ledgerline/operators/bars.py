"""Daily price bars: consolidation across batches and per-symbol analytics.

A symbol has at most one consolidated bar per trading day, so per-symbol
windows hold a bounded number of rows (the trading days of the span) however
often a symbol was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("symbol", "date", *BAR_VALUES, "processing_date")


def consolidate_bars(valid_bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the one from the latest processing date,
    ties broken by the greatest (close, open, high, low, volume).  A max over
    a struct is decomposable, so map tasks pre-reduce before the shuffle."""
    best = F.max(F.struct("processing_date", "close", "open", "high", "low", "volume")).alias("b")
    return valid_bars.groupBy("symbol", "date").agg(best).select(
        "symbol", "date", *[F.col(f"b.{c}").alias(c) for c in BAR_VALUES],
        F.col("b.processing_date").alias("processing_date"))


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def daily_returns(bars: DataFrame) -> DataFrame:
    prev = F.lag("close").over(_by_symbol())
    return bars.select("symbol", "date", "close", prev.alias("prev_close")).select(
        "*", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
        .alias("daily_return"))


def moving_average(bars: DataFrame, n: int = 20) -> DataFrame:
    w = _by_symbol().rowsBetween(-(n - 1), Window.currentRow)
    return bars.select("symbol", "date", "close", F.avg("close").over(w).alias(f"ma{n}"),
                       F.count("close").over(w).alias("rows_in_window"))


def price_gaps(bars: DataFrame) -> DataFrame:
    """Trading days (a date with a bar of any symbol) strictly inside a
    symbol's first..last span on which it has no bar.  Each symbol's span is
    expanded into calendar days, kept where the market traded (an equi
    semi join) and removed where the symbol has a bar (an anti join)."""
    trading = bars.select(F.col("date").alias("missing_date")).distinct()
    spans = bars.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    inside = spans.where(F.datediff("last", "first") > 1).select(
        "symbol", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1)))
        .alias("missing_date"))
    have = bars.select("symbol", F.col("date").alias("missing_date"))
    return (inside.join(trading, "missing_date", "left_semi")
            .join(have, ["symbol", "missing_date"], "left_anti")
            .select("symbol", "missing_date"))


def quality_flags(bars: DataFrame) -> DataFrame:
    """The first broken rule of each inconsistent bar."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    non_positive = F.lit(False)
    for p in prices:
        non_positive = non_positive | (p <= 0) | F.isnan(p)
    o, h, lo, c = prices
    rules = [
        (non_positive, "non_positive_price"),
        (h < lo, "high_below_low"),
        ((o < lo) | (o > h), "open_out_of_range"),
        ((c < lo) | (c > h), "close_out_of_range"),
        (F.col("volume") < 0, "negative_volume"),
    ]
    flag = F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in rules])
    return bars.select("symbol", "date", flag.alias("flag")).where(F.col("flag").isNotNull())


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Monday-to-Sunday bars per symbol and week."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    return bars.groupBy("symbol", week.alias("week_start")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"), F.count("*").alias("bars"))


def close_as_of(events: DataFrame, bars: DataFrame) -> DataFrame:
    """For each distinct (symbol, t) of ``events``: the date and close of the
    symbol's last bar on or before t (null when there is none).

    Events and bars are unioned and sorted per symbol; a running "last bar
    seen" carries each bar forward to the events after it.  The events are
    made distinct first, so a window group holds one symbol's bars and
    distinct event days, however many rows share a day."""
    marks = bars.select("symbol", F.col("date").alias("t"), F.lit(0).alias("kind"),
                        F.struct("date", "close").alias("bar"))
    asks = events.select("symbol", "t").distinct().select(
        "symbol", "t", F.lit(1).alias("kind"),
        F.lit(None).cast("struct<date: date, close: double>").alias("bar"))
    # Bars sort before events of the same day, so a bar on day t counts.
    seen = (Window.partitionBy("symbol").orderBy("t", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = marks.unionByName(asks).select(
        "symbol", "t", "kind", F.last("bar", ignorenulls=True).over(seen).alias("asof"))
    return carried.where(F.col("kind") == 1).select(
        "symbol", "t", F.col("asof.date").alias("bar_date"), F.col("asof.close").alias("close"))
