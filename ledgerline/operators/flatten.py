"""Payload flatteners: parsed responses -> typed rows.

Inputs carry the parsed body in a struct column ``v`` (see
``ledgerline.sources.payloads``).  Objects keyed by data (dates of a price
series, concepts, units) are read as maps, so the plan has a fixed size no
matter how many distinct keys the data holds, and explodes run inside the
scan stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import strict_date, to_double, to_long
from ledgerline.sources.payloads import ALL_FORM_ARRAYS, last_of_each_key

def member_text(v: Column, member: str) -> Column:
    """A member of a parsed object as text."""
    return F.try_variant_get(v.getField(member), "$", "string")


# ---------------------------------------------------------------- tickers

TICKER_FIELDS = ("cik", "name", "ticker", "exchange")


def named_field(fields: str | Column, data: str | Column, name: str) -> Column:
    """The element of a positional line at the position of ``name`` in its
    own header; null when the name or the element is absent."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    data = F.col(data) if isinstance(data, str) else data
    return F.get(data, F.array_position(fields, F.lit(name)).cast("int") - 1)


def flatten_ticker_lines(directory: DataFrame) -> DataFrame:
    """One row per directory line: snapshot_date, cik (as given), name,
    ticker, exchange."""
    return directory.select(
        "snapshot_date", *[named_field("fields", "data", n).alias(n) for n in TICKER_FIELDS])


# ----------------------------------------------------------------- prices

BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
BAR_TYPE = "struct<" + ", ".join(f"`{f}`: string" for f in BAR_FIELDS) + ">"


def price_symbol(v: Column) -> Column:
    return member_text(v.getField("Meta Data"), "2. Symbol")


def price_series(v: Column) -> Column:
    """The daily series as a map of date text -> bar of five text fields."""
    return F.transform_values(last_of_each_key(v.getField("Time Series (Daily)")),
                              lambda _, bar: F.try_variant_get(bar, "$", BAR_TYPE))


def price_bar_texts(bodies: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per payload and series key: processing_date, request_key,
    the ``carry`` columns, symbol, date_key and the five fields as text."""
    exploded = bodies.select(
        "processing_date", "request_key", *carry, price_symbol(F.col("v")).alias("symbol"),
        F.explode(price_series(F.col("v"))).alias("date_key", "bar"))
    return exploded.select(
        "processing_date", "request_key", *carry, "symbol", "date_key",
        *[F.col("bar").getField(f).alias(f) for f in BAR_FIELDS])


def typed_bars(bar_texts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Casts bar texts: date must be a real yyyy-MM-dd key, prices doubles and
    volume a whole number; text that doesn't parse is null."""
    return bar_texts.select(
        "processing_date", *carry, "symbol",
        strict_date("date_key").alias("date"),
        to_double(F.col("`1. open`")).alias("open"),
        to_double(F.col("`2. high`")).alias("high"),
        to_double(F.col("`3. low`")).alias("low"),
        to_double(F.col("`4. close`")).alias("close"),
        to_long(F.col("`5. volume`")).alias("volume"),
    )


def flatten_prices(bodies: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed bar per payload and day (before validation)."""
    return typed_bars(price_bar_texts(bodies, carry), carry)


# ------------------------------------------------------------------ forms

# Arrays of filings.recent read by the silver filing table, in output order.
FORM_ARRAYS = ("accessionNumber", "filingDate", "reportDate", "form", "primaryDocument",
               "isXBRL", "isInlineXBRL")
# Arrays holding whole numbers; the rest hold text.
WHOLE_NUMBER_ARRAYS = ("size", "isXBRL", "isInlineXBRL")

def flatten_recent_filings(bodies: DataFrame, names: tuple[str, ...] = FORM_ARRAYS,
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """Zips the parallel arrays of filings.recent by position: one row per
    payload and position up to the longest array.  A short array gives null
    past its end and a missing array counts as empty; payloads without
    filings.recent give no rows.  Whole-number arrays become longs (null for
    anything that isn't a whole number); the rest stay text as given."""
    recent = F.col("v.filings.recent")
    arrays = [
        F.coalesce(F.col("recent").getField(n), F.array().cast("array<string>")).alias(n)
        for n in names
    ]
    zipped = bodies.select("processing_date", "request_key", *carry,
                           member_text(F.col("v"), "cik").alias("cik"),
                           recent.alias("recent")).where(F.col("recent").isNotNull())
    rows = zipped.select("processing_date", "request_key", *carry, "cik",
                         F.inline(F.arrays_zip(*arrays)))
    out = []
    for n in names:
        c = F.col(f"`{n}`")
        out.append((c.try_cast("bigint") if n in WHOLE_NUMBER_ARRAYS else c).alias(n))
    return rows.select("processing_date", "request_key", *carry, "cik", *out)


def company_profile(bodies: DataFrame) -> DataFrame:
    """Root members of a submissions payload as text, plus its first ticker
    and first exchange (null for an empty or absent array)."""
    v = F.col("v")

    def text(member: str) -> Column:
        return member_text(v, member).alias(member)

    tickers = F.try_variant_get(v.getField("tickers"), "$", "array<string>")
    exchanges = F.try_variant_get(v.getField("exchanges"), "$", "array<string>")
    return bodies.select(
        "processing_date", "request_key", text("cik"), text("name"), text("sic"),
        text("sicDescription"), text("fiscalYearEnd"),
        F.get(tickers, 0).alias("ticker"), F.get(exchanges, 0).alias("exchange"))


# ------------------------------------------------------------------ facts

NUMERIC_VARIANT = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
FACT_DECIMAL = "decimal(38,9)"


def exact_decimal(val: Column) -> Column:
    """A JSON number as decimal(38,9); null for strings, booleans, objects
    and numbers beyond 29 integer digits."""
    return F.when(F.schema_of_variant(val).rlike(NUMERIC_VARIANT),
                  F.try_variant_get(val, "$", FACT_DECIMAL))


def fact_root(v: Column) -> list[Column]:
    """cik (a whole JSON number or digit text, as long) and entityName."""
    cik_text = member_text(v, "cik")
    cik = F.when(cik_text.rlike("^[0-9]+$"), cik_text.try_cast("bigint"))
    return [cik.alias("cik"), member_text(v, "entityName").alias("entityName")]


def concept_names(v: Column, taxonomy: str = "us-gaap") -> Column:
    return F.map_keys(taxonomy_concepts(v, taxonomy))


def taxonomy_concepts(v: Column, taxonomy: str = "us-gaap") -> Column:
    """Concept name -> label and observations by unit, for one of TAXONOMIES."""
    return last_of_each_key(v.getField("facts").getField(taxonomy))


def fact_observations(bodies: DataFrame, taxonomy: str = "us-gaap",
                      keep_label: bool = False) -> DataFrame:
    """One row per observation of facts.<taxonomy>.<concept>.units.<unit>:
    processing_date, cik, entityName, fact_name, [label,] unit_name and the
    observation fields.  Companies without the taxonomy and concepts
    without observations give no rows; repeated observations stay."""
    concepts = bodies.select("processing_date", *fact_root(F.col("v")),
                             F.explode(taxonomy_concepts(F.col("v"), taxonomy))
                             .alias("fact_name", "concept"))
    units = concepts.select(
        "processing_date", "cik", "entityName", "fact_name",
        F.col("concept.label").alias("label"),
        F.explode(last_of_each_key(F.col("concept.units"))).alias("unit_name", "obs"))
    obs = units.select("processing_date", "cik", "entityName", "fact_name", "label", "unit_name",
                       F.inline("obs"))
    label = [F.col("label")] if keep_label else []
    return obs.select(
        "processing_date", "cik", "entityName", "fact_name", *label, "unit_name",
        "start", "end", exact_decimal(F.col("val")).alias("val"), "accn", "fy", "fp", "form",
        "filed", "frame")


def concept_unit_values(v: Column, concept: str, unit: str, taxonomy: str = "us-gaap") -> Column:
    """The array of observations of one concept and unit (null when either
    level is absent)."""
    units = F.try_element_at(taxonomy_concepts(v, taxonomy), F.lit(concept)).getField("units")
    return F.try_element_at(last_of_each_key(units), F.lit(unit))


def concept_label(v: Column, concept: str, taxonomy: str = "us-gaap") -> Column:
    return F.try_element_at(taxonomy_concepts(v, taxonomy), F.lit(concept)).getField("label")
