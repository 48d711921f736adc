"""Payload selection and structural checks.

A payload row is one fetched API response: ``request_key``,
``processing_date``, ``fetched_at`` and the response body as text.  The body is
parsed once into a struct of the members that this library reads, so that a
body, and any concept or array in it, may be as long as a text can be.  Whether
a body is valid is decided by a pass of its own, never by how well its members
could be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import PAYLOAD_SOURCES

INVALID_STRUCTURE = "INVALID_JSON_STRUCTURE"

PAYLOAD_COLUMNS = ["request_key", "processing_date", "fetched_at", "payload"]

# Every parallel array of filings.recent, in output order.
ALL_FORM_ARRAYS = ("accessionNumber", "filingDate", "reportDate", "acceptanceDateTime", "act",
                   "form", "fileNumber", "items", "size", "isXBRL", "isInlineXBRL",
                   "primaryDocument", "primaryDocDescription")
# The taxonomies of reported facts.
TAXONOMIES = ("us-gaap", "dei", "ifrs-full", "srt", "invest")


# The observations of a concept in one unit, and a concept.
OBS_TYPE = ("array<struct<start: string, `end`: string, val: variant, accn: string, fy: int, "
            "fp: string, form: string, filed: string, frame: string>>")
CONCEPT_TYPE = f"struct<label: string, units: map<string, {OBS_TYPE}>>"


def _members(names: tuple[str, ...], kind: str) -> str:
    return ", ".join(f"`{n}`: {kind}" for n in names)


def _facts_type(concept: str) -> str:
    return ("cik: variant, entityName: variant, "
            f"facts: struct<{_members(TAXONOMIES, f'map<string, {concept}>')}>")


# Payload source name -> the members that are read.
BODY_TYPES = {
    "company_forms": "struct<" + _members(
        ("cik", "name", "sic", "sicDescription", "fiscalYearEnd", "tickers", "exchanges"), "variant")
    + f", filings: struct<recent: struct<{_members(ALL_FORM_ARRAYS, 'array<string>')}>>>",
    "company_facts": f"struct<{_facts_type(CONCEPT_TYPE)}, _corrupt_record: string>",
    "alpha_vantage": "struct<`Meta Data`: struct<`2. Symbol`: variant>, "
    "`Time Series (Daily)`: map<string, variant>>",
}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _shape(source: str) -> Column:
    """Reads no member's content; a required member of another type counts as damage."""
    members = _members(PAYLOAD_SOURCES[source][1], "struct<`_`: string>")
    return F.from_json("payload", f"struct<_corrupt_record: string, {members}>", STRICT_JSON).alias("shape")


def _has_shape(source: str) -> Column:
    found = F.col("shape._corrupt_record").isNull()
    for member in PAYLOAD_SOURCES[source][1]:
        found = found & F.col("shape").getField(member).isNotNull()
    return F.coalesce(found, F.lit(False))


def parsed_bodies(payloads: DataFrame, source: str, checked: bool = False) -> DataFrame:
    """The payload columns with the parsed body ``v`` and ``has_shape``: the
    text is JSON and each required member of its source is an object.  Bodies that
    were ``checked`` before, such as bronze, have it and are not checked again.

    Of a repeated object key the last value counts, as in most JSON readers.
    Sets ``spark.sql.variant.allowDuplicateKeys`` in the session, which that
    needs.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parsed body comes out of a one-row generator: the optimizer cannot
    # copy a generator's output into later filters and projections, so each
    # body is parsed exactly once however often ``v`` is used downstream.
    parsed = payloads.select(*PAYLOAD_COLUMNS, F.inline(F.array(F.struct(
        F.from_json("payload", BODY_TYPES[source], STRICT_JSON).alias("v"), *([] if checked else [_shape(source)])))))
    has_shape = F.lit(True) if checked else _has_shape(source)
    if source != "company_facts":
        return parsed.select(*PAYLOAD_COLUMNS, "v", has_shape.alias("has_shape"))
    body = F.when(has_shape & F.col("v._corrupt_record").isNotNull(), _damaged_facts(F.col("payload"))).otherwise(
        F.struct("v.cik", "v.entityName", "v.facts"))
    return parsed.select(*PAYLOAD_COLUMNS, F.inline(F.array(F.struct(
        body.alias("v"), has_shape.alias("has_shape")))))


def _damaged_facts(payload: Column) -> Column:
    """Company facts with a value of a wrong type somewhere, which would null
    all that stands beside it.  Read through one variant for each concept, it
    nulls only itself; such a concept is bound by the size of a variant."""
    def concepts(facts: Column, taxonomy: str) -> Column:
        return F.transform_values(facts.getField(taxonomy),
                                  lambda _, c: F.try_variant_get(c, "$", CONCEPT_TYPE)).alias(taxonomy)

    # The one-element array binds the parsed body, so it is parsed once.
    body = F.array(F.from_json(payload, f"struct<{_facts_type('variant')}>", STRICT_JSON))
    return F.get(F.transform(body, lambda v: F.struct(
        v.getField("cik").alias("cik"), v.getField("entityName").alias("entityName"),
        F.struct(*[concepts(v.getField("facts"), t) for t in TAXONOMIES]).alias("facts"))), 0)


def last_of_each_key(entries: Column) -> Column:
    """A parsed map in which a repeated key keeps its last value only."""
    keys, values = F.reverse(F.map_keys(entries)), F.reverse(F.map_values(entries))
    distinct = F.array_distinct(keys)
    last = F.transform(distinct, lambda k: F.get(values, F.array_position(keys, k).cast("int") - 1))
    return F.when(F.size(distinct) < F.size(keys), F.map_from_arrays(distinct, last)).otherwise(entries)


def ends_as_object(payload: Column) -> Column:
    """The text closes its root object: nothing but JSON whitespace follows
    the final brace.  The parser stops after the root value, so trailing junk
    is caught here; trimming from the right reads only the tail."""
    return F.rtrim(payload, F.lit(" \t\r\n")).endswith("}")


def shape_checked(payloads: DataFrame, source: str, bodies: bool = True) -> DataFrame:
    """Adds ``source``, the parsed body ``v``, ``is_valid`` and
    ``reason_error`` to every payload row (no row is dropped).  Without ``bodies``
    there is no ``v``, and no member is read."""
    ok = F.col("has_shape") & ends_as_object(F.col("payload"))
    if bodies:
        checked = parsed_bodies(payloads, source)
    else:
        checked = payloads.select(*PAYLOAD_COLUMNS, F.inline(F.array(F.struct(_shape(source))))).select(
            *PAYLOAD_COLUMNS, _has_shape(source).alias("has_shape"))
    return checked.select(
        F.lit(source).alias("source"),
        *PAYLOAD_COLUMNS,
        *(["v"] if bodies else []),
        ok.alias("is_valid"),
        F.when(~ok, F.lit(INVALID_STRUCTURE)).alias("reason_error"),
    )


def latest_fetch(payloads: DataFrame) -> DataFrame:
    """One fetch per (processing_date, request_key): the greatest fetched_at,
    ties broken by the greatest payload text, so exact copies count once.

    A max over a (fetched_at, payload) struct is decomposable: every map task
    keeps only its best fetch per key before the shuffle, so a key polled all
    day (a third of the rows, say) shuffles one row per map task rather than
    every poll, and no task has to hold a hot key's fetches.
    """
    best = F.max(F.struct("fetched_at", "payload")).alias("best")
    return (
        payloads.groupBy("processing_date", "request_key")
        .agg(best)
        .select("request_key", "processing_date", "best.fetched_at", "best.payload")
    )


def tagged_fetches(payloads: DataFrame, source: str) -> DataFrame:
    """The latest fetch of every key and date, shape-checked and routed:
    ``destination`` is 'bronze' for valid bodies and 'dlq' for the rest."""
    checked = shape_checked(latest_fetch(payloads), source, bodies=False)
    return checked.withColumn(
        "destination", F.when(F.col("is_valid"), F.lit("bronze")).otherwise(F.lit("dlq")))


def valid_bodies(payloads: DataFrame, source: str) -> DataFrame:
    """The valid bronze batch of every date: chosen fetches that pass the
    shape check, with their parsed body ``v``."""
    return shape_checked(latest_fetch(payloads), source).where("is_valid").select(
        *PAYLOAD_COLUMNS, "v")


def union_payloads(*frames: DataFrame) -> DataFrame:
    """Combine payload batches (for example per-company responses) into one
    batch by column name."""
    out = frames[0].select(*PAYLOAD_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*PAYLOAD_COLUMNS))
    return out


# ------------------------------------------------------------ reference SQL
# DuckDB statements of the payload selection above, over the payload tables
# registered under their names; the report statements build on them.

PAYLOADS_SQL = """
    SELECT 'company_forms' AS source, request_key, processing_date, fetched_at, payload
    FROM submission_payloads
    UNION ALL SELECT 'company_facts', request_key, processing_date, fetched_at, payload
    FROM fact_payloads
    UNION ALL SELECT 'alpha_vantage', request_key, processing_date, fetched_at, payload
    FROM price_payloads
"""

STRUCTURE_OK_SQL = """
    coalesce(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
        CASE source
            WHEN 'company_forms' THEN json_type(payload, '$.filings') = 'OBJECT'
            WHEN 'company_facts' THEN json_type(payload, '$.facts') = 'OBJECT'
            ELSE json_type(payload, '$."Meta Data"') = 'OBJECT'
                 AND json_type(payload, '$."Time Series (Daily)"') = 'OBJECT'
        END END, false)
"""

INGEST_OUTCOMES_SQL = f"""
WITH p AS ({PAYLOADS_SQL}),
latest AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY source, processing_date, request_key
                               ORDER BY fetched_at DESC, payload DESC) = 1),
c AS (SELECT *, {STRUCTURE_OK_SQL} AS ok FROM latest)
SELECT source, processing_date, request_key, fetched_at,
       CASE WHEN ok THEN 'bronze' ELSE 'dlq' END AS destination,
       CASE WHEN NOT ok THEN 'INVALID_JSON_STRUCTURE' END AS reason_error
FROM c
"""

VALID_BODIES_SQL = f"""
WITH p AS ({PAYLOADS_SQL}),
latest AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY source, processing_date, request_key
                               ORDER BY fetched_at DESC, payload DESC) = 1)
SELECT * FROM latest WHERE {STRUCTURE_OK_SQL}
"""
