"""Type-2 slowly changing dimensions without MERGE.

A load applies one full snapshot to a dimension state:

- a snapshot key with a null part, or with several different attribute sets,
  is rejected and its versions stay as they are;
- a key with no open version gets one; a key whose open version equals the
  snapshot is left alone; otherwise its open versions are closed and a new
  one is opened;
- open versions of keys absent from the snapshot are closed, unless the caller
  wants to keep what the snapshot is merely missing.

The snapshot is first reduced to one row per key (a partial aggregate, so a
key repeated in a third of the rows costs one row per map task).  Then the
reduced snapshot and the open versions are unioned and a window partitioned
by key decides every row's fate: one shuffle of the open versions, and each
window group holds one key's handful of rows.  Closed history is never
shuffled; it is passed through unchanged.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import OPEN_END
from ledgerline.operators.ranking import number_within


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    id_col: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    has_created_at: bool
    cluster_by: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        created = ("created_at",) if self.has_created_at else ()
        return (self.id_col, *created, *self.keys, *self.tracked,
                "valid_from_date", "valid_to_date", "is_current")


COMPANY = DimensionSpec("company", "dwh_id_company", ("cik",), ("company_name",), True)
TICKER = DimensionSpec("ticker", "dwh_id_ticker", ("cik", "ticker"), ("exchange",), True)
FILING = DimensionSpec("filing", "dwh_id_filing", ("cik", "accession_number"),
                       ("form_type", "primary_document", "is_xbrl", "is_inlinexbrl", "is_amendment"),
                       False, cluster_by="cik")

DIMENSIONS = {d.name: d for d in (COMPANY, TICKER, FILING)}

COLUMN_TYPES = {"dwh_id_company": "bigint", "dwh_id_ticker": "bigint", "dwh_id_filing": "bigint",
                "created_at": "timestamp", "cik": "bigint", "company_name": "string",
                "ticker": "string", "exchange": "string", "accession_number": "string",
                "form_type": "string", "primary_document": "string", "is_xbrl": "bigint",
                "is_inlinexbrl": "bigint", "is_amendment": "bigint", "valid_from_date": "date",
                "valid_to_date": "date", "is_current": "boolean"}


def dimension_schema(spec: DimensionSpec) -> str:
    return ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in spec.columns)


def empty_dimension(spark, spec: DimensionSpec) -> DataFrame:
    """A new, empty dimension state with the declared column types."""
    return spark.createDataFrame([], dimension_schema(spec))

NULL_KEY = "NULL_KEY"
CONFLICTING = "CONFLICTING_ATTRIBUTES"


def _attrs(spec: DimensionSpec, prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in spec.tracked])


def _null_safe_equal(a: Column, b: Column, fields: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & a.getField(f).eqNullSafe(b.getField(f))
    return cond


def reduce_snapshot(snapshot: DataFrame, spec: DimensionSpec, batch_col: str) -> DataFrame:
    """One row per (batch, key): the attributes (when they agree) and a
    ``reject_reason`` for null or conflicting keys."""
    keys = [batch_col, *spec.keys]
    reduced = snapshot.groupBy(*keys).agg(
        F.min(_attrs(spec)).alias("lo"), F.max(_attrs(spec)).alias("hi"))
    null_key = F.lit(False)
    for k in spec.keys:
        null_key = null_key | F.col(k).isNull()
    conflict = ~_null_safe_equal(F.col("lo"), F.col("hi"), spec.tracked)
    reason = F.when(null_key, F.lit(NULL_KEY)).when(conflict, F.lit(CONFLICTING))
    return reduced.select(*keys, F.col("lo").alias("attrs"), reason.alias("reject_reason"))


def decide(open_versions: DataFrame, reduced: DataFrame, spec: DimensionSpec,
           batch_col: str, close_missing: bool = True) -> DataFrame:
    """Annotate the union of open versions and reduced snapshot keys.

    Output columns: batch, keys, ``kind`` ('open' or 'snap'), ``attrs``,
    ``version`` (the open version's row, null for snapshot rows),
    ``reject_reason`` and ``action``: for open rows 'UPDATE' (closed because
    the attributes changed), 'DELETE' (closed because the key vanished) or
    null (kept); for snapshot rows 'INSERT' or null."""
    keys = [batch_col, *spec.keys]
    version_cols = [c for c in spec.columns]
    opens = open_versions.select(
        *keys, F.lit("open").alias("kind"), _attrs(spec).alias("attrs"),
        F.struct(*version_cols).alias("version"),
        F.lit(None).cast("string").alias("reject_reason"))
    snaps = reduced.select(
        *keys, F.lit("snap").alias("kind"), "attrs",
        F.lit(None).cast(opens.schema["version"].dataType).alias("version"), "reject_reason")
    rows = opens.unionByName(snaps)
    w = Window.partitionBy(*keys)
    is_snap = F.col("kind") == "snap"
    stage1 = rows.select(
        "*",
        F.max(F.when(is_snap, F.lit(True))).over(w).alias("in_snapshot"),
        F.max(F.when(is_snap, F.col("reject_reason"))).over(w).alias("key_rejected"),
        F.max(F.when(is_snap, F.col("attrs"))).over(w).alias("snap_attrs"))
    equal = (F.col("kind") == "open") & _null_safe_equal(F.col("attrs"), F.col("snap_attrs"),
                                                         spec.tracked)
    stage2 = stage1.select("*", F.max(F.when(equal, F.lit(True))).over(w).alias("any_equal"))
    in_snap = F.coalesce(F.col("in_snapshot"), F.lit(False))
    accepted = in_snap & F.col("key_rejected").isNull()
    unchanged = F.coalesce(F.col("any_equal"), F.lit(False))
    action = (
        F.when(F.col("kind") == "open",
               F.when(~in_snap, F.lit("DELETE" if close_missing else None))
               .when(accepted & ~unchanged, F.lit("UPDATE")))
        .otherwise(F.when(accepted & ~unchanged, F.lit("INSERT")))
    )
    return stage2.select(*keys, "kind", "attrs", "version", "reject_reason", action.alias("action"))


def dense_ids(df: DataFrame, order_cols: list[str], start: int, id_col: str,
              num_partitions: int | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... in ascending ``order_cols`` without
    a single-partition window (see ``ledgerline.operators.ranking``)."""
    return number_within(df, [], list(order_cols), id_col, start, num_partitions)


@dataclass
class LoadResult:
    """Outputs of one load.  ``state`` is the whole new state;
    ``open_after`` the open versions after the load and ``closed_now`` the
    versions this load closed, for layouts that keep closed history apart."""

    state: DataFrame
    inserted: DataFrame
    rejected: DataFrame
    changes: DataFrame
    decided: DataFrame
    open_after: DataFrame
    closed_now: DataFrame
    stats: dict

    def release(self) -> None:
        """Drop the cached decisions once the outputs are written."""
        self.decided.unpersist()

    def counts(self) -> dict[str, int]:
        """Versions inserted and closed, open versions before, rejected keys."""
        return self.stats


def decision_counts(decided: DataFrame) -> dict[str, int]:
    row = decided.agg(
        F.count_if((F.col("kind") == "snap") & (F.col("action") == "INSERT")).alias("inserted"),
        F.count_if((F.col("kind") == "open") & F.col("action").isNotNull()).alias("closed"),
        F.count_if(F.col("kind") == "open").alias("open_before"),
        F.count_if((F.col("kind") == "snap") & F.col("reject_reason").isNotNull())
        .alias("rejected"),
        F.count_if(F.col("kind") == "snap").alias("snapshot_keys")).collect()[0]
    return row.asDict()


def state_bounds(state: DataFrame, spec: DimensionSpec) -> tuple[int, _dt.date | None]:
    row = state.agg(F.max(spec.id_col).alias("m"), F.max("valid_from_date").alias("f")).collect()[0]
    return int(row["m"] or 0), row["f"]


def apply_snapshot(state: DataFrame, snapshot: DataFrame, spec: DimensionSpec,
                   as_of: _dt.date, clock: _dt.datetime,
                   bounds: tuple[int, _dt.date | None] | None = None,
                   check_empty: bool = True, close_missing: bool = True) -> LoadResult:
    """Apply one date's snapshot to the state; returns the whole new state,
    the inserted versions, the rejected keys and the change set.

    ``bounds`` (largest id, latest valid_from_date) may be passed when the
    caller already knows them, sparing a scan of the state.  Without
    ``close_missing``, keys absent from the snapshot keep their open versions."""
    max_id, latest_from = bounds if bounds is not None else state_bounds(state, spec)
    if latest_from is not None and as_of < latest_from:
        raise ValueError(f"as_of {as_of} is before the latest state date {latest_from}")
    batch = "_batch"
    snap = snapshot.select(F.lit(as_of).alias(batch), *spec.keys, *spec.tracked)
    reduced = reduce_snapshot(snap, spec, batch)
    opened = state.where(F.col("is_current")).select(F.lit(as_of).alias(batch), *spec.columns)
    decided = decide(opened, reduced, spec, batch, close_missing).persist()
    closed_history = state.where(~F.col("is_current")).select(*spec.columns)
    open_rows = decided.where(F.col("kind") == "open").select(F.col("version.*"), "action")
    closing = F.col("action").isNotNull()
    closed_now = open_rows.where(closing).select(*[
        (F.lit(as_of).alias(c) if c == "valid_to_date" else
         F.lit(False).alias(c) if c == "is_current" else F.col(c)) for c in spec.columns])
    kept_open = open_rows.where(~closing).select(*spec.columns)
    new_versions = decided.where(F.col("action") == "INSERT").select(
        *spec.keys, *[F.col("attrs").getField(c).alias(c) for c in spec.tracked])
    stats = decision_counts(decided)
    if check_empty and stats["snapshot_keys"] == 0:
        decided.unpersist()
        raise ValueError(f"empty {spec.name} snapshot for {as_of}")
    if stats["inserted"]:
        numbered = dense_ids(new_versions, list(spec.keys), max_id, spec.id_col)
    else:
        numbered = new_versions.select("*", F.lit(None).cast("bigint").alias(spec.id_col))
    fill = {
        "created_at": F.lit(clock).cast("timestamp"),
        "valid_from_date": F.lit(as_of),
        "valid_to_date": F.lit(OPEN_END),
        "is_current": F.lit(True),
    }
    inserted = numbered.select(*[fill.get(c, F.col(c)).alias(c) for c in spec.columns])
    open_after = kept_open.unionByName(inserted)
    new_state = closed_history.unionByName(closed_now).unionByName(open_after)
    rejected = decided.where((F.col("kind") == "snap") & F.col("reject_reason").isNotNull()).select(
        F.col(batch).alias("processing_date"), *spec.keys, "reject_reason")
    changes = change_set(decided, spec, batch)
    return LoadResult(new_state, inserted, rejected, changes, decided, open_after, closed_now,
                      stats)


def change_set(decided: DataFrame, spec: DimensionSpec, batch_col: str) -> DataFrame:
    """INSERT rows carry the snapshot's attributes and a null id; UPDATE and
    DELETE rows carry the closed version's attributes and id."""
    tracked = [F.when(F.col("kind") == "snap", F.col("attrs").getField(c))
               .otherwise(F.col("version").getField(c)).alias(c) for c in spec.tracked]
    return decided.where(F.col("action").isNotNull()).select(
        F.col(batch_col).alias("processing_date"), "action", *spec.keys, *tracked,
        F.col("version").getField(spec.id_col).alias(spec.id_col))
