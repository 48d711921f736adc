"""Looking up which stored version of a dimension holds for a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _newest(id_col: str, keep: dict[str, str]) -> Column:
    """Of several versions, the one that began last, then the smallest id."""
    return F.max(F.struct("valid_from_date", (-F.col(id_col)).alias("less"), F.struct(
        *[F.col(c).alias(out) for c, out in keep.items()]).alias("version"))).alias("newest")


def with_version_on(rows: DataFrame, versions: DataFrame, keys: dict[str, str], day: str,
                    id_col: str, keep: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the version that holds on their ``day``.

    ``keys`` names the columns of ``rows`` that equal columns of ``versions``, and
    ``keep`` the columns taken over with their new names.  A version holds from
    valid_from_date until the day before valid_to_date, open or closed; of several
    the one that began last counts, then the smallest id.  Rows never multiply:
    versions are looked up for distinct keys and days, and each finds one or none,
    which gives nulls."""
    asked = rows.select(*keys, day).dropna().distinct()
    matches = [F.col(f"a.{k}") == F.col(f"v.{v}") for k, v in keys.items()]
    holds = (F.col("v.valid_from_date") <= F.col(f"a.{day}")) & (F.col(f"a.{day}") < F.col("v.valid_to_date"))
    found = (asked.alias("a").join(versions.alias("v"), [*matches, holds])
             .select(*[F.col(f"a.{c}").alias(f"_{c}") for c in (*keys, day)], "valid_from_date",
                     *[F.col(f"v.{c}") for c in {id_col, *keep}])
             .groupBy(*[f"_{c}" for c in (*keys, day)]).agg(_newest(id_col, keep)))
    return (rows.join(found, [F.col(c) == F.col(f"_{c}") for c in (*keys, day)], "left")
            .select(*[F.col(f"`{c}`") for c in rows.columns], *[F.col(f"newest.version.{out}") for out in keep.values()]))


def with_newest_version(rows: DataFrame, versions: DataFrame, keys: dict[str, str],
                        id_col: str, out: str) -> DataFrame:
    """``rows`` with the id of their key's newest version, whenever it held."""
    found = versions.groupBy(*[F.col(v).alias(f"_{k}") for k, v in keys.items()]).agg(_newest(id_col, {id_col: out}))
    return (rows.join(found, [F.col(k) == F.col(f"_{k}") for k in keys], "left")
            .select(*[F.col(f"`{c}`") for c in rows.columns], F.col(f"newest.version.{out}")))
