"""Dated tables in a warehouse folder.

Every dated table is one Parquet (or other format) table partitioned by its
date column, ``<root>/<layer>/<source>/<date column>=<d>/``.  A run replaces
exactly the dates it processed with a dynamic partition overwrite, in one
distributed write per table rather than one job per date.  Dates that a run
processed but that got no rows are replaced by an empty partition where the
table must be replaced even when empty (the dead-letter tables).

Tables that readers use while they are renewed are written in versions,
``<table>/version=<n>/<date column>=<d>/``.  A version may hold any dates; for
each date the newest complete version counts, so a reader sees all of a
date's old rows or all of its new ones.  Superseded versions stay on disk.
Tables that one job fills from the same rows, such as valid and rejected ones, are
written in a single pass (``write_split``).

Dimension states are versioned: each load writes ``as_of=<d>/`` next to the
state it read, so a load never overwrites its own input and a rerun of a day
replaces only that day's state.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import default_warehouse_root, materialize


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    @staticmethod
    def of(spark: SparkSession, root: str | None = None, fmt: str = "parquet") -> "Warehouse":
        return Warehouse(spark, (root or default_warehouse_root(spark)).rstrip("/"), fmt)

    @staticmethod
    def for_tables(spark: SparkSession, tables_dir: str, root: str | None = None,
                   fmt: str = "parquet") -> "Warehouse":
        """The warehouse of one input folder: ``root`` when given, else a
        folder under the default root named after the input folder, so runs
        over different inputs never mix their outputs."""
        if root:
            return Warehouse.of(spark, root, fmt)
        name = tables_dir.rstrip("/")
        digest = hashlib.sha1(name.encode()).hexdigest()[:10]
        slug = re.sub(r"[^A-Za-z0-9_.-]", "_", name.rsplit("/", 1)[-1]) or "tables"
        return Warehouse.of(spark, f"{default_warehouse_root(spark)}/{slug}-{digest}", fmt)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def compression(self) -> dict[str, str]:
        """Write options: bodies and the texts in silver rows take half the space under zstd."""
        return {"compression": "zstd"} if self.fmt == "parquet" else {}

    # ---- existence -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def is_folder(self, *parts: str) -> bool:
        fs, p = self._fs(self.path(*parts))
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def exists(self, *parts: str) -> bool:
        fs, p = self._fs(self.path(*parts))
        return bool(fs.exists(p))

    def list_dirs(self, *parts: str) -> list[str]:
        fs, p = self._fs(self.path(*parts))
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    # ---- versions --------------------------------------------------------
    def latest_version(self, *parts: str) -> str | None:
        """The newest completely written version in a folder of versions.  A
        version is a folder of its own, so readers see all of it or none."""
        done = [v for v in self.list_dirs(*parts)
                if v.startswith("version=") and self.exists(*parts, v, "_SUCCESS")]
        return self.path(*parts, done[-1]) if done else None

    def _next_number(self, *tables: tuple[str, ...]) -> str:
        begun = [int(v.split("=", 1)[1]) for parts in tables for v in self.list_dirs(*parts) if v.startswith("version=")]
        return f"{max(begun, default=0) + 1:06d}"

    def new_version(self, *parts: str) -> str:
        """The path of the version after all that were begun."""
        return self.path(*parts, f"version={self._next_number(parts)}")

    def _date_folders(self, parts: tuple[str, ...], date_col: str) -> dict[str, str] | None:
        """Name of each date's folder -> the folder that counts, for a table
        written in versions; None for any other.  Dates stored before the first
        version count as oldest."""
        inside = self.list_dirs(*parts)
        versions = [n for n in inside if n.startswith("version=")]
        if not versions:
            return None
        dates = lambda names: [n for n in names if n.startswith(f"{date_col}=")]
        found = {d: self.path(*parts, d) for d in dates(inside)}
        for v in versions:
            if self.exists(*parts, v, "_SUCCESS"):
                found |= {d: self.path(*parts, v, d) for d in dates(self.list_dirs(*parts, v))}
        return found

    def has_date(self, parts: tuple[str, ...], d: _dt.date, date_col: str = "processing_date") -> bool:
        folders = self._date_folders(parts, date_col)
        name = f"{date_col}={d.isoformat()}"
        return self.exists(*parts, name) if folders is None else name in folders

    def write_version(self, df: DataFrame, parts: tuple[str, ...], date_col: str = "processing_date",
                      empty_dates: tuple[_dt.date, ...] = ()) -> None:
        """Replace the dates in ``df`` and the ``empty_dates`` all at once: readers
        go on with the rows they had until the last file is in place, also when
        ``df`` itself reads them.  One writer at a time."""
        path = self.new_version(*parts)
        empty = self.spark.createDataFrame([], df.drop(date_col).schema)
        for d in empty_dates:
            empty.write.format(self.fmt).save(f"{path}/{date_col}={d.isoformat()}")
        # The marker of success in the version's own folder comes with this write.
        (df.hint("rebalance", date_col).write.mode("append").partitionBy(date_col)
           .format(self.fmt).options(**self.compression).save(path))

    def write_split(self, df: DataFrame, parts: tuple[str, ...], split_col: str, values: tuple[str, ...],
                    dates: list[_dt.date], keep: tuple[str, ...] = (),
                    date_col: str = "processing_date", by_date: bool = False) -> dict[str, dict[_dt.date, int]]:
        """Write the rows of each of the ``values`` of ``split_col`` as a new version
        of a table of its own, ``<parts>/<split_col>=<value>``, in one pass over ``df``.

        Of the ``dates`` that the run processed, those without rows in a table are
        emptied there; the tables named in ``keep`` go on with what they had.
        Rows are shuffled into even files, unless they lie ``by_date`` already.
        Returns each table's row count by date, read from the files written."""
        tables = {v: (*parts, f"{split_col}={v}") for v in values}
        version = f"version={self._next_number(*tables.values())}"
        rows = df if by_date else df.hint("rebalance", split_col, date_col)
        (rows.withColumn("version", F.lit(version.split("=")[1]))
           .write.mode("append").partitionBy(split_col, "version", date_col)
           .format(self.fmt).options(**self.compression).save(self.path(*parts)))
        schema = df.drop(split_col).schema
        empty = self.spark.createDataFrame([], df.drop(split_col, date_col).schema)
        counts = {}
        for value, table in tables.items():
            path = self.path(*table, version)
            written = {}
            if self.exists(*table, version):
                stored = self.spark.read.format(self.fmt).schema(schema).load(path)
                written = {d: n for d, n in stored.groupBy(date_col).count().collect()}
            stale = [d for d in dates if value not in keep and d not in written and self.has_date(table, d, date_col)]
            for d in stale:
                empty.write.format(self.fmt).save(f"{path}/{date_col}={d.isoformat()}")
            if written or stale:
                # The write above marked its own folder, which holds all versions.
                fs, marker = self._fs(f"{path}/_SUCCESS")
                fs.create(marker, True).close()
            counts[value] = written
        return counts

    # ---- dated tables ----------------------------------------------------
    def write_dated(self, df: DataFrame, parts: tuple[str, ...], date_col: str = "processing_date",
                    empty_dates: tuple[_dt.date, ...] = ()) -> None:
        """Replace the partitions of the dates present in ``df`` in one write.

        ``empty_dates`` are dates the run processed that have no row in
        ``df`` but whose earlier partition must still be replaced; each gets
        an empty partition.  Rows are rebalanced by date so that files come
        out evenly sized however skewed the dates are.
        """
        path = self.path(*parts)
        (df.hint("rebalance", date_col)
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(date_col)
           .format(self.fmt)
           .options(**self.compression)
           .save(path))
        if empty_dates:
            empty = self.spark.createDataFrame([], df.drop(date_col).schema)
            for d in empty_dates:
                empty.write.mode("overwrite").format(self.fmt).save(f"{path}/{date_col}={d.isoformat()}")

    def read_dated(self, parts: tuple[str, ...], schema: T.StructType | None = None,
                   date_col: str = "processing_date") -> DataFrame | None:
        """The table as last written, or None; also one written in versions."""
        path = self.path(*parts)
        if not self.exists(*parts):
            return None
        folders = self._date_folders(parts, date_col)
        if folders == {}:
            return None
        reader = self.spark.read.format(self.fmt).option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path if folders is None else list(folders.values()))
        return df.drop("version").withColumn(date_col, F.col(date_col).cast("date"))


def date_by_date(stored: DataFrame, dates: list[_dt.date], date_col: str = "processing_date") -> DataFrame:
    """The rows of ``dates``, each date scanned on its own: a task then holds rows of
    one date, so what is made of them can be written by date without a shuffle."""
    scans = [stored.where(F.col(date_col) == F.lit(d)) for d in dates]
    return reduce(DataFrame.unionByName, scans) if scans else stored.limit(0)


def merge_into(wh: Warehouse, parts: tuple[str, ...], rows: DataFrame, part_col: str,
               combine: Callable[[DataFrame], DataFrame]) -> None:
    """Fold ``rows`` into a partitioned table that is its own state.

    ``combine`` reduces the stored rows of the partitions that ``rows`` touch,
    together with ``rows``, to those to keep; other partitions stay as they
    are.  If ``combine`` picks the same rows in whatever order and however often
    it meets them, so does the table.  ``rows`` should be materialised."""
    touched = [r[0] for r in rows.select(part_col).distinct().collect()]
    if not touched:
        return
    if wh.exists(*parts):
        stored = wh.spark.read.format(wh.fmt).schema(rows.schema).load(wh.path(*parts))
        rows = stored.where(F.col(part_col).isin(touched)).unionByName(rows)
    # Copied first, since a table cannot be overwritten while it is being read.
    wh.write_dated(materialize(combine(rows)), parts, date_col=part_col)


def read_snapshot(wh: Warehouse, parts: tuple[str, ...], d: _dt.date,
                  date_col: str = "processing_date") -> DataFrame | None:
    """One date of a dated table; the date filter prunes to its partition."""
    table = wh.read_dated(parts, date_col=date_col)
    return None if table is None else table.where(F.col(date_col) == F.lit(d))


def register_snapshot_view(wh: Warehouse, parts: tuple[str, ...], d: _dt.date, name: str,
                           columns: list[str] | None = None,
                           date_col: str = "processing_date") -> DataFrame:
    """Point a session view name at one date of a dated table; registering
    the name again re-points it."""
    snapshot = read_snapshot(wh, parts, d, date_col)
    if snapshot is None:
        raise FileNotFoundError(wh.path(*parts))
    if columns:
        snapshot = snapshot.select(*[F.col(f"`{c}`") for c in columns])
    snapshot.createOrReplaceTempView(name)
    return wh.spark.table(name)
