"""The daily run against a plain statement of what each load does, and reruns."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerline.functions.columns import OPEN_END
from ledgerline.operators.scd2 import DIMENSIONS
from ledgerline.plans import dimensions
from ledgerline.sources.storage import Warehouse
from ledgerline.sources.tables import SourceTables


def plain_load(versions, snapshot, spec, d, close_missing):
    """Versions (dicts) after a load of ``snapshot`` rows (dicts)."""
    keys, tracked = spec.keys, spec.tracked
    offered = defaultdict(set)
    for row in snapshot:
        offered[tuple(row[k] for k in keys)].add(tuple(row[c] for c in tracked))
    opened = defaultdict(list)
    for v in versions:
        if v["is_current"]:
            opened[tuple(v[k] for k in keys)].append(v)
    new = []
    for key, sets in offered.items():
        if None in key or len(sets) > 1:
            continue
        (attrs,) = sets
        if attrs in [tuple(v[c] for c in tracked) for v in opened[key]]:
            continue
        for v in opened[key]:
            v.update(valid_to_date=d, is_current=False)
        new.append((key, attrs))
    if close_missing:
        for key in opened.keys() - offered.keys():
            for v in opened[key]:
                v.update(valid_to_date=d, is_current=False)
    top = max((v[spec.id_col] for v in versions), default=0)
    for i, (key, attrs) in enumerate(sorted(new), top + 1):
        versions.append({spec.id_col: i, **dict(zip(keys, key)), **dict(zip(tracked, attrs)),
                         "valid_from_date": d, "valid_to_date": OPEN_END, "is_current": True})


def as_rows(versions, spec):
    columns = [c for c in spec.columns if c != "created_at"]
    return sorted([tuple(v[c] for c in columns) for v in versions], key=repr)


def snapshots(spark, folder, name):
    by_date = defaultdict(list)
    for row in dimensions.SNAPSHOT_ROWS[name](SourceTables(spark, folder)).collect():
        by_date[row.processing_date].append(row.asDict())
    return by_date


@pytest.mark.parametrize("name", DIMENSIONS)
def test_single_loads_match_a_plain_load(spark, tiny, root, name):
    spec = DIMENSIONS[name]
    versions = [r.asDict() for r in SourceTables(spark, tiny).table(dimensions.HISTORY_TABLE[name]).collect()]
    by_date = snapshots(spark, tiny, name)
    d = max(by_date)
    loaded = dimensions.load_dimension(spark, tiny, name, root=root)
    plain_load(versions, by_date[d], spec, d, close_missing=True)
    assert as_rows([r.asDict() for r in loaded.collect()], spec) == as_rows(versions, spec)


def test_a_load_writes_open_and_newly_closed_versions_only(spark, tiny, root):
    state = dimensions.load_dimension(spark, tiny, "company", root=root)
    wh = Warehouse.of(spark, root)
    (day,) = wh.list_dirs("dimensions", "company")
    stored = spark.read.parquet(wh.latest_version("dimensions", "company", day))
    d = dt.date.fromisoformat(day.split("=")[1])
    assert {r.segment for r in stored.collect()} <= {"open", "closed"}
    assert all(r.is_current or r.valid_to_date == d for r in stored.collect())
    assert stored.where("is_current").count() == state.where("is_current").count()


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_unfinished_versions_are_not_read(spark, root):
    wh = Warehouse.of(spark, root)
    first, frame = wh.new_version("t"), spark.range(3)
    frame.write.parquet(first)
    frame.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(wh.new_version("t"))
    assert wh.latest_version("t") == first
    assert wh.new_version("t").endswith("version=000003")
