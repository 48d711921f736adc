"""Type-2 dimension maintenance on small made-up snapshots."""

import datetime as dt
import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.columns import OPEN_END
from ledgerline.operators.scd2 import COMPANY, apply_snapshot, dense_ids
from ledgerline.plans.dimensions import overlapping_pairs

CLOCK = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
STATE_SCHEMA = ("dwh_id_company long, created_at timestamp, cik long, company_name string, "
                "valid_from_date date, valid_to_date date, is_current boolean")


def _empty_state(spark):
    return spark.createDataFrame([], STATE_SCHEMA)


def _snapshot(spark, pairs):
    return spark.createDataFrame(pairs, "cik long, company_name string")


def _load(spark, state, pairs, day):
    result = apply_snapshot(state, _snapshot(spark, pairs), COMPANY, day, CLOCK)
    rows = result.state.collect()
    result.release()
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _rows(state):
    return sorted((r.dwh_id_company, r.cik, r.company_name, r.valid_from_date, r.valid_to_date,
                   r.is_current) for r in state.collect())


def test_three_day_scenario(spark):
    d1, d2, d3 = dt.date(2026, 10, 1), dt.date(2026, 10, 2), dt.date(2026, 10, 3)
    state = _load(spark, _empty_state(spark), [(1, "A"), (2, "B"), (3, "C"), (4, None)], d1)
    state = _load(spark, state, [(1, "A"), (2, "B2"), (4, "D"), (5, "E")], d2)
    state = _load(spark, state, [(1, "A"), (2, "B2"), (3, "C"), (4, "D"), (5, "E")], d3)
    assert _rows(state) == [
        (1, 1, "A", d1, OPEN_END, True),
        (2, 2, "B", d1, d2, False),
        (3, 3, "C", d1, d2, False),
        (4, 4, None, d1, d2, False),
        (5, 2, "B2", d2, OPEN_END, True),
        (6, 4, "D", d2, OPEN_END, True),
        (7, 5, "E", d2, OPEN_END, True),
        (8, 3, "C", d3, OPEN_END, True),
    ]


def test_rejected_keys_leave_versions_untouched(spark):
    d1, d2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    state = _load(spark, _empty_state(spark), [(1, "A"), (2, "B")], d1)
    snapshot = [(1, "A"), (1, "A"), (2, "B"), (2, "B other"), (None, "Nobody")]
    result = apply_snapshot(state, _snapshot(spark, snapshot), COMPANY, d2, CLOCK)
    rejected = sorted((r.cik or 0, r.reject_reason) for r in result.rejected.collect())
    after = _rows(result.state)
    result.release()
    assert rejected == [(0, "NULL_KEY"), (2, "CONFLICTING_ATTRIBUTES")]
    assert after == [(1, 1, "A", d1, OPEN_END, True), (2, 2, "B", d1, OPEN_END, True)]


def test_names_compare_exactly(spark):
    d1, d2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    state = _load(spark, _empty_state(spark), [(1, "Example Co")], d1)
    state = _load(spark, state, [(1, "Example  Co")], d2)
    assert [r[2:] for r in _rows(state)] == [
        ("Example Co", d1, d2, False), ("Example  Co", d2, OPEN_END, True)]


def test_empty_snapshot_and_past_date_fail(spark):
    d1 = dt.date(2026, 10, 2)
    state = _load(spark, _empty_state(spark), [(1, "A")], d1)
    with pytest.raises(ValueError):
        apply_snapshot(state, _snapshot(spark, []), COMPANY, dt.date(2026, 10, 3), CLOCK)
    with pytest.raises(ValueError):
        apply_snapshot(state, _snapshot(spark, [(1, "A")]), COMPANY, dt.date(2026, 10, 1), CLOCK)


def test_dense_ids_follow_key_order_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    got = sorted((r.k, r.i) for r in dense_ids(df, ["k"], 41, "i", num_partitions=7).collect())
    assert got == [(k, 42 + k) for k in range(1000)]


def _brute_overlaps(rows):
    by_key = {}
    for key, start, end in rows:
        if end > start:
            by_key.setdefault(key, []).append((start, end))
    n = 0
    for spans in by_key.values():
        for (a, b), (c, d) in itertools.combinations(spans, 2):
            n += max(a, c) < min(b, d)
    return n


interval = st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 8), st.integers(0, 8))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, max_size=12))
def test_overlap_count_without_pairs(spark, spans):
    base = dt.date(2026, 1, 1)
    rows = [(k, base + dt.timedelta(days=s), base + dt.timedelta(days=e)) for k, s, e in spans]
    df = spark.createDataFrame(rows, "cik long, valid_from_date date, valid_to_date date")
    df = df.where(F.col("valid_to_date") > F.col("valid_from_date"))
    got = overlapping_pairs(df, ["cik"]).collect()[0][0]
    assert got == _brute_overlaps([(k, s, e) for k, s, e in spans])


snapshot = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["A", "B", None])),
                    min_size=1, max_size=6)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=3))
def test_loads_keep_type2_invariants(spark, snapshots):
    state = _empty_state(spark)
    for i, pairs in enumerate(snapshots):
        day = dt.date(2026, 10, 1) + dt.timedelta(days=i)
        state = _load(spark, state, pairs, day)
        rows = state.collect()
        ids = [r.dwh_id_company for r in rows]
        assert len(ids) == len(set(ids)) and sorted(ids) == list(range(1, len(ids) + 1))
        by_key = {}
        for cik, name in pairs:
            by_key.setdefault(cik, set()).add(name)
        accepted = {k: next(iter(v)) for k, v in by_key.items() if len(v) == 1}
        open_rows = {(r.cik, r.company_name) for r in rows if r.is_current}
        for k, name in accepted.items():
            assert (k, name) in open_rows
        for r in rows:
            assert r.is_current == (r.valid_to_date == OPEN_END)
        # Reloading the same snapshot the next day changes nothing but the date.
        again = _load(spark, state, pairs, day + dt.timedelta(days=10)) if i == len(snapshots) - 1 else None
        if again is not None:
            assert _rows(again) == _rows(state)


def test_history_changes_lists_changed_attributes(spark):
    from ledgerline.operators.scd2 import FILING, dimension_schema
    from ledgerline.plans.dimensions import history_changes
    d = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    rows = [(1, 7, "A-1", "10-K", "a.htm", 1, 1, 0, d[0], d[1], False),
            (5, 7, "A-1", "10-K/A", "a.htm", 1, 1, 1, d[1], d[2], False),
            (3, 7, "A-1", "10-K/A", None, 1, 1, 1, d[2], d[3], False),
            (9, 7, "A-1", "10-K/A", None, 1, 1, 1, d[3], OPEN_END, True),
            (2, 8, "B-1", "8-K", "b.htm", 0, 0, 0, d[0], OPEN_END, True)]
    history = spark.createDataFrame(rows, dimension_schema(FILING))
    got = sorted((r.dwh_id_filing, r.previous_id, tuple(r.changed_attributes))
                 for r in history_changes(history, FILING).collect())
    assert got == [(3, 5, ("primary_document",)), (5, 1, ("form_type", "is_amendment")), (9, 3, ())]
