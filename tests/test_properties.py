"""Properties of flattening and gating on generated payloads (made up for
the tests): flattening undoes nesting, and every observation comes out
exactly once, either valid or with the first failing rule."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import payload_frame
from ledgerline.plans.silver import silver_rows
from ledgerline.sources.payloads import valid_bodies

D = dt.date(2026, 10, 6)
T = dt.datetime(2026, 10, 6, 22, tzinfo=dt.timezone.utc)
REQUIRED = ["end", "val", "accn", "form", "filed"]

text = st.one_of(st.none(), st.text(alphabet="ABC-/0123456789", min_size=0, max_size=6))
value = st.one_of(st.none(), st.integers(-10 ** 12, 10 ** 12), st.just("bad"),
                  st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=3, allow_nan=False))
observation = st.fixed_dictionaries(
    {}, optional={"start": text, "end": text, "val": value, "accn": text, "fy": st.integers(1990, 2030),
                  "fp": text, "form": text, "filed": text, "frame": text})
concepts = st.dictionaries(st.sampled_from(["Revenue", "NetIncome", "Assets", "revenue"]),
                           st.dictionaries(st.sampled_from(["USD", "shares", "pure"]),
                                           st.lists(observation, max_size=3), max_size=2),
                           max_size=3)


def _doc(cik, concept_units):
    return {"cik": cik, "entityName": "Generated Co",
            "facts": {"us-gaap": {c: {"label": c, "units": u} for c, u in concept_units.items()}}}


def _expected(docs):
    out = []
    for cik, concept_units in docs:
        for c, units in concept_units.items():
            for u, obs in units.items():
                for o in obs:
                    val = o.get("val")
                    val = None if isinstance(val, str) or val is None else Decimal(val)
                    row = {"end": o.get("end"), "val": val, "accn": o.get("accn"),
                           "form": o.get("form"), "filed": o.get("filed")}
                    reason = next((f"{k} IS NULL" for k in REQUIRED if row[k] is None), None)
                    out.append((cik, c, u, o.get("start"), row["end"], row["val"], row["accn"],
                                o.get("fy"), reason))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 9), concepts), min_size=1, max_size=3))
def test_flatten_undoes_nesting_and_splits_exactly(spark, docs):
    payloads = []
    for i, (cik, concept_units) in enumerate(docs):
        # Decimals are written as JSON numbers with their shortest exact text.
        body = json.dumps(_doc(cik, concept_units), default=float)
        payloads.append((f"k{i}", D, T, body))
    rows = silver_rows(valid_bodies(payload_frame(spark, payloads), "company_facts"),
                       "company_facts").collect()
    got = sorted(((r.cik, r.fact_name, r.unit_name, r.start, r.end, r.val, r.accn, r.fy,
                   r.error_reason) for r in rows), key=repr)
    assert got == _expected(docs)
