"""Property tests of the selection and the region lookup on generated rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyport.operators import enrich, selection

SCHEMA = "rid int, workspace_id string, usage_date date, ingestion_date date"
START = date(2025, 7, 1)

# Generated rows: dates over six months, NULL dates, repeated rows, unknown and NULL workspaces.
rows = st.lists(st.tuples(
    st.integers(0, 5),
    st.one_of(st.none(), st.sampled_from(["w1", "w2", "w3"])),
    st.one_of(st.none(), st.integers(0, 180).map(lambda d: START + timedelta(days=d))),
    st.integers(0, 200).map(lambda d: START + timedelta(days=d)),
), max_size=25)
month_starts = st.sampled_from([date(2025, m, 1) for m in (8, 9, 10, 11, 12)])
lookbacks = st.one_of(st.none(), st.integers(0, 60).map(lambda d: date(2025, 12, 20) - timedelta(days=d)))
PROPS = settings(max_examples=20, deadline=None)


def month(d):
    return (d.year, d.month)


@PROPS
@given(data=rows, cutoff=month_starts, correction_cutoff=lookbacks, prune=st.booleans())
def test_selection_is_whole_months_without_repeats(spark, data, cutoff, correction_cutoff, prune):
    df = spark.createDataFrame(data, SCHEMA)
    got = Counter(tuple(r) for r in selection.select_with_corrections(
        df, "usage_date", cutoff, correction_cutoff, prune_scan=prune).collect())
    corrected = {month(u) for _, _, u, i in data
                 if u is not None and correction_cutoff is not None and i >= correction_cutoff and u < cutoff}
    want = Counter(r for r in data if r[2] is not None and (r[2] >= cutoff or month(r[2]) in corrected))
    assert got == want
    chosen = {month(r[2]) for r in got}
    for m in chosen:
        assert sum(n for r, n in got.items() if month(r[2]) == m) == sum(1 for r in data if r[2] and month(r[2]) == m)


@PROPS
@given(data=rows, overrides=st.dictionaries(st.sampled_from(["https://w1", "https://W1", "https://w2/"]),
                                             st.sampled_from(["eu-west-1", "us-west-2"]), max_size=3))
def test_region_lookup_keeps_rows(spark, data, overrides):
    df = spark.createDataFrame(data, SCHEMA)
    workspaces = spark.createDataFrame([("w1", "https://w1"), ("w2", "https://w2")],
                                       "workspace_id string, workspace_url string")
    out = enrich.attach_region(df, workspaces, overrides, "us-east-1").collect()
    assert len(out) == len(data)
    urls = {"w1": "https://w1", "w2": "https://w2"}
    want = Counter((r[0], r[1], overrides.get(urls.get(r[1]), "us-east-1")) for r in data)
    assert Counter((r.rid, r.workspace_id, r.region) for r in out) == want
