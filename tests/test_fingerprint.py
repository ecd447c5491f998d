from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyport.operators import fingerprint

SCHEMA = "k string, n bigint, tags map<string,string>, s struct<a:string,b:int>"

# Small made-up rows with NULLs, empty maps and repeated values.
values = st.tuples(
    st.sampled_from(["a", "b"]),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.dictionaries(st.sampled_from(["env", "Env", ""]), st.sampled_from(["x", " ", ""]),
                                         max_size=2)),
    st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.sampled_from(["p", "q"])), st.integers(0, 2))),
)


def canon(row):
    k, n, tags, s = row
    return (k, n, None if tags is None else tuple(sorted(tags.items())), s)


@settings(max_examples=60, deadline=None)
@given(left=st.lists(values, max_size=8), right=st.lists(values, max_size=8))
def test_fingerprint_equals_multiset_equality(spark, left, right):
    a = spark.createDataFrame(left, SCHEMA)
    b = spark.createDataFrame(right, SCHEMA)
    got = {r.k: r.same for r in fingerprint.same_multisets(a, b, "k", ["n", "tags", "s"]).collect()}
    for key in {r[0] for r in left} | {r[0] for r in right}:
        want = Counter(canon(r) for r in left if r[0] == key) == Counter(canon(r) for r in right if r[0] == key)
        assert got[key] == want


def test_map_order_does_not_matter(spark):
    a = spark.createDataFrame([("a", 1, {"x": "1", "y": "2"}, None)], SCHEMA)
    b = spark.createDataFrame([("a", 1, {"y": "2", "x": "1"}, None)], SCHEMA)
    assert fingerprint.same_multisets(a, b, "k", ["n", "tags", "s"]).first().same


def test_repeated_row_counts(spark):
    a = spark.createDataFrame([("a", 1, None, None)] * 2, SCHEMA)
    b = spark.createDataFrame([("a", 1, None, None)], SCHEMA)
    assert not fingerprint.same_multisets(a, b, "k", ["n", "tags", "s"]).first().same


def test_null_positions_and_empty_values_differ(spark):
    a = spark.createDataFrame([("a", None, {}, ("p", None))], SCHEMA)
    b = spark.createDataFrame([("a", None, None, ("p", None))], SCHEMA)
    c = spark.createDataFrame([("a", None, {}, None)], SCHEMA)
    d = spark.createDataFrame([("a", None, {}, (None, None))], SCHEMA)
    for other in (b, c, d):
        assert not fingerprint.same_multisets(a, other, "k", ["n", "tags", "s"]).first().same
    x = spark.createDataFrame([(None, 5)], "p int, q int").selectExpr("'k' AS k", "p", "q")
    y = spark.createDataFrame([(5, None)], "p int, q int").selectExpr("'k' AS k", "p", "q")
    assert not fingerprint.same_multisets(x, y, "k", ["p", "q"]).first().same
