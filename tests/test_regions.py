from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyport.operators import enrich
from tallyport.plans import region_reports as rr
from tests.helpers import assert_same, duck

JOBS = [
    (rr.attach_region, rr.ATTACH_REGION_SQL),
    (rr.workspace_url_lookup, rr.WORKSPACE_URL_LOOKUP_SQL),
    (rr.unmatched_region_overrides, rr.UNMATCHED_REGION_OVERRIDES_SQL),
    (rr.unknown_workspace_rows, rr.UNKNOWN_WORKSPACE_ROWS_SQL),
    (rr.duplicate_workspace_keys, rr.DUPLICATE_WORKSPACE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_region_jobs_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_only_reachable_regions(spark, sf001):
    regions = {r[0] for r in rr.attach_region(spark, sf001).select("region").distinct().collect()}
    assert regions <= {"us-east-1", "eu-west-1", "us-west-2"}
    assert "eu-west-1" in regions


def small_inputs(spark):
    # Made-up workspaces and billing rows for the test.
    fact = spark.createDataFrame(
        [("r1", "1", "x"), ("r2", "2", "x"), ("r3", None, "x"), ("r4", "404", "x"), ("r5", "3", "old")],
        "record_id string, workspace_id string, region string")
    workspaces = spark.createDataFrame(
        [("1", "https://a"), ("2", "https://b/"), ("3", None)], "workspace_id string, workspace_url string")
    return fact, workspaces


def test_region_fallbacks_and_in_place_replace(spark):
    fact, workspaces = small_inputs(spark)
    overrides = enrich.override_table(spark, {"https://a": "eu-west-1", "https://b": "us-west-2",
                                              "https://A": "ap-south-1"})
    out = enrich.attach_region(fact, workspaces, overrides, "us-east-1")
    assert out.columns == ["record_id", "workspace_id", "region"]
    got = dict(out.select("record_id", "region").collect())
    assert got == {"r1": "eu-west-1", "r2": "us-east-1", "r3": "us-east-1", "r4": "us-east-1",
                   "r5": "us-east-1"}


def test_no_overrides_gives_default(spark):
    fact, workspaces = small_inputs(spark)
    out = enrich.attach_region(fact, workspaces, enrich.override_table(spark, {}), "us-east-1")
    assert {r[0] for r in out.select("region").collect()} == {"us-east-1"}
    assert out.count() == fact.count()


def test_duplicate_workspace_fails(spark):
    fact, workspaces = small_inputs(spark)
    dup = workspaces.unionByName(workspaces.where(F.col("workspace_id") == "1"))
    overrides = enrich.override_table(spark, {"https://a": "eu-west-1"})
    with pytest.raises(enrich.DuplicateLookupKeyError):
        enrich.attach_region(fact, dup, overrides, "us-east-1")


def test_overrides_from_json(spark):
    # Made-up override documents for the test.
    rows = enrich.overrides_from_json(spark, '{"https://a": "eu-west-1", "https://b": null}').collect()
    assert [(r[0], r[1]) for r in rows] == [("https://a", "eu-west-1")]
    assert enrich.overrides_from_json(spark, "not json").count() == 0
    twice = enrich.overrides_from_json(spark, '{"https://a": "us-west-2", "https://a": "eu-west-1"}').collect()
    assert [tuple(r) for r in twice] == [("https://a", "eu-west-1")]
    assert enrich.overrides_from_json(spark, "[1, 2]").count() == 0


def test_shuffle_join_fallback_gives_same_regions(spark):
    fact, workspaces = small_inputs(spark)
    overrides = {"https://a": "eu-west-1"}
    broadcast = sorted(enrich.attach_region(fact, workspaces, overrides, "us-east-1").collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(enrich.attach_region(fact, workspaces, overrides, "us-east-1").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled == broadcast
    dup = workspaces.unionByName(workspaces.where(F.col("workspace_id") == "2"))
    with pytest.raises(enrich.DuplicateLookupKeyError):
        enrich.attach_region(fact, dup, overrides, "us-east-1")


def test_fact_without_workspace_column_gets_default(spark):
    fact, workspaces = small_inputs(spark)
    out = enrich.attach_region(fact.drop("workspace_id"), workspaces, {"https://a": "eu-west-1"}, "us-east-1")
    assert out.columns == ["record_id", "region"]
    assert {r.region for r in out.collect()} == {"us-east-1"}
