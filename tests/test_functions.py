"""Column functions: path fields and manifest parsing on hand-made inputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tallyport.functions import paths as P
from tallyport.functions.manifest_json import manifest_document, parsed_manifest

# Made-up manifest texts for the test: a good one, a tombstone, and broken or wrongly typed ones.
GOOD = ('{"assemblyId": "a1", "billing_period": "2025-11", "table": "t", "run_ts": "2025-12-20T00:00:00Z", '
        '"lookback_days": 3, "date_range": {"from": "2025-11-01", "to": "2025-11-30"}, "row_count": 5, '
        '"dataFiles": [{"month": "2025-11", "paths": ["p1", "p2"], "row_count": 5}]}')
TOMB = ('{"assemblyId": "a2", "billing_period": "2026-04", "row_count": 0, '
        '"date_range": {"from": "2026-04-01", "to": "2026-04-01"}, "dataFiles": []}')
CASES = [
    (GOOD, True), (TOMB, True), (GOOD[:60], False), ("", False), (None, False), ("[1, 2]", False),
    ('{"assemblyId": 7, "billing_period": "2025-11", "row_count": 5}', False),
    ('{"assemblyId": "a", "billing_period": "2025-11", "row_count": "5"}', False),
    ('{"assemblyId": "a", "billing_period": "2025-11", "row_count": 5.5}', False),
    ('{"assemblyId": "a", "row_count": 5}', False),
    ('{"assemblyId": "a", "billing_period": "2025-11", "row_count": 5}', True),
]


def test_manifest_readability(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "content string")
    fields = parsed_manifest("content")
    got = [r[0] for r in df.select(fields["readable"]).collect()]
    assert got == [ok for _, ok in CASES]


def test_manifest_fields(spark):
    df = spark.createDataFrame([(GOOD,), (TOMB,)], "content string")
    f = parsed_manifest("content")
    rows = df.select(*[v.alias(k) for k, v in f.items()]).collect()
    assert rows[0].file_count == 2 and rows[0].paths == ["p1", "p2"] and not rows[0].is_tombstone
    assert rows[0].date_from == "2025-11-01" and rows[0].run_ts == "2025-12-20T00:00:00Z"
    assert rows[1].is_tombstone and rows[1].file_count == 0 and rows[1].run_ts is None


def test_manifest_document_round_trip(spark):
    df = spark.createDataFrame([("2025-11", ["x", "y"], 4), ("2026-04", [], 0)],
                               "p string, paths array<string>, n bigint")
    doc = manifest_document(F.lit("id"), F.col("p"), F.lit("billing_usage"), F.lit("2025-12-20T00:00:00Z"),
                            F.lit(3), F.lit("2025-11-01"), F.lit("2025-11-02"), F.col("n"), F.col("paths"))
    parsed = parsed_manifest(doc)
    rows = df.select(parsed["readable"].alias("ok"), parsed["paths"].alias("paths"),
                     parsed["is_tombstone"].alias("tomb"), doc.alias("doc")).collect()
    assert [(r.ok, r.paths, r.tomb) for r in rows] == [(True, ["x", "y"], False), (True, [], True)]
    assert list(json.loads(rows[0].doc)) == ["assemblyId", "billing_period", "table", "run_ts",
                                                           "lookback_days", "date_range", "row_count", "dataFiles"]


def test_month_folder_fields(spark):
    root = "s3://r"
    paths = [f"{root}/org=1/cloud=aws/source=system_tables/table=billing_usage/year=2025/month=3/part-0.parquet",
             f"{root}/org=1/cloud=aws/source=system_tables/table=billing_usage/year=2025/month=13/part-0.parquet",
             f"{root}/org=1/cloud=aws/source=system_tables/table=billing_usage/year=x/month=03/part-0.parquet",
             f"{root}/org=1/cloud=aws/source=system_tables/table=billing_usage/year=2025/month=03/sub/f.parquet",
             f"s3://other/org=1/cloud=aws/source=system_tables/table=billing_usage/year=2025/month=03/a.parquet"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rx = P.month_file_pattern(root)
    y, m = P.extract("path", rx, 4), P.extract("path", rx, 5)
    out = df.select(P.folder_month_start(y, m).alias("start"), P.two_digit_month(m).alias("mm")).collect()
    assert [str(r.start) if r.start else None for r in out] == ["2025-03-01", None, None, None, None]
    assert out[0].mm == "03"


def test_marker_status_needs_whole_json(spark):
    from tallyport.operators.inventory import last_successful_runs

    base = "s3://r/org=1/cloud=aws/source=system_tables/_SUCCESS"
    # Made-up run markers for the test: a whole one, a cut-off one and one without a summary.
    rows = [(base, "2025-12-19T01:00:00Z\n{\"status\": \"SUCCESS\", \"org\": \"1\"}"),
            (base.replace("org=1", "org=2"), "2025-12-19T01:00:00Z\n{\"status\": \"SUCCESS\", \"org\""),
            (base.replace("org=1", "org=3"), "2025-12-18T01:00:00Z")]
    listing = spark.createDataFrame([(p, "_SUCCESS", 1, None, False, c) for p, c in rows],
                                    "path string, name string, size bigint, modification_time timestamp, "
                                    "is_dir boolean, content string")
    got = {r.org: (r.run_ts, r.status) for r in last_successful_runs(listing, "s3://r").collect()}
    assert got == {"1": ("2025-12-19T01:00:00Z", "SUCCESS"), "2": ("2025-12-19T01:00:00Z", None),
                   "3": ("2025-12-18T01:00:00Z", None)}
