"""Tree reports on a small listing built here, with every odd folder and manifest kind."""

from __future__ import annotations

import json

import pytest

from tallyport.operators import inventory, manifests

ROOT = "s3://made-up-bucket"
T = f"{ROOT}/org=1/cloud=aws/source=system_tables/table=billing_usage"
U = f"{ROOT}/org=2/cloud=gcp/source=system_tables/table=billing_usage"


def manifest(period, paths, rows):
    return json.dumps({"assemblyId": f"id-{period}", "billing_period": period, "table": "billing_usage",
                       "run_ts": "2025-12-01T01:00:00Z", "lookback_days": 3,
                       "date_range": {"from": f"{period}-01", "to": f"{period}-01"}, "row_count": rows,
                       "dataFiles": [{"month": period, "paths": paths, "row_count": rows}] if paths else []})


# A made-up export tree for the test.
ENTRIES = [
    (f"{T}/", True, None),
    (f"{T}/year=2025/", True, None),
    (f"{T}/year=2025/month=3/", True, None),
    (f"{T}/year=2025/month=3/part-a.parquet", False, None),
    (f"{T}/year=2025/month=3/part-b.parquet", False, None),
    (f"{T}/year=2025/month=3/manifest.json", False,
     manifest("2025-03", [f"{T}/year=2025/month=3/part-a.parquet", f"{T}/year=2025/month=3/part-gone.parquet"], 9)),
    (f"{T}/year=2025/month=04/", True, None),
    (f"{T}/year=2025/month=04/part-c.parquet", False, None),
    (f"{T}/year=2025/month=05/", True, None),
    (f"{T}/year=2025/month=05/manifest.json", False, manifest("2025-05", [], 0)[:40]),
    (f"{T}/year=2025/month=06/", True, None),
    (f"{T}/year=2025/month=13/", True, None),
    (f"{T}/year=2025/month=13/part-x.parquet", False, None),
    (f"{T}/year=x/", True, None),
    (f"{T}/year=x/month=01/", True, None),
    (f"{T}/_temporary/", True, None),
    (f"{T}/_temporary/0/part-t.parquet", False, None),
    (f"{T}/year=2026/month=04/", True, None),
    (f"{T}/year=2026/month=04/part-old.parquet", False, None),
    (f"{T}/year=2026/month=04/manifest.json", False, manifest("2026-04", [], 0)),
    (f"{T}/year=2026/month=04/deeper/manifest.json", False, manifest("2026-04", [], 0)),
    (f"{ROOT}/org=1/cloud=aws/source=system_tables/_SUCCESS", False, "2025-12-01T01:00:00Z\n{\"status\": \"SUCCESS\"}"),
    (f"{U}/year=2025/month=09/part-z.parquet", False, None),
]


@pytest.fixture
def listing(spark):
    rows = [(p, p.rstrip("/").rsplit("/", 1)[-1], 0 if d else 10, None, d, c) for p, d, c in ENTRIES]
    return spark.createDataFrame(rows, "path string, name string, size bigint, modification_time timestamp, "
                                       "is_dir boolean, content string")


def test_inventory_and_watermarks(listing):
    inv = {(r.org, r.year, r.month): (len(r.parquet_paths), r.has_manifest)
           for r in inventory.partition_inventory(listing, ROOT).collect()}
    assert inv == {("1", "2025", "03"): (2, True), ("1", "2025", "04"): (1, False), ("1", "2025", "05"): (0, True),
                   ("1", "2026", "04"): (1, True), ("2", "2025", "09"): (1, False)}
    marks = {(r.org, r.cloud): str(r.watermark) for r in inventory.export_watermarks(listing, ROOT).collect()}
    assert marks == {("1", "aws"): "2026-04-01", ("2", "gcp"): "2025-09-01"}
    bad = {r.path.replace(T, ""): r.reason for r in inventory.malformed_partition_dirs(listing).collect()}
    assert bad == {"/year=2025/month=13/": "bad_month", "/year=x/": "bad_year", "/year=x/month=01/": "bad_year"}


def test_manifest_reports(listing):
    published = {r.month: r.is_tombstone for r in manifests.published_manifests(listing, ROOT).collect()}
    assert published == {"03": False, "04": True}
    assert [r.path.replace(T, "") for r in manifests.invalid_manifests(listing, ROOT).collect()] == [
        "/year=2025/month=05/manifest.json"]
    missing = {(r.org, r.month) for r in manifests.months_missing_manifest(listing, ROOT).collect()}
    assert missing == {("1", "04"), ("2", "09")}
    stale = {r.billing_period: r.stale_files for r in manifests.tombstoned_months_with_files(listing, ROOT).collect()}
    assert stale == {"2026-04": 1}
    gone = [r.missing_path.replace(T, "") for r in manifests.manifest_missing_files(listing, ROOT).collect()]
    assert gone == ["/year=2025/month=3/part-gone.parquet"]
    unlisted = sorted(r.path.replace(T, "") for r in manifests.unlisted_month_files(listing, ROOT).collect())
    assert unlisted == ["/year=2025/month=3/part-b.parquet", "/year=2026/month=04/part-old.parquet"]
    reasons = {r.path.replace(T, ""): r.reason for r in manifests.stale_month_files(listing, ROOT).collect()}
    assert reasons == {"/year=2025/month=3/part-b.parquet": "unlisted", "/year=2026/month=04/part-old.parquet": "tombstoned"}


def test_markers_and_footprint(listing):
    runs = [(r.org, r.status) for r in inventory.last_successful_runs(listing, ROOT).collect()]
    assert runs == [("1", "SUCCESS")]
    foot = {(r.org, r.table_name): (r.file_count, r.total_bytes)
            for r in inventory.export_tree_footprint(listing, ROOT).collect()}
    assert foot == {("1", "billing_usage"): (10, 100), ("2", "billing_usage"): (1, 10)}
