from __future__ import annotations

import pytest

from tallyport.plans import export_jobs as ej
from tests.helpers import assert_same, duck

EXPORTS = [
    (ej.billing_usage_monthly_export, ej.BILLING_USAGE_MONTHLY_EXPORT_SQL),
    (ej.billing_usage_backfill_export, ej.BILLING_USAGE_BACKFILL_EXPORT_SQL),
    (ej.billing_usage_catchup_export, ej.BILLING_USAGE_CATCHUP_EXPORT_SQL),
    (ej.billing_usage_full_history_export, ej.BILLING_USAGE_FULL_HISTORY_EXPORT_SQL),
    (ej.region_row_counts, ej.REGION_ROW_COUNTS_SQL),
]

SNAPSHOTS = [
    (ej.list_prices_snapshot, ej.LIST_PRICES_SNAPSHOT_SQL),
    (ej.clusters_snapshot, ej.CLUSTERS_SNAPSHOT_SQL),
    (ej.warehouses_snapshot, ej.WAREHOUSES_SNAPSHOT_SQL),
    (ej.jobs_snapshot, ej.JOBS_SNAPSHOT_SQL),
    (ej.managed_etl_snapshot, ej.MANAGED_ETL_SNAPSHOT_SQL),
    (ej.workspaces_snapshot, ej.WORKSPACES_SNAPSHOT_SQL),
    (ej.node_timeline_recent_snapshot, ej.NODE_TIMELINE_RECENT_SNAPSHOT_SQL),
    (ej.warehouse_events_recent_snapshot, ej.WAREHOUSE_EVENTS_RECENT_SNAPSHOT_SQL),
    (ej.job_run_timeline_recent_snapshot, ej.JOB_RUN_TIMELINE_RECENT_SNAPSHOT_SQL),
    (ej.query_history_recent_snapshot, ej.QUERY_HISTORY_RECENT_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", EXPORTS, ids=[j.__name__ for j, _ in EXPORTS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_exports_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job,sql", SNAPSHOTS, ids=[j.__name__ for j, _ in SNAPSHOTS])
def test_snapshots_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_daily_run_audit(spark, sf001):
    assert_same(ej.system_tables_daily_export(spark, sf001), duck(sf001), ej.SYSTEM_TABLES_DAILY_EXPORT_SQL)


def test_run_summary(spark, sf001):
    row = ej.export_run_summary(spark, sf001).first()
    assert row.status == "SUCCESS" and row.billing_cutoff == "2025-11-01"
    assert row.cutoff_mode == "watermark(2026-04-01)"
    assert row.skipped == [] and row.failed == []
    tables = [e.table for e in row.exported]
    assert tables == sorted(tables) and len(tables) == 11


def test_readback_checks(spark, sf001):
    rows = ej.export_readback_check(spark, sf001).collect()
    assert rows and all(r.matches for r in rows)
    assert sorted(r.billing_period for r in rows) == ["2024-11", "2025-06", "2025-10", "2025-11", "2025-12", "2026-02"]
    snaps = ej.snapshot_readback_check(spark, sf001).collect()
    assert len(snaps) == 10 and all(r.matches for r in snaps)


def test_manifests_and_tombstones(spark, sf001):
    mans = ej.monthly_manifest_publish(spark, sf001).collect()
    assert len({m.assembly_id for m in mans}) == len(mans) == 6
    assert all(m.paths and m.run_ts == "2025-12-20T00:00:00Z" and m.lookback_days == 3 for m in mans)
    tomb = ej.retraction_tombstones(spark, sf001).collect()
    assert [(t.billing_period, t.row_count, t.paths, t.date_from, t.date_to) for t in tomb] == [
        ("2026-04", 0, [], "2026-04-01", "2026-04-01")]


def test_failure_drill(spark, odd):
    rows = {r.table_name: r for r in ej.daily_run_with_failures(spark, odd).collect()}
    clean = {r.table_name: r.row_count for r in ej.system_tables_daily_export(spark, odd).collect()}
    outcomes = {"query_history": "skipped", "clusters": "failed"}
    assert len(rows) == 11
    for name, row in rows.items():
        assert row.outcome == outcomes.get(name, "exported")
        assert row.row_count == (None if name in outcomes else clean[name])
        assert (row.error is None) == (name not in outcomes)
        assert (row.run_status, row.marker_written) == ("FAILED", False)
