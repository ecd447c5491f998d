from __future__ import annotations

import pytest

from tallyport.plans import tree_reports as tr
from tests.helpers import assert_same, duck

JOBS = [
    (tr.partition_inventory, tr.PARTITION_INVENTORY_SQL),
    (tr.malformed_partition_dirs, tr.MALFORMED_PARTITION_DIRS_SQL),
    (tr.export_watermarks, tr.EXPORT_WATERMARKS_SQL),
    (tr.export_window_cutoffs, tr.EXPORT_WINDOW_CUTOFFS_SQL),
    (tr.tenants_needing_catchup, tr.TENANTS_NEEDING_CATCHUP_SQL),
    (tr.last_successful_runs, tr.LAST_SUCCESSFUL_RUNS_SQL),
    (tr.export_tree_footprint, tr.EXPORT_TREE_FOOTPRINT_SQL),
    (tr.published_manifests, tr.PUBLISHED_MANIFESTS_SQL),
    (tr.invalid_manifests, tr.INVALID_MANIFESTS_SQL),
    (tr.months_missing_manifest, tr.MONTHS_MISSING_MANIFEST_SQL),
    (tr.tombstoned_months_with_files, tr.TOMBSTONED_MONTHS_WITH_FILES_SQL),
    (tr.manifest_missing_files, tr.MANIFEST_MISSING_FILES_SQL),
    (tr.unlisted_month_files, tr.UNLISTED_MONTH_FILES_SQL),
    (tr.retracted_months, tr.RETRACTED_MONTHS_SQL),
    (tr.incomplete_month_repair, tr.INCOMPLETE_MONTH_REPAIR_SQL),
    (tr.changed_months_since_last_run, tr.CHANGED_MONTHS_SINCE_LAST_RUN_SQL),
    (tr.missed_correction_months, tr.MISSED_CORRECTION_MONTHS_SQL),
    (tr.multi_tenant_daily_export, tr.MULTI_TENANT_DAILY_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tree_jobs_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_known_findings(spark, sf001):
    assert [r[0] for r in tr.retracted_months(spark, sf001).collect()] == ["2026-04"]
    cut = {(r.org, r.cloud): (r.cutoff.isoformat(), r.cutoff_mode)
           for r in tr.export_window_cutoffs(spark, sf001).collect()}
    assert cut[("1", "aws")] == ("2025-11-01", "watermark(2026-04-01)")
    behind = {(r.org, r.cloud): r.months_behind for r in tr.tenants_needing_catchup(spark, sf001).collect()}
    assert behind[("1003", "azure")] == 2
