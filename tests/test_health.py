from __future__ import annotations

import pytest

from tallyport.plans import health_reports as hr
from tests.helpers import assert_same, duck

JOBS = [(hr.daily_export_preview, hr.DAILY_EXPORT_PREVIEW_SQL),
        (hr.tenant_export_health, hr.TENANT_EXPORT_HEALTH_SQL),
        (hr.stale_month_files, hr.STALE_MONTH_FILES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_health_reports_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_preview_names_the_tombstone(spark, sf001):
    rows = {r.billing_period: (r.action, r.reason) for r in hr.daily_export_preview(spark, sf001).collect()}
    assert rows["2026-04"] == ("tombstone", "retracted")
    assert rows["2025-06"] == ("export", "correction") and rows["2025-12"] == ("export", "window")


def test_tombstoned_files_are_stale(spark, sf001):
    rows = [r for r in hr.stale_month_files(spark, sf001).collect() if (r.org, r.cloud) == ("1", "aws")]
    assert [(r.billing_period, r.reason) for r in rows] == [("2026-04", "tombstoned")]
