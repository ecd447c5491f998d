from __future__ import annotations

import pytest

from tallyport.plans import billing_reports as br
from tests.helpers import assert_same, duck

JOBS = [
    (br.billing_window_rows, br.BILLING_WINDOW_ROWS_SQL),
    (br.late_correction_rows, br.LATE_CORRECTION_ROWS_SQL),
    (br.corrected_months, br.CORRECTED_PERIODS_SQL),
    (br.corrected_month_rows, br.CORRECTED_MONTH_ROWS_SQL),
    (br.rows_with_corrections, br.ROWS_WITH_CORRECTIONS_SQL),
    (br.monthly_stats, br.MONTHLY_STATS_SQL),
    (br.present_months, br.PRESENT_MONTHS_SQL),
    (br.billing_date_anomalies, br.BILLING_DATE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_selection_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_expected_periods(spark, sf001):
    periods = [r[0] for r in br.monthly_stats(spark, sf001).orderBy("billing_period").collect()]
    assert periods == ["2024-11", "2025-06", "2025-10", "2025-11", "2025-12", "2026-02"]
    corrected = {r[0] for r in br.corrected_months(spark, sf001).collect()}
    assert corrected == {"2024-11", "2025-06", "2025-10"}
