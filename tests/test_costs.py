"""Cost and usage reports against DuckDB, and their operators on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallyport.operators import activity, costs
from tallyport.plans import cost_reports as cr
from tallyport.plans import usage_reports as ur
from tallyport.plans.context import load
from tests.conftest import scale_dir
from tests.helpers import assert_same, duck

JOBS = [
    (cr.focus_cost_export, cr.FOCUS_COST_EXPORT_SQL),
    (cr.resource_monthly_cost, cr.RESOURCE_MONTHLY_COST_SQL),
    (cr.team_chargeback, cr.TEAM_CHARGEBACK_SQL),
    (cr.closed_month_changes, cr.CLOSED_MONTH_CHANGES_SQL),
    (cr.cost_spike_alerts, cr.COST_SPIKE_ALERTS_SQL),
    (cr.month_end_forecast, cr.MONTH_END_FORECAST_SQL),
    (cr.warehouse_cost_by_user, cr.WAREHOUSE_COST_BY_USER_SQL),
    (cr.job_failure_cost, cr.JOB_FAILURE_COST_SQL),
    (ur.cluster_utilisation_report, ur.CLUSTER_UTILISATION_REPORT_SQL),
    (ur.resource_last_use, ur.RESOURCE_LAST_USE_SQL),
]
START = datetime(2025, 12, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reports_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_price_valid_at_a_moment(spark):
    day = lambda n: START + timedelta(days=n)
    prices = [(0, 10, "1"), (5, 8, "2"), (5, 7, "3"), (5, None, "x"), (20, None, "4"), (20, None, "4"), (0, 10, "1")]
    rows = spark.createDataFrame([("s", "AWS", "DBU", "USD", day(a), None if b is None else day(b), (p,)) for a, b, p in prices],
                                 "sku_name string, cloud string, usage_unit string, currency_code string, price_start_time timestamp, "
                                 "price_end_time timestamp, pricing struct<default:string>")
    used = spark.createDataFrame([(n, "s", "AWS", "DBU", day(n), 2.0) for n in range(-1, 25)],
                                 "n int, sku_name string, cloud string, usage_unit string, usage_start_time timestamp, usage_quantity double")

    def price(n):
        applies = [(a, float(p) if p != "x" else -1.0) for a, b, p in prices if a <= n and (b is None or n < b)]
        best = max(applies, default=(0, -1.0))[1]
        return None if best < 0 else best

    got = {r.n: (r.unit_price, r.list_cost) for r in costs.with_list_cost(used, rows).collect()}
    assert got == {n: (price(n), None if price(n) is None else 2 * price(n)) for n in range(-1, 25)}


def test_forecast_continues_a_line(spark):
    today = date(2025, 12, 31)
    rows = [(product, today + timedelta(days=n), cost(n)) for n in range(-100, 3) for product, cost in
            {"grows": lambda n: 200.0 + n, "ends": lambda n: -float(n), None: lambda n: None}.items()]
    got = costs.month_end_forecast(spark.createDataFrame(rows, "product string, usage_date date, list_cost double"), today, 100, 2)
    found = {(r["product"], r.billing_period): (round(r.booked_cost, 6), round(r.forecast_cost, 6)) for r in got.collect()}
    booked = sum(200 + n for n in range(-30, 0))
    assert found == {
        ("grows", "2025-12"): (booked, booked + 200), ("grows", "2026-01"): (0, sum(200 + n for n in range(1, 32))),
        ("grows", "2026-02"): (0, sum(200 + n for n in range(32, 60))), ("ends", "2025-12"): (465, 465), ("ends", "2026-01"): (0, 0),
        ("ends", "2026-02"): (0, 0), ("unassigned", "2025-12"): (0, 0), ("unassigned", "2026-01"): (0, 0), ("unassigned", "2026-02"): (0, 0)}


def test_forecast_of_a_past_quarter(spark):
    folder = scale_dir("sf0.1")
    records = costs.costed_records(load(spark, folder, "billing_usage"), load(spark, folder, "list_prices"), product=F.col("billing_origin_product"))
    forecast = costs.month_end_forecast(records, date(2025, 8, 20)).groupBy("billing_period").agg(F.sum("forecast_cost").alias("forecast"))
    spent = records.groupBy("billing_period").agg(F.sum("list_cost").alias("spent"))
    rows = forecast.join(spent, "billing_period").collect()
    assert len(rows) == 4 and all(abs(r.forecast - r.spent) < 0.2 * r.spent for r in rows)


def test_months_without_paying_teams(spark):
    rows = [("1", "a", 3.0), ("1", "b", 1.0), ("1", None, 2.0), ("2", None, 5.0), ("3", "a", -1.0), ("3", "", 4.0), ("4", "a", 0.0), ("5", "a", None)]
    records = spark.createDataFrame(rows, "billing_period string, team string, list_cost double")
    got = {(r.billing_period, r.team): (r.direct_cost, r.shared_cost, r.total_cost) for r in costs.shared_by_team(records).collect()}
    assert got == {("1", "a"): (3, 1.5, 4.5), ("1", "b"): (1, 0.5, 1.5), ("2", ""): (5, 0, 5), ("3", "a"): (-1, 0, -1), ("3", ""): (4, 0, 4),
                   ("4", "a"): (0, 0, 0), ("5", "a"): (0, 0, 0)}


def test_warehouse_times_match_a_minute_by_minute_count(spark):
    draw = random.Random(7)
    minutes, end = 3 * 1440, START + timedelta(days=3)
    at = lambda m: START + timedelta(minutes=m)
    events, statements, want = [], [], {}
    for w in range(12):
        own = [(draw.choice([draw.randrange(-2000, minutes + 200), 1440 * draw.randrange(4)]), draw.choice(["STARTING", "RUNNING", "STOPPED", "STOPPING", None]))
               for _ in range(draw.choice([1, 3, 30]))]
        ran = [(s, s + draw.choice([0, -3, 1, 50, 2000])) for s in (draw.randrange(-100, minutes) for _ in range(draw.choice([0, 4, 60])))]
        events += [(str(w), at(m), kind) for m, kind in own]
        statements += [(str(w), at(a), at(b)) for a, b in ran] * 2
        up = busy = idle = longest = stretch = 0
        for m in range(minutes):
            last = max((t for t, _ in own if t <= m), default=None)
            running = last is not None and not any(t == last and kind in activity.DOWN for t, kind in own)
            works = any(a <= m < b for a, b in ran)
            stretch = stretch + 1 if running and not works else 0
            up, busy, idle, longest = up + running, busy + (running and works), idle + (running and not works), max(longest, stretch)
        want[str(w)] = tuple(60 * x for x in (up, busy, idle, longest))
    statements.append(("elsewhere", at(0), at(9)))
    got = activity.warehouse_times(spark.createDataFrame(events, "warehouse string, at timestamp, type string"),
                                   spark.createDataFrame(statements, "warehouse string, start timestamp, end timestamp"), START, end)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_idle_report_covers_every_warehouse(spark, odd):
    rows = ur.warehouse_idle_time(spark, odd).collect()
    assert len(rows) == duck(odd).execute("SELECT count(DISTINCT warehouse_id) FROM warehouse_events").fetchone()[0]
    assert all(abs(r.up_seconds - r.busy_seconds - r.idle_seconds) <= 1 and r.longest_idle_seconds <= r.idle_seconds for r in rows)


def test_percentiles_match_sorted_values(spark):
    draw = random.Random(3)
    groups = {str(n): [draw.choice([draw.uniform(-5, 200), 7.5, 0.0]) for _ in range(n)] for n in (1, 2, 19, 20, 21, 100, 1000)}
    values = spark.createDataFrame([(k, v) for k, own in groups.items() for v in own], "k string, value double")
    got = {r.k: (r.n, r.percentile) for r in activity.exact_percentiles(values, ["k"], 0.95).collect()}
    assert got == {k: (len(own), sorted(own)[-(-len(own) * 95 // 100) - 1]) for k, own in groups.items()}
