from __future__ import annotations

import os
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import functions as F

from tallyport.plans import consumer, downstream_jobs as dj
from tallyport.plans import monthly_export as me
from tallyport.plans.context import run_settings
from tallyport.plans.export_jobs import enriched_schema
from tests.helpers import spark_rows


def brute_force_replay(rows: pd.DataFrame, first: date, last: date, lookback: int = 7) -> dict:
    """Day-by-day replay written directly over the raw rows, month by month."""
    rows = rows[rows["usage_date"].notna()].copy()
    rows["period"] = rows["usage_date"].map(lambda d: d.strftime("%Y-%m"))
    published: dict[str, tuple[int, date]] = {}
    day = first
    while day <= last:
        visible = rows[rows["ingestion_date"] < day]
        prev = (day.replace(day=1) - timedelta(days=1)).replace(day=1)
        cutoff = prev
        if published:
            newest = max(published)
            cutoff = min(prev, date(int(newest[:4]), int(newest[5:]), 1))
        cp = cutoff.strftime("%Y-%m")
        k = day - timedelta(days=lookback)
        touched = {}
        for period, group in visible.groupby("period"):
            recent = ((group["ingestion_date"] >= k) & (group["usage_date"] < cutoff)).any()
            if period >= cp or recent:
                touched[period] = (len(group), day)
        for period in list(published):
            if period >= cp and period not in touched:
                touched[period] = (0, day)
        published.update(touched)
        day += timedelta(days=1)
    return published


def test_replay_matches_brute_force(spark, odd):
    got = {r.billing_period: (r.row_count, r.last_run) for r in dj.daily_export_replay(spark, odd).collect()}
    raw = spark.read.parquet(os.path.join(odd, "billing_usage.parquet")).select("usage_date", "ingestion_date").toPandas()
    want = brute_force_replay(raw, dj.REPLAY_FIRST_DAY, dj.REPLAY_LAST_DAY)
    assert got == want


def test_consumer_follows_manifests(spark, sf001, scratch):
    source = spark.read.parquet(os.path.join(sf001, "billing_usage.parquet"))
    workspaces = spark.read.parquet(os.path.join(sf001, "workspaces.parquet"))
    schema = enriched_schema(source)
    settings = run_settings(bucket=os.path.join(scratch, "tree"), backfill_months=2)
    first = me.export_monthly(spark, source, workspaces, settings)
    target = os.path.join(scratch, "consumer")
    report = {r.billing_period: r.action for r in consumer.sync_consumer(spark, first.table_root, target, schema).collect()}
    assert set(report.values()) == {"replace"}
    again = {r.billing_period: r.action for r in consumer.sync_consumer(spark, first.table_root, target, schema).collect()}
    assert set(again.values()) == {"unchanged"}
    copy = consumer.consumer_rows(spark, target, schema).drop("billing_period", "assembly_id")
    expected = me.read_back_export(spark, first, schema).drop("year", "month")
    assert spark_rows(copy) == spark_rows(expected.select(*copy.columns))


def test_consumer_report_job(spark, sf001):
    rows = {r.billing_period: r for r in dj.consumer_month_replace(spark, sf001).collect()}
    assert rows["2025-09"].action == "unchanged"
    assert rows["2025-11"].action == "replace"
    assert rows["2026-04"].action == "clear" and rows["2026-04"].row_count == 0
