"""Physical-plan checks: filters reach the scan, lookups are broadcast, no Python runs per row."""

from __future__ import annotations

import os

from tallyport.functions.periods import period_columns
from tallyport.operators import enrich, selection, sinks
from tallyport.plans import context


def plan_text(df) -> str:
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    previous = spark.conf.get(key)
    spark.conf.set(key, "4000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, previous)


def test_export_plan_shape(spark, sf001):
    s = context.run_settings(bucket="unused")
    source = context.load(spark, sf001, "billing_usage")
    picked = selection.select_with_corrections(source, "usage_date", s.previous_month_start, s.correction_cutoff)
    enriched = enrich.attach_region(picked, context.load(spark, sf001, "workspaces"), s.region_overrides,
                                    s.region())
    plan = plan_text(sinks.cluster_by_month(period_columns(enriched, "usage_date")))
    assert "GreaterThanOrEqual(usage_date,2025-11-01)" in plan
    assert "LessThan(usage_date,2025-07-01)" in plan          # a corrected month's range reaches the scan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recent_snapshot_filter_is_pushed(spark, sf001):
    s = context.run_settings(bucket="unused")
    df = selection.recency_filter(context.load(spark, sf001, "node_timeline"), "start_time", s.metric_cutoff)
    plan = plan_text(df)
    assert "GreaterThanOrEqual(start_time,2025-11-20" in plan


def test_tenant_listing_filter_is_pushed(spark, sf001):
    from pyspark.sql import functions as F

    listing = context.load(spark, sf001, "export_files")
    plan = plan_text(listing.where(F.col("path").startswith("s3://billing-exports-demo/org=1/cloud=aws/")))
    assert "StringStartsWith(path,s3://billing-exports-demo/org=1/cloud=aws/)" in plan
    assert os.path.basename(sf001) == "sf0.01"


def _partial_before_exchange(plan: str) -> bool:
    """True when a map-side (partial) aggregate feeds the first hash exchange."""
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any("HashAggregate" in line and "partial_" in line for line in lines[exchange + 1:])


def test_hot_keys_are_pre_aggregated(spark, sf001):
    from tallyport.functions.periods import period_key
    from tallyport.operators import fingerprint
    from tallyport.plans import billing_reports, region_reports

    assert _partial_before_exchange(plan_text(billing_reports.monthly_stats(spark, sf001)))
    assert _partial_before_exchange(plan_text(region_reports.unknown_workspace_rows(spark, sf001)))
    source = context.load(spark, sf001, "billing_usage")
    fp = fingerprint.fingerprint(source.withColumn("p", period_key("usage_date")), "p")
    assert _partial_before_exchange(plan_text(fp))
