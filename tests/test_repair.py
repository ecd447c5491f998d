"""Repairs of exports, recovery from outages and compaction of continuous exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyport.functions.paths import stored_path
from tallyport.plans import monthly_export as me
from tallyport.plans import repair
from tallyport.plans.context import run_settings
from tallyport.streaming import compaction
from tallyport.streaming import exports as sx
from tests.helpers import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_recovery_from_outages(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(repair.outage_recovery_replay(spark, folder), duck(folder), repair.OUTAGE_RECOVERY_REPLAY_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_repair_finds_what_sql_finds(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(repair.billing_repair_export(spark, folder), duck(folder), repair.BILLING_REPAIR_EXPORT_SQL)


def test_repair_touches_only_broken_months(spark, odd, scratch):
    source = spark.read.parquet(os.path.join(odd, "billing_usage.parquet"))
    workspaces = spark.read.parquet(os.path.join(odd, "workspaces.parquet"))
    settings = run_settings(bucket=scratch)
    root = settings.table_path("billing_usage")
    me.export_monthly(spark, source, workspaces, settings.with_(backfill_months=24))
    listing = lambda: me.list_export_tree(spark, scratch)
    assert repair.repair_months(spark, source, workspaces, settings, listing(), None).count() == 0
    before = {r.billing_period: r.assembly_id for r in me.read_manifests(spark, root).collect()}
    # Made-up damage: a manifest cut off, and another month's rows gone from the source.
    with open(f"{root}/year=2025/month=03/manifest.json", "w") as file:
        file.write('{"assemblyId": "x')
    os.remove(f"{root}/year=2025/month=03/.manifest.json.crc")
    left = source.where("date_format(usage_date, 'yyyy-MM') != '2025-04'")
    repaired = {r.billing_period: r.reason for r in repair.repair_months(spark, left, workspaces, settings, listing(), None).collect()}
    assert repaired == {"2025-03": "unpublished", "2025-04": "retracted"}
    after = {r.billing_period: r for r in me.read_manifests(spark, root).collect()}
    assert {p for p in before if after[p].assembly_id != before[p]} == set(repaired)
    assert after["2025-04"].is_tombstone and after["2025-03"].row_count == left.where("date_format(usage_date, 'yyyy-MM') = '2025-03'").count()


def test_compaction_keeps_rows_and_lets_the_stream_resume(spark, odd, scratch):
    source = spark.read.parquet(os.path.join(odd, "billing_usage.parquet"))
    settings, checkpoint = run_settings(bucket=os.path.join(scratch, "out")), os.path.join(scratch, "checkpoint")
    root, schema = settings.table_path("billing_usage"), source.schema.add("region", "string")
    parts = [F.col("ingestion_date") < F.lit(day).cast("date") for day in ("2025-06-01", "2025-11-15", "2100-01-01")]
    versions = lambda: {r.billing_period: r.assembly_id for r in me.read_manifests(spark, root).collect()}
    for k, part in enumerate(parts):
        source.where(part if k == 0 else part & ~parts[k - 1]).write.parquet(os.path.join(scratch, "inbox", str(k)))
        stream = sx.read_stream(spark, os.path.join(scratch, "inbox", "*"), source.schema)
        sx.start_billing_stream(stream, None, settings, checkpoint).awaitTermination()
        if k == 1:
            # A micro-batch that was not finished is written again, so its files are left alone.
            os.rename(os.path.join(checkpoint, "commits", "1"), os.path.join(checkpoint, "1"))
            files = compaction.compact_months(spark, settings, checkpoint, schema).collect()
            assert all(r.files_before == r.files_after for r in files)
            os.rename(os.path.join(checkpoint, "1"), os.path.join(checkpoint, "commits", "1"))
        if k:
            old = versions()
            files = {r.billing_period: r for r in compaction.compact_months(spark, settings, checkpoint, schema).collect()}
            assert {r.files_after for r in files.values()} == {1} and max(r.files_before for r in files.values()) > 1
            assert {p for p, v in versions().items() if v != old[p]} == {p for p, r in files.items() if r.files_before > 1}
        expected = source.where(part & F.col("usage_date").isNotNull())
        rows = sx.read_stream_export(spark, root, schema)
        assert (k, rows.count()) == (k, expected.count())
        assert spark_rows(rows.drop("region", "year", "month")) == spark_rows(expected)
    old = versions()
    compaction.compact_months(spark, settings, checkpoint, schema)
    assert versions() == old


def test_a_month_is_compacted_without_a_shuffle(spark, scratch, capsys):
    # Made-up rows in three files, of which two are listed.
    folder, rows = os.path.join(scratch, "year=2025", "month=03"), spark.range(90).withColumn("usage_date", F.lit("2025-03-01").cast("date"))
    for k in range(3):
        rows.where(F.col("id") % 3 == k).coalesce(1).write.parquet(os.path.join(folder, f"batch=a-{k}"))
    listed = spark.read.parquet(folder).where("batch != 'a-1'").select(stored_path().alias("path")).distinct()
    month = compaction.month_in_one_part(spark, folder, listed, rows.schema)
    assert sorted(r.id for r in month.collect()) == [k for k in range(90) if k % 3 != 1]
    month.write.parquet(os.path.join(folder, "batch=new"))
    assert len([f for f in os.listdir(os.path.join(folder, "batch=new")) if f.endswith(".parquet")]) == 1
    capsys.readouterr()
    month.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "REPARTITION" not in plan
