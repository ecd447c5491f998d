"""Repairs of an export that no daily run would make, and a replay of how it recovers from outages."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.periods import date_literal, period_columns, period_from_parts, period_key
from tallyport.operators import enrich, inventory, manifests, selection, sinks
from tallyport.plans import monthly_export as me
from tallyport.plans.context import LISTED_EXPORT_ROOT, fresh_output_root, load, run_settings
from tallyport.session import checkpointed
from tallyport.settings import ExportSettings
from tallyport.sources import storage

BILLING = "billing_usage"


def months_to_repair(source: DataFrame, listing: DataFrame, settings: ExportSettings, root: str | None) -> DataFrame:
    """(billing_period, reason, row_count) of every older month that consumers lack or hold outdated.

    Older are the months before the previous one that the next daily run does not select. Reasons, the first that
    holds: ``unpublished`` (no readable manifest), ``withdrawn`` (a tombstone though there are rows), ``missing_files``
    (the manifest names files that are not stored), ``outdated`` (rows arrived after it was published) and ``retracted``
    (no rows, but no tombstone either). The source is reduced to one row per month before it meets the manifests.
    """
    cutoff, _ = me.export_window(settings, me.tree_state(listing, settings, root, BILLING).watermark)
    corrections = settings.correction_cutoff
    corrected = F.lit(False) if corrections is None else F.col("ingestion_date") >= date_literal(corrections)
    sums = (source.where(F.col("usage_date").isNotNull()).groupBy(period_key("usage_date").alias("billing_period"))
            .agg(F.count("*").alias("row_count"), F.max("ingestion_date").alias("newest"), F.bool_or(corrected).alias("corrected")))
    own = (F.col("org") == settings.org) & (F.col("cloud") == settings.cloud)
    stored = listing.where(~F.col("is_dir")).select(F.col("path").alias("data_path"))
    rows = manifests.manifest_rows(listing, root, BILLING).where(own)
    lost = (rows.where("readable").select("path", F.explode("paths").alias("data_path")).join(stored, "data_path", "left_anti")
            .select("path").distinct().withColumn("lost", F.lit(True)))
    known = rows.join(lost, "path", "left").select(
        period_from_parts("year", "month").alias("billing_period"), "readable", (F.col("readable") & F.coalesce("is_tombstone", F.lit(False))).alias("tombstone"),
        "lost", F.expr("try_cast(substring(run_ts, 1, 10) AS date)").alias("published"), F.lit(True).alias("listed"))
    months = sums.join(known, "billing_period", "full")
    reason = (F.when(F.col("row_count").isNull(), F.when(~F.col("tombstone"), "retracted"))
              .when(~F.coalesce("readable", F.lit(False)), "unpublished").when(F.col("tombstone"), "withdrawn").when(F.col("lost"), "missing_files")
              .when(F.col("newest") > F.col("published"), "outdated"))
    least = min(cutoff, settings.previous_month_start).isoformat()[:7]
    return (months.where((F.col("billing_period") < least) & ~F.coalesce("corrected", F.lit(False)))
            .select("billing_period", reason.alias("reason"), F.coalesce("row_count", F.lit(0)).alias("row_count")).where("reason IS NOT NULL"))


def repair_months(spark: SparkSession, source: DataFrame, workspaces: DataFrame, settings: ExportSettings, listing: DataFrame,
                  root: str | None) -> DataFrame:
    """Republish the months that need it, each whole, and withdraw the retracted ones; returns what was repaired.

    Other months are not touched. A manifest follows its month's data, so a repair that fails midway is repeated.
    """
    repaired = checkpointed(months_to_repair(source, listing, settings, root))  # one row per month
    reasons = {row.billing_period: row.reason for row in repaired.collect()}
    retracted = sorted(period for period, reason in reasons.items() if reason == "retracted")
    rewritten = sorted(set(reasons) - set(retracted))
    table_root = settings.table_path(BILLING)
    documents = me.tombstone_documents(spark, table_root, retracted, settings, BILLING)
    if rewritten:
        rows = selection.rows_in_periods(source, "usage_date", rewritten)
        located = enrich.attach_region(rows, workspaces, settings.region_overrides, settings.region())
        sinks.overwrite_months(period_columns(located, "usage_date"), table_root)
        documents = documents.union(me.month_manifest_documents(spark, table_root, rewritten, settings, BILLING))
    if reasons:
        sinks.write_documents(documents, table_root)
    return repaired


def billing_repair_export(spark: SparkSession, folder: str) -> DataFrame:
    """Repair of a tenant's export: every older month that consumers lack or hold outdated, with the reason."""
    settings = run_settings(bucket=fresh_output_root(spark, "repair"))
    return repair_months(spark, load(spark, folder, BILLING), load(spark, folder, "workspaces"), settings,
                         load(spark, folder, "export_files"), LISTED_EXPORT_ROOT)


def outage_recovery_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What a tenant's runs publish after a crashed first run and two long outages, from an empty tree.

    The run of 2025-07-03 dies when it has created its first month folder. Later runs see the rows that had
    arrived by their day and take their start from the folders that earlier ones left.
    """
    source = load(spark, folder, BILLING)
    root = fresh_output_root(spark, "outages")
    storage.create_folder(me.month_folder(run_settings(bucket=root).table_path(BILLING), "2025-07"))
    runs = []
    for day in (datetime(2025, 10, 10, tzinfo=timezone.utc), datetime(2025, 12, 20, tzinfo=timezone.utc)):
        settings = run_settings(bucket=root, as_of=day)
        result = me.export_monthly(spark, source.where(F.col("ingestion_date") < date_literal(day.date())), None, settings)
        # Pinned, because the next run replaces manifests.
        runs.append(checkpointed(me.read_manifests(spark, result.table_root, result.periods).select(
            date_literal(day.date()).alias("run_date"), date_literal(result.cutoff).alias("cutoff"), "billing_period", "row_count")))
    return reduce(DataFrame.union, runs)


# DuckDB statements for the jobs above, over views named after the tables.
OUTAGE_RECOVERY_REPLAY_SQL = """
WITH months AS (SELECT *, strftime(usage_date, '%Y-%m') AS p FROM billing_usage WHERE usage_date IS NOT NULL
), first AS (
  SELECT DATE '2025-10-10' AS run_date, DATE '2025-07-01' AS cutoff, p, count(*) AS n FROM months m
  WHERE ingestion_date < DATE '2025-10-10' AND (usage_date >= DATE '2025-07-01' OR p IN (
    SELECT p FROM months WHERE ingestion_date >= DATE '2025-10-03' AND ingestion_date < DATE '2025-10-10'))
  GROUP BY ALL
), next AS (
  SELECT least(DATE '2025-11-01', greatest(DATE '2025-07-01', CAST(coalesce(max(p), '2025-07') || '-01' AS DATE))) AS cutoff FROM first
), second AS (
  SELECT DATE '2025-12-20' AS run_date, cutoff, p, count(*) AS n FROM months m, next
  WHERE ingestion_date < DATE '2025-12-20' AND (usage_date >= cutoff OR p IN (
    SELECT p FROM months WHERE ingestion_date >= DATE '2025-12-13' AND ingestion_date < DATE '2025-12-20'))
  GROUP BY ALL
)
SELECT run_date, cutoff, p AS billing_period, n AS row_count FROM first UNION ALL SELECT run_date, cutoff, p, n FROM second"""

BILLING_REPAIR_EXPORT_SQL = r"""
WITH files AS (
  SELECT *, replace(regexp_extract(path, 'table=billing_usage/year=([0-9]{4})/month=', 1) || '-' ||
                    lpad(regexp_extract(path, '/month=(0?[1-9]|1[0-2])/manifest.json$', 1), 2, '0'), ' ', '') AS p
  FROM export_files
  WHERE regexp_matches(path, '^s3://billing-exports-demo/org=1/cloud=aws/source=system_tables/table=billing_usage/year=[0-9]{4}/month=(0?[1-9]|1[0-2])/manifest.json$')
), docs AS (SELECT p, CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS doc FROM files
), known AS (
  SELECT p, doc, coalesce(json_type(doc, '$.assemblyId') = 'VARCHAR' AND json_type(doc, '$.billing_period') = 'VARCHAR'
                          AND json_type(doc, '$.row_count') IN ('UBIGINT', 'BIGINT'), false) AS readable,
         coalesce(CAST(doc->>'$.row_count' AS BIGINT) = 0 AND coalesce(json_array_length(doc, '$.dataFiles'), 0) = 0, false) AS empty,
         p IN (SELECT p FROM (SELECT p, unnest(flatten(CAST(doc->'$.dataFiles[*].paths' AS VARCHAR[][]))) AS f FROM docs)
               WHERE f NOT IN (SELECT path FROM export_files)) AS lost
  FROM docs
), months AS (
  SELECT strftime(usage_date, '%Y-%m') AS p, count(*) AS n, max(ingestion_date) AS newest, bool_or(ingestion_date >= DATE '2025-12-13') AS corrected
  FROM billing_usage WHERE usage_date IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT coalesce(m.p, k.p) AS billing_period,
         CASE WHEN n IS NULL THEN CASE WHEN NOT (readable AND empty) THEN 'retracted' END
              WHEN NOT coalesce(readable, false) THEN 'unpublished' WHEN empty THEN 'withdrawn' WHEN lost THEN 'missing_files'
              WHEN newest > TRY_CAST(left(doc->>'$.run_ts', 10) AS DATE) THEN 'outdated' END AS reason, coalesce(n, 0) AS row_count, corrected
  FROM months m FULL JOIN known k ON m.p = k.p
)
SELECT billing_period, reason, row_count FROM judged WHERE billing_period < '2025-11' AND reason IS NOT NULL AND NOT coalesce(corrected, false)"""
