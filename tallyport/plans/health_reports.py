"""Operational reports that combine the export tree with the billing source, per tenant.

* ``daily_export_preview`` is a dry run of one tenant's next daily export: which months it will
  rewrite (and why) and which it will tombstone, with row counts, without writing anything.
* ``tenant_export_health`` is one row per tenant summarising the state of its tree: last clean
  run, watermark and lag, and counts of every kind of inconsistency the tree reports find.
* ``stale_month_files`` lists the Parquet files consumers never load, as cleanup candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.operators import inventory, manifests, selection, stats
from tallyport.plans import billing_reports, tree_reports
from tallyport.plans import monthly_export as me
from tallyport.plans.context import LISTED_EXPORT_ROOT, load, run_settings

ROOT = LISTED_EXPORT_ROOT


def daily_export_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Months the tenant's next daily run exports ('window' or 'correction') or tombstones."""
    settings = run_settings(bucket=ROOT)
    listing = load(spark, folder, "export_files")
    source = load(spark, folder, "billing_usage")
    state = me.tree_state(listing, settings, ROOT, "billing_usage")
    cutoff, _ = me.export_window(settings, state.watermark)
    picked = selection.select_with_corrections(source.select("usage_date", "ingestion_date"), "usage_date",
                                               cutoff, settings.correction_cutoff)
    months = stats.monthly_stats(picked, "usage_date")
    cutoff_period = cutoff.strftime("%Y-%m")
    exported = months.select(
        "billing_period", F.lit("export").alias("action"),
        F.when(F.col("billing_period") >= cutoff_period, F.lit("window")).otherwise(F.lit("correction"))
        .alias("reason"), "row_count")
    published = spark.createDataFrame([(p,) for p in state.with_manifest], "billing_period string")
    tombstones = (published.where(F.col("billing_period") >= cutoff_period)
                  .join(months.select("billing_period"), "billing_period", "left_anti")
                  .select("billing_period", F.lit("tombstone").alias("action"), F.lit("retracted").alias("reason"),
                          F.lit(0).cast("bigint").alias("row_count")))
    return exported.unionByName(tombstones)


def _per_tenant(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("org", "cloud").agg(F.count(F.lit(1)).alias(name))


def tenant_export_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: last clean run, watermark and months behind, and counts of tree problems.

    Every input is first aggregated to one row per tenant, so the final joins are between
    tenant-sized tables.
    """
    settings = run_settings(bucket=ROOT)
    listing = load(spark, folder, "export_files")
    marks = inventory.export_watermarks(listing, ROOT, "billing_usage")
    prev = F.lit(settings.previous_month_start)
    behind = F.when(F.col("watermark").isNotNull(),
                    F.greatest(F.lit(0), F.months_between(prev, F.col("watermark")).cast("int")))
    runs = inventory.last_successful_runs(listing, ROOT).select(
        "org", "cloud", F.col("run_ts").alias("last_run_ts"), F.col("status").alias("last_status"))
    rows = manifests.manifest_rows(listing, ROOT)
    invalid = _per_tenant(rows.where(~F.col("readable")), "invalid_manifests")
    missing_manifest = _per_tenant(manifests.months_missing_manifest(listing, ROOT), "months_missing_manifest")
    missing_files = _per_tenant(
        manifests.manifest_data_paths(listing, ROOT).join(
            listing.where(~F.col("is_dir")).select(F.col("path").alias("data_path")), "data_path", "left_anti"),
        "missing_files")
    parquet = inventory.month_folder_files(listing, ROOT).where(inventory.is_parquet())
    named = manifests.manifest_data_paths(listing, ROOT).select(*inventory.FOLDER_KEY, F.col("data_path").alias("path"))
    readable = rows.where("readable").select(*inventory.FOLDER_KEY)
    unlisted = _per_tenant(parquet.join(readable, inventory.FOLDER_KEY, "left_semi")
                           .join(named, inventory.FOLDER_KEY + ["path"], "left_anti"), "unlisted_files")
    out = marks.select("org", "cloud", "watermark", behind.alias("months_behind"))
    for part in (runs, invalid, missing_manifest, missing_files, unlisted):
        out = out.join(part, ["org", "cloud"], "left")
    counts = ["invalid_manifests", "months_missing_manifest", "missing_files", "unlisted_files"]
    return out.select("org", "cloud", "watermark", "months_behind", "last_run_ts", "last_status",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def stale_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files no readable manifest names (withdrawn or unlisted), with size and age: cleanup candidates."""
    return manifests.stale_month_files(load(spark, folder, "export_files"), ROOT)


# DuckDB statements for the reports, built from the tree and billing statements they combine
# (tenant org=1/aws, run of 2025-12-20, cutoff 2025-11-01).
DAILY_EXPORT_PREVIEW_SQL = f"""
SELECT billing_period, 'export' AS action,
       CASE WHEN billing_period >= '2025-11' THEN 'window' ELSE 'correction' END AS reason, row_count
FROM ({billing_reports.MONTHLY_STATS_SQL})
UNION ALL
SELECT billing_period, 'tombstone', 'retracted', CAST(0 AS BIGINT) FROM ({tree_reports.RETRACTED_MONTHS_SQL})
"""

TENANT_EXPORT_HEALTH_SQL = f"""
WITH w AS ({tree_reports.EXPORT_WATERMARKS_SQL}),
runs AS ({tree_reports.LAST_SUCCESSFUL_RUNS_SQL}),
invalid AS (SELECT org, cloud, count(*) AS n FROM ({tree_reports.MANIFEST_FIELDS_SQL}) WHERE NOT readable GROUP BY ALL),
nomanifest AS (SELECT org, cloud, count(*) AS n FROM ({tree_reports.MONTHS_MISSING_MANIFEST_SQL}) GROUP BY ALL),
missing AS (SELECT org, cloud, count(*) AS n FROM ({tree_reports.MANIFEST_PATHS_SQL})
            WHERE data_path NOT IN (SELECT path FROM export_files WHERE NOT is_dir) GROUP BY ALL),
unlisted AS (SELECT regexp_extract(path, '/org=([^/]+)/cloud=([^/]+)/', 1) AS org,
                    regexp_extract(path, '/org=([^/]+)/cloud=([^/]+)/', 2) AS cloud, count(*) AS n
             FROM ({tree_reports.UNLISTED_MONTH_FILES_SQL}) GROUP BY ALL)
SELECT w.org, w.cloud, w.watermark,
       CASE WHEN w.watermark IS NOT NULL
            THEN CAST(greatest(0, datediff('month', w.watermark, DATE '2025-11-01')) AS INTEGER) END AS months_behind,
       runs.run_ts AS last_run_ts, runs.status AS last_status,
       coalesce(invalid.n, 0) AS invalid_manifests, coalesce(nomanifest.n, 0) AS months_missing_manifest,
       coalesce(missing.n, 0) AS missing_files, coalesce(unlisted.n, 0) AS unlisted_files
FROM w
LEFT JOIN runs USING (org, cloud) LEFT JOIN invalid USING (org, cloud) LEFT JOIN nomanifest USING (org, cloud)
LEFT JOIN missing USING (org, cloud) LEFT JOIN unlisted USING (org, cloud)
"""

STALE_MONTH_FILES_SQL = f"""
WITH files AS ({tree_reports.MONTH_FILES_SQL}),
pub AS (SELECT org, cloud, table_name, year, month, is_tombstone FROM ({tree_reports.PUBLISHED_MANIFESTS_SQL})),
named AS ({tree_reports.MANIFEST_PATHS_SQL})
SELECT f.org, f.cloud, f.table_name, f.year || '-' || f.month AS billing_period, f.path, f.size,
       f.modification_time, CASE WHEN p.is_tombstone THEN 'tombstoned' ELSE 'unlisted' END AS reason
FROM files f JOIN pub p USING (org, cloud, table_name, year, month)
WHERE f.file_name LIKE '%.parquet'
  AND NOT EXISTS (SELECT 1 FROM named n WHERE n.org = f.org AND n.cloud = f.cloud AND n.table_name = f.table_name
                  AND n.year = f.year AND n.month = f.month AND n.data_path = f.path)
"""
