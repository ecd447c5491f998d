"""Table-folder jobs over the export-tree listing (``export_files``), alone or with billing.

They answer operational questions about what earlier runs published: which months exist, which
manifests are readable, which files are stale, missing or unlisted, where each tenant's next run
starts, and which months changed since they were published.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.periods import period_from_parts, period_key, period_start
from tallyport.operators import inventory, manifests, selection
from tallyport.plans.context import LISTED_EXPORT_ROOT, load, run_settings
from tallyport.plans.monthly_export import resolve_cutoff
from tallyport.settings import ExportSettings

ROOT = LISTED_EXPORT_ROOT
BILLING = "billing_usage"
DATE_COL = "usage_date"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "export_files")


def _settings() -> ExportSettings:
    return run_settings(bucket=ROOT)


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported month folder of every tenant with its Parquet files and manifest presence."""
    return inventory.partition_inventory(_listing(spark, folder), ROOT)


def malformed_partition_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """Partition folders whose names the export ignores (month=13, year=x ...), for cleanup."""
    return inventory.malformed_partition_dirs(_listing(spark, folder))


def export_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, the first day of the newest billing month already exported."""
    return inventory.export_watermarks(_listing(spark, folder), ROOT, BILLING)


def export_window_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, the cutoff and mode of a daily run at the run time."""
    s = _settings()
    return inventory.export_window_cutoffs(export_watermarks(spark, folder), s.today, s.backfill_months)


def tenants_needing_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants whose next daily run is a catch-up, with the number of months they are behind."""
    return inventory.tenants_needing_catchup(export_watermarks(spark, folder), _settings().today)


def last_successful_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, the run time and status of the last clean run, from its marker."""
    return inventory.last_successful_runs(_listing(spark, folder), ROOT)


def export_tree_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and newest change per exported table folder and tenant."""
    return inventory.export_tree_footprint(_listing(spark, folder), ROOT)


def published_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable monthly manifest of every tenant as a typed row."""
    return manifests.published_manifests(_listing(spark, folder), ROOT)


def invalid_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests consumers cannot read, for quarantine."""
    return manifests.invalid_manifests(_listing(spark, folder), ROOT)


def months_missing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Month folders with data files and no manifest: interrupted exports."""
    return manifests.months_missing_manifest(_listing(spark, folder), ROOT)


def tombstoned_months_with_files(spark: SparkSession, folder: str) -> DataFrame:
    """Retracted months whose withdrawn Parquet files are still stored."""
    return manifests.tombstoned_months_with_files(_listing(spark, folder), ROOT)


def manifest_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files named by manifests that are not stored."""
    return manifests.manifest_missing_files(_listing(spark, folder), ROOT)


def unlisted_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files in published months that their manifest does not name."""
    return manifests.unlisted_month_files(_listing(spark, folder), ROOT)


# ---- jobs that combine the tree with the billing source --------------------------------------

def selected_periods(source: DataFrame, cutoff: date, correction_cutoff: date | None) -> DataFrame:
    """``billing_period`` of every month a run with these cutoffs exports (bounded by the calendar)."""
    return (selection.select_with_corrections(source.select(DATE_COL, "ingestion_date"), DATE_COL,
                                              cutoff, correction_cutoff)
            .select(period_key(DATE_COL).alias("billing_period")).distinct())


def retracted_months(spark: SparkSession, folder: str) -> DataFrame:
    """In-window months of the tenant that have a manifest but no selected rows now, ascending."""
    s = _settings()
    listing = _listing(spark, folder)
    cutoff, _ = resolve_cutoff(spark, listing, s, ROOT, BILLING)
    source = load(spark, folder, BILLING)
    return retracted_periods(listing, ROOT, s, cutoff, selected_periods(source, cutoff, s.correction_cutoff))


def retracted_periods(listing: DataFrame, root: str | None, settings: ExportSettings, cutoff: date,
                      present: DataFrame, table: str = BILLING) -> DataFrame:
    """Published months at or after the cutoff month that ``present`` lacks, ordered ascending.

    A tombstone counts as published, so a month stays retracted (and is re-tombstoned) while it
    remains in the window.
    """
    cutoff_period = cutoff.strftime("%Y-%m")
    files = inventory.month_folder_files(listing, root, table).where(
        (F.col("org") == settings.org) & (F.col("cloud") == settings.cloud) & inventory.is_manifest())
    published = files.select(period_from_parts(F.col("year"), F.col("month")).alias("billing_period")).distinct()
    return (published.where(F.col("billing_period") >= F.lit(cutoff_period))
            .join(present, "billing_period", "left_anti")
            .orderBy("billing_period"))


def incomplete_month_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupted months of the tenant and whether the next daily run rewrites (repairs) them."""
    s = _settings()
    listing = _listing(spark, folder)
    cutoff, _ = resolve_cutoff(spark, listing, s, ROOT, BILLING)
    source = load(spark, folder, BILLING)
    missing = (manifests.months_missing_manifest(listing, ROOT, BILLING)
               .where((F.col("org") == s.org) & (F.col("cloud") == s.cloud))
               .select(period_from_parts(F.col("year"), F.col("month")).alias("billing_period")))
    selected = selected_periods(source, cutoff, s.correction_cutoff).withColumn("_selected", F.lit(True))
    return (missing.join(selected, "billing_period", "left")
            .select("billing_period", F.coalesce(F.col("_selected"), F.lit(False)).alias("repaired")))


def changed_months_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Months with rows ingested on or after the tenant's last clean run day, with their counts."""
    s = _settings()
    runs = (inventory.last_successful_runs(_listing(spark, folder), ROOT)
            .where((F.col("org") == s.org) & (F.col("cloud") == s.cloud))
            .select(F.expr("try_cast(substring(run_ts, 1, 10) AS date)").alias("run_day")))
    source = load(spark, folder, BILLING)
    marker = runs.first()
    if marker is None or marker["run_day"] is None:
        return source.sparkSession.createDataFrame([], "billing_period string, changed_rows bigint")
    return (source.where(F.col(DATE_COL).isNotNull() & (F.col("ingestion_date") >= F.lit(marker["run_day"])))
            .groupBy(period_key(DATE_COL).alias("billing_period"))
            .agg(F.count(F.lit(1)).alias("changed_rows")))


def missed_correction_months(spark: SparkSession, folder: str) -> DataFrame:
    """Published months that changed after publication but that the next run will not rewrite.

    The billing source is first reduced to one row per (month, ingestion day) so that the join
    with the (calendar-bounded) manifest list moves only those counts.
    """
    s = _settings()
    listing = _listing(spark, folder)
    cutoff, _ = resolve_cutoff(spark, listing, s, ROOT, BILLING)
    source = load(spark, folder, BILLING)
    selected = selected_periods(source, cutoff, s.correction_cutoff)
    published = (manifests.manifest_rows(listing, ROOT, BILLING)
                 .where((F.col("org") == s.org) & (F.col("cloud") == s.cloud)
                        & F.col("readable") & ~F.coalesce(F.col("is_tombstone"), F.lit(False)))
                 .select(period_from_parts(F.col("year"), F.col("month")).alias("billing_period"),
                         F.col("run_ts").alias("published_run_ts"),
                         F.try_to_timestamp(F.substring("run_ts", 1, 10), F.lit("yyyy-MM-dd")).cast("date")
                         .alias("_published_day"))
                 .join(selected, "billing_period", "left_anti"))
    daily = (source.where(F.col(DATE_COL).isNotNull())
             .groupBy(period_key(DATE_COL).alias("billing_period"), F.col("ingestion_date"))
             .agg(F.count(F.lit(1)).alias("_rows")))
    joined = published.join(daily, "billing_period", "inner").where(
        F.col("ingestion_date") > F.col("_published_day"))
    return (joined.groupBy("billing_period", "published_run_ts")
            .agg(F.sum("_rows").cast("bigint").alias("rows_after_publish"))
            .where(F.col("rows_after_publish") > 0))


def multi_tenant_daily_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and selected month, the rows its daily run would export.

    The source is reduced once to one row per month (rows, and whether it holds a recent
    correction); each tenant then expands its candidate months from that calendar-bounded list
    and applies its own cutoff, so the billing table is scanned once for all tenants.
    """
    s = _settings()
    source = load(spark, folder, BILLING)
    cutoffs = inventory.export_window_cutoffs(export_watermarks(spark, folder), s.today, s.backfill_months)
    return plan_tenant_months(source, cutoffs, s.correction_cutoff)


def plan_tenant_months(source: DataFrame, cutoffs: DataFrame, correction_cutoff: date | None) -> DataFrame:
    recent = (F.col("ingestion_date") >= F.lit(correction_cutoff)) if correction_cutoff else F.lit(False)
    months = (source.where(F.col(DATE_COL).isNotNull())
              .groupBy(period_key(DATE_COL).alias("billing_period"))
              .agg(F.count(F.lit(1)).alias("row_count"), F.bool_or(recent).alias("_recent")))
    periods = sorted(r["billing_period"] for r in months.select("billing_period").collect())
    candidates = cutoffs.select("org", "cloud", "cutoff",
                                F.explode(F.array(*[F.lit(p) for p in periods]).cast("array<string>"))
                                .alias("billing_period"))
    return (candidates.join(F.broadcast(months), "billing_period", "inner")
            .where((period_start("billing_period") >= F.col("cutoff")) | F.col("_recent"))
            .select("org", "cloud", "billing_period", "row_count"))


# DuckDB statements for the jobs above over a view ``export_files`` of the listing (root
# s3://billing-exports-demo) and ``billing_usage``; the run is the daily run of 2025-12-20.
MONTH_FILES_SQL = r"""
SELECT org, cloud, table_name, y AS year, lpad(CAST(CAST(m AS INTEGER) AS VARCHAR), 2, '0') AS month,
       path, file_name, size, modification_time, content
FROM (
  SELECT regexp_extract(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/table=([^/]+)/year=([^/]*)/month=([^/]*)/([^/]+)$',
                        ['org', 'cloud', 'table_name', 'y', 'm', 'file_name']) AS f,
         path, size, modification_time, content
  FROM export_files WHERE NOT is_dir
) t, LATERAL (SELECT f.org AS org, f.cloud AS cloud, f.table_name AS table_name, f.y AS y, f.m AS m,
                     f.file_name AS file_name)
WHERE org <> '' AND regexp_matches(y, '^[0-9]{4}$') AND regexp_matches(m, '^(0?[1-9]|1[0-2])$')
"""

PARTITION_INVENTORY_SQL = f"""
SELECT org, cloud, table_name, year, month,
       list_sort(coalesce(list(path) FILTER (WHERE file_name LIKE '%.parquet'), [])) AS parquet_paths,
       bool_or(file_name = 'manifest.json') AS has_manifest
FROM ({MONTH_FILES_SQL}) GROUP BY ALL
"""

MANIFEST_FIELDS_SQL = f"""
SELECT * EXCLUDE (doc), doc AS content,
       coalesce(json_type(doc) = 'OBJECT'
                AND json_type(doc, '$.assemblyId') = 'VARCHAR'
                AND json_type(doc, '$.billing_period') = 'VARCHAR'
                AND json_type(doc, '$.row_count') IN ('BIGINT', 'UBIGINT'), false) AS readable
FROM (SELECT * EXCLUDE (content), CASE WHEN json_valid(content) THEN content END AS doc
      FROM ({MONTH_FILES_SQL}) WHERE file_name = 'manifest.json')
"""

PUBLISHED_MANIFESTS_SQL = f"""
SELECT org, cloud, table_name, year, month,
       json_extract_string(content, '$.assemblyId') AS assembly_id,
       json_extract_string(content, '$.billing_period') AS billing_period,
       json_extract_string(content, '$.run_ts') AS run_ts,
       CAST(json_extract(content, '$.row_count') AS BIGINT) AS row_count,
       json_extract_string(content, '$.date_range.from') AS date_from,
       json_extract_string(content, '$.date_range.to') AS date_to,
       CAST(coalesce(list_sum(list_transform(CAST(json_extract(content, '$.dataFiles[*].paths') AS VARCHAR[][]),
                                              lambda x: len(x))), 0) AS INTEGER) AS file_count,
       CAST(json_extract(content, '$.row_count') AS BIGINT) = 0
         AND coalesce(json_array_length(content, '$.dataFiles'), 0) = 0 AS is_tombstone
FROM ({MANIFEST_FIELDS_SQL}) WHERE readable
"""

INVALID_MANIFESTS_SQL = f"SELECT path FROM ({MANIFEST_FIELDS_SQL}) WHERE NOT readable"

MONTHS_MISSING_MANIFEST_SQL = f"""
SELECT org, cloud, table_name, year, month FROM ({MONTH_FILES_SQL}) GROUP BY ALL
HAVING bool_or(file_name LIKE '%.parquet') AND NOT bool_or(file_name = 'manifest.json')
"""

MALFORMED_PARTITION_DIRS_SQL = r"""
WITH d AS (
  SELECT path, regexp_extract(path, '([^/]+)/?$', 1) AS seg,
         regexp_extract(path, '([^/]+)/[^/]+/$', 1) AS parent
  FROM export_files WHERE is_dir
), r AS (
  SELECT path, CASE
    WHEN seg LIKE 'year=%' AND NOT regexp_matches(substr(seg, 6), '^[0-9]{4}$') THEN 'bad_year'
    WHEN seg LIKE 'month=%' AND parent LIKE 'year=%' AND NOT regexp_matches(substr(parent, 6), '^[0-9]{4}$') THEN 'bad_year'
    WHEN seg LIKE 'month=%' AND NOT regexp_matches(substr(seg, 7), '^(0?[1-9]|1[0-2])$') THEN 'bad_month'
  END AS reason FROM d
)
SELECT path, reason FROM r WHERE reason IS NOT NULL
"""

EXPORT_WATERMARKS_SQL = r"""
WITH p AS (
  SELECT regexp_extract(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/', 1) AS org,
         regexp_extract(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/', 2) AS cloud,
         regexp_extract(path, '^s3://billing-exports-demo/org=[^/]+/cloud=[^/]+/source=system_tables/table=billing_usage/year=([^/]*)/month=([^/]*)/', 1) AS y,
         regexp_extract(path, '^s3://billing-exports-demo/org=[^/]+/cloud=[^/]+/source=system_tables/table=billing_usage/year=([^/]*)/month=([^/]*)/', 2) AS m
  FROM export_files
)
SELECT org, cloud,
       max(CASE WHEN regexp_matches(y, '^[0-9]{4}$') AND regexp_matches(m, '^(0?[1-9]|1[0-2])$')
                THEN make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) END) AS watermark
FROM p WHERE org <> '' GROUP BY org, cloud
"""

EXPORT_WINDOW_CUTOFFS_SQL = f"""
SELECT org, cloud, CASE WHEN watermark IS NULL THEN DATE '2025-11-01' ELSE least(DATE '2025-11-01', watermark) END AS cutoff,
       CASE WHEN watermark IS NULL THEN 'first-run(prev+current month)'
            ELSE 'watermark(' || strftime(watermark, '%Y-%m-%d') || ')' END AS cutoff_mode
FROM ({EXPORT_WATERMARKS_SQL})
"""

TENANTS_NEEDING_CATCHUP_SQL = f"""
SELECT org, cloud, watermark, CAST(datediff('month', watermark, DATE '2025-11-01') AS INTEGER) AS months_behind
FROM ({EXPORT_WATERMARKS_SQL}) WHERE watermark < DATE '2025-11-01'
"""

LAST_SUCCESSFUL_RUNS_SQL = r"""
SELECT regexp_extract(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/_SUCCESS$', 1) AS org,
       regexp_extract(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/_SUCCESS$', 2) AS cloud,
       split_part(content, chr(10), 1) AS run_ts,
       CASE WHEN strpos(content, chr(10)) > 0 AND json_valid(substr(content, strpos(content, chr(10)) + 1))
            THEN json_extract_string(substr(content, strpos(content, chr(10)) + 1), '$.status') END AS status
FROM export_files
WHERE NOT is_dir AND regexp_matches(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/_SUCCESS$')
"""

EXPORT_TREE_FOOTPRINT_SQL = r"""
WITH t AS (
  SELECT regexp_extract(path, '^s3://billing-exports-demo/org=([^/]+)/cloud=([^/]+)/source=system_tables/table=([^/]+)/',
                        ['org', 'cloud', 'table_name']) AS f, is_dir, size, modification_time
  FROM export_files
)
SELECT f.org AS org, f.cloud AS cloud, f.table_name AS table_name,
       count(*) FILTER (WHERE NOT is_dir) AS file_count,
       CAST(coalesce(sum(size) FILTER (WHERE NOT is_dir), 0) AS BIGINT) AS total_bytes,
       max(modification_time) FILTER (WHERE NOT is_dir) AS newest_modification
FROM t WHERE f.org <> '' GROUP BY ALL
"""

TOMBSTONED_MONTHS_WITH_FILES_SQL = f"""
WITH files AS ({MONTH_FILES_SQL}),
tomb AS (SELECT org, cloud, table_name, year, month FROM ({PUBLISHED_MANIFESTS_SQL}) WHERE is_tombstone)
SELECT f.org, f.cloud, f.table_name, f.year || '-' || f.month AS billing_period,
       CAST(count(*) AS INTEGER) AS stale_files
FROM files f JOIN tomb USING (org, cloud, table_name, year, month)
WHERE f.file_name LIKE '%.parquet'
GROUP BY ALL
"""

MANIFEST_PATHS_SQL = f"""
SELECT DISTINCT org, cloud, table_name, year, month, path AS manifest_path,
       unnest(flatten(coalesce(CAST(json_extract(content, '$.dataFiles[*].paths') AS VARCHAR[][]), []))) AS data_path
FROM ({MANIFEST_FIELDS_SQL}) WHERE readable
"""

MANIFEST_MISSING_FILES_SQL = f"""
SELECT manifest_path, data_path AS missing_path FROM ({MANIFEST_PATHS_SQL})
WHERE data_path NOT IN (SELECT path FROM export_files WHERE NOT is_dir)
"""

UNLISTED_MONTH_FILES_SQL = f"""
WITH files AS ({MONTH_FILES_SQL}),
readable AS (SELECT org, cloud, table_name, year, month FROM ({MANIFEST_FIELDS_SQL}) WHERE readable),
named AS ({MANIFEST_PATHS_SQL})
SELECT f.path FROM files f JOIN readable r USING (org, cloud, table_name, year, month)
WHERE f.file_name LIKE '%.parquet'
  AND NOT EXISTS (SELECT 1 FROM named n WHERE n.org = f.org AND n.cloud = f.cloud AND n.table_name = f.table_name
                  AND n.year = f.year AND n.month = f.month AND n.data_path = f.path)
"""

_CORRECTED_SQL = """
SELECT DISTINCT strftime(usage_date, '%Y-%m') AS billing_period FROM billing_usage
WHERE ingestion_date >= DATE '2025-12-13' AND usage_date < DATE '2025-11-01'
"""

_SELECTED_PERIODS_SQL = f"""
SELECT DISTINCT strftime(usage_date, '%Y-%m') AS billing_period FROM billing_usage
WHERE usage_date >= DATE '2025-11-01' OR strftime(usage_date, '%Y-%m') IN ({_CORRECTED_SQL})
"""

RETRACTED_MONTHS_SQL = f"""
SELECT DISTINCT year || '-' || month AS billing_period FROM ({MONTH_FILES_SQL})
WHERE org = '1' AND cloud = 'aws' AND table_name = 'billing_usage' AND file_name = 'manifest.json'
  AND year || '-' || month >= '2025-11'
  AND year || '-' || month NOT IN ({_SELECTED_PERIODS_SQL})
"""

INCOMPLETE_MONTH_REPAIR_SQL = f"""
SELECT year || '-' || month AS billing_period,
       year || '-' || month IN ({_SELECTED_PERIODS_SQL}) AS repaired
FROM ({MONTHS_MISSING_MANIFEST_SQL})
WHERE org = '1' AND cloud = 'aws' AND table_name = 'billing_usage'
"""

CHANGED_MONTHS_SINCE_LAST_RUN_SQL = f"""
SELECT strftime(usage_date, '%Y-%m') AS billing_period, count(*) AS changed_rows FROM billing_usage
WHERE usage_date IS NOT NULL
  AND ingestion_date >= (SELECT CAST(substr(run_ts, 1, 10) AS DATE) FROM ({LAST_SUCCESSFUL_RUNS_SQL})
                         WHERE org = '1' AND cloud = 'aws')
GROUP BY 1
"""

MISSED_CORRECTION_MONTHS_SQL = f"""
WITH pub AS (
  SELECT year || '-' || month AS billing_period, run_ts AS published_run_ts,
         TRY_CAST(substr(run_ts, 1, 10) AS DATE) AS published_day
  FROM ({PUBLISHED_MANIFESTS_SQL})
  WHERE org = '1' AND cloud = 'aws' AND table_name = 'billing_usage' AND NOT is_tombstone
    AND year || '-' || month NOT IN ({_SELECTED_PERIODS_SQL})
)
SELECT p.billing_period, p.published_run_ts, count(*) AS rows_after_publish
FROM pub p JOIN billing_usage b ON strftime(b.usage_date, '%Y-%m') = p.billing_period
WHERE b.ingestion_date > p.published_day
GROUP BY ALL
"""

MULTI_TENANT_DAILY_EXPORT_SQL = f"""
WITH c AS ({EXPORT_WINDOW_CUTOFFS_SQL}),
months AS (
  SELECT strftime(usage_date, '%Y-%m') AS billing_period, count(*) AS row_count,
         bool_or(ingestion_date >= DATE '2025-12-13') AS recent
  FROM billing_usage WHERE usage_date IS NOT NULL GROUP BY 1
)
SELECT c.org, c.cloud, m.billing_period, m.row_count
FROM c, months m
WHERE CAST(m.billing_period || '-01' AS DATE) >= c.cutoff OR m.recent
"""
