"""Table-folder jobs that run the monthly billing export and report what it published.

Each export job writes into a new, empty export root below the session's shared working folder
(``spark.checkpoint.dir``), using the ``export_files`` listing as the state of the tree published
so far, and returns what it wrote, read back from the files its new manifests list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyport.operators import enrich, fingerprint, selection
from tallyport.functions.periods import period_columns
from tallyport.plans import monthly_export as me
from tallyport.plans.context import LISTED_EXPORT_ROOT, fresh_output_root, load, run_settings
from tallyport.settings import ExportSettings
from tallyport.sources.listing import read_marker

TABLE = "billing_usage"


def enriched_schema(source: DataFrame) -> StructType:
    return StructType([f for f in source.schema.fields if f.name != "region"]
                      + [StructField("region", StringType())])


def run_export(spark: SparkSession, folder: str, purpose: str, **changes):
    """Run the monthly export with the daily-run settings changed by ``changes``."""
    settings = run_settings(bucket=fresh_output_root(spark, purpose), **changes)
    source = load(spark, folder, TABLE)
    workspaces = load(spark, folder, "workspaces")
    listing = load(spark, folder, "export_files")
    result = me.export_monthly(spark, source, workspaces, settings, table=TABLE,
                               existing_listing=listing, existing_root=LISTED_EXPORT_ROOT)
    return settings, source, result


def _exported_rows(spark: SparkSession, folder: str, purpose: str, **changes) -> DataFrame:
    _, source, result = run_export(spark, folder, purpose, **changes)
    return me.read_back_export(spark, result, enriched_schema(source))


def billing_usage_monthly_export(spark: SparkSession, folder: str) -> DataFrame:
    """Daily export: previous and current month (or from the watermark) plus corrected months."""
    return _exported_rows(spark, folder, "daily")


def billing_usage_backfill_export(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the last four whole calendar months plus corrected months; no watermark."""
    return _exported_rows(spark, folder, "backfill", backfill_months=4)


def billing_usage_catchup_export(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-up of a tenant that missed runs: every month from its newest exported month on."""
    return _exported_rows(spark, folder, "catchup", org="1003", cloud="azure")


def billing_usage_full_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """One-off rebuild of two years of months, each written whole with its manifest."""
    return _exported_rows(spark, folder, "full-history", backfill_months=24)


MANIFEST_COLUMNS = ["billing_period", "table_name", "run_ts", "lookback_days", "date_from", "date_to",
                    "row_count", "paths", "assembly_id"]


def _published(spark: SparkSession, result, periods: list[str]) -> DataFrame:
    mans = me.read_manifests(spark, result.table_root, periods).where(F.col("readable"))
    doc = F.try_parse_json("content")
    return mans.select(
        "billing_period",
        F.try_variant_get(doc, "$.table", "string").alias("table_name"),
        "run_ts",
        F.try_variant_get(doc, "$.lookback_days", "int").alias("lookback_days"),
        "date_from", "date_to", "row_count", F.array_sort("paths").alias("paths"), "assembly_id",
        "is_tombstone")


def monthly_manifest_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The manifests the daily export published for the months it wrote, read back from storage."""
    _, _, result = run_export(spark, folder, "manifests")
    return _published(spark, result, result.periods).select(*MANIFEST_COLUMNS)


def retraction_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """The empty manifests the daily export published for retracted in-window months."""
    _, _, result = run_export(spark, folder, "tombstones")
    return _published(spark, result, result.retracted).select(*MANIFEST_COLUMNS)


def region_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per region of the daily export's selection."""
    s = run_settings(bucket=LISTED_EXPORT_ROOT)
    source = load(spark, folder, TABLE)
    selected = selection.select_with_corrections(source, "usage_date", s.previous_month_start, s.correction_cutoff)
    enriched = enrich.attach_region(selected, load(spark, folder, "workspaces"), s.region_overrides, s.region())
    return enrich.region_row_counts(enriched)


def export_readback_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per written month: manifest rows, rows in its listed files, source rows, and full agreement.

    The files' rows and the independently recomputed selection are compared as multisets per
    month through fingerprints (count and two row-hash sums), so no row is shuffled.
    """
    settings, source, result = run_export(spark, folder, "readback")
    files = _with_period(me.read_back_export(spark, result, enriched_schema(source)))
    expected = _with_period(_expected_selection(spark, folder, settings, source, result))
    compared = fingerprint.same_multisets(files, expected.select(*files.columns), "billing_period",
                                          [c for c in files.columns if c != "billing_period"])
    mans = (me.read_manifests(spark, result.table_root, result.periods).where(F.col("readable"))
            .select("billing_period", F.col("row_count").alias("manifest_rows")))
    written = spark.createDataFrame([(p,) for p in result.periods], "billing_period string")
    out = written.join(mans, "billing_period", "left").join(compared, "billing_period", "left")
    file_rows = F.coalesce("left_rows", F.lit(0))
    source_rows = F.coalesce("right_rows", F.lit(0))
    return out.select(
        "billing_period", "manifest_rows", file_rows.alias("file_rows"), source_rows.alias("source_rows"),
        ((F.col("manifest_rows") == file_rows) & (file_rows == source_rows)
         & F.coalesce(F.col("same"), F.lit(False))).alias("matches"))


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("billing_period", F.concat_ws("-", "year", "month"))


def _expected_selection(spark: SparkSession, folder: str, settings: ExportSettings, source: DataFrame,
                        result) -> DataFrame:
    """The selection the export should have written, recomputed independently from the source."""
    selected = selection.select_with_corrections(source, "usage_date", result.cutoff, settings.correction_cutoff,
                                                 prune_scan=False)
    enriched = enrich.attach_region(selected, load(spark, folder, "workspaces"), settings.region_overrides,
                                    settings.region())
    return period_columns(enriched, "usage_date")


# ---- the daily multi-table run ----------------------------------------------------------------

def _daily_run(spark: SparkSession, folder: str, purpose: str, tables=None, unreadable=()):
    from tallyport.plans import daily_run as dr

    settings = run_settings(bucket=fresh_output_root(spark, purpose))

    def read(spec: dr.TableSpec) -> DataFrame:
        if spec.output in unreadable:
            raise PermissionError(f"no access to {spec.source}")
        return load(spark, folder, spec.output)

    return dr.run_daily_export(
        spark, settings, read=read,
        workspaces=lambda: load(spark, folder, "workspaces"),
        tables=tables or dr.DAILY_TABLES,
        existing_listing=load(spark, folder, "export_files"), existing_root=LISTED_EXPORT_ROOT)


def system_tables_daily_export(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run for one tenant; one audit row per table. Fails if a required table fails."""
    result = _daily_run(spark, folder, "daily-run")
    result.raise_for_status()
    return result.audit.select("table_name", "required", "outcome", "row_count")


def export_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary record of a daily run, as published in the tenant's run marker."""
    result = _daily_run(spark, folder, "daily-summary")
    return result.summary


def daily_run_with_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Drill of a daily run that loses access to an optional and a required table.

    Query history is skipped, clusters fail the run, the other nine tables are exported whole. One
    row per table, each with the run's status and whether the run left a marker of a clean run.
    """
    result = _daily_run(spark, folder, "failure-drill", unreadable=("query_history", "clusters"))
    marker = read_marker(f"{result.settings.base}/_SUCCESS")
    return result.audit.select("table_name", "required", "outcome", "row_count", "error",
                               F.lit(result.status).alias("run_status"), F.lit(marker is not None).alias("marker_written"))


def _snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Export one snapshot table of the daily run into a new root and read the copy back."""
    from tallyport.plans import daily_run as dr

    spec = next(t for t in dr.DAILY_TABLES if t.output == table)
    settings = run_settings(bucket=fresh_output_root(spark, f"snapshot-{table}"))
    dr.export_snapshot(load(spark, folder, table), spec, settings)
    return spark.read.parquet(settings.table_path(table))


def list_prices_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's full copy of the SKU price history; returns the copy read back."""
    return _snapshot(spark, folder, "list_prices")


def clusters_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's full copy of the cluster configuration history; returns the copy read back."""
    return _snapshot(spark, folder, "clusters")


def warehouses_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's full copy of the SQL warehouse configuration history; returns the copy read back."""
    return _snapshot(spark, folder, "warehouses")


def jobs_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's full copy of the job definition history; returns the copy read back."""
    return _snapshot(spark, folder, "jobs")


def managed_etl_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's full copy of the managed ETL pipeline definitions; returns the copy read back."""
    return _snapshot(spark, folder, "pipelines")


def workspaces_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's full copy of the workspace list with URLs; returns the copy read back."""
    return _snapshot(spark, folder, "workspaces")


def node_timeline_recent_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's copy of node utilisation with the last metric_lookback days; returns it read back."""
    return _snapshot(spark, folder, "node_timeline")


def warehouse_events_recent_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's copy of warehouse scaling events with the last metric_lookback days; returns it read back."""
    return _snapshot(spark, folder, "warehouse_events")


def job_run_timeline_recent_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's copy of the job run timeline with the last metric_lookback days; returns it read back."""
    return _snapshot(spark, folder, "job_run_timeline")


def query_history_recent_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tenant's copy of the query history with the last metric_lookback days; returns it read back."""
    return _snapshot(spark, folder, "query_history")


def snapshot_readback_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten snapshot exports into an empty tree and prove each copy holds exactly its rows.

    Each copy is compared with the rows its source should contribute through multiset
    fingerprints; all ten comparisons are one union, evaluated by one job.
    """
    from tallyport.plans import daily_run as dr

    specs = [t for t in dr.DAILY_TABLES if t.mode == "snapshot"]
    result = _daily_run(spark, folder, "snapshot-check", tables=specs)
    exported = {row["source_table"] for row in result.audit.where("outcome = 'exported'").select("source_table").collect()}
    written = [spec for spec in specs if spec.source in exported]
    checks = spark.createDataFrame([], "table_name string, left_rows bigint, right_rows bigint, same boolean")
    for spec in written:
        expected = dr.snapshot_rows(load(spark, folder, spec.output), spec, result.settings)
        copy = spark.read.parquet(result.settings.table_path(spec.output)).select(*expected.columns)
        key = F.lit(spec.output).alias("table_name")
        compared = fingerprint.same_multisets(expected.select(key, "*"), copy.select(key, "*"), "table_name",
                                              expected.columns)
        checks = checks.unionByName(compared.select(checks.columns))
    # A table without rows has nothing to compare and matches; one that was not written does not.
    names = spark.createDataFrame([(spec.output, spec in written) for spec in specs], "table_name string, written boolean")
    return names.join(checks, "table_name", "left").select(
        "table_name", F.coalesce(F.col("left_rows").cast("bigint"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.col("right_rows").cast("bigint"), F.lit(0)).alias("file_rows"),
        F.coalesce("same", "written").alias("matches"))


# DuckDB statements for the jobs above, over views named after the tables (run of 2025-12-20,
# correction cutoff 2025-12-13, default region us-east-1 and the daily run's override map).
_OVERRIDES_SQL = """
SELECT * FROM (VALUES
  ('https://ws5120384471920032.cloud.example.com', 'eu-west-1'),
  ('https://ws5120384471920047.cloud.example.com', 'us-west-2'),
  ('https://WS5120384471920051.cloud.example.com', 'ap-south-1'),
  ('https://ws9999999999999999.cloud.example.com', 'sa-east-1')) AS t(workspace_url, region)
"""

_EXPORT_SQL_TEMPLATE = """
WITH corrected AS (
  SELECT DISTINCT strftime(usage_date, '%Y-%m') AS p FROM billing_usage
  WHERE ingestion_date >= DATE '2025-12-13' AND usage_date < {cutoff}
), picked AS (
  SELECT * FROM billing_usage
  WHERE usage_date >= {cutoff} OR strftime(usage_date, '%Y-%m') IN (SELECT p FROM corrected)
)
SELECT b.*, coalesce(o.region, 'us-east-1') AS region,
       strftime(b.usage_date, '%Y') AS year, strftime(b.usage_date, '%m') AS month
FROM picked b
LEFT JOIN workspaces w ON b.workspace_id = w.workspace_id
LEFT JOIN ({overrides}) o ON w.workspace_url = o.workspace_url
"""

_TENANT_WATERMARK_SQL = r"""
(SELECT max(make_date(CAST(regexp_extract(path, 'table=billing_usage/year=([0-9]{{4}})/month=(0?[1-9]|1[0-2])/', 1) AS INTEGER),
                      CAST(regexp_extract(path, 'table=billing_usage/year=([0-9]{{4}})/month=(0?[1-9]|1[0-2])/', 2) AS INTEGER), 1))
 FROM export_files
 WHERE starts_with(path, 's3://billing-exports-demo/org={org}/cloud={cloud}/source=system_tables/table=billing_usage/')
   AND regexp_matches(path, '^s3://billing-exports-demo/org={org}/cloud={cloud}/source=system_tables/table=billing_usage/year=[0-9]{{4}}/month=(0?[1-9]|1[0-2])/'))
"""

BILLING_USAGE_MONTHLY_EXPORT_SQL = _EXPORT_SQL_TEMPLATE.format(
    cutoff="least(DATE '2025-11-01', coalesce(" + _TENANT_WATERMARK_SQL.format(org="1", cloud="aws")
    + ", DATE '2025-11-01'))", overrides=_OVERRIDES_SQL)
BILLING_USAGE_BACKFILL_EXPORT_SQL = _EXPORT_SQL_TEMPLATE.format(cutoff="DATE '2025-09-01'", overrides=_OVERRIDES_SQL)
BILLING_USAGE_CATCHUP_EXPORT_SQL = _EXPORT_SQL_TEMPLATE.format(
    cutoff="least(DATE '2025-11-01', coalesce(" + _TENANT_WATERMARK_SQL.format(org="1003", cloud="azure")
    + ", DATE '2025-11-01'))", overrides=_OVERRIDES_SQL)
BILLING_USAGE_FULL_HISTORY_EXPORT_SQL = _EXPORT_SQL_TEMPLATE.format(cutoff="DATE '2024-01-01'",
                                                                    overrides=_OVERRIDES_SQL)

REGION_ROW_COUNTS_SQL = f"SELECT region, count(*) AS row_count FROM ({BILLING_USAGE_MONTHLY_EXPORT_SQL}) GROUP BY region"

# Snapshot contents: whole tables, or rows from midnight UTC 30 days before the run.
LIST_PRICES_SNAPSHOT_SQL = "SELECT * FROM list_prices"
CLUSTERS_SNAPSHOT_SQL = "SELECT * FROM clusters"
WAREHOUSES_SNAPSHOT_SQL = "SELECT * FROM warehouses"
JOBS_SNAPSHOT_SQL = "SELECT * FROM jobs"
MANAGED_ETL_SNAPSHOT_SQL = "SELECT * FROM pipelines"
WORKSPACES_SNAPSHOT_SQL = "SELECT * FROM workspaces"
NODE_TIMELINE_RECENT_SNAPSHOT_SQL = "SELECT * FROM node_timeline WHERE start_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'"
WAREHOUSE_EVENTS_RECENT_SNAPSHOT_SQL = "SELECT * FROM warehouse_events WHERE event_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'"
JOB_RUN_TIMELINE_RECENT_SNAPSHOT_SQL = ("SELECT * FROM job_run_timeline "
                                        "WHERE period_start_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'")
QUERY_HISTORY_RECENT_SNAPSHOT_SQL = "SELECT * FROM query_history WHERE start_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'"

SYSTEM_TABLES_DAILY_EXPORT_SQL = f"""
SELECT 'billing_usage' AS table_name, true AS required, 'exported' AS outcome,
       (SELECT count(*) FROM ({BILLING_USAGE_MONTHLY_EXPORT_SQL})) AS row_count
UNION ALL SELECT 'list_prices', true, 'exported', (SELECT count(*) FROM list_prices)
UNION ALL SELECT 'clusters', true, 'exported', (SELECT count(*) FROM clusters)
UNION ALL SELECT 'warehouses', true, 'exported', (SELECT count(*) FROM warehouses)
UNION ALL SELECT 'jobs', true, 'exported', (SELECT count(*) FROM jobs)
UNION ALL SELECT 'pipelines', false, 'exported', (SELECT count(*) FROM pipelines)
UNION ALL SELECT 'workspaces', true, 'exported', (SELECT count(*) FROM workspaces)
UNION ALL SELECT 'node_timeline', true, 'exported', (SELECT count(*) FROM ({NODE_TIMELINE_RECENT_SNAPSHOT_SQL}))
UNION ALL SELECT 'warehouse_events', true, 'exported', (SELECT count(*) FROM ({WAREHOUSE_EVENTS_RECENT_SNAPSHOT_SQL}))
UNION ALL SELECT 'job_run_timeline', false, 'exported', (SELECT count(*) FROM ({JOB_RUN_TIMELINE_RECENT_SNAPSHOT_SQL}))
UNION ALL SELECT 'query_history', false, 'exported', (SELECT count(*) FROM ({QUERY_HISTORY_RECENT_SNAPSHOT_SQL}))
"""
