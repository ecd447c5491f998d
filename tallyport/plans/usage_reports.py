"""Table-folder jobs on how much warehouses, clusters and other resources are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.periods import instant_literal
from tallyport.operators import activity, costs, selection
from tallyport.plans.context import LISTED_EXPORT_ROOT, load, run_settings


def warehouse_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time each SQL warehouse was up, busy and idle in the last 30 days, next to its auto-stop setting."""
    settings = run_settings(bucket=LISTED_EXPORT_ROOT)
    events = load(spark, folder, "warehouse_events").select(
        F.col("warehouse_id").alias("warehouse"), F.col("event_time").alias("at"), F.col("event_type").alias("type"))
    statements = load(spark, folder, "query_history").select(
        F.col("compute.warehouse_id").alias("warehouse"), F.col("start_time").alias("start"), F.col("end_time").alias("end"))
    times = activity.warehouse_times(events, statements, settings.metric_cutoff, settings.as_of)
    stops = costs.latest_values(load(spark, folder, "warehouses"), "warehouse_id", "auto_stop_minutes")
    return times.withColumnRenamed("warehouse", "warehouse_id").join(stops, "warehouse_id", "left").select(
        "warehouse_id", "auto_stop_minutes", "up_seconds", "busy_seconds", "idle_seconds", "longest_idle_seconds")


def cluster_utilisation_report(spark: SparkSession, folder: str) -> DataFrame:
    """How busy each cluster's driver and workers were in the last 30 days, next to their node type."""
    settings = run_settings(bucket=LISTED_EXPORT_ROOT)
    load_of = activity.cluster_load(selection.recency_filter(load(spark, folder, "node_timeline"), "start_time", settings.metric_cutoff))
    known = costs.latest_values(load(spark, folder, "clusters"), "cluster_id", "cluster_name", "driver_node_type", "worker_node_type")
    node_type = F.when(F.col("driver"), F.col("driver_node_type")).otherwise(F.col("worker_node_type"))
    return load_of.join(known, "cluster_id", "left").select("cluster_id", "driver", "cluster_name", node_type.alias("node_type"),
                                                            "node_minutes", "avg_cpu", "p95_cpu", "avg_mem", "p95_mem")


def resource_last_use(spark: SparkSession, folder: str) -> DataFrame:
    """Every job, pipeline, warehouse and cluster that still exists, when it last began to work, and whether that is long ago."""
    settings = run_settings(bucket=LISTED_EXPORT_ROOT)
    tables = {"job": ("jobs", "job_id"), "pipeline": ("pipelines", "pipeline_id"), "warehouse": ("warehouses", "warehouse_id"),
              "cluster": ("clusters", "cluster_id")}
    alive = None
    for kind, (name, key) in tables.items():
        rows = (costs.latest_values(load(spark, folder, name), key, "delete_time").where("delete_time IS NULL")
                .select(F.lit(kind).alias("resource_type"), F.col(key).alias("resource_id")))
        alive = rows if alive is None else alive.union(rows)
    names = costs.resource_names(*[load(spark, folder, name) for name, _ in tables.values()])

    def uses(table: str, time: str, **ids: str) -> DataFrame:
        """The newest use of each resource that a row names; a row may name several."""
        found = F.explode(F.array(*[F.struct(F.lit(kind).alias("resource_type"), F.col(c).alias("resource_id")) for kind, c in ids.items()]))
        rows = load(spark, folder, table).where(F.col(time) < instant_literal(settings.as_of)).select(F.col(time).alias("used"), found.alias("r"))
        return rows.where("r.resource_id IS NOT NULL").groupBy("r.resource_type", "r.resource_id").agg(F.max("used").alias("used"))

    billed = {kind: f"usage_metadata.{field}" for kind, field in costs.RESOURCE_FIELDS.items() if kind in tables}
    last = (uses("billing_usage", "usage_start_time", **billed).union(uses("job_run_timeline", "period_start_time", job="job_id"))
            .union(uses("query_history", "start_time", warehouse="compute.warehouse_id", cluster="compute.cluster_id"))
            .union(uses("node_timeline", "start_time", cluster="cluster_id"))
            .groupBy("resource_type", "resource_id").agg(F.max("used").alias("last_used")))
    keys = ["resource_type", "resource_id"]
    return alive.join(names, keys, "left").join(last, keys, "left").select(
        *keys, F.coalesce("resource_name", "resource_id").alias("resource_name"), "last_used",
        F.coalesce(F.col("last_used") < instant_literal(settings.metric_cutoff), F.lit(True)).alias("unused"))


# DuckDB statements for the jobs above, over views named after the tables; the run is that of 2025-12-20.
CLUSTER_UTILISATION_REPORT_SQL = """
WITH nodes AS (
  SELECT DISTINCT * FROM node_timeline WHERE start_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'
), load AS (
  SELECT cluster_id, driver, cpu_user_percent + cpu_system_percent AS cpu, mem_used_percent AS mem FROM nodes
), newest AS (
  SELECT cluster_id, max(cluster_name) AS cluster_name, max(driver_node_type) AS d, max(worker_node_type) AS w
  FROM (SELECT * FROM clusters QUALIFY rank() OVER (PARTITION BY cluster_id ORDER BY change_time DESC) = 1) GROUP BY ALL
)
SELECT l.cluster_id, driver, any_value(cluster_name) AS cluster_name, any_value(CASE WHEN driver THEN d ELSE w END) AS node_type, count(*) AS node_minutes,
       avg(cpu) AS avg_cpu, quantile_disc(cpu, 0.95) AS p95_cpu, avg(mem) AS avg_mem, quantile_disc(mem, 0.95) AS p95_mem
FROM load l LEFT JOIN newest USING (cluster_id) GROUP BY ALL"""

RESOURCE_LAST_USE_SQL = """
WITH history AS (
  SELECT 'job' AS kind, job_id AS id, name, change_time, delete_time FROM jobs
  UNION ALL SELECT 'pipeline', pipeline_id, name, change_time, delete_time FROM pipelines
  UNION ALL SELECT 'warehouse', warehouse_id, warehouse_name, change_time, delete_time FROM warehouses
  UNION ALL SELECT 'cluster', cluster_id, cluster_name, change_time, delete_time FROM clusters
), alive AS (
  SELECT kind, id, max(name) AS name FROM (SELECT * FROM history QUALIFY rank() OVER (PARTITION BY kind, id ORDER BY change_time DESC) = 1)
  GROUP BY ALL HAVING count(delete_time) = 0
), uses AS (
  SELECT 'job' AS kind, usage_metadata.job_id AS id, usage_start_time AS t FROM billing_usage
  UNION ALL SELECT 'pipeline', usage_metadata.dlt_pipeline_id, usage_start_time FROM billing_usage
  UNION ALL SELECT 'warehouse', usage_metadata.warehouse_id, usage_start_time FROM billing_usage
  UNION ALL SELECT 'cluster', usage_metadata.cluster_id, usage_start_time FROM billing_usage
  UNION ALL SELECT 'job', job_id, period_start_time FROM job_run_timeline
  UNION ALL SELECT 'warehouse', compute.warehouse_id, start_time FROM query_history
  UNION ALL SELECT 'cluster', compute.cluster_id, start_time FROM query_history
  UNION ALL SELECT 'cluster', cluster_id, start_time FROM node_timeline
), last AS (SELECT kind, id, max(t) AS t FROM uses WHERE t < TIMESTAMPTZ '2025-12-20 00:00:00+00' GROUP BY ALL)
SELECT kind AS resource_type, id AS resource_id, coalesce(name, id) AS resource_name, t AS last_used,
       t IS NULL OR t < TIMESTAMPTZ '2025-11-20 00:00:00+00' AS unused
FROM alive LEFT JOIN last USING (kind, id)"""
