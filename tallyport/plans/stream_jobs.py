"""Table-folder jobs that run the streaming exports until the folder's tables are consumed.

Each job streams one table of the folder (the Parquet files named after it), runs until all
available input is processed (``availableNow``), and returns the final published result. The
checkpoint and output live in a new folder under the session's shared working folder. A stream
that must resume is started with ``tallyport.streaming.exports`` and a checkpoint of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyport.plans.context import fresh_output_root, load, run_settings
from tallyport.streaming import exports as sx


def _source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = load(spark, folder, table).schema
    # One file or a folder of part files: the pattern matches both.
    return sx.read_stream(spark, f"{folder}/{table}.parquet*", schema)


def _finish(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def billing_usage_stream_export(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous billing export into month partitions; returns the rows its manifests list."""
    root = fresh_output_root(spark, "stream-billing")
    settings = run_settings(bucket=root)
    source = _source(spark, folder, "billing_usage")
    _finish(sx.start_billing_stream(source, load(spark, folder, "workspaces"), settings,
                                    checkpoint=f"{root}/_checkpoints/billing_usage"))
    schema = StructType([f for f in source.schema.fields if f.name != "region"]
                        + [StructField("region", StringType())])
    return sx.read_stream_export(spark, settings.table_path("billing_usage"), schema)


def _aggregate_job(spark: SparkSession, folder: str, purpose: str, build) -> DataFrame:
    root = fresh_output_root(spark, purpose)
    result = f"{root}/result"
    _finish(sx.start_result_table(build(_source(spark, folder, "billing_usage")), result,
                                  checkpoint=f"{root}/_checkpoint"))
    return spark.read.parquet(result)


def billing_monthly_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-month row counts, date spans and newest ingestion of billing records."""
    return _aggregate_job(spark, folder, "stream-stats", sx.monthly_stats_aggregate)


def late_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, records that arrived after the month ended and how many restate usage."""
    return _aggregate_job(spark, folder, "stream-late", sx.late_arrivals_aggregate)


def _recent_append(spark: SparkSession, folder: str, table: str, time_col: str) -> DataFrame:
    root = fresh_output_root(spark, f"stream-{table}")
    settings = run_settings(bucket=root)
    path = settings.table_path(table)
    _finish(sx.start_recent_append(_source(spark, folder, table), path, f"{root}/_checkpoints/{table}",
                                   time_col, settings.metric_cutoff))
    return spark.read.parquet(path)


def node_timeline_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous append of recent node utilisation rows."""
    return _recent_append(spark, folder, "node_timeline", "start_time")


def query_history_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous append of recent query history rows."""
    return _recent_append(spark, folder, "query_history", "start_time")


# DuckDB statements for the final results of the jobs above, over views named after the tables.
BILLING_USAGE_STREAM_EXPORT_SQL = """
SELECT b.*, coalesce(o.region, 'us-east-1') AS region,
       strftime(b.usage_date, '%Y') AS year, strftime(b.usage_date, '%m') AS month
FROM billing_usage b
LEFT JOIN workspaces w ON b.workspace_id = w.workspace_id
LEFT JOIN (VALUES
  ('https://ws5120384471920032.cloud.example.com', 'eu-west-1'),
  ('https://ws5120384471920047.cloud.example.com', 'us-west-2'),
  ('https://WS5120384471920051.cloud.example.com', 'ap-south-1'),
  ('https://ws9999999999999999.cloud.example.com', 'sa-east-1')) AS o(workspace_url, region)
  ON w.workspace_url = o.workspace_url
WHERE b.usage_date IS NOT NULL
"""

BILLING_MONTHLY_STATS_STREAM_SQL = """
SELECT strftime(usage_date, '%Y-%m') AS billing_period, count(*) AS row_count, min(usage_date) AS date_from,
       max(usage_date) AS date_to, max(ingestion_date) AS last_ingestion
FROM billing_usage WHERE usage_date IS NOT NULL GROUP BY 1
"""

LATE_ARRIVALS_STREAM_SQL = """
SELECT strftime(usage_date, '%Y-%m') AS billing_period, count(*) AS late_rows,
       count(*) FILTER (WHERE record_type IN ('RETRACTION', 'RESTATEMENT')) AS restatement_rows,
       max(ingestion_date) AS newest_ingestion
FROM billing_usage WHERE usage_date IS NOT NULL AND ingestion_date > last_day(usage_date) GROUP BY 1
"""

NODE_TIMELINE_STREAM_APPEND_SQL = "SELECT * FROM node_timeline WHERE start_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'"
QUERY_HISTORY_STREAM_APPEND_SQL = "SELECT * FROM query_history WHERE start_time >= TIMESTAMPTZ '2025-11-20 00:00:00+00'"
