"""Table-folder jobs on what usage costs: a priced dataset for cost tools, and who or what caused the cost.

All use the list price valid when a record's usage began (``operators.costs``), count a record that was
delivered twice once, and let corrections net out through their negative quantities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.operators import costs, enrich
from tallyport.plans.context import RUN_AS_OF, fresh_output_root, load, run_settings

RESOURCE_TABLES = ["jobs", "pipelines", "warehouses", "clusters"]


def _costed(spark: SparkSession, folder: str, **columns) -> DataFrame:
    return costs.costed_records(load(spark, folder, "billing_usage"), load(spark, folder, "list_prices"), **columns)


def _resource_names(spark: SparkSession, folder: str) -> DataFrame:
    return costs.resource_names(*[load(spark, folder, name) for name in RESOURCE_TABLES])


def focus_dataset(billing: DataFrame, prices: DataFrame, workspaces: DataFrame, overrides, default_region: str) -> DataFrame:
    """Every dated record once, priced, in the column names of the FOCUS billing specification."""
    records = costs.with_list_cost(costs.unique_records(billing), prices)
    located = enrich.attach_region(records, workspaces, overrides, default_region)
    names = workspaces.select(F.col("workspace_id").alias("_workspace"), "workspace_name")
    return located.join(names, F.col("workspace_id") == F.col("_workspace"), "left").select(
        F.col("record_id").alias("x_RecordId"), F.trunc("usage_date", "month").alias("BillingPeriodStart"),
        F.col("usage_start_time").alias("ChargePeriodStart"), F.col("usage_end_time").alias("ChargePeriodEnd"),
        F.when(F.col("record_type").isin("RETRACTION", "RESTATEMENT"), "Correction").alias("ChargeClass"),
        F.col("workspace_id").alias("SubAccountId"), F.col("workspace_name").alias("SubAccountName"), F.col("region").alias("RegionId"),
        F.col("sku_name").alias("SkuId"), F.col("usage_quantity").alias("ConsumedQuantity"), F.col("usage_unit").alias("ConsumedUnit"),
        F.col("unit_price").alias("ListUnitPrice"), F.col("list_cost").alias("ListCost"), F.lit("USD").alias("BillingCurrency"),
        F.col("custom_tags").alias("Tags"))


def focus_cost_export(spark: SparkSession, folder: str) -> DataFrame:
    """Priced billing dataset for cost tools, written as one partition per billing month and read back."""
    settings = run_settings(bucket=fresh_output_root(spark, "focus-costs"))
    dataset = focus_dataset(load(spark, folder, "billing_usage"), load(spark, folder, "list_prices"), load(spark, folder, "workspaces"),
                            settings.region_overrides, settings.region())
    path = settings.table_path("focus_costs")
    (dataset.hint("rebalance", "BillingPeriodStart").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("BillingPeriodStart").parquet(path))
    return spark.read.schema(dataset.schema).parquet(path).select(*dataset.columns)


def resource_monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly list cost of every resource under its newest name; what names no resource is 'unassigned'."""
    return costs.resource_costs(_costed(spark, folder, resource=costs.resource_of()), _resource_names(spark, folder))


def team_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost of each team by its usage tag, with its share of the cost without a tag."""
    return costs.shared_by_team(_costed(spark, folder, team=F.col("custom_tags")["team"]))


def closed_month_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Why a past month's bill has changed: cost per SKU known at month end, added in the next month, and later."""
    return costs.changes_after_close(_costed(spark, folder, sku=F.col("sku_name"), ingested=F.col("ingestion_date")))


def cost_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product cost more than twice its peak of the four weeks before."""
    return costs.cost_spikes(_costed(spark, folder, product=F.col("billing_origin_product"), workspace=F.col("workspace_id")))


def month_end_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What each product will have cost at the end of the running month and of the next three."""
    return costs.month_end_forecast(_costed(spark, folder, product=F.col("billing_origin_product")), RUN_AS_OF.date())


def warehouse_cost_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """SQL warehouse cost shared among the users whose statements ran in each billed hour; idle cost apart."""
    records = _costed(spark, folder, warehouse=F.col("usage_metadata.warehouse_id"), start=F.col("usage_start_time"),
                      end=F.col("usage_end_time")).where("warehouse IS NOT NULL")
    statements = load(spark, folder, "query_history").select(
        F.col("statement_id").alias("statement"), F.col("compute.warehouse_id").alias("warehouse"), F.col("executed_by").alias("user"),
        F.col("start_time").alias("start"), F.col("end_time").alias("end")).where("warehouse IS NOT NULL")
    return costs.shared_by_user(records, statements).select(
        "billing_period", F.col("warehouse").alias("warehouse_id"), F.col("user").alias("executed_by"), "statements", "list_cost")


def job_failure_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, failures, run time and list cost of every job per month, and the part spent on failed runs."""
    runs = load(spark, folder, "job_run_timeline").select(
        F.col("job_id").alias("job"), F.col("run_id").alias("run"), F.col("result_state").alias("result"),
        F.col("period_start_time").alias("start"), F.col("period_end_time").alias("end"))
    found = costs.failed_run_costs(runs, _costed(spark, folder, job=F.col("usage_metadata.job_id")))
    names = costs.latest_values(load(spark, folder, "jobs"), "job_id", "name")
    seconds = lambda c: F.floor(F.col(c) / 1_000_000)
    return found.withColumnRenamed("job", "job_id").join(names, "job_id", "left").select(
        "billing_period", "job_id", F.coalesce("name", "job_id").alias("job_name"), "runs", "failed_runs",
        seconds("time").alias("run_seconds"), seconds("failed_time").alias("failed_seconds"), "list_cost", "failed_cost")


# DuckDB statements for the jobs above, over views named after the tables.
_PRICED_SQL = """
WITH records AS (
  SELECT * FROM billing_usage WHERE usage_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), priced AS (
  SELECT r.*, strftime(usage_date, '%Y-%m') AS billing_period, TRY_CAST(p.pricing['default'] AS DOUBLE) AS price,
         TRY_CAST(p.pricing['default'] AS DOUBLE) * CAST(usage_quantity AS DOUBLE) AS cost
  FROM records r LEFT JOIN list_prices p
    ON p.currency_code = 'USD' AND p.sku_name = r.sku_name AND p.cloud = r.cloud AND p.usage_unit = r.usage_unit
   AND p.price_start_time <= r.usage_start_time AND (p.price_end_time IS NULL OR r.usage_start_time < p.price_end_time)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY p.price_start_time DESC, price DESC NULLS LAST) = 1
)"""

FOCUS_COST_EXPORT_SQL = _PRICED_SQL + """
SELECT record_id AS "x_RecordId", CAST(date_trunc('month', usage_date) AS DATE) AS "BillingPeriodStart", usage_start_time AS "ChargePeriodStart",
       usage_end_time AS "ChargePeriodEnd", CASE WHEN record_type IN ('RETRACTION', 'RESTATEMENT') THEN 'Correction' END AS "ChargeClass",
       p.workspace_id AS "SubAccountId", w.workspace_name AS "SubAccountName",
       CASE w.workspace_url WHEN 'https://ws5120384471920032.cloud.example.com' THEN 'eu-west-1'
                            WHEN 'https://ws5120384471920047.cloud.example.com' THEN 'us-west-2' ELSE 'us-east-1' END AS "RegionId",
       sku_name AS "SkuId", usage_quantity AS "ConsumedQuantity", usage_unit AS "ConsumedUnit", price AS "ListUnitPrice",
       cost AS "ListCost", 'USD' AS "BillingCurrency", custom_tags AS "Tags"
FROM priced p LEFT JOIN workspaces w ON p.workspace_id = w.workspace_id"""

_NAMES_SQL = """, names AS (
  SELECT 'job' AS kind, job_id AS id, name, change_time FROM jobs
  UNION ALL SELECT 'pipeline', pipeline_id, name, change_time FROM pipelines
  UNION ALL SELECT 'warehouse', warehouse_id, warehouse_name, change_time FROM warehouses
  UNION ALL SELECT 'cluster', cluster_id, cluster_name, change_time FROM clusters
), newest AS (SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY change_time DESC, name DESC NULLS LAST) = 1)"""

RESOURCE_MONTHLY_COST_SQL = _PRICED_SQL + _NAMES_SQL + """, owned AS (
  SELECT *, CASE WHEN m.job_id IS NOT NULL THEN 'job' WHEN m.dlt_pipeline_id IS NOT NULL THEN 'pipeline' WHEN m.warehouse_id IS NOT NULL THEN 'warehouse'
                 WHEN m.cluster_id IS NOT NULL THEN 'cluster' WHEN m.endpoint_name IS NOT NULL THEN 'endpoint' ELSE 'unassigned' END AS kind,
         coalesce(m.job_id, m.dlt_pipeline_id, m.warehouse_id, m.cluster_id, m.endpoint_name, 'unassigned') AS id
  FROM (SELECT *, usage_metadata AS m FROM priced)
)
SELECT billing_period, o.kind AS resource_type, o.id AS resource_id, coalesce(any_value(n.name), o.id) AS resource_name,
       coalesce(sum(cost), 0) AS list_cost, count(*) - count(cost) AS unpriced_records
FROM owned o LEFT JOIN newest n ON o.kind = n.kind AND o.id = n.id GROUP BY billing_period, o.kind, o.id"""

TEAM_CHARGEBACK_SQL = _PRICED_SQL + """, own AS (
  SELECT billing_period, coalesce(custom_tags['team'], '') AS team, coalesce(sum(cost), 0) AS direct_cost FROM priced GROUP BY ALL
), months AS (
  SELECT billing_period, coalesce(sum(direct_cost) FILTER (team <> ''), 0) AS tagged, coalesce(sum(direct_cost) FILTER (team = ''), 0) AS untagged
  FROM own GROUP BY ALL
)
SELECT billing_period, team, direct_cost, CASE WHEN tagged > 0 THEN untagged * direct_cost / tagged ELSE 0 END AS shared_cost,
       direct_cost + CASE WHEN tagged > 0 THEN untagged * direct_cost / tagged ELSE 0 END AS total_cost
FROM own JOIN months USING (billing_period) WHERE team <> '' OR tagged <= 0"""

CLOSED_MONTH_CHANGES_SQL = _PRICED_SQL + """, dated AS (
  SELECT *, coalesce(cost, 0) AS c, last_day(usage_date) AS closed, last_day(last_day(usage_date) + 1) AS settled FROM priced
)
SELECT billing_period, sku_name, coalesce(sum(c) FILTER (ingestion_date <= closed), 0) AS month_end_cost,
       coalesce(sum(c) FILTER (ingestion_date > closed AND ingestion_date <= settled), 0) AS next_month_cost,
       coalesce(sum(c) FILTER (ingestion_date > settled), 0) AS later_cost, sum(c) AS current_cost,
       max(ingestion_date) FILTER (ingestion_date > settled) AS last_change
FROM dated GROUP BY ALL"""

COST_SPIKE_ALERTS_SQL = _PRICED_SQL + """, spent AS (
  SELECT coalesce(billing_origin_product, 'unassigned') AS product, usage_date, coalesce(workspace_id, 'unassigned') AS workspace,
         coalesce(sum(cost), 0) AS cost FROM priced GROUP BY ALL
), daily AS (SELECT product, usage_date, sum(cost) AS daily_cost FROM spent GROUP BY ALL
), peaks AS (
  SELECT d.product, d.usage_date, d.daily_cost, greatest(coalesce(max(b.daily_cost), 0), 0) AS previous_peak
  FROM daily d LEFT JOIN daily b ON b.product = d.product AND b.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1 GROUP BY ALL
), top AS (SELECT * FROM spent QUALIFY row_number() OVER (PARTITION BY product, usage_date ORDER BY cost DESC, workspace) = 1)
SELECT product, usage_date, daily_cost, previous_peak, workspace AS top_workspace_id, cost AS top_workspace_cost
FROM peaks JOIN top USING (product, usage_date) WHERE daily_cost > 2 * previous_peak"""

MONTH_END_FORECAST_SQL = _PRICED_SQL + """, spent AS (
  SELECT coalesce(billing_origin_product, 'unassigned') AS product, usage_date, coalesce(sum(cost), 0) AS cost FROM priced
  WHERE usage_date >= DATE '2025-12-20' - 182 AND usage_date < DATE '2025-12-20' GROUP BY ALL
), grid AS (
  SELECT p.product, n, coalesce(s.cost, 0) AS cost FROM (SELECT DISTINCT product FROM spent) p CROSS JOIN range(-182, 0) t(n)
  LEFT JOIN spent s ON s.product = p.product AND s.usage_date = DATE '2025-12-20' + CAST(n AS INTEGER)
), lines AS (SELECT product, regr_slope(cost, n) AS slope, regr_intercept(cost, n) AS level FROM grid GROUP BY ALL
), ahead AS (
  SELECT product, strftime(DATE '2025-12-20' + CAST(n AS INTEGER), '%Y-%m') AS billing_period, sum(greatest(0, level + slope * n)) AS expected
  FROM lines CROSS JOIN range(0, 102) t(n) GROUP BY ALL
), booked AS (SELECT product, '2025-12' AS billing_period, sum(cost) AS cost FROM spent WHERE usage_date >= DATE '2025-12-01' GROUP BY ALL)
SELECT product, billing_period, coalesce(cost, 0) AS booked_cost, coalesce(cost, 0) + expected AS forecast_cost
FROM ahead LEFT JOIN booked USING (product, billing_period)"""

WAREHOUSE_COST_BY_USER_SQL = _PRICED_SQL + """, billed AS (
  SELECT *, usage_metadata.warehouse_id AS warehouse_id FROM priced WHERE usage_metadata.warehouse_id IS NOT NULL
), ran AS (
  SELECT record_id, statement_id, executed_by, epoch_us(least(q.end_time, b.usage_end_time)) - epoch_us(greatest(q.start_time, b.usage_start_time)) AS t
  FROM billed b JOIN query_history q ON q.compute.warehouse_id = b.warehouse_id AND q.start_time < b.usage_end_time AND q.end_time > b.usage_start_time
), shares AS (SELECT *, t / sum(t) OVER (PARTITION BY record_id) AS share FROM ran WHERE t > 0)
SELECT billing_period, warehouse_id, coalesce(executed_by, '') AS executed_by, count(DISTINCT statement_id) AS statements,
       sum(coalesce(cost, 0) * coalesce(share, 1)) AS list_cost
FROM billed LEFT JOIN shares USING (record_id) GROUP BY ALL"""

JOB_FAILURE_COST_SQL = _PRICED_SQL + _NAMES_SQL + """, slices AS (
  SELECT job_id, run_id, strftime(period_start_time AT TIME ZONE 'UTC', '%Y-%m') AS billing_period,
         greatest(epoch_us(period_end_time) - epoch_us(period_start_time), 0) AS t,
         coalesce(bool_or(result_state IN ('FAILED', 'ERROR', 'TIMED_OUT')) OVER (PARTITION BY job_id, run_id), false) AS failed
  FROM job_run_timeline
), months AS (
  SELECT billing_period, job_id, count(DISTINCT run_id) AS runs, count(DISTINCT run_id) FILTER (failed) AS failed_runs, sum(t) AS t,
         coalesce(sum(t) FILTER (failed), 0) AS failed_t FROM slices GROUP BY ALL
), spent AS (SELECT billing_period, usage_metadata.job_id AS job_id, sum(cost) AS cost FROM priced GROUP BY ALL)
SELECT billing_period, job_id, coalesce(n.name, job_id) AS job_name, runs, failed_runs, CAST(t // 1000000 AS BIGINT) AS run_seconds,
       CAST(failed_t // 1000000 AS BIGINT) AS failed_seconds, coalesce(cost, 0) AS list_cost,
       CASE WHEN t > 0 THEN coalesce(cost, 0) * failed_t / t ELSE 0 END AS failed_cost
FROM months LEFT JOIN spent USING (billing_period, job_id) LEFT JOIN newest n ON n.kind = 'job' AND n.id = job_id"""
