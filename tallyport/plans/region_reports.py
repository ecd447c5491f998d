"""Table-folder jobs about region enrichment and the workspace lookup it depends on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.operators import enrich
from tallyport.plans.context import load, run_settings


def attach_region(spark: SparkSession, folder: str) -> DataFrame:
    """Every billing row with ``region``: its workspace URL's override, else the default region."""
    s = run_settings(bucket="unused")
    fact = load(spark, folder, "billing_usage")
    workspaces = load(spark, folder, "workspaces")
    return enrich.attach_region(fact, workspaces, s.region_overrides, s.region())


def workspace_url_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each billing row's workspace URL, NULL when the workspace is unknown."""
    fact = load(spark, folder, "billing_usage").select("record_id", "workspace_id")
    return enrich.workspace_url_lookup(fact, load(spark, folder, "workspaces"))


def unmatched_region_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Overrides whose URL matches no workspace exactly, so they never apply."""
    s = run_settings(bucket="unused")
    overrides = enrich.override_table(spark, s.region_overrides)
    return enrich.unmatched_overrides(overrides, load(spark, folder, "workspaces"))


OVERRIDE_TEXTS = (
    '{"https://ws5120384471920032.cloud.example.com": "eu-west-1", "https://ws5120384471920047.cloud.example.com": "us-west-2"}',
    '{"https://ws5120384471920032.cloud.example.com": "eu-west-1", "https://ws5120384471920047.cloud.example.com": "us-west-2"',
    '["eu-west-1"]',
    '{"https://ws5120384471920032.cloud.example.com": "us-west-2", "https://ws5120384471920032.cloud.example.com": "eu-west-1"}',
)


def region_override_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What override texts, as typed into the job's parameter, would do to the billing rows' regions.

    Billing rows are counted per workspace once; each text then only moves those counts.
    """
    workspaces = load(spark, folder, "workspaces")
    counts = load(spark, folder, "billing_usage").groupBy("workspace_id").agg(F.count("*").alias("n"))
    results = []
    for number, text in enumerate(OVERRIDE_TEXTS, 1):
        overrides = enrich.overrides_from_json(spark, text)
        regions = enrich.attach_region(counts, workspaces, overrides, "us-east-1")
        results.append(regions.groupBy("region").agg(F.sum("n").alias("row_count"))
                       .select(F.lit(number).alias("text_no"), F.lit(overrides.count()).cast("int").alias("override_count"),
                               "region", "row_count"))
    return reduce(DataFrame.unionByName, results)


def unknown_workspace_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Workspace ids of billing rows that are missing from the workspace list, with row counts."""
    return enrich.unknown_workspace_rows(load(spark, folder, "billing_usage"),
                                         load(spark, folder, "workspaces"))


def duplicate_workspace_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Workspace ids listed more than once; any row makes a region-attaching export fail."""
    return enrich.duplicate_workspace_keys(load(spark, folder, "workspaces"))


# DuckDB statements for the jobs above, over views named after the tables. The VALUES list is
# the daily run's override map; us-east-1 is its default region.
REGION_OVERRIDES_SQL = """
SELECT * FROM (VALUES
  ('https://ws5120384471920032.cloud.example.com', 'eu-west-1'),
  ('https://ws5120384471920047.cloud.example.com', 'us-west-2'),
  ('https://WS5120384471920051.cloud.example.com', 'ap-south-1'),
  ('https://ws9999999999999999.cloud.example.com', 'sa-east-1')) AS t(workspace_url, region)
"""

ATTACH_REGION_SQL = f"""
SELECT b.*, coalesce(o.region, 'us-east-1') AS region
FROM billing_usage b
LEFT JOIN workspaces w ON b.workspace_id = w.workspace_id
LEFT JOIN ({REGION_OVERRIDES_SQL}) o ON w.workspace_url = o.workspace_url
"""

WORKSPACE_URL_LOOKUP_SQL = """
SELECT b.record_id, b.workspace_id, w.workspace_url
FROM billing_usage b LEFT JOIN workspaces w ON b.workspace_id = w.workspace_id
"""

UNMATCHED_REGION_OVERRIDES_SQL = f"""
SELECT o.workspace_url, o.region FROM ({REGION_OVERRIDES_SQL}) o
WHERE o.workspace_url NOT IN (SELECT workspace_url FROM workspaces WHERE workspace_url IS NOT NULL)
"""

UNKNOWN_WORKSPACE_ROWS_SQL = """
SELECT workspace_id, count(*) AS row_count FROM billing_usage
WHERE workspace_id IS NOT NULL AND workspace_id NOT IN (SELECT workspace_id FROM workspaces)
GROUP BY workspace_id
"""

DUPLICATE_WORKSPACE_KEYS_SQL = """
SELECT workspace_id, count(*) AS copies FROM workspaces GROUP BY workspace_id HAVING count(*) > 1
"""
