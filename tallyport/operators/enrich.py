"""Region enrichment of billing rows.

Each row gets ``region``: the override configured for its workspace URL (exact, case-sensitive
match) or else the account's default region. The URL comes from the workspace list, looked up by
``workspace_id``.

Plan shape: the two small inputs (workspace list and override table) are joined with each other
first, giving at most one ``(workspace_id, region)`` row per overridden workspace; only that
result meets the fact table. Overrides that come from the job's parameter name a handful of
workspaces, so their lookup is broadcast and the fact table is not shuffled. For an override table of
unknown size Spark chooses: a broadcast if its statistics say so, else a shuffle join whose large keys
adaptive execution splits. The fact table keeps its row count and column order.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.regions import region_fallback

WORKSPACE_KEY = "workspace_id"
URL_COL = "workspace_url"
REGION_COL = "region"


class DuplicateLookupKeyError(ValueError):
    """The workspace list repeats a workspace id, which would multiply billing rows."""


def override_table(spark: SparkSession, overrides: Mapping[str, str] | str) -> DataFrame:
    """Workspace URL -> region, a mapping or its JSON text, as a two-string-column DataFrame."""
    if isinstance(overrides, str):
        return overrides_from_json(spark, overrides)
    rows = [(str(url), str(region)) for url, region in overrides.items() if region is not None]
    return spark.createDataFrame(rows, f"{URL_COL} string, {REGION_COL} string")


def overrides_from_json(spark: SparkSession, text: str | None) -> DataFrame:
    """Expand a JSON object ``{url: region}`` into override rows; bad JSON or a non-object gives none.

    A repeated key takes its last value. JSON nulls mean "no override" and are dropped.
    """
    doc = spark.createDataFrame([(text or "",)], "doc string")
    entries = (doc.select(F.posexplode(F.map_entries(F.from_json("doc", "map<string,string>"))).alias("at", "entry"))
               .groupBy(F.col("entry.key").alias(URL_COL)).agg(F.max_by("entry.value", "at").alias(REGION_COL)))
    return entries.where(F.col(REGION_COL).isNotNull())


def duplicate_workspace_keys(workspaces: DataFrame, key: str = WORKSPACE_KEY) -> DataFrame:
    """Workspace ids listed more than once, with their number of rows."""
    return (workspaces.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def assert_unique_workspaces(workspaces: DataFrame, key: str = WORKSPACE_KEY) -> None:
    dupes = duplicate_workspace_keys(workspaces, key).limit(5).collect()
    if dupes:
        listed = ", ".join(f"{r[key]} x{r['copies']}" for r in dupes)
        raise DuplicateLookupKeyError(f"workspace list repeats workspace ids: {listed}")


def workspace_url_lookup(fact: DataFrame, workspaces: DataFrame, key: str = WORKSPACE_KEY) -> DataFrame:
    """Every fact row with the URL of its workspace, NULL when the workspace is unknown.

    Duplicate keys are rejected because they would multiply fact rows.
    """
    assert_unique_workspaces(workspaces, key)
    lookup = workspaces.select(F.col(key).alias("_ws_key"), F.col(URL_COL).alias("_ws_url"))
    joined = fact.join(lookup, fact[key] == F.col("_ws_key"), "left")
    return joined.select(*[fact[c] for c in fact.columns], F.col("_ws_url").alias(URL_COL))


def workspace_regions(workspaces: DataFrame, overrides: DataFrame, key: str = WORKSPACE_KEY) -> DataFrame:
    """``(workspace_id, region)`` for each workspace whose URL has an override (small x small)."""
    ws = workspaces.where(F.col(URL_COL).isNotNull()).select(key, URL_COL)
    ov = overrides.where(F.col(URL_COL).isNotNull() & F.col(REGION_COL).isNotNull())
    return ws.join(ov, URL_COL, "inner").select(F.col(key).alias("_region_key"),
                                               F.col(REGION_COL).alias("_override_region"))


def region_lookup(workspaces: DataFrame, overrides: DataFrame, key: str = WORKSPACE_KEY) -> DataFrame:
    """``(workspace_id, region)`` of the overridden workspaces, after a check for repeated ids."""
    assert_unique_workspaces(workspaces, key)
    return workspace_regions(workspaces, overrides, key)


def attach_region(fact: DataFrame, workspaces: DataFrame | None, overrides: DataFrame | Mapping[str, str] | str | None,
                  default_region: str, key: str = WORKSPACE_KEY) -> DataFrame:
    """Add ``region`` without changing the row count or the order of existing columns.

    ``overrides`` is a mapping of workspace URL -> region, its JSON text, or a DataFrame of such rows. Without
    overrides, without a workspace list or without ``workspace_id`` every row gets the default
    region. An existing ``region`` column is replaced in place.
    """
    default = F.lit(default_region)
    bounded = isinstance(overrides, (Mapping, str))
    if bounded:
        overrides = override_table(fact.sparkSession, overrides) if overrides else None
    if overrides is None or workspaces is None or key not in fact.columns:
        return fact.withColumn(REGION_COL, default)
    regions = region_lookup(workspaces, overrides, key)
    joined = fact.join(F.broadcast(regions) if bounded else regions, fact[key] == F.col("_region_key"), "left")
    region = region_fallback(F.col("_override_region"), default).alias(REGION_COL)
    out_cols = [region if c == REGION_COL else fact[c] for c in fact.columns]
    if REGION_COL not in fact.columns:
        out_cols.append(region)
    return joined.select(*out_cols)


def unmatched_overrides(overrides: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Overrides whose URL equals no workspace URL exactly, so they never apply."""
    urls = workspaces.where(F.col(URL_COL).isNotNull()).select(URL_COL)
    return overrides.join(urls, URL_COL, "left_anti").select(URL_COL, REGION_COL)


def unknown_workspace_rows(fact: DataFrame, workspaces: DataFrame, key: str = WORKSPACE_KEY) -> DataFrame:
    """Non-NULL workspace ids of fact rows that are missing from the workspace list, with row counts.

    Fact rows are pre-aggregated per workspace before the anti-join, so only one row per
    workspace id crosses the shuffle even when one workspace holds a large share of the rows.
    """
    per_ws = (fact.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("row_count")))
    known = workspaces.select(key).distinct()
    return per_ws.join(known, key, "left_anti")


def region_row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(REGION_COL).agg(F.count(F.lit(1)).alias("row_count"))
