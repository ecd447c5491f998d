"""Checks of published manifests against the files an export tree actually holds.

All inputs are listings (see ``operators.inventory``). Manifests are parsed once per row with
``functions.manifest_json``; the checks are joins and aggregations keyed by month folder or file
path, so none of them gathers a tree, a tenant or a month into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.manifest_json import parsed_manifest
from tallyport.functions.periods import period_from_parts
from tallyport.operators.inventory import FOLDER_KEY, is_manifest, is_parquet, month_folder_files

PUBLISHED_COLUMNS = ["org", "cloud", "table_name", "year", "month", "assembly_id", "billing_period",
                     "run_ts", "row_count", "date_from", "date_to", "file_count", "is_tombstone"]


def manifest_rows(listing: DataFrame, root: str | None = None, table: str | None = None) -> DataFrame:
    """Every ``manifest.json`` directly in a month folder, with its parsed fields and ``readable``."""
    files = month_folder_files(listing, root, table).where(is_manifest())
    fields = parsed_manifest("content")
    return files.select(*FOLDER_KEY, "path", "content", *[v.alias(k) for k, v in fields.items()])


def published_manifests(listing: DataFrame, root: str | None = None, table: str | None = None) -> DataFrame:
    """Readable manifests as typed rows (one per month folder)."""
    return manifest_rows(listing, root, table).where("readable").select(*PUBLISHED_COLUMNS)


def invalid_manifests(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Manifests consumers cannot read: empty, cut off, not an object or missing required fields."""
    return manifest_rows(listing, root).where(~F.col("readable")).select("path")


def months_missing_manifest(listing: DataFrame, root: str | None = None, table: str | None = None) -> DataFrame:
    """Month folders with Parquet files but no manifest: exports interrupted mid-publish."""
    files = month_folder_files(listing, root, table)
    return (files.groupBy(*FOLDER_KEY)
            .agg(F.bool_or(is_parquet()).alias("_has_parquet"), F.bool_or(is_manifest()).alias("_has_manifest"))
            .where(F.col("_has_parquet") & ~F.col("_has_manifest"))
            .select(*FOLDER_KEY))


def tombstoned_months_with_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Retracted months (tombstone manifest) whose old Parquet files are still stored."""
    files = month_folder_files(listing, root)
    fields = parsed_manifest("content")
    tomb = is_manifest() & fields["readable"] & F.coalesce(fields["is_tombstone"], F.lit(False))
    return (files.groupBy(*FOLDER_KEY)
            .agg(F.count(F.when(is_parquet(), F.lit(1))).cast("int").alias("stale_files"),
                 F.bool_or(tomb).alias("_tombstone"))
            .where(F.col("_tombstone") & (F.col("stale_files") > 0))
            .select("org", "cloud", "table_name",
                    period_from_parts(F.col("year"), F.col("month")).alias("billing_period"),
                    "stale_files"))


def manifest_data_paths(listing: DataFrame, root: str | None = None) -> DataFrame:
    """One row per (readable manifest, distinct path listed in its dataFiles)."""
    return (manifest_rows(listing, root).where("readable")
            .select(*FOLDER_KEY, F.col("path").alias("manifest_path"),
                    F.explode(F.array_distinct("paths")).alias("data_path")))


def manifest_missing_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Paths named by readable manifests that are not listed files: a consumer reload would fail."""
    listed = listing.where(~F.col("is_dir")).select(F.col("path").alias("data_path"))
    return (manifest_data_paths(listing, root).join(listed, "data_path", "left_anti")
            .select("manifest_path", F.col("data_path").alias("missing_path")))


def unlisted_month_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Parquet files in a month with a readable manifest that the manifest does not name."""
    parquet = month_folder_files(listing, root).where(is_parquet()).select(*FOLDER_KEY, "path")
    published = manifest_rows(listing, root).where("readable").select(*FOLDER_KEY)
    named = manifest_data_paths(listing, root).select(*FOLDER_KEY, F.col("data_path").alias("path"))
    return (parquet.join(published, FOLDER_KEY, "left_semi")
            .join(named, FOLDER_KEY + ["path"], "left_anti")
            .select("path"))


def stale_month_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Parquet files in months with a readable manifest that the manifest does not name.

    ``reason`` is 'tombstoned' when the month's manifest is a tombstone (its old files were
    withdrawn) and 'unlisted' otherwise. Months without a manifest are left out: the next run may
    still complete them. Consumers that follow manifests never read these files, so they are
    candidates for cleanup.
    """
    parquet = (month_folder_files(listing, root).where(is_parquet())
               .select(*FOLDER_KEY, "path", "size", "modification_time"))
    published = (manifest_rows(listing, root).where("readable")
                 .select(*FOLDER_KEY, F.coalesce("is_tombstone", F.lit(False)).alias("_tombstone")))
    named = manifest_data_paths(listing, root).select(*FOLDER_KEY, F.col("data_path").alias("path"))
    stale = (parquet.join(published, FOLDER_KEY, "inner")
             .join(named, FOLDER_KEY + ["path"], "left_anti"))
    return stale.select("org", "cloud", "table_name",
                        period_from_parts(F.col("year"), F.col("month")).alias("billing_period"),
                        "path", "size", "modification_time",
                        F.when(F.col("_tombstone"), F.lit("tombstoned")).otherwise(F.lit("unlisted")).alias("reason"))
