"""Inventory of an export tree from a listing DataFrame.

A listing has the columns ``path, name, size, modification_time, is_dir, content`` (content holds
the text of manifests and run markers, NULL for other files). ``sources.listing`` builds one from
storage; a stored listing table works the same way. Every operator here is a projection plus at
most one aggregation keyed by tenant, table or month folder, so the work is spread over the
listing's partitions and only per-folder partial aggregates are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions import paths as P
from tallyport.settings import month_start_back

FOLDER_KEY = ["org", "cloud", "table_name", "year", "month"]


def month_folder_files(listing: DataFrame, root: str | None = None, table: str | None = None) -> DataFrame:
    """Files directly in a validly named month folder, with the folder's fields.

    Columns: org, cloud, table_name, year, month (two digits), path, file_name, size,
    modification_time, content.
    """
    rx = P.month_file_pattern(root)
    p = F.col("path")
    files = listing.where(~F.col("is_dir")).select(
        P.extract(p, rx, 1).alias("org"), P.extract(p, rx, 2).alias("cloud"),
        P.extract(p, rx, 3).alias("table_name"), P.extract(p, rx, 4).alias("_year"),
        P.extract(p, rx, 5).alias("_month"), "path", P.extract(p, rx, 6).alias("file_name"),
        "size", "modification_time", "content")
    files = files.where((F.col("org") != "") & P.valid_year(F.col("_year")) & P.valid_month(F.col("_month")))
    if table is not None:
        files = files.where(F.col("table_name") == table)
    return files.select("org", "cloud", "table_name", F.col("_year").alias("year"),
                        P.two_digit_month(F.col("_month")).alias("month"), "path", "file_name",
                        "size", "modification_time", "content")


def is_parquet(name: str = "file_name"):
    return F.col(name).endswith(".parquet")


def is_manifest(name: str = "file_name"):
    return F.col(name) == "manifest.json"


def partition_inventory(listing: DataFrame, root: str | None = None, table: str | None = None) -> DataFrame:
    """One row per month folder holding a file: its sorted Parquet paths and manifest presence."""
    files = month_folder_files(listing, root, table)
    return (files.groupBy(*FOLDER_KEY)
            .agg(F.array_sort(F.collect_list(F.when(is_parquet(), F.col("path")))).alias("parquet_paths"),
                 F.coalesce(F.bool_or(is_manifest()), F.lit(False)).alias("has_manifest")))


def malformed_partition_dirs(listing: DataFrame) -> DataFrame:
    """Listed ``year=``/``month=`` folders whose names the export ignores, with the faulty segment."""
    seg = P.last_segment("path")
    parent = F.regexp_extract(F.col("path"), "([^/]+)/[^/]+/$", 1)
    year_value = F.regexp_extract(seg, "^year=(.*)$", 1)
    month_value = F.regexp_extract(seg, "^month=(.*)$", 1)
    parent_year = F.regexp_extract(parent, "^year=(.*)$", 1)
    reason = (F.when(seg.startswith("year=") & ~P.valid_year(year_value), F.lit("bad_year"))
              .when(seg.startswith("month=") & parent.startswith("year=") & ~P.valid_year(parent_year),
                    F.lit("bad_year"))
              .when(seg.startswith("month=") & ~P.valid_month(month_value), F.lit("bad_month")))
    return (listing.where(F.col("is_dir"))
            .select("path", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def export_watermarks(listing: DataFrame, root: str | None = None, table: str = "billing_usage") -> DataFrame:
    """Per tenant, the first day of its newest validly named month folder of ``table`` (or NULL).

    A folder counts whether or not it holds files; future months count too.
    """
    tenant_rx = P.tenant_pattern(root)
    month_rx = P.month_folder_pattern(root, table)
    p = F.col("path")
    marked = listing.select(
        P.extract(p, tenant_rx, 1).alias("org"), P.extract(p, tenant_rx, 2).alias("cloud"),
        P.folder_month_start(P.extract(p, month_rx, 4), P.extract(p, month_rx, 5)).alias("_month_start"))
    return (marked.where(F.col("org") != "")
            .groupBy("org", "cloud").agg(F.max("_month_start").alias("watermark")))


def export_window_cutoffs(watermarks: DataFrame, as_of_day: date, backfill_months: int = 0) -> DataFrame:
    """Per tenant, the export cutoff and its mode.

    A backfill of N months starts on the first day of the month N-1 months back and ignores the
    watermark. A daily run starts at the earlier of the previous month and the watermark, so a
    tenant that missed runs catches up from its last exported month.
    """
    if backfill_months < 0:
        raise ValueError("backfill_months must be >= 0")
    if backfill_months > 0:
        start = month_start_back(as_of_day, backfill_months - 1)
        return watermarks.select("org", "cloud", F.lit(start).alias("cutoff"),
                                 F.lit(f"backfill({backfill_months}mo)").alias("cutoff_mode"))
    prev = F.lit(month_start_back(as_of_day, 1))
    w = F.col("watermark")
    mode = (F.when(w.isNull(), F.lit("first-run(prev+current month)"))
            .otherwise(F.concat(F.lit("watermark("), F.date_format(w, "yyyy-MM-dd"), F.lit(")"))))
    return watermarks.select("org", "cloud", F.least(prev, w).alias("cutoff"), mode.alias("cutoff_mode"))


def tenants_needing_catchup(watermarks: DataFrame, as_of_day: date) -> DataFrame:
    """Tenants whose newest exported month is older than the previous month, and by how much."""
    prev = F.lit(month_start_back(as_of_day, 1))
    return (watermarks.where(F.col("watermark") < prev)
            .select("org", "cloud", "watermark",
                    F.months_between(prev, F.col("watermark")).cast("int").alias("months_behind")))


def last_successful_runs(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Per tenant, the run time and status written in its ``_SUCCESS`` marker."""
    rx = P.marker_pattern(root)
    p = F.col("path")
    content = F.col("content")
    newline = F.instr(content, "\n")
    summary = F.when(newline > 0, F.expr("substr(content, instr(content, '\\n') + 1)"))
    return (listing.where(~F.col("is_dir"))
            .select(P.extract(p, rx, 1).alias("org"), P.extract(p, rx, 2).alias("cloud"),
                    F.substring_index(content, "\n", 1).alias("run_ts"),
                    F.try_variant_get(F.try_parse_json(summary), "$.status", "string").alias("status"))
            .where(F.col("org") != ""))


def export_tree_footprint(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Per tenant table folder: number and total size of files below it and the newest change."""
    rx = P.table_folder_pattern(root)
    p = F.col("path")
    is_file = ~F.col("is_dir")
    return (listing.select(P.extract(p, rx, 1).alias("org"), P.extract(p, rx, 2).alias("cloud"),
                           P.extract(p, rx, 3).alias("table_name"), "is_dir", "size", "modification_time")
            .where(F.col("org") != "")
            .groupBy("org", "cloud", "table_name")
            .agg(F.count(F.when(is_file, F.lit(1))).alias("file_count"),
                 F.coalesce(F.sum(F.when(is_file, F.col("size"))), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.max(F.when(is_file, F.col("modification_time"))).alias("newest_modification")))


def tenant_month_folders(listing: DataFrame, root: str | None, org: str, cloud: str,
                         table: str = "billing_usage") -> DataFrame:
    """One row per validly named month folder of one tenant's table: ``billing_period``, manifest flag.

    A folder counts whether it is listed itself or only appears as the prefix of a deeper path;
    ``has_manifest`` is true when a ``manifest.json`` sits directly in it.
    """
    month_rx = P.month_folder_pattern(root, table)
    p = F.col("path")
    year, month = P.extract(p, month_rx, 4), P.extract(p, month_rx, 5)
    direct_manifest = p.rlike(month_rx + "manifest\\.json$") & ~F.col("is_dir")
    return (listing.select(P.extract(p, month_rx, 1).alias("org"), P.extract(p, month_rx, 2).alias("cloud"),
                           year.alias("_y"), month.alias("_m"), direct_manifest.alias("_manifest"))
            .where((F.col("org") == org) & (F.col("cloud") == cloud)
                   & P.valid_year(F.col("_y")) & P.valid_month(F.col("_m")))
            .groupBy(F.concat_ws("-", F.col("_y"), P.two_digit_month(F.col("_m"))).alias("billing_period"))
            .agg(F.bool_or("_manifest").alias("has_manifest")))
