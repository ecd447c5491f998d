"""The incremental monthly export of a restatable fact table (billing usage).

Steps, in publishing order:

1. Resolve the export cutoff from the existing tree (daily: the earlier of the previous month and
   the newest exported month; backfill: N whole months) and reject a cutoff that is not a month
   start.
2. Select window rows plus every row of each corrected older month (``operators.selection``),
   add ``region`` (``operators.enrich``) and the ``year``/``month`` partition columns.
3. Overwrite exactly the selected months (dynamic partition overwrite), observing the row count
   and the set of written months during the write.
4. Publish one manifest per written month, built by reading back the committed files of those
   months only: counts, date span and the exact file list come from the files, not from a second
   evaluation of the source.
5. Publish a tombstone manifest for each in-window month that has a manifest but no rows now.
   Its old Parquet files stay; consumers follow manifests, never a folder scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyport.functions.manifest_json import manifest_document
from tallyport.functions.paths import stored_path
from tallyport.functions.periods import period_columns, period_key
from tallyport.operators import enrich, inventory, manifests, selection, sinks
from tallyport.settings import ExportSettings, month_start_back
from tallyport.sources import storage
from tallyport.sources.listing import empty_listing, list_export_tree

DATE_COL = "usage_date"
MONTH_FOLDER = re.compile("year=([0-9]{4})/month=(0?[1-9]|1[0-2])(?:/|$)")


@dataclass(frozen=True)
class MonthlyExportResult:
    table_root: str
    cutoff: date
    cutoff_mode: str
    correction_cutoff: date | None
    rows: int
    periods: list[str]
    retracted: list[str]


@dataclass(frozen=True)
class TreeState:
    """What a tenant's published tree says about one table: its month folders and manifests."""

    folders: list[str]
    with_manifest: list[str]

    @property
    def watermark(self) -> date | None:
        if not self.folders:
            return None
        newest = max(self.folders)
        return date(int(newest[:4]), int(newest[5:7]), 1)

    def retracted(self, cutoff: date, written: list[str]) -> list[str]:
        """Months in the window that have a manifest, a tombstone included, but were not written now."""
        return sorted({p for p in self.with_manifest if p >= cutoff.isoformat()[:7]} - set(written))


def stored_tree_state(table_root: str) -> TreeState:
    """The state of a table folder on storage. Its month folders are listed themselves, so one that an
    interrupted run left empty counts."""
    def periods(pattern: str) -> list[str]:
        names = [MONTH_FOLDER.match(path) for path in storage.matching(table_root, pattern)]
        return sorted({f"{name[1]}-{int(name[2]):02}" for name in names if name})

    return TreeState(periods("year=*/month=*"), periods("year=*/month=*/manifest.json"))


def tree_state(listing: DataFrame, settings: ExportSettings, root: str | None, table: str) -> TreeState:
    """Month folders (bounded by the calendar) of the tenant's table, read with one small job."""
    prefix = f"{root.rstrip('/')}/org={settings.org}/cloud={settings.cloud}/" if root else None
    tenant = listing.where(F.col("path").startswith(prefix)) if prefix else listing
    rows = inventory.tenant_month_folders(tenant, root, settings.org, settings.cloud, table).collect()
    return TreeState(folders=sorted(r["billing_period"] for r in rows),
                     with_manifest=sorted(r["billing_period"] for r in rows if r["has_manifest"]))


def export_window(settings: ExportSettings, watermark: date | None) -> tuple[date, str]:
    """Cutoff and mode of a run: backfill of N months, else the earlier of the previous month and
    the watermark (a first run when there is none). Same rule as ``inventory.export_window_cutoffs``.
    """
    if settings.backfill_months > 0:
        return (month_start_back(settings.today, settings.backfill_months - 1),
                f"backfill({settings.backfill_months}mo)")
    previous = settings.previous_month_start
    if watermark is None:
        return previous, "first-run(prev+current month)"
    return min(previous, watermark), f"watermark({watermark.isoformat()})"


def resolve_cutoff(spark: SparkSession, listing: DataFrame, settings: ExportSettings, root: str | None,
                   table: str) -> tuple[date, str]:
    """Cutoff and mode of one tenant's run from the listing of its export tree."""
    return export_window(settings, tree_state(listing, settings, root, table).watermark)


def month_folder(table_root: str, period: str) -> str:
    return f"{table_root}/year={period[:4]}/month={period[5:7]}"


def new_assembly_id() -> Column:
    """A new random id per manifest row (every rewrite gets a new one)."""
    return F.expr("uuid()")


def month_manifest_documents(spark: SparkSession, table_root: str, periods: list[str],
                             settings: ExportSettings, table: str, date_col: str = DATE_COL,
                             assembly_id: Callable[[], Column] = new_assembly_id) -> DataFrame:
    """``(path, text)`` of one manifest per written month, computed from the committed files.

    Only the written months' folders are read, and only the date column plus each row's file path.
    """
    if not periods:
        return spark.createDataFrame([], "path string, text string")
    files = (spark.read.option("pathGlobFilter", "*.parquet").parquet(*[month_folder(table_root, p) for p in periods])
             .select(date_col, stored_path().alias("_file")))
    stats = (files.groupBy(period_key(date_col).alias("billing_period"))
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.date_format(F.min(date_col), "yyyy-MM-dd").alias("date_from"),
                  F.date_format(F.max(date_col), "yyyy-MM-dd").alias("date_to"),
                  F.array_sort(F.collect_set("_file")).alias("paths")))
    return stats.select(
        F.concat(F.lit(table_root + "/year="), F.substring("billing_period", 1, 4), F.lit("/month="),
                 F.substring("billing_period", 6, 2), F.lit("/manifest.json")).alias("path"),
        manifest_document(assembly_id(), F.col("billing_period"), F.lit(table), F.lit(settings.run_ts),
                          F.lit(settings.lookback), F.col("date_from"), F.col("date_to"),
                          F.col("row_count"), F.col("paths")).alias("text"))


def tombstone_documents(spark: SparkSession, table_root: str, periods: list[str],
                        settings: ExportSettings, table: str,
                        assembly_id: Callable[[], Column] = new_assembly_id) -> DataFrame:
    """``(path, text)`` of an empty manifest, with a new id, for each retracted month."""
    months = spark.createDataFrame([(p,) for p in periods], "billing_period string")
    first_day = F.concat(F.col("billing_period"), F.lit("-01"))
    return months.select(
        F.concat(F.lit(table_root + "/year="), F.substring("billing_period", 1, 4), F.lit("/month="),
                 F.substring("billing_period", 6, 2), F.lit("/manifest.json")).alias("path"),
        manifest_document(assembly_id(), F.col("billing_period"), F.lit(table), F.lit(settings.run_ts),
                          F.lit(settings.lookback), first_day, first_day, F.lit(0).cast("bigint"),
                          F.array().cast("array<string>")).alias("text"))


def export_monthly(spark: SparkSession, source: DataFrame, workspaces: DataFrame | None,
                   settings: ExportSettings, *, table: str = "billing_usage", date_col: str = DATE_COL,
                   existing_listing: DataFrame | None = None, existing_root: str | None = None,
                   max_records_per_file: int | None = None, correction_cutoff: date | None = None,
                   assembly_id: Callable[[], Column] = new_assembly_id) -> MonthlyExportResult:
    """Run one incremental monthly export of ``source`` into ``settings.table_path(table)``.

    ``existing_listing``/``existing_root`` describe the already published tree used to find the
    watermark and the retracted months; by default the output tree itself is listed.
    ``correction_cutoff`` replaces the one derived from ``correction_lookback`` (for instance the
    day of the last clean run, after an outage longer than the lookback). ``assembly_id`` builds
    the manifest ids (new random ones by default).
    """
    settings.validate()
    table_root = settings.table_path(table)
    if storage.matching(table_root, "year=*/month=*/batch=*"):
        raise ValueError(f"{table_root} belongs to a continuous export, which would add these rows again")
    if existing_listing is None:
        state = stored_tree_state(table_root)
    else:
        state = tree_state(existing_listing, settings, existing_root, table)
    cutoff, mode = export_window(settings, state.watermark)
    selection.require_month_start(cutoff)

    corrections_from = correction_cutoff or settings.correction_cutoff
    selected = selection.select_with_corrections(source, date_col, cutoff, corrections_from)
    enriched = enrich.attach_region(selected, workspaces, settings.region_overrides, settings.region())
    written = sinks.overwrite_months(period_columns(enriched, date_col), table_root, max_records_per_file)

    # Manifests of the written months and tombstones of the retracted ones, in one job after the data.
    retracted = state.retracted(cutoff, written.periods)
    documents = month_manifest_documents(spark, table_root, written.periods, settings, table, date_col, assembly_id)
    if retracted:
        documents = documents.unionByName(tombstone_documents(spark, table_root, retracted, settings, table,
                                                              assembly_id))
    if written.periods or retracted:
        sinks.write_documents(documents, table_root)
    return MonthlyExportResult(table_root=table_root, cutoff=cutoff, cutoff_mode=mode,
                               correction_cutoff=corrections_from, rows=written.rows,
                               periods=written.periods, retracted=retracted)


# ---- reading an export back -------------------------------------------------------------------

def read_manifests(spark: SparkSession, table_root: str, periods: list[str] | None = None) -> DataFrame:
    """Parsed manifests stored under ``table_root`` (see ``operators.manifests.manifest_rows``).

    With ``periods``, exactly those months' manifests are read, without listing the tree.
    """
    if periods is None:
        return manifests.manifest_rows(list_export_tree(spark, table_root), None)
    if not periods:
        return manifests.manifest_rows(empty_listing(spark), None)
    paths = [f"{month_folder(table_root, p)}/manifest.json" for p in periods]
    docs = (spark.read.option("wholetext", "true").text(paths)
            .select(stored_path().alias("path"), F.col("value").alias("content")))
    listing = docs.select("path", F.lit("manifest.json").alias("name"), F.lit(None).cast("bigint").alias("size"),
                          F.lit(None).cast("timestamp").alias("modification_time"), F.lit(False).alias("is_dir"),
                          "content")
    return manifests.manifest_rows(listing, None)


def with_partition_strings(schema: StructType) -> StructType:
    """``schema`` with ``year`` and ``month`` as trailing string columns (``03`` stays ``03``)."""
    fields = [f for f in schema.fields if f.name not in ("year", "month")]
    return StructType(fields + [StructField("year", StringType()), StructField("month", StringType())])


def read_listed_files(spark: SparkSession, roots: list[str], listed: DataFrame, data_schema: StructType) -> DataFrame:
    """Rows of the files below ``roots`` that ``listed`` names in ``path``, with its other columns added.

    The names are joined with each row's own file, so no list of files passes through the driver. Spark
    broadcasts them while they are few; files that are not named are read, but give no rows.
    """
    schema = StructType([f for f in data_schema.fields if f.name not in listed.columns])
    wanted = [f"`{c}`" for c in schema.names] + [c for c in listed.columns if c != "path"]
    rows = (spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .parquet(*roots).withColumn("_file", stored_path()))
    return rows.join(listed.distinct(), F.col("_file") == F.col("path")).select(*wanted)


def period_parts() -> list[Column]:
    return [F.substring("billing_period", 1, 4).alias("year"), F.substring("billing_period", 6, 2).alias("month")]


def read_published(spark: SparkSession, table_root: str, data_schema: StructType,
                   periods: list[str] | None = None) -> DataFrame:
    """The exported table as consumers must read it: exactly the files its manifests list.

    A plain folder scan would also return the withdrawn files of tombstoned months and files no
    manifest names; this reads only what the readable manifests (of ``periods``, or of every
    month) list, with ``year`` and ``month`` as strings.
    """
    listed = (read_manifests(spark, table_root, periods).where("readable")
              .select(F.explode("paths").alias("path"), *period_parts()))
    roots = [table_root] if periods is None else [month_folder(table_root, p) for p in periods]
    if not roots or not storage.exists(table_root):
        return spark.createDataFrame([], with_partition_strings(data_schema))
    return read_listed_files(spark, roots, listed, data_schema)


def read_back_export(spark: SparkSession, result: MonthlyExportResult, data_schema: StructType) -> DataFrame:
    """Rows of the files listed by the manifests this export published (tombstones list none)."""
    return read_published(spark, result.table_root, data_schema, result.periods)


def read_published_tree(spark: SparkSession, bucket: str, data_schema: StructType,
                        table: str = "billing_usage") -> DataFrame:
    """Every tenant's published rows of ``table`` under ``bucket``, with the path segments as columns.

    Files come from the tenants' readable manifests only. ``org``, ``cloud``, ``source``, ``table``,
    ``year`` and ``month`` are read back from the Hive-style folders as strings.
    """
    root = bucket.rstrip("/")
    mans = manifests.manifest_rows(list_export_tree(spark, root), None, table).where("readable")
    listed = mans.select(F.explode("paths").alias("path"), "org", "cloud", F.lit("system_tables").alias("source"),
                         F.col("table_name").alias("table"), "year", "month")
    if not storage.exists(root):
        return spark.createDataFrame([], StructType([f for f in data_schema.fields if f.name not in listed.columns]
                                                    + listed.schema.fields[1:]))
    return read_listed_files(spark, [root], listed, data_schema)
