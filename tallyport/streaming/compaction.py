"""One file per month instead of the many small ones that a continuous export leaves behind."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyport.functions.manifest_json import DATA_FILES_TYPE, data_file_entry, manifest_document
from tallyport.functions.paths import stored_path
from tallyport.functions.periods import period_key
from tallyport.operators import sinks
from tallyport.plans import monthly_export as me
from tallyport.session import checkpointed
from tallyport.settings import ExportSettings
from tallyport.sources import storage

#: Months written at the same time, by one task each.
MONTHS_AT_ONCE = 16


def month_in_one_part(spark: SparkSession, folder: str, paths: DataFrame, data_schema: StructType) -> DataFrame:
    """The rows of the files below ``folder`` that ``paths`` names, in one partition.

    The rows go straight from the files to their reader: only the names are sent around, nothing is
    shuffled or sorted, so a month of any size takes no memory or disk on the way.
    """
    rows = me.read_listed_files(spark, [folder], F.broadcast(paths.select("path")), data_schema)
    return rows.drop("year", "month").coalesce(1)


def compact_months(spark: SparkSession, settings: ExportSettings, checkpoint: str, data_schema: StructType, *,
                   table: str = "billing_usage", date_col: str = "usage_date") -> DataFrame:
    """Rewrite every month whose manifest lists several files as one; returns files before and after per month.

    Only listed files are read. The new file is complete before the month's manifest, with a new version
    id, names it; the old files stay, unlisted, so readers of the old version are not disturbed. Months
    with one file keep file and manifest.

    The stream must not run meanwhile; it resumes from ``checkpoint`` afterwards. A micro-batch that it did
    not finish will be written again, so the files of such a batch are left as they are.
    """
    table_root = settings.table_path(table)
    finished = max((int(name.split("/")[1]) for name in storage.matching(checkpoint, "commits/[0-9]*")), default=-1)
    published = me.read_manifests(spark, table_root).where("readable").withColumn(
        "entries", F.try_variant_get(F.try_parse_json("content"), F.lit("$.dataFiles"), DATA_FILES_TYPE))
    number = lambda path: F.regexp_extract(path, "/batch=[0-9a-f]+-([0-9]+)/", 1)
    done = lambda entry: F.forall(entry["paths"], lambda path: (number(path) == "") | (number(path).cast("bigint") <= finished))
    months = checkpointed(published.select(
        "billing_period", "date_from", "date_to", F.size("paths").alias("files_before"),
        F.filter("entries", lambda entry: ~done(entry)).alias("open"),
        F.flatten(F.transform(F.filter("entries", done), lambda entry: entry["paths"])).alias("settled")))
    crowded = months.where(F.size("settled") > 1)
    periods = [row.billing_period for row in crowded.select("billing_period").collect()]
    if periods:
        name = f"compacted-{uuid.uuid4().hex}"

        def write(period: str) -> None:
            folder = me.month_folder(table_root, period)
            paths = crowded.where(F.col("billing_period") == period).select(F.explode("settled").alias("path"))
            month_in_one_part(spark, folder, paths, data_schema).write.parquet(f"{folder}/batch={name}")

        with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
            list(pool.map(inheritable_thread_target(spark)(write), periods))
        written = (spark.read.schema(data_schema).parquet(*[f"{me.month_folder(table_root, p)}/batch={name}" for p in periods])
                   .groupBy(period_key(date_col).alias("billing_period"))
                   .agg(F.count("*").alias("n"), F.collect_set(stored_path()).alias("files")))
        month = F.col("billing_period")
        entries = F.concat("open", F.array(data_file_entry(month, F.col("files"), F.col("n"))))
        total = F.aggregate(entries, F.lit(0).cast("bigint"), lambda sum_, entry: sum_ + entry["row_count"])
        document = manifest_document(me.new_assembly_id(), month, F.lit(table), F.lit(settings.run_ts), F.lit(settings.lookback),
                                     F.col("date_from"), F.col("date_to"), total, F.col("files"), data_files=entries)
        path = F.concat(F.lit(f"{table_root}/year="), F.substring(month, 1, 4), F.lit("/month="), F.substring(month, 6, 2), F.lit("/manifest.json"))
        sinks.write_documents(crowded.join(written, "billing_period").select(path.alias("path"), document.alias("text")), table_root)
    now = me.read_manifests(spark, table_root).where("readable").select("billing_period", F.size("paths").alias("files_after"))
    return months.join(now, "billing_period").select("billing_period", F.col("files_before").cast("long").alias("files_before"),
                                                     F.col("files_after").cast("long").alias("files_after"))
