"""The downstream side: a consumer copy of an export that follows its manifests.

The consumer never scans month folders (they may hold withdrawn files). On each sync it reads the
published manifests, and every month whose manifest id differs from the version it holds is
replaced by the rows of exactly the files that manifest lists; a tombstone empties the month.

The copy is stored as ``billing_period=YYYY-MM/assembly_id=<id>/`` partitions plus a small
versions table (one row per month). Loading a version is a dynamic partition overwrite of its own
folder, so a retried sync is idempotent, and switching versions only writes a new versions
table: nothing is deleted, and readers of the copy select the current version of each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyport.plans import monthly_export as me
from tallyport.session import checkpointed
from tallyport.sources import storage

VERSIONS_SCHEMA = "billing_period string, assembly_id string, sync bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet folder ``path`` read with ``schema``, or no rows when it does not exist yet."""
    if not storage.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_versions(spark: SparkSession, consumer_root: str) -> DataFrame:
    """The version each month of the copy holds (from the newest versions table)."""
    versions = _read_or_empty(spark, f"{consumer_root}/_versions", VERSIONS_SCHEMA)
    newest = versions.agg(F.max("sync").alias("sync")).first()["sync"]
    if newest is None:
        return spark.createDataFrame([], "billing_period string, assembly_id string")
    return versions.where(F.col("sync") == newest).select("billing_period", "assembly_id")


def consumer_rows(spark: SparkSession, consumer_root: str, data_schema: StructType) -> DataFrame:
    """The consumer copy: rows of the current version of every month."""
    current = current_versions(spark, consumer_root).where(F.col("assembly_id").isNotNull())
    schema = StructType(list(data_schema.fields)).add("billing_period", "string").add("assembly_id", "string")
    data = _read_or_empty(spark, f"{consumer_root}/data", schema)
    return data.join(F.broadcast(current), ["billing_period", "assembly_id"], "left_semi")


def sync_consumer(spark: SparkSession, table_root: str, consumer_root: str, data_schema: StructType) -> DataFrame:
    """Bring the consumer copy up to date with the manifests under ``table_root``; returns a report.

    Report columns: billing_period, previous_assembly_id, assembly_id, action ('replace', 'clear'
    or 'unchanged'), row_count (rows the copy holds for the month after the sync).
    """
    mans = (me.read_manifests(spark, table_root).where(F.col("readable"))
            .select("billing_period", "assembly_id", "paths", "is_tombstone"))
    # Both sides are pinned now: manifests may be replaced, and the versions table changes below.
    held = checkpointed(current_versions(spark, consumer_root).withColumnRenamed("assembly_id", "previous_assembly_id"))
    plan = checkpointed(mans.join(held, "billing_period", "left"))
    changed = plan.where(F.col("previous_assembly_id").isNull()
                         | (F.col("previous_assembly_id") != F.col("assembly_id")))
    listed = changed.select(F.explode("paths").alias("path"), "billing_period", "assembly_id")
    periods = [r["billing_period"] for r in listed.select("billing_period").distinct().collect()]
    if periods:
        rows = me.read_listed_files(spark, [me.month_folder(table_root, p) for p in periods], listed, data_schema)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("billing_period", "assembly_id").parquet(f"{consumer_root}/data"))
    versions = _read_or_empty(spark, f"{consumer_root}/_versions", VERSIONS_SCHEMA)
    sync = (versions.agg(F.max("sync")).first()[0] or 0) + 1
    new_versions = (held.withColumnRenamed("previous_assembly_id", "assembly_id")
                    .join(changed.select("billing_period"), "billing_period", "left_anti")
                    .unionByName(changed.select("billing_period", "assembly_id"))
                    .withColumn("sync", F.lit(sync).cast("bigint")))
    new_versions.write.mode("append").partitionBy("sync").parquet(f"{consumer_root}/_versions")
    counts = (consumer_rows(spark, consumer_root, data_schema)
              .groupBy("billing_period").agg(F.count(F.lit(1)).alias("row_count")))
    action = (F.when(F.col("is_tombstone") & (F.col("previous_assembly_id").isNull()
                                               | (F.col("previous_assembly_id") != F.col("assembly_id"))),
                     F.lit("clear"))
              .when(F.col("previous_assembly_id").isNull() | (F.col("previous_assembly_id") != F.col("assembly_id")),
                    F.lit("replace"))
              .otherwise(F.lit("unchanged")))
    return (plan.join(counts, "billing_period", "left")
            .select("billing_period", "previous_assembly_id", "assembly_id", action.alias("action"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
