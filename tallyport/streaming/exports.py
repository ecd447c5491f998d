"""Continuous exports with Structured Streaming.

* ``start_billing_stream`` appends billing rows to their month partitions as they arrive and
  refreshes the manifest of every month a micro-batch touched, reading only that batch's files.
  Each micro-batch is written with dynamic partition overwrite into ``year=/month=/batch=<stream>-<id>/``:
  a micro-batch that is replayed
  after a failure replaces exactly its own earlier attempt, so together with the checkpointed
  offsets every input row lands exactly once, across stops and restarts.
* ``start_recent_append`` appends rows at or after a recency cutoff through Spark's Parquet file
  sink, whose commit log gives exactly-once output.
* ``monthly_stats_aggregate`` and ``late_arrivals_aggregate`` are per-month aggregates kept in
  streaming state (keyed by calendar month, so the state is bounded by the calendar, not by the
  data); ``start_result_table`` replaces a small result folder with the full result table after
  every micro-batch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyport.functions.manifest_json import DATA_FILES_TYPE, data_file_entry, manifest_document
from tallyport.functions.paths import stored_path
from tallyport.functions.periods import period_columns, period_key
from tallyport.operators import enrich, selection, sinks
from tallyport.plans import monthly_export as me
from tallyport.settings import ExportSettings
from tallyport.sources import storage


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


DEFAULT_INTERVAL = "15 minutes"


def _trigger(writer, once: bool, interval: str = DEFAULT_INTERVAL):
    """Process what is available and stop, or run continuously every ``interval``."""
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


# ---- billing month partitions with manifests --------------------------------------------------

def refreshed_manifests(spark: SparkSession, table_root: str, periods: list[str], batch_id: str,
                        settings: ExportSettings, table: str, date_col: str) -> DataFrame:
    """``(path, text)`` of the refreshed manifest of each month a micro-batch touched.

    Only the micro-batch's own files are read. Each batch is one ``dataFiles`` entry; the month's
    existing manifest keeps its other entries, an earlier attempt of the same batch is replaced,
    and the month's row count is the sum of its entries. Reprocessing a batch replays the same
    rows, so the merged date span is unchanged by a replay.
    """
    batch_dirs = [f"{me.month_folder(table_root, p)}/batch={batch_id}" for p in periods]
    files = (spark.read.option("pathGlobFilter", "*.parquet").parquet(*batch_dirs)
             .select(date_col, stored_path().alias("_file")))
    stats = (files.groupBy(period_key(date_col).alias("billing_period"))
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.date_format(F.min(date_col), "yyyy-MM-dd").alias("_from"),
                  F.date_format(F.max(date_col), "yyyy-MM-dd").alias("_to"),
                  F.array_sort(F.collect_set("_file")).alias("_paths")))
    existing_paths = [f"{me.month_folder(table_root, p)}/manifest.json" for p in periods]
    existing_paths = [p for p in existing_paths if storage.exists(p)]
    if existing_paths:
        docs = (spark.read.option("wholetext", "true").text(existing_paths)
                .select(F.try_parse_json("value").alias("doc")))
        old = docs.select(F.try_variant_get("doc", "$.billing_period", "string").alias("billing_period"),
                          F.try_variant_get("doc", "$.dataFiles", DATA_FILES_TYPE).alias("_entries"),
                          F.try_variant_get("doc", "$.date_range.from", "string").alias("_old_from"),
                          F.try_variant_get("doc", "$.date_range.to", "string").alias("_old_to"))
    else:
        old = spark.createDataFrame([], f"billing_period string, _entries {DATA_FILES_TYPE}, "
                                        "_old_from string, _old_to string")
    merged = stats.join(old, "billing_period", "left")
    marker = f"/batch={batch_id}/"
    kept = F.filter(F.coalesce("_entries", F.array().cast(DATA_FILES_TYPE)),
                    lambda e: ~F.exists(e["paths"], lambda p: p.contains(marker)))
    entries = F.concat(kept, F.array(data_file_entry(F.col("billing_period"), F.col("_paths"), F.col("_rows"))))
    rows = F.aggregate(entries, F.lit(0).cast("bigint"), lambda acc, e: acc + e["row_count"])
    return merged.select(
        F.concat(F.lit(table_root + "/year="), F.substring("billing_period", 1, 4), F.lit("/month="),
                 F.substring("billing_period", 6, 2), F.lit("/manifest.json")).alias("path"),
        manifest_document(F.expr("uuid()"), F.col("billing_period"), F.lit(table), F.lit(settings.run_ts),
                          F.lit(settings.lookback), F.least("_old_from", "_from"), F.greatest("_old_to", "_to"),
                          rows, F.col("_paths"), data_files=entries).alias("text"))


def month_batch_writer(table_root: str, settings: ExportSettings, table: str, date_col: str, stream: str = "0",
                       prepare: Callable[[DataFrame], DataFrame] | None = None):
    """The micro-batch function: write the batch into its months, then refresh those manifests.

    ``stream`` names the folders of one stream, so that no other stream's batch replaces them;
    ``prepare`` is applied to every micro-batch first.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream}-{batch_id}"
        staged = (prepare(batch) if prepare else batch).withColumn("batch", F.lit(name))
        period = F.concat_ws("-", F.col("year"), F.col("month"))
        obs = Observation(f"stream-batch-{batch_id}-{uuid.uuid4().hex}")
        observed = sinks.cluster_by_month(staged).observe(obs, F.collect_set(period).alias("periods"))
        (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month", "batch").parquet(table_root))
        try:
            periods = sorted(obs.get.get("periods", []) or [])
        except Exception:  # lost metrics: take the months from the data
            periods = sorted(r["p"] for r in staged.select(period.alias("p")).distinct().collect())
        if periods:
            docs = refreshed_manifests(batch.sparkSession, table_root, periods, name, settings,
                                       table, date_col)
            sinks.write_documents(docs, table_root)

    return write_batch


def start_billing_stream(source: DataFrame, workspaces: DataFrame | Callable[[], DataFrame] | None, settings: ExportSettings,
                         checkpoint: str, *, table: str = "billing_usage", date_col: str = "usage_date",
                         once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Start the continuous billing export into ``settings.table_path(table)``.

    Rows without an event date are dropped; every other row is exported, with its month partition and
    a ``region`` looked up as each micro-batch is written (``workspaces`` may be a function that
    reads the current list). Each micro-batch adds files and a manifest entry to the months it touches.

    The stream needs a table folder of its own: a new checkpoint would read the source from its start
    and repeat rows, so it is refused on a folder that exists. For the same reason the daily export
    refuses the stream's folder.
    """
    settings.validate()
    table_root = settings.table_path(table)
    if storage.exists(table_root) and not storage.exists(checkpoint):
        raise ValueError(f"{table_root} holds an export already; continue it with its own checkpoint")
    spark = source.sparkSession
    rows = source.where(F.col(date_col).isNotNull())

    def prepare(batch: DataFrame) -> DataFrame:
        current = workspaces() if callable(workspaces) else workspaces
        return period_columns(enrich.attach_region(batch, current, settings.region_overrides, settings.region()), date_col)

    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]
    writer = (rows.writeStream.queryName(f"export-{table}-{settings.org}-{settings.cloud}")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(month_batch_writer(table_root, settings, table, date_col, stream, prepare)))
    return _trigger(writer, once, interval).start()


def read_stream_export(spark: SparkSession, table_root: str, data_schema: StructType) -> DataFrame:
    """Rows of exactly the files the stream export's manifests list, with ``year``/``month``."""
    return me.read_published(spark, table_root, data_schema)


# ---- recent rows through the file sink ---------------------------------------------------------

def start_recent_append(source: DataFrame, path: str, checkpoint: str, time_col: str, cutoff: datetime,
                        once: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Append the rows whose ``time_col`` is at or after ``cutoff`` to the Parquet folder ``path``."""
    recent = selection.recency_filter(source, time_col, cutoff)
    writer = (recent.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start()


# ---- per-month aggregates in streaming state ----------------------------------------------------

def monthly_stats_aggregate(source: DataFrame, date_col: str = "usage_date",
                            ingestion_col: str = "ingestion_date") -> DataFrame:
    """Per billing month: rows, first and last event date, newest ingestion date."""
    return (source.where(F.col(date_col).isNotNull())
            .groupBy(period_key(date_col).alias("billing_period"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min(date_col).alias("date_from"),
                 F.max(date_col).alias("date_to"), F.max(ingestion_col).alias("last_ingestion")))


RESTATEMENT_TYPES = ["RETRACTION", "RESTATEMENT"]


def late_arrivals_aggregate(source: DataFrame, date_col: str = "usage_date",
                            ingestion_col: str = "ingestion_date", type_col: str = "record_type") -> DataFrame:
    """Per billing month: rows that arrived after the month ended, how many restate usage, newest."""
    late = source.where(F.col(date_col).isNotNull() & (F.col(ingestion_col) > F.last_day(F.col(date_col))))
    restated = F.col(type_col).isin(*RESTATEMENT_TYPES)
    return (late.groupBy(period_key(date_col).alias("billing_period"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.count(F.when(restated, F.lit(1))).alias("restatement_rows"),
                 F.max(ingestion_col).alias("newest_ingestion")))


def start_result_table(aggregate: DataFrame, path: str, checkpoint: str, once: bool = True,
                       interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Keep ``path`` equal to the full result of a streaming aggregate (complete output mode).

    The result has one row per calendar month, so rewriting it whole after each micro-batch is
    cheap and idempotent.
    """
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    writer = (aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    return _trigger(writer, once, interval).start()
