"""Table-folder jobs about what consumers of the export end up with."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.plans import consumer, replay
from tallyport.plans.context import LISTED_EXPORT_ROOT, fresh_output_root, load, run_settings
from tallyport.plans.export_jobs import enriched_schema
from tallyport.plans import monthly_export as me

# Replayed days: one daily run per day of December 2025 up to the run day.
REPLAY_FIRST_DAY = date(2025, 12, 1)
REPLAY_LAST_DAY = date(2025, 12, 20)


def daily_export_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Published state after replaying the daily export each day of December from an empty tree."""
    source = load(spark, folder, "billing_usage")
    settings = run_settings(bucket=LISTED_EXPORT_ROOT)
    return replay.replay_daily_exports(source, REPLAY_FIRST_DAY, REPLAY_LAST_DAY, settings.correction_lookback)


def consumer_month_replace(spark: SparkSession, folder: str) -> DataFrame:
    """A consumer follows a backfill and then a daily run, replacing only months whose version changed.

    Returns the report of the second sync: which months were replaced, cleared or left unchanged,
    and how many rows the consumer copy holds for each.
    """
    root = fresh_output_root(spark, "consumer")
    source = load(spark, folder, "billing_usage")
    workspaces = load(spark, folder, "workspaces")
    listing = load(spark, folder, "export_files")
    schema = enriched_schema(source)
    consumer_root = f"{root}/consumer"
    backfill = run_settings(bucket=f"{root}/tree", backfill_months=4)
    first = me.export_monthly(spark, source, workspaces, backfill, existing_listing=listing,
                              existing_root=LISTED_EXPORT_ROOT)
    consumer.sync_consumer(spark, first.table_root, consumer_root, schema)
    daily = run_settings(bucket=f"{root}/tree")
    me.export_monthly(spark, source, workspaces, daily)
    return consumer.sync_consumer(spark, first.table_root, consumer_root, schema)
