"""Replay of the daily export day by day, as rows arrive, to see what would end up published.

The billing source is reduced once to one row per (month, ingestion day). From that, every
replayed day's view of each month (rows visible that day, and whether any arrived within the
correction window) is derived with a single explode and aggregation. The day loop then only
carries the published state, one row per month, from day to day; the state is checkpointed every
day so the plan of day N never grows with N.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.periods import period_key
from tallyport.session import checkpointed
from tallyport.settings import month_start_back

STATE_SCHEMA = "billing_period string, row_count bigint, last_run date"


def month_day_views(source: DataFrame, first_day: date, last_day: date, correction_lookback: int,
                    date_col: str = "usage_date", ingestion_col: str = "ingestion_date") -> DataFrame:
    """Per (month, replayed day D): rows ingested before D, and whether any came in [D - lookback, D)."""
    daily = (source.where(F.col(date_col).isNotNull())
             .groupBy(period_key(date_col).alias("billing_period"), F.col(ingestion_col).alias("ingested"))
             .agg(F.count(F.lit(1)).alias("rows")))
    start = F.greatest(F.date_add("ingested", 1), F.lit(first_day))
    days = F.when(start <= F.lit(last_day), F.sequence(start, F.lit(last_day)))
    exploded = daily.select("billing_period", "ingested", "rows", F.explode(days).alias("run_day"))
    recent = F.col("ingested") >= F.date_sub("run_day", correction_lookback)
    recent = recent if correction_lookback > 0 else F.lit(False)
    return (exploded.groupBy("billing_period", "run_day")
            .agg(F.sum("rows").cast("bigint").alias("visible_rows"), F.bool_or(recent).alias("has_recent")))


def replay_daily_exports(source: DataFrame, first_day: date, last_day: date, correction_lookback: int = 7,
                         date_col: str = "usage_date", ingestion_col: str = "ingestion_date") -> DataFrame:
    """Final published state after one daily run per day from ``first_day`` to ``last_day``.

    Each run: cutoff C = earlier of the previous month's first day and the newest published
    month; every month with visible rows at or after C, or older with a visible row ingested in
    the correction window, is republished whole; a published month at or after C's month with no
    visible rows gets a tombstone (0 rows).
    """
    spark = source.sparkSession
    views = month_day_views(source, first_day, last_day, correction_lookback, date_col, ingestion_col)
    views = checkpointed(views)
    state = spark.createDataFrame([], STATE_SCHEMA)
    day = first_day
    while day <= last_day:
        newest = state.agg(F.max("billing_period").alias("p")).first()["p"]
        cutoff = month_start_back(day, 1)
        if newest is not None:
            cutoff = min(cutoff, date(int(newest[:4]), int(newest[5:7]), 1))
        cutoff_period = cutoff.strftime("%Y-%m")
        today = views.where(F.col("run_day") == F.lit(day))
        selected = (today.where((F.col("visible_rows") > 0)
                                & ((F.col("billing_period") >= cutoff_period) | F.col("has_recent")))
                    .select("billing_period", F.col("visible_rows").alias("row_count"),
                            F.lit(day).alias("last_run")))
        tombstoned = (state.where(F.col("billing_period") >= cutoff_period)
                      .join(selected.select("billing_period"), "billing_period", "left_anti")
                      .select("billing_period", F.lit(0).cast("bigint").alias("row_count"),
                              F.lit(day).alias("last_run")))
        touched = selected.unionByName(tombstoned)
        state = (state.join(touched.select("billing_period"), "billing_period", "left_anti")
                 .unionByName(touched))
        state = checkpointed(state)
        day += timedelta(days=1)
    return state
