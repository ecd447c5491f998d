"""Aggregates over an export selection: what each published month contains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.periods import month_text, period_key, year_text


def monthly_stats(df: DataFrame, date_col: str) -> DataFrame:
    """One row per ``YYYY-MM`` with row count (repeats counted) and first and last date.

    A partial aggregate runs before the shuffle, so a month holding most of the rows costs one
    row per task in the exchange.
    """
    return (df.where(F.col(date_col).isNotNull())
            .groupBy(period_key(date_col).alias("billing_period"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min(date_col).alias("date_from"),
                 F.max(date_col).alias("date_to")))


def present_months(df: DataFrame, date_col: str) -> DataFrame:
    """Distinct ``(year, month)`` partition values of a selection."""
    return (df.where(F.col(date_col).isNotNull())
            .select(year_text(date_col).alias("year"), month_text(date_col).alias("month"))
            .distinct())
