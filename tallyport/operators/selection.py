"""Which billing rows an export publishes.

A row is exported when its event date is on or after the export cutoff, or when its calendar
month holds any row with an event date before the cutoff and an ingestion date on or after the
correction cutoff. Such a corrected month is re-exported *whole*, because the writer replaces
whole month partitions: writing only the correction rows would erase the rest of the month.

The window branch and the corrected-month branch are disjoint as long as the cutoff is the first
day of a month (corrected months all end before it), so their union needs no de-duplication and
source duplicates stay as they are.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.periods import date_literal, instant_literal, period_key
from tallyport.settings import month_start_back

INGESTION_COL = "ingestion_date"


def require_month_start(cutoff: date) -> date:
    """Reject a cutoff that is not a month start: it would truncate or duplicate a month."""
    if cutoff.day != 1:
        raise ValueError(f"export cutoff must be the first day of a month (got {cutoff.isoformat()})")
    return cutoff


def cutoff_filter(df: DataFrame, date_col: str, cutoff: date) -> DataFrame:
    """Rows on or after ``cutoff``; no upper bound, so future dates stay; NULL dates drop out."""
    return df.where(F.col(date_col) >= date_literal(cutoff))


def recency_filter(df: DataFrame, ts_col: str | None, cutoff: datetime | None) -> DataFrame:
    """Rows whose timestamp is at or after the instant ``cutoff``; a no-op unless both are given."""
    if not ts_col or cutoff is None:
        return df
    return df.where(F.col(ts_col) >= instant_literal(cutoff))


def corrections_enabled(df: DataFrame, correction_cutoff: date | None,
                        ingestion_col: str = INGESTION_COL) -> bool:
    return correction_cutoff is not None and ingestion_col in df.columns


def late_arrival_filter(df: DataFrame, date_col: str, cutoff: date, correction_cutoff: date,
                        ingestion_col: str = INGESTION_COL) -> DataFrame:
    """Rows ingested on or after the correction cutoff that restate usage before the export cutoff."""
    return df.where((F.col(ingestion_col) >= date_literal(correction_cutoff))
                    & (F.col(date_col) < date_literal(cutoff)))


def corrected_months(df: DataFrame, date_col: str, cutoff: date, correction_cutoff: date | None,
                     ingestion_col: str = INGESTION_COL) -> DataFrame:
    """Distinct ``billing_period`` values of the late-arrival rows (none when corrections are off)."""
    if not corrections_enabled(df, correction_cutoff, ingestion_col):
        return df.sparkSession.createDataFrame([], "billing_period string")
    late = late_arrival_filter(df.select(date_col, ingestion_col), date_col, cutoff,
                               correction_cutoff, ingestion_col)
    return late.select(period_key(date_col).alias("billing_period")).distinct()


def corrected_month_rows(df: DataFrame, months: DataFrame, date_col: str) -> DataFrame:
    """Every row of each month in ``months`` (a left semi-join: no row is multiplied).

    ``months`` holds distinct calendar months, so its size is bounded by the calendar and it is
    broadcast.
    """
    keyed = months.select(F.col("billing_period").alias("_corrected_period"))
    return df.join(F.broadcast(keyed), period_key(F.col(date_col)) == F.col("_corrected_period"),
                   "left_semi")


def month_ranges(periods: list[str]) -> list[tuple[date, date]]:
    """Merge ``YYYY-MM`` periods into half-open [start, end) date ranges of adjacent months."""
    starts = sorted({date(int(p[:4]), int(p[5:7]), 1) for p in periods})
    ranges: list[tuple[date, date]] = []
    for start in starts:
        end = month_start_back(start, -1)
        if ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges


def period_predicate(date_col: str, periods: list[str]):
    """True for dates in one of ``periods``: merged date ranges that Parquet row groups can skip on."""
    predicate = None
    for start, end in month_ranges(periods):
        term = (F.col(date_col) >= date_literal(start)) & (F.col(date_col) < date_literal(end))
        predicate = term if predicate is None else (predicate | term)
    return F.lit(False) if predicate is None else predicate


def rows_in_periods(df: DataFrame, date_col: str, periods: list[str]) -> DataFrame:
    """Every row whose date falls in one of ``periods``."""
    return df.where(period_predicate(date_col, periods))


def select_with_corrections(df: DataFrame, date_col: str, cutoff: date,
                            correction_cutoff: date | None, ingestion_col: str = INGESTION_COL,
                            prune_scan: bool = True) -> DataFrame:
    """Window rows plus every row of each corrected older month, as one lazy DataFrame.

    With ``prune_scan`` the (calendar-bounded) list of corrected months is resolved first, and the
    selection is one scan whose pushed-down predicate is "on or after the cutoff, or inside a
    corrected month's date range": Parquet skips every other row group and the source is read
    once. Without it, the corrected months are a broadcast left semi-join unioned with the window
    rows; both forms return the same rows because the two parts are disjoint.
    """
    require_month_start(cutoff)
    window = cutoff_filter(df, date_col, cutoff)
    if not corrections_enabled(df, correction_cutoff, ingestion_col):
        return window
    months = corrected_months(df, date_col, cutoff, correction_cutoff, ingestion_col)
    if prune_scan:
        periods = sorted(r["billing_period"] for r in months.collect())
        if not periods:
            return window
        return df.where((F.col(date_col) >= date_literal(cutoff)) | period_predicate(date_col, periods))
    return window.unionByName(corrected_month_rows(df, months, date_col))


def date_anomalies(df: DataFrame, date_col: str, as_of_day: date,
                   id_col: str = "record_id", ingestion_col: str = INGESTION_COL) -> DataFrame:
    """Rows the export silently drops (NULL event date) or publishes into future months."""
    anomaly = (F.when(F.col(date_col).isNull(), F.lit("missing_date"))
               .when(F.col(date_col) > date_literal(as_of_day), F.lit("future_date")))
    return (df.select(id_col, date_col, ingestion_col, anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))
