"""Table-folder jobs over the billing source alone: the pieces of a daily selection.

Each job reads ``billing_usage`` from a folder of tables and uses the daily-run settings of
``plans.context``: the export cutoff is the first day of the previous month and the correction
cutoff is ``correction_lookback`` days before the run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import selection, stats
from tallyport.plans.context import load, run_settings

DATE_COL = "usage_date"


def _inputs(spark: SparkSession, folder: str):
    settings = run_settings(bucket="unused")
    return load(spark, folder, "billing_usage"), settings


def billing_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows dated on or after the export cutoff, future dates included."""
    source, s = _inputs(spark, folder)
    return selection.cutoff_filter(source, DATE_COL, s.previous_month_start)


def late_correction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ingested within the correction lookback that restate usage before the cutoff."""
    source, s = _inputs(spark, folder)
    return selection.late_arrival_filter(source, DATE_COL, s.previous_month_start, s.correction_cutoff)


def corrected_months(spark: SparkSession, folder: str) -> DataFrame:
    """Older months that received recent corrections and must be exported again whole."""
    source, s = _inputs(spark, folder)
    return selection.corrected_months(source, DATE_COL, s.previous_month_start, s.correction_cutoff)


def corrected_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of each corrected month, whenever it was ingested."""
    source, s = _inputs(spark, folder)
    months = selection.corrected_months(source, DATE_COL, s.previous_month_start, s.correction_cutoff)
    return selection.corrected_month_rows(source, months, DATE_COL)


def rows_with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The full selection of a daily run: window rows plus whole corrected months."""
    source, s = _inputs(spark, folder)
    return selection.select_with_corrections(source, DATE_COL, s.previous_month_start, s.correction_cutoff)


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Which months a daily run publishes: row count and first and last usage date of each."""
    return stats.monthly_stats(rows_with_corrections(spark, folder), DATE_COL)


def present_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (year, month) partition values of the daily selection."""
    return stats.present_months(rows_with_corrections(spark, folder), DATE_COL)


def billing_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the export drops (no usage date) or publishes into future months."""
    source, s = _inputs(spark, folder)
    return selection.date_anomalies(source, DATE_COL, s.today)


# DuckDB statements stating what the jobs above return for the daily run of 2025-12-20
# (export cutoff 2025-11-01, correction cutoff 2025-12-13), over views named after the tables.
CORRECTED_PERIODS_SQL = """
SELECT DISTINCT strftime(usage_date, '%Y-%m') AS billing_period
FROM billing_usage
WHERE ingestion_date >= DATE '2025-12-13' AND usage_date < DATE '2025-11-01'
"""

BILLING_WINDOW_ROWS_SQL = "SELECT * FROM billing_usage WHERE usage_date >= DATE '2025-11-01'"

LATE_CORRECTION_ROWS_SQL = """
SELECT * FROM billing_usage
WHERE ingestion_date >= DATE '2025-12-13' AND usage_date < DATE '2025-11-01'
"""

CORRECTED_MONTH_ROWS_SQL = f"""
SELECT * FROM billing_usage
WHERE strftime(usage_date, '%Y-%m') IN ({CORRECTED_PERIODS_SQL})
"""

ROWS_WITH_CORRECTIONS_SQL = f"""
SELECT * FROM billing_usage
WHERE usage_date >= DATE '2025-11-01'
   OR strftime(usage_date, '%Y-%m') IN ({CORRECTED_PERIODS_SQL})
"""

MONTHLY_STATS_SQL = f"""
SELECT strftime(usage_date, '%Y-%m') AS billing_period, count(*) AS row_count,
       min(usage_date) AS date_from, max(usage_date) AS date_to
FROM ({ROWS_WITH_CORRECTIONS_SQL})
GROUP BY 1
"""

PRESENT_MONTHS_SQL = f"""
SELECT DISTINCT strftime(usage_date, '%Y') AS year, strftime(usage_date, '%m') AS month
FROM ({ROWS_WITH_CORRECTIONS_SQL})
"""

BILLING_DATE_ANOMALIES_SQL = """
SELECT record_id, usage_date, ingestion_date,
       CASE WHEN usage_date IS NULL THEN 'missing_date' ELSE 'future_date' END AS anomaly
FROM billing_usage
WHERE usage_date IS NULL OR usage_date > DATE '2025-12-20'
"""
