"""Billing-period column expressions.

A billing period is a calendar month of the event date. Event dates are ``DateType`` so the
month of a row never depends on the session time zone; instants are built from epoch
microseconds for the same reason.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyport.settings import to_utc

PERIOD_FORMAT = "yyyy-MM"
#: Microseconds in an hour and a day.
HOUR = 3_600_000_000
DAY = 24 * HOUR


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_key(date_col: str | Column) -> Column:
    """``YYYY-MM`` of a date column."""
    return F.date_format(col_of(date_col), PERIOD_FORMAT)


def year_text(date_col: str | Column) -> Column:
    """Four-digit year string of a date column."""
    return F.date_format(col_of(date_col), "yyyy")


def month_text(date_col: str | Column) -> Column:
    """Two-digit, zero-padded month string of a date column."""
    return F.date_format(col_of(date_col), "MM")


def period_columns(df, date_col: str):
    """Add the string partition columns ``year`` and ``month`` of ``date_col``."""
    return df.withColumns({"year": year_text(date_col), "month": month_text(date_col)})


def period_from_parts(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` from year and (possibly unpadded) month strings."""
    return F.concat_ws("-", col_of(year), F.lpad(col_of(month), 2, "0"))


def period_start(period: str | Column) -> Column:
    """First day of a ``YYYY-MM`` period as a date."""
    return F.to_date(F.concat(col_of(period), F.lit("-01")), "yyyy-MM-dd")


def date_literal(day: date) -> Column:
    """A typed DATE literal (pushed down to Parquet as a date comparison)."""
    return F.lit(day)


def instant_literal(instant: datetime) -> Column:
    """A TIMESTAMP literal for an exact instant, independent of the session time zone."""
    utc = to_utc(instant)
    micros = int(utc.timestamp()) * 1_000_000 + utc.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(instant: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(instant)) / DAY).cast("int"))
