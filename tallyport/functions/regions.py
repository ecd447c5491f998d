"""Region expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_fallback(override: Column, default: Column) -> Column:
    """The override when present, else the default."""
    return F.coalesce(override, default)
