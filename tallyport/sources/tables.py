"""Readers for source tables.

A source is either a catalog table name (``catalog.schema.table``) or a path to Parquet data.
Every column is read, nested types intact; Catalyst prunes columns and pushes filters into the
scan as each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table or a Parquet path with all its columns."""
    if "/" in location or location.endswith(".parquet"):
        return spark.read.parquet(location)
    return spark.table(location)


def table_in_folder(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_in_folder(folder, name))
