"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyport.session import shared_dir


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new path below the session's shared folder; nothing exists there yet."""
    return f"{shared_dir(spark)}/corpus-{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The rows are computed once, later stages start from files that every executor can read, and a
    lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
