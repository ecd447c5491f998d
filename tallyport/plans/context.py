"""Shared plumbing of the table-folder jobs: run defaults, table loading, scratch locations.

The table-folder jobs read a folder holding one Parquet file per system table
(``billing_usage.parquet``, ``workspaces.parquet``, ``export_files.parquet`` ...) and run one
export, audit or report over it with the settings of a daily run. ``export_files`` is a listing
of an existing export tree (one row per file or folder), which is how the jobs see what earlier
runs published.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyport.session import shared_dir
from tallyport.settings import ExportSettings
from tallyport.sources.tables import read_folder_table

# Daily run of the sample account: run time, tenant, lookbacks, catalog id (its second field is the
# default region) and the per-workspace region overrides keyed by workspace URL.
RUN_AS_OF = datetime(2025, 12, 20, 0, 0, 0, tzinfo=timezone.utc)
RUN_ORG = "1"
RUN_CLOUD = "aws"
RUN_CATALOG_ID = "aws:us-east-1:7c1e4a52"
RUN_REGION_OVERRIDES = {
    "https://ws5120384471920032.cloud.example.com": "eu-west-1",
    "https://ws5120384471920047.cloud.example.com": "us-west-2",
    "https://WS5120384471920051.cloud.example.com": "ap-south-1",
    "https://ws9999999999999999.cloud.example.com": "sa-east-1",
}
# Root of the export tree that the ``export_files`` listing describes.
LISTED_EXPORT_ROOT = "s3://billing-exports-demo"


def run_settings(bucket: str, **changes) -> ExportSettings:
    base = ExportSettings(bucket=bucket, as_of=RUN_AS_OF, org=RUN_ORG, cloud=RUN_CLOUD,
                          catalog_id=RUN_CATALOG_ID, region_overrides=RUN_REGION_OVERRIDES)
    return base.with_(**changes) if changes else base


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_folder_table(spark, folder, name)


def fresh_output_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty export root for one run under the shared working folder."""
    return f"{shared_dir(spark)}/tallyport/{purpose}-{uuid.uuid4().hex[:12]}"
