"""Writers of an export: month partitions, snapshots and small JSON documents.

* Month partitions are written with dynamic partition overwrite: the months present in the
  DataFrame are replaced, every other month folder is left exactly as it was.
* Snapshots replace a whole folder once its new rows are complete.
* Documents (manifests, the run marker) must have exact file names, which DataFrame writers
  cannot produce; they are written under other names and then renamed.

Row counts and the set of written months come from ``Observation`` metrics of the write itself,
so the data is computed exactly once per export.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyport.sources import storage


@dataclass(frozen=True)
class WriteResult:
    rows: int
    periods: list[str]


def _observed(df: DataFrame, name: str, *extra: Column) -> tuple[DataFrame, Observation]:
    # A unique name per write, so concurrent exports in one session never share metrics.
    obs = Observation(f"{name}-{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra), obs


def _metrics(obs: Observation) -> dict:
    try:
        return obs.get
    except Exception:  # an empty input can finish without reporting metrics
        return {}


def cluster_by_month(df: DataFrame) -> DataFrame:
    """Group each month's rows into few tasks, normally one file per month.

    A rebalance (rather than a plain hash repartition) lets adaptive execution split a month
    that is much larger than the advisory partition size into several tasks and files, so one
    huge month never lands in a single task, while small months are coalesced.
    """
    return df.hint("rebalance", "year", "month")


def overwrite_months(df: DataFrame, table_root: str, max_records_per_file: int | None = None) -> WriteResult:
    """Replace the ``year=/month=`` partitions present in ``df`` under ``table_root``."""
    period = F.concat_ws("-", F.col("year"), F.col("month"))
    observed, obs = _observed(cluster_by_month(df), "months", F.collect_set(period).alias("periods"))
    writer = (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("year", "month"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(table_root)
    m = _metrics(obs)
    if not m:
        # Metrics are reported whenever the write produced rows; without them, count the months
        # of the data instead, so no written month goes without a manifest.
        counts = df.groupBy(period.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
        return WriteResult(rows=sum(r["n"] for r in counts), periods=sorted(r["p"] for r in counts))
    return WriteResult(rows=int(m.get("rows", 0)), periods=sorted(m.get("periods", []) or []))


def snapshot_layout(df: DataFrame, num_files: int | None) -> DataFrame:
    """File layout of a snapshot.

    ``1``: one file; the source is still read and filtered by many tasks. ``n``: ``n`` balanced files.
    ``None``: files sized by adaptive execution (a rebalance to the advisory partition size), for
    tables whose recent window is too large for a fixed number of writers.
    """
    if num_files is None:
        return df.hint("rebalance")
    if num_files <= 1:
        return df.repartition(1)
    return df.repartition(num_files)


def overwrite_snapshot(df: DataFrame, path: str, num_files: int | None = 1) -> int:
    """Replace the folder ``path``, named ``<key>=<name>``, with the rows of ``df``; returns the rows written.

    The folder is written as one partition of the folder above it. Spark replaces a partition when all its
    rows are written, so a source that fails midway leaves the previous copy, and no row is written twice.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    key, _, value = name.partition("=")
    if not value or key in df.columns:
        raise ValueError(f"a snapshot folder is named <key>=<name>, with a key that is no column: {path}")
    observed, obs = _observed(snapshot_layout(df, num_files), "snapshot")
    (observed.withColumn(key, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(parent))
    rows = _metrics(obs).get("rows")
    if not rows and df.isEmpty():
        df.write.mode("overwrite").parquet(path)  # without rows no partition is written, so none is replaced
    # Without metrics, count the copy that was just written.
    return df.sparkSession.read.parquet(path).count() if rows is None else int(rows)


def write_documents(docs: DataFrame, folder: str) -> None:
    """Write each ``(path, text)`` row, all below ``folder``, as a file of exactly that name.

    Executors write the texts into a staging folder with Spark's own writer, one file each; the files are
    then renamed into place. A failure before that leaves every old document as it was.
    """
    folder = folder.rstrip("/")
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    name = F.expr(f"substring(path, {len(folder) + 2})")
    docs.select(name.alias("document"), "text").write.partitionBy("document").text(staging)
    storage.publish(staging, folder, "document")
