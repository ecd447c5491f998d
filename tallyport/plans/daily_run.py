"""The daily run: the monthly billing export plus ten snapshot exports, with an audit and a marker.

Tables are exported one after another on the shared session; a failure of one table never stops
the others. An optional table that fails is recorded as skipped; a required one fails the run.
The run's outcome is an audit DataFrame (one row per table) and a summary row aggregated from it;
after a clean run the summary is published as the tenant's ``_SUCCESS`` marker (run time, a
newline, the summary as JSON), so the marker always names the last clean run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.operators import selection, sinks
from tallyport.plans import monthly_export as me
from tallyport.settings import ExportSettings
from tallyport.sources.listing import read_marker


@dataclass(frozen=True)
class TableSpec:
    """One exported table: its output folder name, source name and how it is exported."""

    output: str
    source: str
    mode: str = "snapshot"          # "monthly" or "snapshot"
    time_col: str | None = None     # recent snapshot: keep rows from the metric cutoff on
    num_files: int | None = 1       # None: as many files as the data's size calls for
    required: bool = True


# The eleven tables of the daily run, in run order: output folder, source table, export mode,
# recency column, files per snapshot, required.
DAILY_TABLES = [
    TableSpec("billing_usage", "system.billing.usage", "monthly", "usage_date", 1, True),
    TableSpec("list_prices", "system.billing.list_prices", "snapshot", None, 1, True),
    TableSpec("clusters", "system.compute.clusters", "snapshot", None, 1, True),
    TableSpec("warehouses", "system.compute.warehouses", "snapshot", None, 1, True),
    TableSpec("jobs", "system.lakeflow.jobs", "snapshot", None, 1, True),
    TableSpec("pipelines", "system.lakeflow.pipelines", "snapshot", None, 1, False),
    TableSpec("workspaces", "system.access.workspaces_latest", "snapshot", None, 1, True),
    TableSpec("node_timeline", "system.compute.node_timeline", "snapshot", "start_time", 8, True),
    TableSpec("warehouse_events", "system.compute.warehouse_events", "snapshot", "event_time", 1, True),
    TableSpec("job_run_timeline", "system.lakeflow.job_run_timeline", "snapshot", "period_start_time", 1, False),
    TableSpec("query_history", "system.query.history", "snapshot", "start_time", 8, False),
]

AUDIT_SCHEMA = "table_name string, source_table string, required boolean, outcome string, row_count bigint, error string"
ERROR_CHARS = 120


def snapshot_rows(df: DataFrame, spec: TableSpec, settings: ExportSettings) -> DataFrame:
    """The rows a snapshot holds: all of them, or those at or after the metric cutoff."""
    if spec.time_col:
        return selection.recency_filter(df, spec.time_col, settings.metric_cutoff)
    return df


def export_snapshot(df: DataFrame, spec: TableSpec, settings: ExportSettings) -> int:
    """Replace the tenant's copy of one snapshot table; returns rows written."""
    return sinks.overwrite_snapshot(snapshot_rows(df, spec, settings), settings.table_path(spec.output),
                                    spec.num_files)


def describe_error(err: BaseException) -> str:
    return f"{type(err).__name__}: {str(err)[:ERROR_CHARS]}"


@dataclass
class DailyRunResult:
    settings: ExportSettings
    cutoff: str | None
    cutoff_mode: str | None
    audit: DataFrame
    summary: DataFrame
    status: str

    def raise_for_status(self) -> None:
        if self.status != "SUCCESS":
            failed = [r["table_name"] for r in self.audit.where(F.col("outcome") == "failed").collect()]
            raise RuntimeError(f"daily export failed for required tables: {', '.join(failed)}")


def _problem(kind: str):
    return F.when(F.col("outcome") == kind,
                  F.struct(F.col("source_table").alias("table"), F.col("error").alias("error")))


def summarize(audit: DataFrame, settings: ExportSettings, cutoff: str | None, cutoff_mode: str | None) -> DataFrame:
    """One summary row: parameters, cutoff and mode, per-table outcomes sorted by table, status."""
    exported = F.when(F.col("outcome") == "exported",
                      F.struct(F.col("source_table").alias("table"), F.col("row_count").alias("rows")))
    return audit.agg(
        F.lit(settings.run_ts).alias("run_ts"),
        F.lit(settings.org).alias("org"),
        F.lit(settings.cloud).alias("cloud"),
        F.lit(settings.lookback).alias("lookback"),
        F.lit(settings.metric_lookback).alias("metric_lookback"),
        F.lit(settings.backfill_months).alias("backfill_months"),
        F.lit(settings.correction_lookback).alias("correction_lookback"),
        F.lit(cutoff).cast("string").alias("billing_cutoff"),
        F.lit(cutoff_mode).cast("string").alias("cutoff_mode"),
        F.lit(settings.base).alias("base"),
        F.sort_array(F.collect_list(exported)).alias("exported"),
        F.sort_array(F.collect_list(_problem("skipped"))).alias("skipped"),
        F.sort_array(F.collect_list(_problem("failed"))).alias("failed"),
        F.when(F.coalesce(F.bool_or(F.col("outcome") == "failed"), F.lit(False)), F.lit("FAILED"))
        .otherwise(F.lit("SUCCESS")).alias("status"))


def marker_document(summary: DataFrame, settings: ExportSettings) -> DataFrame:
    """``(path, text)`` of the run marker: run time, newline, summary JSON."""
    body = F.to_json(F.struct(*[F.col(c) for c in summary.columns]))
    return summary.select(F.lit(f"{settings.base}/_SUCCESS").alias("path"),
                          F.concat(F.lit(settings.run_ts + "\n"), body).alias("text"))


def last_clean_run_day(settings: ExportSettings) -> date | None:
    """Day of the tenant's last clean run, from its ``_SUCCESS`` marker (None without one)."""
    text = read_marker(f"{settings.base}/_SUCCESS")
    if not text:
        return None
    try:
        return date.fromisoformat(text.split("\n", 1)[0].strip()[:10])
    except ValueError:
        return None


def run_daily_export(spark: SparkSession, settings: ExportSettings,
                     read: Callable[[TableSpec], DataFrame],
                     workspaces: Callable[[], DataFrame] | None = None,
                     tables: list[TableSpec] = DAILY_TABLES,
                     existing_listing: DataFrame | None = None,
                     existing_root: str | None = None,
                     corrections_since_last_run: bool = False) -> DailyRunResult:
    """Export every table in ``tables``; ``read`` returns the source DataFrame of a table.

    Parameters are validated before any table is read. With ``corrections_since_last_run`` the
    correction window also reaches back to the day of the last clean run, so corrections that
    arrived during an outage longer than ``correction_lookback`` are not missed.
    """
    settings.validate()
    correction_cutoff = settings.correction_cutoff
    if corrections_since_last_run:
        last = last_clean_run_day(settings)
        if last is not None:
            correction_cutoff = min(filter(None, [correction_cutoff, last]))
    outcomes = []
    cutoff = cutoff_mode = None
    for spec in tables:
        try:
            df = read(spec)
            if spec.mode == "monthly":
                result = me.export_monthly(spark, df, workspaces() if workspaces else None, settings,
                                           table=spec.output, date_col=spec.time_col or "usage_date",
                                           existing_listing=existing_listing, existing_root=existing_root,
                                           correction_cutoff=correction_cutoff)
                cutoff, cutoff_mode, rows = result.cutoff.isoformat(), result.cutoff_mode, result.rows
            else:
                rows = export_snapshot(df, spec, settings)
            outcomes.append((spec.output, spec.source, spec.required, "exported", rows, None))
        except Exception as err:
            outcome = "failed" if spec.required else "skipped"
            outcomes.append((spec.output, spec.source, spec.required, outcome, None, describe_error(err)))
    audit = spark.createDataFrame(outcomes, AUDIT_SCHEMA)
    summary = summarize(audit, settings, cutoff, cutoff_mode)
    status = summary.select("status").first()["status"]
    if status == "SUCCESS":
        sinks.write_documents(marker_document(summary, settings), settings.base)
    return DailyRunResult(settings, cutoff, cutoff_mode, audit, summary, status)
