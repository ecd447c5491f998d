"""Command line: ``spark-submit -m tallyport <command> ...`` or ``python -m tallyport <command> ...``.

Commands:

* ``daily``  - run the daily export of one tenant from catalog tables or a folder of Parquet tables.
* ``report`` - run one table-folder job (export, audit or tree report) and write its result.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone

from tallyport.settings import ExportSettings, parse_instant


def _settings(args) -> ExportSettings:
    as_of = parse_instant(args.as_of) if args.as_of else datetime.now(timezone.utc)
    return ExportSettings.from_text(bucket=args.bucket, as_of=as_of, org=args.org, cloud=args.cloud,
                                    lookback=args.lookback, metric_lookback=args.metric_lookback,
                                    backfill_months=args.backfill_months,
                                    correction_lookback=args.correction_lookback,
                                    workspace_region_map=args.region_overrides, catalog_id=args.catalog_id,
                                    default_region=args.default_region)


def _daily(spark, args) -> int:
    from tallyport.plans.daily_run import run_daily_export
    from tallyport.sources.tables import read_table, table_in_folder

    settings = _settings(args)

    def source(name: str, catalog_name: str):
        return read_table(spark, table_in_folder(args.tables, name) if args.tables else catalog_name)

    result = run_daily_export(spark, settings, read=lambda spec: source(spec.output, spec.source),
                              workspaces=lambda: source("workspaces", "system.access.workspaces_latest"),
                              corrections_since_last_run=args.corrections_since_last_run)
    for row in result.audit.collect():
        print(json.dumps(row.asDict()))
    return 0 if result.status == "SUCCESS" else 1


def _report(spark, args) -> int:
    import importlib

    module_name, _, job_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tallyport.plans.{module_name}"), job_name)
    job(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyport")
    commands = parser.add_subparsers(dest="command", required=True)
    daily = commands.add_parser("daily", help="run the daily export of one tenant")
    daily.add_argument("--bucket", required=True, help="export root URI")
    daily.add_argument("--org", default="1")
    daily.add_argument("--cloud", default="aws")
    daily.add_argument("--as-of", help="run time, ISO-8601 (default: now, UTC)")
    daily.add_argument("--lookback", default="3")
    daily.add_argument("--metric-lookback", default="30")
    daily.add_argument("--backfill-months", default="0")
    daily.add_argument("--correction-lookback", default="7")
    daily.add_argument("--region-overrides", default="{}", help='JSON object {"<workspace url>": "<region>"}')
    daily.add_argument("--catalog-id", help="cloud:region:id; its region is the default")
    daily.add_argument("--default-region")
    daily.add_argument("--tables", help="folder of <table>.parquet files instead of catalog tables")
    daily.add_argument("--corrections-since-last-run", action="store_true",
                       help="also re-export months corrected since the last clean run")
    report = commands.add_parser("report", help="run one table-folder job and write its result as Parquet")
    report.add_argument("job", help="module.function under tallyport.plans, e.g. tree_reports.export_watermarks")
    report.add_argument("--tables", required=True, help="folder of <table>.parquet files")
    report.add_argument("--output", required=True, help="where to write the result")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyport-{args.command}").getOrCreate()
    return _daily(spark, args) if args.command == "daily" else _report(spark, args)


if __name__ == "__main__":
    sys.exit(main())
