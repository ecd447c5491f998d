from __future__ import annotations

import os

from tallyport.__main__ import main
from tallyport.sources.listing import read_marker


def test_daily_command_writes_tree_and_marker(spark, sf001, scratch, capsys):
    root = os.path.join(scratch, "exports")
    code = main(["daily", "--bucket", root, "--as-of", "2025-12-20T00:00:00Z", "--catalog-id", "aws:us-east-1:x",
                 "--region-overrides", '{"https://ws5120384471920032.cloud.example.com": "eu-west-1"}',
                 "--tables", sf001])
    assert code == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == 11
    marker = read_marker(f"{root}/org=1/cloud=aws/source=system_tables/_SUCCESS")
    assert marker.startswith("2025-12-20T00:00:00Z\n")


def test_report_command(spark, sf001, scratch):
    out = os.path.join(scratch, "watermarks")
    assert main(["report", "tree_reports.export_watermarks", "--tables", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 11
