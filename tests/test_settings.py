from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from tallyport.operators.selection import month_ranges
from tallyport.settings import ExportSettings, month_start_back, parse_instant


def test_month_arithmetic_crosses_years():
    assert month_start_back(date(2026, 1, 15), 1) == date(2025, 12, 1)
    assert month_start_back(date(2025, 12, 20), 24) == date(2023, 12, 1)
    assert month_start_back(date(2025, 12, 20), -1) == date(2026, 1, 1)


def test_adjacent_months_merge_into_ranges():
    assert month_ranges(["2025-06", "2024-11", "2024-12", "2025-01"]) == [
        (date(2024, 11, 1), date(2025, 2, 1)), (date(2025, 6, 1), date(2025, 7, 1))]


def test_derived_dates_and_paths():
    s = ExportSettings(bucket="s3a://b/", as_of=parse_instant("2025-12-20T00:00:00Z"), org=" 7 ", cloud="AWS",
                       catalog_id="aws:us-east-1:x", correction_lookback=0)
    assert s.base == "s3a://b/org=7/cloud=aws/source=system_tables"
    assert s.correction_cutoff is None and s.previous_month_start == date(2025, 11, 1)
    assert s.metric_cutoff == datetime(2025, 11, 20, tzinfo=timezone.utc)
    assert s.run_ts == "2025-12-20T00:00:00Z" and s.region() == "us-east-1"
    local = ExportSettings(bucket="/x", as_of=datetime(2025, 12, 20, 23, 30, tzinfo=timezone.utc).astimezone(
        timezone.utc), default_region="eu-west-1")
    assert local.today == date(2025, 12, 20) and local.region() == "eu-west-1"


def test_text_parameters():
    as_of = parse_instant("2025-12-20T00:00:00Z")
    s = ExportSettings.from_text(bucket=" s3a://b/ ", as_of=as_of, org=" 1 ", cloud=" GCP ", lookback=" 3 ",
                                 backfill_months="", correction_lookback=" ", workspace_region_map="{oops",
                                 catalog_id="gcp:europe-west1:x")
    assert (s.bucket, s.org, s.cloud) == ("s3a://b", "1", "gcp")
    assert (s.backfill_months, s.correction_lookback, s.region_overrides) == (0, 0, "{oops")
    with pytest.raises(ValueError):
        ExportSettings.from_text(bucket="b", as_of=as_of, lookback="0", catalog_id="aws:us-east-1:x")
