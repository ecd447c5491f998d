"""Run settings of an export and the scalar dates derived from them.

Everything here is driver-side scalar arithmetic on a handful of values (one clock reading, a few
day and month offsets). No table data is touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from typing import Mapping

import numpy as np

VALID_CLOUDS = ("aws", "azure", "gcp")
#: Smallest value of each number of days or months.
LEAST = {"lookback": 1, "metric_lookback": 1, "backfill_months": 0, "correction_lookback": 0}


def to_utc(instant: datetime) -> datetime:
    """Return ``instant`` as an aware UTC datetime; naive values are taken to be UTC."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 instant such as ``2025-12-20T00:00:00Z``."""
    return to_utc(datetime.fromisoformat(text.replace("Z", "+00:00")))


def month_start_back(day: date, months: int) -> date:
    """First day of the month ``months`` calendar months before the month of ``day``."""
    return (np.datetime64(day, "M") - months).astype("datetime64[D]").item()


@dataclass(frozen=True)
class ExportSettings:
    """Parameters of one export run for one tenant.

    ``bucket`` is the export root URI (any Hadoop-compatible filesystem). ``as_of`` fixes the
    clock for the whole run so that every cutoff and every manifest of a run agree.
    ``catalog_id`` is a colon-separated id such as ``aws:us-east-1:abcd`` whose second field is
    the default region; ``default_region`` overrides it when given.
    """

    bucket: str
    as_of: datetime
    org: str = "1"
    cloud: str = "aws"
    lookback: int = 3
    metric_lookback: int = 30
    backfill_months: int = 0
    correction_lookback: int = 7
    region_overrides: Mapping[str, str] | str = field(default_factory=dict)
    catalog_id: str | None = None
    default_region: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "bucket", self.bucket.strip().rstrip("/"))
        object.__setattr__(self, "org", str(self.org).strip())
        object.__setattr__(self, "cloud", str(self.cloud).strip().lower())
        object.__setattr__(self, "as_of", to_utc(self.as_of))
        if not isinstance(self.region_overrides, str):
            object.__setattr__(self, "region_overrides", dict(self.region_overrides))

    @classmethod
    def from_text(cls, *, bucket: str, as_of: datetime, org: str = "1", cloud: str = "aws", lookback: str = "3",
                  metric_lookback: str = "30", backfill_months: str = "", correction_lookback: str = "7",
                  workspace_region_map: str = "{}", catalog_id: str | None = None,
                  default_region: str | None = None) -> "ExportSettings":
        """Settings from text parameters as a job scheduler passes them, then validated.

        Values are stripped; a blank ``backfill_months`` or ``correction_lookback`` means 0; the
        region map is a JSON object (anything else means no overrides).
        """
        def number(text: str, blank_is_zero: bool = False) -> int:
            text = (text or "").strip()
            if not text and blank_is_zero:
                return 0
            return int(text)

        return cls(bucket=bucket, as_of=as_of, org=org, cloud=cloud, lookback=number(lookback),
                   metric_lookback=number(metric_lookback),
                   backfill_months=number(backfill_months, blank_is_zero=True),
                   correction_lookback=number(correction_lookback, blank_is_zero=True),
                   region_overrides=workspace_region_map,
                   catalog_id=catalog_id, default_region=default_region).validate()

    def validate(self) -> "ExportSettings":
        """Fail fast, before any table is read, on a parameter the export cannot honour."""
        problems = [f"{name} {getattr(self, name)} is less than {least}" for name, least in LEAST.items()
                    if getattr(self, name) < least]
        problems += [f"no {name} is given" for name in ("bucket", "org") if not getattr(self, name)]
        if self.cloud not in VALID_CLOUDS:
            problems.append(f"cloud {self.cloud!r} is unknown; known are {', '.join(VALID_CLOUDS)}")
        if self.region() is None:
            problems.append("neither default_region nor the second part of catalog_id names a region")
        if problems:
            raise ValueError("; ".join(problems))
        return self

    def with_(self, **changes) -> "ExportSettings":
        return replace(self, **changes)

    # ---- derived values -------------------------------------------------------------------
    @property
    def base(self) -> str:
        """Tenant folder: every output of this tenant lives below it."""
        return f"{self.bucket}/org={self.org}/cloud={self.cloud}/source=system_tables"

    def table_path(self, table: str) -> str:
        return f"{self.base}/table={table}"

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def run_ts(self) -> str:
        """The one UTC time string stamped on every document of the run."""
        return self.as_of.strftime("%Y-%m-%dT%H:%M:%SZ")

    @property
    def previous_month_start(self) -> date:
        return month_start_back(self.today, 1)

    @property
    def correction_cutoff(self) -> date | None:
        """Ingestion dates on or after this day count as recent corrections; None when off."""
        if self.correction_lookback <= 0:
            return None
        return self.today - timedelta(days=self.correction_lookback)

    @property
    def metric_cutoff(self) -> datetime:
        """Midnight UTC ``metric_lookback`` days before the run day."""
        day = self.today - timedelta(days=self.metric_lookback)
        return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)

    def region(self) -> str | None:
        if self.default_region:
            return self.default_region
        if self.catalog_id:
            parts = self.catalog_id.split(":")
            if len(parts) > 1 and parts[1]:
                return parts[1]
        return None
