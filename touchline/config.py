"""Run parameters.

Nothing in the library reads the wall clock: every time boundary is a field
here, so a rebuild is reproducible and a back-fill is just another Settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # First local day of the reporting window (visits before it feed journeys only).
    report_start: dt.date = dt.date(2025, 9, 1)
    # Local midnight that ends the window; conversions and spend stop here too.
    as_of: dt.datetime = dt.datetime(2025, 12, 31, 0, 0, 0)
    # The run's "today" (for default high-water marks) and its clock time.
    today: dt.date = dt.date(2025, 12, 31)
    now: dt.datetime = dt.datetime(2025, 12, 31, 2, 0, 0)
    # Local time = UTC + this many hours (naive wall clock).
    utc_offset_hours: int = 3
    # Time-decay half-life in days.
    half_life_days: float = 7.0
    # A declined payment is rescued by an approval within this many seconds.
    retry_window_seconds: int = 3600
    # Valid-from date given to the first version of an ad never seen before.
    creative_backfill_date: dt.date = dt.date(2025, 1, 1)
    # Deletions are skipped when a snapshot holds fewer ads than this share of open versions.
    snapshot_min_coverage: float = 0.8
    # Default high-water marks when a table is empty.
    visits_default_lookback_days: int = 360
    spend_default_start: dt.date = dt.date(2025, 1, 1)
    # Device-link rescans: recent days, full-scan start and full-scan period.
    links_recent_days: int = 5
    links_full_scan_start: dt.date = dt.date(2025, 1, 1)
    links_full_scan_every_days: int = 7
    # Journey scans split each identity's timeline into buckets of this many
    # seconds so one heavy identity never lands in a single task.
    journey_bucket_seconds: int = 3600
    # Quality thresholds.
    freshness_ok_days: float = 1.5
    freshness_warn_days: float = 3.0
    fill_rate_max_drop: float = 0.02
    reconciliation_ok: float = 0.10
    reconciliation_warn: float = 0.25
    link_growth_window: int = 30

    @property
    def report_start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.report_start, dt.time())

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT = Settings()
