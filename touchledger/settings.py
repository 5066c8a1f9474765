"""Dates and business parameters for a pipeline run. Operators never read the system clock."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class Settings:
    """Configuration for a single pipeline run.

    Attributes:
        run_day: Local date of the run. Reports cover data up to, but not including, this date.
        report_start: First date included in reports and attribution.
        history_start: First date for which costs and sign-ins are collected. The first version of
            each ad is backdated to this date.
        previous_run_day: Date of an earlier run to rebuild from the landed feeds if no recent output is
            stored. Provides a baseline for the campaign directory and the data quality checks.
        run_time: Local time at which the run takes its extracts and checks freshness.
        utc_offset_hours: Local time minus UTC. The tracker uses local time; the app database uses UTC.
        retry_window: Maximum time after a failed attempt for an approval to count as a successful retry.
        half_life_days: Half-life of a visit's weight in the time-decay attribution model.
    """

    run_day: date
    report_start: date = date(2025, 9, 1)
    history_start: date = date(2025, 1, 1)
    previous_run_day: date | None = None
    run_time: time = time(2, 0)
    utc_offset_hours: int = 3
    retry_window: timedelta = timedelta(hours=1)
    half_life_days: float = 7.0

    @property
    def report_end(self) -> date:
        """The inclusive end of the reporting period, which is the last complete day."""
        return self.run_day - timedelta(days=1)

    @property
    def report_days(self) -> tuple[date, date]:
        """The inclusive start and end dates of the reporting period."""
        return self.report_start, self.report_end

    @property
    def month_to_date(self) -> tuple[date, date]:
        """The inclusive month-to-date range ending on ``report_end``."""
        return self.report_end.replace(day=1), self.report_end

    @property
    def run_at(self) -> datetime:
        """The run timestamp in local time."""
        return datetime.combine(self.run_day, self.run_time)

    @property
    def run_at_utc(self) -> datetime:
        """The run timestamp in UTC, the app database's time zone."""
        return self.run_at - timedelta(hours=self.utc_offset_hours)

    def previous_run(self) -> "Settings":
        """Return a copy of these settings with ``previous_run_day`` as the run date."""
        if self.previous_run_day is None:
            raise ValueError("previous_run_day is not set")
        return replace(self, run_day=self.previous_run_day, previous_run_day=None)
