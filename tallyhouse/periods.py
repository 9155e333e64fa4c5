"""Accounting calendar helpers. A period is a month, identified by its first day."""

from __future__ import annotations

from datetime import date, timedelta

OPEN_MONTHS = 2
REPORTING_LAG_DAYS = 2


def relative_period(day: date, months: int = 0) -> date:
    """Return the period `months` months after the one containing `day`; negative values go back."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def period_range(first: date, last: date) -> list[date]:
    """Return the periods from the month of `first` through that of `last`, or an empty list if they are reversed."""
    month_diff = (last.year - first.year) * 12 + last.month - first.month
    return [relative_period(first, offset) for offset in range(month_diff + 1)]


def open_periods(as_of: date) -> list[date]:
    """Return the two periods still open for editing on the run date, oldest first."""
    return [relative_period(as_of, -1), relative_period(as_of)]


def closing_period(as_of: date) -> date:
    """Return the latest period that is no longer open on the run date."""
    return relative_period(as_of, -OPEN_MONTHS)


def cutoff_day(as_of: date, lag_days: int = REPORTING_LAG_DAYS) -> date:
    """Return the latest day whose data is due on the run date."""
    return as_of - timedelta(days=lag_days)


def folder_name(period: date) -> str:
    """Return the folder name for a period, such as ``2022-3``."""
    return f"{period.year}-{period.month}"


def day_header(day: date) -> str:
    """Return the daily report's column header for a day, such as ``2022/3/9``."""
    return f"{day.year}/{day.month}/{day.day}"
