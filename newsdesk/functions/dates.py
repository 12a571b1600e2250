"""Reporting periods relative to a run date.

A period is a half-open ``[start, end)`` range of dates computed on the
driver from the run date, so that it reaches the scan as literal bounds and
prunes date partitions. The current day is incomplete and is left out of
every relative period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3600 * 1_000_000
# The reporting zone is UTC+2.
REPORTING_OFFSET_MICROS = 2 * 3600 * 1_000_000


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


def shard_suffix(day: dt.date) -> str:
    """A date as the ``yyyyMMdd`` text used by the raw event export."""
    return day.strftime("%Y%m%d")


def add_months(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def retention_cutoff(as_of: dt.date, months: int) -> dt.date:
    """First date kept: the first day of the month ``months`` before ``as_of``."""
    return month_start(add_months(as_of, -months))


def refresh_window(as_of: dt.date, lookback_days: int) -> tuple[dt.date, dt.date]:
    """The dates a daily run recomputes: ``as_of - lookback_days`` to ``as_of``, inclusive."""
    return as_of - dt.timedelta(days=lookback_days), as_of


def spans(days: Iterable[dt.date], longest: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each stretch of consecutive ``days``, none longer than ``longest`` days."""
    found: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(days)):
        if found and (day - found[-1][1]).days == 1 and (day - found[-1][0]).days < longest:
            found[-1] = found[-1][0], day
        else:
            found.append((day, day))
    return found


@dataclass(frozen=True)
class Period:
    """Half-open date range ``[start, end)``."""

    start: dt.date
    end: dt.date

    @property
    def days(self) -> int:
        return max((self.end - self.start).days, 0)

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))


def yesterday(as_of) -> Period:
    t = as_date(as_of)
    return Period(t - dt.timedelta(days=1), t)


def this_week(as_of) -> Period:
    """Monday of the run date's week up to the run date; empty on a Monday."""
    t = as_date(as_of)
    return Period(t - dt.timedelta(days=t.weekday()), t)


def last_week(as_of) -> Period:
    t = as_date(as_of)
    monday = t - dt.timedelta(days=t.weekday())
    return Period(monday - dt.timedelta(days=7), monday)


def this_month(as_of) -> Period:
    """First of the month up to the run date; empty on the first."""
    t = as_date(as_of)
    return Period(month_start(t), t)


def last_month(as_of) -> Period:
    t = as_date(as_of)
    first = month_start(t)
    return Period(add_months(first, -1), first)


def last_n_days(as_of, n: int) -> Period:
    t = as_date(as_of)
    return Period(t - dt.timedelta(days=n), t)


def date_range(first, last) -> Period:
    """Explicit range with both ends included."""
    return Period(as_date(first), as_date(last) + dt.timedelta(days=1))


def named_month(year: int, month: int) -> Period:
    first = dt.date(year, month, 1)
    return Period(first, add_months(first, 1))


def reporting_date(micros: Column | str) -> Column:
    """The date of a time in epoch microseconds in the reporting zone, whatever the session's time zone."""
    local = (F.col(micros) if isinstance(micros, str) else micros) + REPORTING_OFFSET_MICROS
    days = (local - F.pmod(local, F.lit(DAY_MICROS))) / DAY_MICROS
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days.cast("int"))
