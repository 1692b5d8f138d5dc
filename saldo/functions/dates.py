"""Date helpers: day series, report periods and month arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def minus_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamped to the month end (Jan 31 - 1 month = Dec 31)."""
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    last = calendar.monthrange(y, m + 1)[1]
    return dt.date(y, m + 1, min(d.day, last))


def report_period(report_date) -> tuple[dt.date, dt.date]:
    """Form 101 period for a report date R: [R - 1 month, R - 1 day]."""
    r = as_date(report_date)
    return minus_months(r, 1), r - dt.timedelta(days=1)


def days_between(start, end) -> list[dt.date]:
    """Inclusive list of days; empty when start > end (driver-side, bounded by the range)."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def month_starts(start, end) -> list[dt.date]:
    """First days of the months from start's month to end's month."""
    s, e = as_date(start), as_date(end)
    out, y, m = [], s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_end(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def lit_date(d) -> Column:
    return F.lit(as_date(d))


def day_series(lo: Column, hi: Column) -> Column:
    """Days from lo to hi inclusive; empty (never backwards) when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
