"""Calendar rules: month windows relative to a date and the weekday roll.

Python helpers compute the bounds of a run's periods once, so they reach the
plan as literals (constant-folded and pushed into the Parquet scan); the
column helpers do the same per row.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def shift_months(d: date, months: int) -> date:
    """First day of the month ``months`` after ``d``'s month (negative goes back)."""
    index = d.year * 12 + (d.month - 1) + months
    return date(index // 12, index % 12 + 1, 1)


def month_end(d: date) -> date:
    return date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def month_window(d: date, months_back: int) -> tuple[date, date]:
    """First and last day of the month ``months_back`` months before ``d``'s month.

    12 gives last year's same month (PY), 1 the month before (PM), 0 the
    month itself.  The end is always the true last day of that month.
    """
    start = shift_months(d, -months_back)
    return start, month_end(start)


def day_range_filter(ts_col: Column, start: date, end: date) -> Column:
    """``to_date(ts) between start and end`` written as a half-open timestamp
    range, which Parquet can push down and prune row groups with."""
    lo = datetime(start.year, start.month, start.day)
    hi = datetime(end.year, end.month, end.day) + timedelta(days=1)
    return (ts_col >= F.lit(lo).cast("timestamp_ntz")) & (ts_col < F.lit(hi).cast("timestamp_ntz"))


def month_bounds_cols(d: Column, months_back: int) -> tuple[Column, Column]:
    """Column form of :func:`month_window`."""
    start = F.add_months(F.trunc(d, "month"), -months_back)
    return start, F.last_day(start)


def same_day_in(day: Column, year) -> Column:
    """The same month and day in ``year``; a 29 February that does not exist there becomes 28 February."""
    first = F.make_date(F.lit(year), F.month(day), F.lit(1))
    dom = F.least(F.dayofmonth(day), F.dayofmonth(F.last_day(first)))
    return F.make_date(F.lit(year), F.month(day), dom)


def next_open_day(day: Column, company: Column, holidays: Iterable[tuple[date, int | None]]) -> Column:
    """``day``, or the first later day on which ``company`` is open.

    Companies are closed on Saturdays, on Sundays and on ``holidays``: days
    with the company that keeps them, or None for all companies.
    """
    holidays = list(holidays)

    def is_open(d: Column) -> Column:
        closed = F.weekday(d) >= 5
        for holiday, keeper in holidays:
            kept = F.lit(True) if keeper is None else company.eqNullSafe(F.lit(keeper))
            closed = closed | ((d == F.lit(holiday)) & kept)
        return ~closed

    # Each whole week has five weekdays, so this many days hold more weekdays than there are holidays.
    reach = 7 * (len(holidays) // 5 + 1) - 1
    return F.array_min(F.filter(F.sequence(day, F.date_add(day, reach)), is_open))


def roll_to_weekday(day: Column, year) -> Column:
    """The same month and day in ``year``, then Saturday +2 and Sunday +1.

    The shift may cross into the next month; holidays are not considered.
    """
    moved = same_day_in(day, year)
    dow = F.dayofweek(moved)  # 1 = Sunday, 7 = Saturday
    return (F.when(dow == 7, F.date_add(moved, 2))
            .when(dow == 1, F.date_add(moved, 1))
            .otherwise(moved))
