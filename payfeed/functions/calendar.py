"""Reporting calendar of the weekly feed.

A run on Monday R reports the window [S, E] with E = R - 2 (Saturday) and
S = E - 4 (Tuesday). Year-to-date ranges start on 1 January of the *run* year,
and the trailing year starts at E - 365, so it spans 366 dates. Salaried
employees are credited floor(|E - Y| / 7) weeks.

Two forms are provided: `ReportCalendar` for one run (Python dates, so the
date predicates reach the Parquet scan as literals) and Column functions for
jobs that cover many run dates at once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfeed.settings import FeedSettings


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportCalendar:
    run_date: dt.date
    window_start: dt.date
    window_end: dt.date
    year_start: dt.date
    trailing_start: dt.date
    weeks: int

    @classmethod
    def for_run(cls, run_date, settings: FeedSettings | None = None) -> "ReportCalendar":
        lag = settings.lag_days if settings else 2
        length = settings.window_days if settings else 5
        trailing = settings.trailing_days if settings else 365
        run = as_date(run_date)
        end = run - dt.timedelta(days=lag)
        start = end - dt.timedelta(days=length - 1)
        year_start = dt.date(run.year, 1, 1)
        return cls(
            run_date=run,
            window_start=start,
            window_end=end,
            year_start=year_start,
            trailing_start=end - dt.timedelta(days=trailing),
            weeks=abs((end - year_start).days) // 7,
        )

    @property
    def end_key(self) -> int:
        return int(self.window_end.strftime("%Y%m%d"))

    @property
    def cutoff(self) -> dt.datetime:
        """Midnight UTC at the start of the run date."""
        return dt.datetime(self.run_date.year, self.run_date.month, self.run_date.day,
                           tzinfo=dt.timezone.utc)


def mondays(first_run, last_run) -> list[dt.date]:
    """Every Monday from first_run to last_run inclusive (both must be Mondays)."""
    first, last = as_date(first_run), as_date(last_run)
    if first.weekday() != 0 or last.weekday() != 0:
        raise ValueError("run dates must be Mondays")
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


# ---- Column forms -----------------------------------------------------------

def date_key(col: Column) -> Column:
    """A date as a yyyyMMdd integer; NULL stays NULL."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def window_end(run: Column, lag_days: int = 2) -> Column:
    return F.date_sub(run, lag_days)


def window_start(run: Column, lag_days: int = 2, window_days: int = 5) -> Column:
    return F.date_sub(run, lag_days + window_days - 1)


def year_start(run: Column) -> Column:
    return F.trunc(run, "year")


def trailing_start(run: Column, lag_days: int = 2, trailing_days: int = 365) -> Column:
    return F.date_sub(run, lag_days + trailing_days)


def weeks_elapsed(run: Column, lag_days: int = 2) -> Column:
    return F.floor(F.abs(F.datediff(window_end(run, lag_days), year_start(run))) / 7).cast("int")


_DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def reporting_run(check_date: Column, lag_days: int = 2, window_days: int = 5,
                  same_year: bool = True, weekday: int = 0) -> Column:
    """The run that reports a check date, or NULL when no run does. Runs are
    weekly, on Mondays or on another `weekday` (0 is Monday).

    With the default calendar a date is reported by the next Monday when it falls
    Tuesday to Saturday and that Monday lies in the same calendar year (the
    year-to-date range starts on 1 January of the run year). With
    `same_year=False` the year rule is dropped: the run whose window holds the date.
    """
    if not 1 <= window_days <= 7:
        raise ValueError("weekly runs need a window of 1 to 7 days")
    # First run day on or after check_date + lag_days.
    run = F.next_day(F.date_add(check_date, lag_days - 1), _DAY_NAMES[weekday])
    in_window = F.datediff(run, check_date) <= lag_days + window_days - 1
    if same_year:
        in_window = in_window & (F.year(run) == F.year(check_date))
    return F.when(in_window, run)


def week_ending(check_date: Column, lag_days: int = 2, weekday: int = 0) -> Column:
    """The first window end on or after a date (a Saturday by default): the end
    of the first run whose year-to-date range includes the date."""
    end_day = _DAY_NAMES[(weekday - lag_days) % 7]
    return F.next_day(F.date_sub(check_date, 1), end_day)


def utc_midnight(day: Column) -> Column:
    """00:00 UTC at the start of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def hours_after_midnight(ts: Column, day: Column) -> Column:
    """Hours from 00:00 UTC of `day` to the instant `ts` (negative when before)."""
    return (F.unix_micros(ts) - F.unix_date(day).cast("long") * 86_400_000_000) / 3.6e9
