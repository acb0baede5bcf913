"""Reporting periods relative to a reference date.

The reports follow the calendar, not the data: "previous quarter" is the
calendar quarter before the reference date's quarter, whether or not any
statement was published for it.  Each helper returns a predicate on a date
column whose bounds are literals, so Catalyst folds them into constants.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None) -> dt.date:
    """The reference date; today when not given."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def quarter_of(d: dt.date) -> int:
    return (d.month - 1) // 3 + 1


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * (quarter_of(d) - 1) + 1, 1)


def shift_quarter(year: int, quarter: int, steps: int) -> tuple[int, int]:
    """The calendar quarter ``steps`` quarters after (year, quarter)."""
    index = year * 4 + (quarter - 1) + steps
    return index // 4, index % 4 + 1


def previous_quarter_bounds(as_of: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """[start, end) of the calendar quarter before the reference date's."""
    start = quarter_start(as_date(as_of))
    year, quarter = shift_quarter(start.year, quarter_of(start), -1)
    return dt.date(year, 3 * (quarter - 1) + 1, 1), start


def previous_year_bounds(as_of: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """[start, end) of the calendar year before the reference date's."""
    year = as_date(as_of).year
    return dt.date(year - 1, 1, 1), dt.date(year, 1, 1)


def in_range(date_col: Column | str, start: dt.date, end: dt.date) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (c >= F.lit(start)) & (c < F.lit(end))


def trailing_months(date_col: Column | str, as_of: dt.date | str | None, months: int = 3) -> Column:
    """Dates on or after the reference date minus ``months`` months.

    A month end clamps (2024-05-31 minus three months is 2024-02-29).  There is
    no upper bound, so future dates pass.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c >= F.add_months(F.lit(as_date(as_of)), -months)


def previous_quarter(date_col: Column | str, as_of: dt.date | str | None) -> Column:
    """Dates in the calendar quarter before the reference date's quarter."""
    start, end = previous_quarter_bounds(as_of)
    return in_range(date_col, start, end)


def previous_year(date_col: Column | str, as_of: dt.date | str | None) -> Column:
    """Dates in the calendar year before the reference date's year."""
    start, end = previous_year_bounds(as_of)
    return in_range(date_col, start, end)


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive integer per calendar quarter, for quarter arithmetic."""
    return year * 4 + (quarter - 1)


def quarter_label(year: Column, quarter: Column) -> Column:
    """'yyyy-Qn' text for a quarter."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))


def add_months(d: dt.date, months: int) -> dt.date:
    """``d`` shifted by whole months, the day clamped to the month's length."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def clock_hour(c: Column | str) -> Column:
    """The start of the hour that a time without zone is in, whatever the session's time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c))


@dataclass(frozen=True)
class Period:
    """A half-open date range [start, end); either bound may be open (None)."""

    start: dt.date | None
    end: dt.date | None

    def contains(self, date_col: Column | str) -> Column:
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        out = F.lit(True)
        if self.start is not None:
            out = out & (c >= F.lit(self.start))
        if self.end is not None:
            out = out & (c < F.lit(self.end))
        return out

    def __call__(self, date_col: Column | str) -> Column:
        return self.contains(date_col)

    def prune(self, df: DataFrame) -> DataFrame:
        """Restrict a ledger partitioned by year and quarter to the partitions the period touches.

        The predicate is on the partition columns, so the scan skips other
        partitions' files; rows are still filtered by :meth:`contains`.
        """
        if not {"year", "quarter"} <= set(df.columns):
            return df
        idx = quarter_index(F.col("year"), F.col("quarter"))
        out = df
        if self.start is not None:
            out = out.filter(idx >= self.start.year * 4 + quarter_of(self.start) - 1)
        if self.end is not None:
            last = self.end - dt.timedelta(days=1)
            out = out.filter(idx <= last.year * 4 + quarter_of(last) - 1)
        return out


def trailing_months_period(as_of: dt.date | str | None, months: int = 3) -> Period:
    """From the reference date minus ``months`` months, with no upper bound."""
    return Period(add_months(as_date(as_of), -months), None)


def previous_quarter_period(as_of: dt.date | str | None) -> Period:
    return Period(*previous_quarter_bounds(as_of))


def previous_year_period(as_of: dt.date | str | None) -> Period:
    return Period(*previous_year_bounds(as_of))
