"""Calendar helpers: windows, month keys, month arithmetic and completed years.

Window bounds are computed once on the driver from the job's ``as_of`` and
enter the plan as typed literals, so range filters on bare timestamp columns
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value) -> dt.datetime:
    """Accept a datetime, a date, or ISO text (``2025-01-15`` or ``2025-01-15 10:00``)."""
    if value is None:
        return dt.datetime.now()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal (plain ``lit(datetime)`` would carry a time zone)."""
    return F.expr(f"TIMESTAMP_NTZ '{to_datetime(value):%Y-%m-%d %H:%M:%S.%f}'")


def year_bounds(as_of, offset: int = 0) -> tuple[dt.datetime, dt.datetime]:
    """Half-open bounds of the calendar year ``year(as_of) + offset``."""
    year = to_datetime(as_of).year + offset
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def month_bounds(year: int, month: int, offset: int = 0) -> tuple[dt.datetime, dt.datetime]:
    """Half-open bounds of the calendar month ``(year, month) + offset`` months."""
    idx = year * 12 + (month - 1) + offset
    y, m = divmod(idx, 12)
    ny, nm = divmod(idx + 1, 12)
    return dt.datetime(y, m + 1, 1), dt.datetime(ny, nm + 1, 1)


def in_window(col: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= col < hi`` on a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def calendar_window(df, col: str, as_of, unit: str = "year", offset: int = 0):
    """Keep rows of the previous/current year or month of ``as_of`` (half-open)."""
    ref = to_datetime(as_of)
    if unit == "year":
        lo, hi = year_bounds(ref, offset)
    elif unit == "month":
        lo, hi = month_bounds(ref.year, ref.month, offset)
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return df.filter(in_window(col, lo, hi))


def month_key(col: str | Column) -> Column:
    """The month of a timestamp as ``MMYYYY`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMyyyy")


def month_key_order(col: str | Column) -> Column:
    """Calendar order of an ``MMYYYY`` key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c, "MMyyyy")


def add_months_keep_month_end(col: str | Column, months: Column | int) -> Column:
    """Shift a date by whole months; a month-end date stays month-end.

    Other days are capped at the target month's length.  Returns a date.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = months if isinstance(months, Column) else F.lit(months)
    d = F.to_date(c)
    shifted = F.add_months(d, n)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def _time_of_day(c: Column) -> Column:
    return F.date_format(c, "HH:mm:ss.SSSSSS")


def whole_years(start: str | Column, as_of, at_least: int | None = None) -> Column:
    """Completed years from ``start`` to ``as_of``.

    An anniversary counts once ``as_of`` reaches the same month, day and time
    of day; a start on 29 February has its anniversary on 28 February of other years.
    """
    s = F.col(start) if isinstance(start, str) else start
    a = ts_literal(as_of) if not isinstance(as_of, Column) else as_of
    years = F.year(a) - F.year(s)
    anniversary = F.add_months(F.to_date(s), years * 12)
    a_date = F.to_date(a)
    before = (a_date < anniversary) | ((a_date == anniversary) & (_time_of_day(a) < _time_of_day(s)))
    result = (years - F.when(before, 1).otherwise(0)).cast("int")
    if at_least is not None:
        result = F.greatest(result, F.lit(at_least).cast("int"))
    return result


def period_index(period: Column) -> Column:
    """``YYYYMM`` number to a running month index."""
    return (period / 100).cast("long") * 12 + (period % 100) - 1


def shift_period(period: int, months: int) -> int:
    """Shift a ``YYYYMM`` number by whole months, crossing years."""
    idx = (period // 100) * 12 + (period % 100) - 1 + months
    return (idx // 12) * 100 + idx % 12 + 1


def shift_periods(col: str | Column, months: int) -> Column:
    """Shift a ``YYYYMM`` number column by whole months, crossing years."""
    c = F.col(col) if isinstance(col, str) else col
    idx = period_index(c) + months
    return (F.floor(idx / 12) * 100 + F.pmod(idx, F.lit(12)) + 1).cast("long")


def period_of(col: str | Column) -> Column:
    """The ``YYYYMM`` number of a timestamp's month."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("long")


def period_bounds(period: int) -> tuple[dt.datetime, dt.datetime]:
    return month_bounds(period // 100, period % 100)
