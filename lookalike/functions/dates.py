"""Helpers for dates and the warehouse's yyyyMMdd and yyyyMM integer date keys."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, as_column, cast


def date_key(day: date) -> int:
    """Convert a date to a yyyyMMdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def month_end(day: date, months: int = 0) -> date:
    """Return the last day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def date_key_offset(as_of: date, years: int = -1) -> int:
    """Return the date key of ``as_of`` shifted by ``years``. 29 February becomes the 28th in non-leap years.

    The result is a plain integer, so filters that compare against it are pushed down to the scan.
    """
    last_day = month_end(as_of, 12 * years)
    return date_key(last_day.replace(day=min(as_of.day, last_day.day)))


def key_to_date(
    key: ColumnOrName, first_year: int = 1000, last_year: int = 9999
) -> Column:
    """Convert a yyyyMMdd key to a date, returning null if it is invalid or outside the year range."""
    key_column = as_column(key)
    year = (key_column / 10_000).cast("int")
    month = (key_column / 100).cast("int") % 100
    day = key_column % 100
    timestamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year.between(first_year, last_year), timestamp.cast("date"))


def month_key(day: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMM integer key."""
    return F.year(day) * 100 + F.month(day)


def years_since(first_year: ColumnOrName, year: int) -> Column:
    """Return the number of whole years from ``first_year`` to ``year``."""
    return year - cast(first_year, "bigint")
