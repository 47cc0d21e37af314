"""Date expressions that are independent of the current time and the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, both first-of-month dates."""
    return F.months_between(end, start).cast("bigint")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("bigint")


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return day_diff(F.lit(as_of), date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
