"""Calendar expressions. Weekdays count from Monday = 0; day counts are elapsed whole days."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday0(col: str | Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(_c(col))


def season_code(col: str | Column) -> Column:
    """Dec-Feb 0 (winter), Mar-May 1, Jun-Aug 2, Sep-Nov 3."""
    return F.floor((F.month(_c(col)) % 12) / 3).cast("int")


def days_elapsed(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down."""
    return F.timestamp_diff("DAY", _c(start), _c(end)).cast("int")


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "month")


def calendar_features(df: DataFrame, ts: str) -> DataFrame:
    """Year, quarter, month, year-month, ISO week, day of month and year, weekday, day name, hour."""
    c = F.col(ts)
    return df.select(
        "*",
        F.year(c).alias("year"), F.quarter(c).alias("quarter"), F.month(c).alias("month"),
        F.date_format(F.to_date(c), "yyyy-MM").alias("year_month"), F.weekofyear(c).alias("week_of_year"),
        F.dayofmonth(c).alias("day_of_month"), F.dayofyear(c).alias("day_of_year"),
        weekday0(c).alias("day_of_week"), F.date_format(F.to_date(c), "EEEE").alias("day_name"),
        F.hour(c).alias("hour"),
    )


def named_period(text: str) -> tuple[dt.datetime, dt.datetime]:
    """The beginning of the year, month, day or hour that ``text`` names, and of the next one.

    ``text`` is a date as far as it is given: 2024, 2024-12, 2024-12-31 or 2024-12-31 23 (also with a T).
    """
    found = re.fullmatch(r"(\d{4})(?:-(\d\d)(?:-(\d\d)(?:[ T](\d\d))?)?)?", text)
    if not found:
        raise ValueError(f"not a year, month, day or hour: {text!r}")
    year, month, day, hour = (x and int(x) for x in found.groups())
    begin = dt.datetime(year, month or 1, day or 1, hour or 0)
    if hour is not None:
        return begin, begin + dt.timedelta(hours=1)
    if day:
        return begin, begin + dt.timedelta(days=1)
    return begin, dt.datetime(year + (month or 12) // 12, (month or 12) % 12 + 1, 1)
