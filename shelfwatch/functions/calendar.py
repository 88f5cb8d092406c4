"""Calendar helpers: date ids and the bounded calendar the marts join to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def as_date(value) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """A naive datetime from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_id_of(day: Column) -> Column:
    """Integer yyyyMMdd of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_from_id(date_id: Column) -> Column:
    """Date of an integer yyyyMMdd id."""
    return F.to_date(date_id.cast("string"), "yyyyMMdd")


def calendar_date_id(ts: Column, start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """Date id of a timestamp's date when the calendar holds it, else NULL (a left join to dim_date)."""
    day = F.to_date(ts)
    return F.when(day.between(F.lit(as_date(start)), F.lit(as_date(end))), date_id_of(day))


def yyyymmdd(day) -> str:
    return as_date(day).strftime("%Y%m%d")


def date_range(start, end) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
