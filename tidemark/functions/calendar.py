"""Calendar expressions: hour keys, calendar parts and the hourly calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import HOUR_DIM_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(ts: Column | str) -> Column:
    """Integer hour key ``yyyyMMddHH`` of a timestamp (session zone, UTC)."""
    return F.date_format(_col(ts), "yyyyMMddHH").cast("int")


def day_key(ts: Column | str) -> Column:
    """Integer day key ``yyyyMMdd`` of a timestamp."""
    return F.date_format(_col(ts), "yyyyMMdd").cast("int")


def hour_of_key(date_key: Column | str) -> Column:
    """Start of the hour named by an integer ``yyyyMMddHH`` key."""
    return F.to_timestamp(_col(date_key).cast("string"), "yyyyMMddHH")


def weekday_number(ts: Column | str) -> Column:
    """Day of the week, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def calendar_row(hour_start: Column | str) -> list[Column]:
    """The calendar dimension's columns for the hour starting at ``hour_start``."""
    h = _col(hour_start)
    weekday = weekday_number(h)
    return [
        hour_key(h).alias("date_key"),
        F.to_date(h).alias("full_date"),
        F.year(h).alias("year"),
        F.quarter(h).alias("quarter"),
        F.month(h).alias("month"),
        F.dayofmonth(h).alias("day"),
        weekday.alias("weekday"),
        F.hour(h).alias("hour"),
        weekday.alias("day_of_week"),
        weekday.isin(0, 6).alias("is_weekend"),
    ]


def hourly_calendar(bounds: DataFrame, first_date: str = "first_date", last_date: str = "last_date") -> DataFrame:
    """Every hour from 00:00 of ``first_date`` through 23:00 of ``last_date``.

    ``bounds`` holds one row per span. A span with a null bound yields no
    hours, so an empty load adds nothing to the calendar. Its size depends on
    the time span, not on the number of sales.
    """
    start = F.to_timestamp(F.col(first_date))
    end = F.to_timestamp(F.col(last_date)) + F.expr("INTERVAL 23 HOURS")
    hours = bounds.select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return hours.select(*calendar_row("hour_start")).select(*HOUR_DIM_COLUMNS)


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(ts))


def join_text(*parts: Column) -> Column:
    """Join texts with no separator, skipping nulls instead of returning null."""
    return F.concat_ws("", *parts)
