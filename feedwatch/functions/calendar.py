"""Calendars and report windows.

Calendars are generated on the executors with ``explode(sequence(...))``; the
only driver-side values are the window bounds, which come from the report date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONDAY_TO_FRIDAY = (0, 1, 2, 3, 4)  # Spark's weekday(): Monday = 0

# Supported frequencies of periodic_calendar, named as in pandas offsets:
# D calendar day, B business day, W weekly on Sunday, MS month start,
# M month end, BMS first business day of month, BM last business day of month.
FREQUENCIES = ("D", "B", "W", "MS", "M", "BMS", "BM")


def trailing_window(as_of: date, days: int) -> tuple[date, date]:
    """Inclusive window from ``as_of - days`` to ``as_of``."""
    return as_of - timedelta(days=days), as_of


def is_business_day(col: Column, weekdays=MONDAY_TO_FRIDAY) -> Column:
    return F.weekday(col).isin(list(weekdays))


def _dates(spark: SparkSession, start: date, end: date, name: str) -> DataFrame:
    # sequence() counts down when start > end; the guard keeps that range empty.
    seq = F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end))).otherwise(
        F.array().cast("array<date>")
    )
    return spark.range(1).select(F.explode(seq).alias(name))


def business_calendar(
    spark: SparkSession,
    start: date,
    end: date,
    weekdays=MONDAY_TO_FRIDAY,
    name: str = "quote_date",
) -> DataFrame:
    """Dates of an inclusive range whose weekday is in the mask; no holidays."""
    return _dates(spark, start, end, name).where(is_business_day(F.col(name), weekdays))


def periodic_calendar(
    spark: SparkSession, start: date, end: date, freq: str = "D", name: str = "quote_date"
) -> DataFrame:
    """Dates of an inclusive range at a pandas-style frequency (see FREQUENCIES)."""
    if freq not in FREQUENCIES:
        raise ValueError(f"unsupported frequency {freq!r}; expected one of {FREQUENCIES}")
    d = F.col(name)
    days = _dates(spark, start, end, name)
    if freq == "D":
        return days
    if freq == "B":
        return days.where(is_business_day(d))
    if freq == "W":
        return days.where(F.weekday(d) == 6)
    if freq == "MS":
        return days.where(F.dayofmonth(d) == 1)
    if freq == "M":
        return days.where(d == F.last_day(d))
    if freq == "BMS":
        first = F.trunc(d, "month")
        shift = F.when(F.weekday(first) == 5, 2).when(F.weekday(first) == 6, 1).otherwise(0)
        return days.where(d == F.date_add(first, shift))
    last = F.last_day(d)
    shift = F.when(F.weekday(last) == 5, 1).when(F.weekday(last) == 6, 2).otherwise(0)
    return days.where(d == F.date_sub(last, shift))


def month_label(year: Column, month: Column) -> Column:
    """``yyyy-MM`` label of a (year, month) pair."""
    return F.format_string("%04d-%02d", year, month)
