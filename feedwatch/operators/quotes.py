"""Relational building blocks on the quote table, as stand-alone operators.

The reports do not call these (their distinct count makes the whole-row
distinct and the calendar join redundant), but they state the literal steps
of the reports and serve ad-hoc analysis.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.calendar import business_calendar, trailing_window
from feedwatch.functions.prices import priced
from feedwatch.operators.presence import window_filter
from feedwatch.specs import DAILY_WINDOW_DAYS, EQUITY_PROFILE, FUND_PROFILE, INDEX_DAILY_PROFILE, PriceProfile

KEYS = ("quote_date", "instrument_id", "exchange_id")
STORAGE_COLUMNS = ("shard_region", "shard_year", "loaded_at")
DAILY_PROFILES = {"equity": EQUITY_PROFILE, "index": INDEX_DAILY_PROFILE, "fund": FUND_PROFILE}


def union_distinct_shards(
    quotes: DataFrame, as_of: date, asset_class: str = "equity", profile: PriceProfile | None = None
) -> DataFrame:
    """Unite a class's regional shards over the daily window without duplicate rows,
    then keep identified priced rows and project their keys.

    Two rows are duplicates when equal in every column but the storage ones
    (region, year, load time). The price and id tests only read columns of the
    distinct key, so Catalyst applies them before the distinct.
    """
    profile = profile or (EQUITY_PROFILE if asset_class == "equity" else DAILY_PROFILES[asset_class])
    start, end = trailing_window(as_of, DAILY_WINDOW_DAYS)
    content = [c for c in quotes.columns if c not in STORAGE_COLUMNS]
    return (
        quotes.where((F.col("asset_class") == asset_class) & window_filter(start, end))
        .select(*content)
        .distinct()
        .where(F.col("instrument_id").isNotNull() & priced(profile))
        .select(*KEYS)
    )


def join_business_calendar(quotes: DataFrame, as_of: date, asset_class: str = "equity") -> DataFrame:
    """Weekday calendar of the daily window left-joined to a class's quotes.

    Every window weekday quote matches exactly one calendar date, so the left
    join is planned as those quotes plus the calendar dates that have none.
    Only the distinct quote dates meet the calendar; quote rows are never
    shuffled by date, which would put a whole day into one task.
    """
    spark = quotes.sparkSession
    start, end = trailing_window(as_of, DAILY_WINDOW_DAYS)
    cal = business_calendar(spark, start, end)
    matched = quotes.where(
        (F.col("asset_class") == asset_class) & window_filter(start, end, weekdays_only=True)
    ).select(*KEYS)
    empty_days = cal.join(matched.select("quote_date").distinct(), "quote_date", "left_anti").select(
        "quote_date",
        F.lit(None).cast("bigint").alias("instrument_id"),
        F.lit(None).cast("bigint").alias("exchange_id"),
    )
    return matched.unionByName(empty_days)


def join_instrument_master(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every quote row with the type of each master row of its id (or null).

    Rows without an id skip the join: a null key can never match, and sent
    through the shuffle all of them would land in one task.
    """
    cols = ["quote_date", "instrument_id", "exchange_id", "asset_class"]
    master = instruments.select("instrument_id", "instrument_type")
    with_id = quotes.where(F.col("instrument_id").isNotNull()).select(*cols).join(master, "instrument_id", "left")
    without_id = quotes.where(F.col("instrument_id").isNull()).select(
        *cols, F.lit(None).cast("int").alias("instrument_type")
    )
    return with_id.select(*cols, "instrument_type").unionByName(without_id)
