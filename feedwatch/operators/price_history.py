"""One price history from many deliveries: consolidated quotes and prices at period ends."""

from __future__ import annotations

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions.calendar import periodic_calendar
from feedwatch.specs import PRICE_COLUMNS

QUOTE_KEY = ("asset_class", "quote_date", "instrument_id", "exchange_id")


def consolidated_quotes(quotes: DataFrame) -> DataFrame:
    """One row per class, day, instrument and exchange, with the latest value of every price column.

    Regional copies, corrections and repeated records are merged: for each column
    the most recently loaded value counts, and a null erases nothing. Of values
    loaded together the largest counts.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("loaded_at", c)))[c].alias(c) for c in PRICE_COLUMNS]
    identified = quotes.where(F.col("instrument_id").isNotNull() & F.col("exchange_id").isNotNull())
    return identified.groupBy(*QUOTE_KEY).agg(*latest, F.max("loaded_at").alias("last_loaded_at"))


def period_end_prices(
    quotes: DataFrame, start: date, end: date, price_column: str = "close_trade", frequency: str = "M"
) -> DataFrame:
    """The last known price of every instrument and exchange at each date of a periodic calendar.

    A quote belongs to the first period date on or after its day. The last price
    of each period is found in one aggregation and then holds until the next
    period that has one, so prices are carried forward without a range join.
    ``price_date`` tells how old a price is. Of several prices of a day the latest
    loaded counts, then the largest. For frequencies see :func:`periodic_calendar`.
    """
    spark = quotes.sparkSession
    dates = sorted(r["quote_date"] for r in periodic_calendar(spark, start, end, frequency).collect())
    if not dates:
        quotes, dates = quotes.where("false"), [start]
    days = [dates[0] + timedelta(n) for n in range((dates[-1] - dates[0]).days + 1)]
    period = spark.createDataFrame([(d, bisect_left(dates, d) + 1) for d in days], "day date, period int")
    price = F.col(price_column)
    priced = quotes.where(price.isNotNull() & F.col("instrument_id").isNotNull() & F.col("exchange_id").isNotNull() & (F.col("quote_date") <= dates[-1]))
    priced = priced.select("instrument_id", "exchange_id", "quote_date", "loaded_at", price.alias("price"), F.greatest("quote_date", F.lit(dates[0])).alias("day"))
    last = F.max(F.struct("quote_date", "loaded_at", "price")).alias("last")
    rows = priced.join(period, "day").groupBy("instrument_id", "exchange_id", "period").agg(last)
    following = F.lead("period").over(Window.partitionBy("instrument_id", "exchange_id").orderBy("period"))
    holds = F.sequence("period", F.coalesce(following - 1, F.lit(len(dates))))
    rows = rows.withColumn("holds", holds).select("instrument_id", "exchange_id", "last", F.explode("holds").alias("period"))
    return rows.select(
        F.element_at(F.lit(dates), F.col("period")).alias("period_date"), "instrument_id", "exchange_id",
        F.col("last.quote_date").alias("price_date"), F.col("last.price").alias("price"),
    )
