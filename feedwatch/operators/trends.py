"""Where coverage shrinks, where it moves to and which instruments lost it.

All three start from aggregated presence: one row per class, instrument and
exchange, or one per class, exchange and month. Quote rows are scanned once
and never joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions.calendar import trailing_window
from feedwatch.operators.presence import class_type_code, presence
from feedwatch.specs import MONTHLY_RULES


def exchange_coverage_trend(coverage: DataFrame) -> DataFrame:
    """Monthly change of each exchange's instrument count, ranked by how fast it shrinks.

    ``coverage`` has the columns of ``coverage_full_history``. Each exchange
    gets every month from its first one to the latest of the table; months
    without coverage count 0. ``shrink_rank`` 1 has the lowest mean change.
    """
    month = F.make_date("year", "month", F.lit(1))
    series = coverage.groupBy("asset_class", "exchange_id", "exchange_name", "country").agg(
        F.map_from_entries(F.collect_set(F.struct(month.alias("month"), "n_instruments"))).alias("counted"),
        F.min(month).alias("first"),
    )
    latest = coverage.agg(F.max(month)).scalar()
    series = series.withColumn("months", F.sequence("first", latest, F.expr("INTERVAL 1 MONTH")))
    series = series.withColumn("counts", F.transform("months", lambda m: F.coalesce(F.try_element_at("counted", m), F.lit(0))))
    steps = F.size("counts") - 1
    series = series.withColumn("avg_change", F.when(steps > 0, (F.element_at("counts", -1) - F.element_at("counts", 1)) / steps))
    slowest_last = Window.partitionBy("asset_class").orderBy(F.col("avg_change").asc_nulls_last())
    ranked = series.withColumn("shrink_rank", F.when(F.col("avg_change").isNotNull(), F.rank().over(slowest_last)))
    rows = ranked.select("*", F.posexplode("months").alias("at", "month"))
    count = F.get("counts", F.col("at"))
    return rows.select(
        "asset_class",
        "exchange_id",
        "exchange_name",
        "country",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        count.alias("n_instruments"),
        (count - F.get("counts", F.col("at") - 1)).alias("change"),
        "avg_change",
        "shrink_rank",
    )


def exchange_succession(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Exchanges on which the instruments of a vanished exchange live on.

    An exchange has vanished if its last month with a price is before the
    latest month of its class. Its members are the instruments priced there in
    that month or the one before.
    """
    span = {"first_date": F.min("quote_date"), "last_date": F.max("quote_date")}
    spans = presence(quotes, instruments, MONTHLY_RULES, grain="all", weekdays_only=True, extra=span)
    month = lambda c: F.trunc(c, "month")
    exchanges = spans.groupBy("asset_class", "exchange_id").agg(F.max("last_date").alias("gone_on"))
    newest = F.max("gone_on").over(Window.partitionBy("asset_class"))
    vanished = exchanges.withColumn("newest", newest).where(month("gone_on") < month("newest")).drop("newest")
    members = (
        spans.join(vanished, ["asset_class", "exchange_id"])
        .where(month("last_date") >= F.add_months(month("gone_on"), -1))
        .select("asset_class", "exchange_id", "instrument_id", "gone_on")
    )
    sizes = members.groupBy("asset_class", "exchange_id", "gone_on").agg(F.count(F.lit(1)).alias("n_members"))
    elsewhere = spans.withColumnRenamed("exchange_id", "successor_id")
    successors = (
        members.join(elsewhere, ["asset_class", "instrument_id"])
        .where(month("last_date") > month("gone_on"))
        .groupBy("asset_class", "exchange_id", "successor_id")
        .agg(F.count(F.lit(1)).alias("n_continued"), F.count_if(month("first_date") > month("gone_on")).alias("n_moved"))
    )
    return sizes.join(successors, ["asset_class", "exchange_id"], "left").select(
        "asset_class",
        "exchange_id",
        "successor_id",
        F.col("gone_on").alias("last_date"),
        "n_members",
        F.coalesce("n_continued", F.lit(0)).alias("n_continued"),
        F.coalesce("n_moved", F.lit(0)).alias("n_moved"),
    )


def unpriced_instruments(quotes: DataFrame, instruments: DataFrame, as_of: date, window_days: int = 15) -> DataFrame:
    """Instruments of the master without a price on any exchange in the trailing window.

    Adds the last day that had one and the exchanges priced on that day, both
    null for an instrument that never had a price up to ``as_of``.
    """
    start, _ = trailing_window(as_of, window_days)
    last = presence(quotes, instruments, MONTHLY_RULES, grain="all", end=as_of, extra={"last_date": F.max("quote_date")})
    newest_first = F.reverse(F.array_sort(F.collect_list(F.struct("last_date", "exchange_id"))))
    last = last.groupBy("asset_class", "instrument_id").agg(F.max("last_date").alias("last_date"), newest_first.alias("seen"))
    on_last = F.filter("seen", lambda s: s["last_date"] == F.col("last_date"))
    last = last.select("asset_class", "instrument_id", "last_date", F.array_sort(F.transform(on_last, lambda s: s["exchange_id"])).alias("last_exchanges"))
    classes = F.explode(F.array(*map(F.lit, MONTHLY_RULES)))
    listed = (
        instruments.select("instrument_id", "instrument_type", classes.alias("asset_class"))
        .where(F.col("instrument_type") == class_type_code(MONTHLY_RULES))
        .select("asset_class", "instrument_id")
        .distinct()
    )
    return (
        listed.join(last, ["asset_class", "instrument_id"], "left")
        .where(F.col("last_date").isNull() | (F.col("last_date") < F.lit(start)))
        .select("asset_class", "instrument_id", "last_date", "last_exchanges")
    )
