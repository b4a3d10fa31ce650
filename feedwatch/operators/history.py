"""Coverage over the whole stored history.

These operators apply the report rules without the report window: presence
tables, listing spans, full-history monthly coverage, the effect of late
quotes, sketch-based approximate counts and an expected-coverage model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.operators.labels import label_counts
from feedwatch.operators.presence import count_instruments, presence
from feedwatch.specs import DAILY_RULES, DAILY_WINDOW_DAYS, MONTHLY_RULES


def all_class_daily_presence(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct (asset_class, quote_date, instrument_id, exchange_id) under the monthly rules."""
    return presence(quotes, instruments, MONTHLY_RULES, grain="day").select(
        "asset_class", "quote_date", "instrument_id", "exchange_id"
    )


def instrument_listing_spans(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """First and last priced day and number of priced days per instrument and exchange."""
    return (
        all_class_daily_presence(quotes, instruments)
        .groupBy("asset_class", "instrument_id", "exchange_id")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )


def coverage_full_history(
    quotes: DataFrame, instruments: DataFrame, exchanges: DataFrame, countries: DataFrame
) -> DataFrame:
    """Labelled monthly coverage per class and exchange over all stored months."""
    counts = count_instruments(presence(quotes, instruments, MONTHLY_RULES, grain="month"), "month", by_class=True)
    return label_counts(counts, exchanges, countries).select(
        "asset_class", "country", "exchange_id", "exchange_name", "year", "month", "n_instruments"
    )


def late_quote_impact(quotes: DataFrame, instruments: DataFrame, lag_days: int = 1) -> DataFrame:
    """Daily cells whose count changed because rows arrived after the report ran.

    A row is on time if it was loaded before midnight starting quote_date +
    lag_days + 1. A key counts on time if any of its rows was on time.
    """
    deadline = F.to_timestamp_ntz(F.date_add("quote_date", lag_days + 1))
    on_time = F.max(F.col("loaded_at") < deadline)
    keys = presence(quotes, instruments, DAILY_RULES, grain="day", weekdays_only=True, extra={"on_time": on_time})
    return (
        keys.groupBy("asset_class", "exchange_id", "quote_date")
        .agg(
            F.count(F.when(F.col("on_time"), F.lit(1))).alias("n_on_time"),
            F.count(F.lit(1)).alias("n_final"),
        )
        .where(F.col("n_on_time") != F.col("n_final"))
    )


def quote_arrival_delay(quotes: DataFrame, instruments: DataFrame, window_days: int = DAILY_WINDOW_DAYS) -> DataFrame:
    """How many days after its date each exchange's prices first arrive.

    A priced instrument of a day arrives with its earliest loaded quote. Prices
    that take longer than ``window_days`` are missed by every daily report.
    """
    keys = presence(quotes, instruments, MONTHLY_RULES, grain="day", extra={"arrived": F.min("loaded_at")})
    delay = F.datediff(F.to_date("arrived"), "quote_date")
    within = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay)").cast("int")
    return keys.select("asset_class", "exchange_id", delay.alias("delay")).groupBy("asset_class", "exchange_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("delay") > window_days).alias("n_missed"),
        within(0.5).alias("median_delay"),
        within(0.99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


SKETCH_LG_K = 14  # HLL sketch size: 2^14 buckets, about 0.8% relative standard error


def daily_sketches(quotes: DataFrame, instruments: DataFrame, rules=DAILY_RULES, weekdays_only: bool = True) -> DataFrame:
    """One mergeable HLL sketch of instrument ids per (asset_class, exchange_id, quote_date).

    Sketches can be unioned later into any coarser period without rereading
    quotes. The master is joined with one row per instrument, exchange and
    month, so a master too large to broadcast shuffles no quote rows.
    """
    days = F.expr("bit_or(shiftleft(1, day(quote_date) - 1))")  # those of a month, as bits of one integer
    months = presence(
        quotes, instruments, rules, grain="month", weekdays_only=weekdays_only, extra={"days": days}
    )
    priced_days = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda day: F.getbit("days", day - 1) == 1)
    return (
        months.withColumn("day", F.explode(priced_days))
        .withColumn("quote_date", F.make_date("year", "month", "day"))
        .groupBy("asset_class", "exchange_id", "quote_date")
        .agg(F.hll_sketch_agg("instrument_id", SKETCH_LG_K).alias("sketch"))
    )


def approx_daily_coverage(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Approximate distinct instruments per class, exchange and weekday, all history."""
    return daily_sketches(quotes, instruments).select(
        "asset_class", "exchange_id", "quote_date", F.hll_sketch_estimate("sketch").cast("double").alias("n_estimate")
    )


def approx_monthly_coverage(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Approximate distinct instruments per class, exchange and month, from daily sketches."""
    days = daily_sketches(quotes, instruments, MONTHLY_RULES, weekdays_only=False)
    return (
        days.groupBy(
            "asset_class",
            "exchange_id",
            F.year("quote_date").cast("int").alias("year"),
            F.month("quote_date").cast("int").alias("month"),
        )
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "asset_class", "exchange_id", "year", "month", F.hll_sketch_estimate("sketch").cast("double").alias("n_estimate")
        )
    )


def coverage_expectation(
    daily_counts: DataFrame, history_days: int = 20, min_history: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Expected daily coverage per exchange and the days that fall well below it.

    ``daily_counts`` holds (asset_class, exchange_id, quote_date,
    n_instruments) for weekdays. Within each exchange's active span (first to
    last counted weekday) a weekday without a count is a day with 0. The
    expectation of a day is the median count of the exchange's previous
    ``history_days`` weekdays; a day is flagged when at least ``min_history``
    previous weekdays exist and its count is below ``threshold`` times the
    expectation. Each exchange's series is one row per weekday, so the window
    partitions stay small whatever the quote volume.
    """
    spans = daily_counts.groupBy("asset_class", "exchange_id").agg(
        F.min("quote_date").alias("first"), F.max("quote_date").alias("last")
    )
    days = spans.select(
        "asset_class",
        "exchange_id",
        F.explode(F.filter(F.sequence("first", "last"), lambda d: F.weekday(d) < 5)).alias("quote_date"),
    )
    series = days.join(daily_counts, ["asset_class", "exchange_id", "quote_date"], "left").select(
        "asset_class", "exchange_id", "quote_date", F.coalesce("n_instruments", F.lit(0)).alias("n_instruments")
    )
    w = Window.partitionBy("asset_class", "exchange_id").orderBy("quote_date").rowsBetween(-history_days, -1)
    scored = series.select(
        "*",
        F.percentile_approx("n_instruments", 0.5, 10000).over(w).cast("double").alias("expected"),
        F.count(F.lit(1)).over(w).alias("n_history"),
    )
    ratio = F.when(F.col("expected") > 0, F.col("n_instruments") / F.col("expected"))
    return scored.select(
        "asset_class",
        "exchange_id",
        "quote_date",
        "n_instruments",
        "expected",
        ratio.alias("ratio"),
        ((F.col("n_history") >= min_history) & (F.col("n_instruments") < F.col("expected") * threshold)).alias(
            "flagged"
        ),
    )


def daily_counts_all_history(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Exact daily counts under the daily rules, all weekdays of the history."""
    return count_instruments(
        presence(quotes, instruments, DAILY_RULES, grain="day", weekdays_only=True), "day", by_class=True
    )
